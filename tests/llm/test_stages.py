"""Tests for scratch table cleanup and resuming in multi-stage pipelines."""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barflow.llm.byte_pairs import tokenizer_file
from barflow.llm.corpus import DOCUMENTS, LABELS
from barflow.llm.queries import PACKING_TOKENIZER
from barflow.llm.stages import run_stages, write_stages
from barflow.sources import storage
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.llm.texts import make_text

TEXTS = {doc_id: make_text(doc_id, 150) for doc_id in range(12)}


def make_filter_stage(name, condition):
    return name, lambda _spark, docs, _data_dir: docs.where(condition)


EVEN = make_filter_stage("even", "doc_id % 2 = 0")
SMALL = make_filter_stage("small", "doc_id < 5")


def add_documents(spark, input_dir, texts):
    rows = [(doc_id, text, "ka") for doc_id, text in texts.items()]
    make_df(spark, DOCUMENTS, rows).write.mode("append").parquet(
        f"{input_dir}/documents.parquet"
    )


def summarize_stages(tables):
    return [(table.rows, table.reused) for table in tables]


@pytest.fixture
def folders(spark, tmp_path):
    add_documents(spark, tmp_path / "in", TEXTS)
    return str(tmp_path / "in"), str(tmp_path / "out")


def test_scratch_table_is_deleted_after_next_stage_is_written(spark, folders):
    input_paths, exists_by_stage = [], []

    def spy_stage(_spark, docs, _data_dir):
        input_paths.append(docs.inputFiles()[0])
        exists_by_stage.append([storage.exists(spark, path) for path in input_paths])
        return docs

    assert run_stages(spark, [("watch", spy_stage)] * 3, folders[0]).count() == len(
        TEXTS
    )
    assert exists_by_stage == [[True], [True, True], [True, False, True]]


def test_interrupted_write_resumes_after_last_completed_stage(spark, folders):
    failing_stage = make_filter_stage(
        "small", "assert_true(doc_id < 8, 'stopped') IS NULL"
    )
    with pytest.raises(Exception, match="stopped"):
        write_stages(spark, [EVEN, failing_stage], *folders)
    assert list(Path(folders[1]).glob("small/*/*"))

    tables = write_stages(spark, [EVEN, SMALL], *folders)
    assert summarize_stages(tables) == [(6, True), (3, False)]
    assert collect_sorted_tuples(spark.read.parquet(tables[-1].path), "doc_id") == [
        (0,),
        (2,),
        (4,),
    ]
    assert summarize_stages(write_stages(spark, [EVEN, SMALL], *folders)) == [
        (6, True),
        (3, True),
    ]


def test_stage_is_recomputed_when_its_input_changes(spark, folders):
    write_stages(spark, [EVEN, SMALL], *folders)
    assert summarize_stages(write_stages(spark, [SMALL], *folders)) == [(5, False)]
    add_documents(spark, folders[0], {-2: "later"})
    assert summarize_stages(write_stages(spark, [EVEN, SMALL], *folders)) == [
        (7, False),
        (4, False),
    ]


def test_corpus_pipeline_packs_each_clean_document_once(spark, folders, capsys):
    add_documents(spark, folders[0], {100: TEXTS[0], 101: None})
    make_df(spark, LABELS, []).write.parquet(f"{folders[0]}/labels.parquet")
    corpus_pipeline.main(["--inputs", folders[0], "--out", folders[1]])

    unpacked = []
    for sequence in spark.read.parquet(capsys.readouterr().out.split()[-1]).collect():
        pieces = np.split(
            np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:]
        )
        unpacked += zip(sequence["doc_ids"], (piece.tolist() for piece in pieces))
    encode = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER)).encode
    assert sorted(unpacked) == [
        (doc_id, [*encode(text, add_special_tokens=False).ids, 0])
        for doc_id, text in TEXTS.items()
    ]
