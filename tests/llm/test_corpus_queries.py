"""Tests for the corpus queries and pipeline on realistic, edge-case and empty tables."""

import re
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barflow.llm import queries
from barflow.llm.corpus import DOCUMENTS, LABELS, read_documents, read_labels
from barflow.llm.fingerprints import fingerprint
from barflow.scratch import materialize
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.llm.texts import create_documents_df, make_text


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table, schema in (("documents", DOCUMENTS), ("labels", LABELS)):
        make_df(spark, schema, []).write.parquet(str(input_dir / f"{table}.parquet"))
    return str(input_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.class_model_scores,
        queries.token_counts,
        queries.quality_verdicts,
        queries.piece_round_trips,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_checksum_columns_for_duplicate_passage_and_null_text(spark, tmp_path):
    passage = make_text(0, 100)
    input_dir = str(tmp_path)
    make_df(
        spark, DOCUMENTS, [(1, f"é {passage}"), (2, passage), (3, None)]
    ).write.parquet(f"{input_dir}/documents.parquet")
    assert collect_sorted_tuples(queries.repeat_removals(spark, input_dir)) == [
        (1, len(passage) + 3, len(passage), 1, sha256("é ".encode()).hexdigest()),
        (2, len(passage), len(passage), 1, sha256().hexdigest()),
        (3, 0, 0, 0, sha256().hexdigest()),
    ]
    separator_only_df = queries.packed_sequences(spark, input_dir).where("doc_id = 3")
    assert collect_sorted_tuples(
        separator_only_df, "piece", "start", "length", "ids_crc32"
    ) == [(0, 0, 1, crc32(bytes(4)))]


def test_each_stage_removes_only_targeted_content(spark, empty_dir):
    # The toxic examples are synthetic test data.
    clean = {n: make_text(n, 120) for n in range(100)} | {
        None: make_text("no id", 120),
        100: make_text("long", 20_000),
    }
    unknown_language = {
        200: None,
        201: "",
        202: "12 34 !!",
        203: "ελληνικό κείμενο " * 9,
    }
    toxic = {
        300 + n: f"{make_text(-n, 100)} idiot scum, pathetic moron"
        for n in range(1, 13)
    }
    duplicates = {400: clean[1], 401: f"{clean[2]} kata"}
    with_shared_quote = {
        500
        + n: f"{make_text(500 + n, 150)} {quote_char}{make_text('quoted', 80)}{quote_char}"
        for n, quote_char in enumerate("'\"")
    }
    texts = clean | unknown_language | toxic | duplicates | with_shared_quote
    rows = [
        (doc_id, text, None if doc_id in (7, 203) else "ka")
        for doc_id, text in texts.items()
    ]

    docs = create_documents_df(spark, [*rows, rows[3]])
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, empty_dir))
        assert output_df.columns == docs.columns
        docs = output_df
        stage_outputs.append(dict(collect_sorted_tuples(docs, "doc_id", "text")))
    assert stage_outputs[:3] == [
        clean | toxic | duplicates | with_shared_quote,
        clean | duplicates | with_shared_quote,
        clean | with_shared_quote,
    ]
    assert stage_outputs[3] == clean | {
        doc_id: text.replace(make_text("quoted", 80), "")
        for doc_id, text in with_shared_quote.items()
    }
    assert docs.where("n_chars = length(text)").count() == len(stage_outputs[3])
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, empty_dir)
    assert collect_sorted_tuples(
        packed_df.where("piece = 0"), "doc_id"
    ) == collect_sorted_tuples(docs, "doc_id")


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark, data_dir):
    scores_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(read_labels(spark, data_dir), "doc_id")
    )
    recall, false_positive_rate = (
        F.avg(F.when(F.col("toxic") == label, F.col("predicted"))) for label in (1, 0)
    )
    assert tuple(scores_df.agg(recall > 0.8, false_positive_rate < 0.03).first()) == (
        True,
        True,
    )


def test_language_id_accuracy_on_held_out_data(spark, data_dir):
    held_out_df = queries.predicted_languages(spark, data_dir).where("held_out")
    predictions_df = held_out_df.join(read_documents(spark, data_dir), "doc_id")
    assert (
        predictions_df.selectExpr(
            "avg(int(lang = lang_pred AND NOT rejected))"
        ).first()[0]
        > 0.99
    )


def test_class_model_outperforms_unigram_baseline_on_held_out_data(spark, data_dir):
    held_out_df = queries.class_model_scores(spark, data_dir).where("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.2
    )


def test_quality_predictions_match_labels(spark, data_dir):
    predictions_df = queries.quality_verdicts(spark, data_dir).join(
        read_labels(spark, data_dir), "doc_id"
    )
    assert (
        predictions_df.selectExpr(
            "avg(int(kept = (quality = 1 AND NOT base_failed)))"
        ).first()[0]
        > 0.99
    )


def test_quality_and_fingerprint_plans_have_no_python_udf_or_shuffle(
    spark, empty_dir, capsys
):
    docs = spark.read.parquet(f"{empty_dir}/documents.parquet")
    for result in (
        queries.score_quality(docs, [0.0]),
        docs.select(fingerprint(F.col("text"))),
    ):
        result.explain()
        assert (
            not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
            and result.isEmpty()
        )
