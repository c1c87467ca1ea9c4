"""Check token counts and SentencePiece IDs against the reference tokenizer libraries."""

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer, pre_tokenizers

from barflow.llm.byte_pairs import BytePairTokenizer, read_definition, tokenizer_file
from barflow.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, PIECE_MODEL
from barflow.llm.sentence_pieces import read_piece_model
from barflow.llm.token_counts import count_tokens
from barflow.llm.vocabulary import most_frequent
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    create_documents_df,
    sort_rows,
    make_text,
    with_edge_case_rows,
)

FRAGMENTS = [
    *" \n\t\rab'sé×!.,<|>語😀\xa0\N{EM SPACE}\N{COMBINING ACUTE ACCENT}Σİ1\x1c\x00\x85"
]
FRAGMENTS += ["<|endoftext|>", "   ", " the", "'re"]
ROWS = with_edge_case_rows(
    [
        make_text(seed, 40, language)
        for seed in range(5)
        for language in ("ka", "bl", "ru")
    ]
)


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, PACKING_TOKENIZER])
def byte_pairs(request):
    return BytePairTokenizer(read_definition(tokenizer_file(request.param)))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    texts=strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
def test_splitting_text_preserves_token_ids(byte_pairs, texts):
    ids, offsets = byte_pairs.encode(pa.array(texts))
    expected = [
        byte_pairs.whole.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_rejects_tokenizer_that_does_not_split_on_word_boundaries(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(COUNTING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(str(tmp_path / "whole.json"))
    with pytest.raises(ValueError, match="does not split"):
        read_definition(str(tmp_path / "whole.json"))


@pytest.mark.parametrize("frequent_terms", [0, 50, 1_000_000])
def test_token_counts_match_reference_regardless_of_broadcast_size(
    spark, frequent_terms
):
    path = tokenizer_file(COUNTING_TOKENIZER)
    encode = Tokenizer.from_file(path).encode
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "").ids))
        for doc_id, text in ROWS
    ]
    assert collect_sorted_tuples(
        count_tokens(create_documents_df(spark, ROWS), path, frequent_terms)
    ) == sort_rows(expected)


def test_most_frequent_respects_broadcast_limit_with_ties(spark):
    vocabulary = make_df(
        spark,
        "term string, occurrences long",
        [("a", 9), ("b", 5), ("c", 5), ("d", 2), ("e", 1)],
    )
    assert [most_frequent(vocabulary, limit).count() for limit in (2, 3, 4, 5)] == [
        1,
        3,
        4,
        4,
    ]


def test_sentencepiece_encoding_matches_reference_and_round_trips(spark):
    path = tokenizer_file(PIECE_MODEL)
    model = read_piece_model(path)
    reference = SentencePieceProcessor(model_file=path)
    rows = [
        *ROWS,
        *((100 + width, f"a{' ' * width}b{'=' * width}") for width in range(40)),
    ]
    encoded_df = create_documents_df(spark, rows).withColumn(
        "ids", model.encode(F.col("text"))
    )
    result = encoded_df.select("text", "ids", model.decode(F.col("ids"))).collect()
    assert len(result) == len(rows)
    assert all(
        (ids, decoded) == (reference.encode(text or ""), text or "")
        for text, ids, decoded in result
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    proto = ModelProto(trainer_spec=TrainerSpec(model_type=TrainerSpec.UNIGRAM))
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    scores = {
        "▁": -2,
        "a": -3,
        "b": -3,
        "c": -3,
        "ab": -4,
        "bc": -3.5,
        "abc": -9,
        "▁a": -5,
        "cx": -1,
    }
    for piece, score in scores.items():
        proto.pieces.add(piece=piece, score=score)
    (tmp_path / "tiny.model").write_bytes(proto.SerializeToString())
    texts = ["abc", "cabcab  ab", "xx abcx xcxy", "y", " "]
    encoded_df = create_documents_df(spark, list(enumerate(texts))).select(
        "doc_id",
        read_piece_model(str(tmp_path / "tiny.model"))
        .encode(F.col("text"))
        .alias("ids"),
    )
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    assert collect_sorted_tuples(encoded_df) == list(enumerate(reference.encode(texts)))


def test_decode_handles_null_empty_special_and_invalid_ids(spark):
    model = read_piece_model(tokenizer_file(PIECE_MODEL))
    id_lists = [
        None,
        [],
        [1, model.ids["▁a"], 2],
        [None, 99_999],
        [model.byte_ids[0xFF]],
    ]
    df = make_df(spark, "n int, ids array<int>", list(enumerate(id_lists)))
    decoded_df = df.withColumn("text", model.decode(F.col("ids")))
    assert [text for _, text in collect_sorted_tuples(decoded_df, "n", "text")] == [
        "",
        "",
        "a",
        " ⁇  ⁇ ",
        "�",
    ]
