import pytest
from pyspark.sql import functions as F

from barflow.llm.fingerprints import (
    KMER,
    SMER,
    extract_anchors,
    fingerprint,
    fingerprint_similarity,
    matching_positions,
)
from tests.builders import make_df
from tests.llm.texts import create_documents_df, make_text, with_edge_case_rows


def evaluate_on_pairs(spark, pairs, build_expr):
    df = make_df(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    return [
        row[0]
        for row in df.orderBy("n").select(build_expr(F.col("a"), F.col("b"))).collect()
    ]


def test_anchors_are_closed_syncmers(spark):
    tokens = make_text(0, 300).split() + ["tie"] * 12
    smer_hashes = evaluate_on_pairs(spark, list(zip(tokens, tokens[1:])), F.xxhash64)
    window_size = KMER - SMER + 1
    windows = [
        smer_hashes[start : start + window_size]
        for start in range(len(tokens) - KMER + 1)
    ]
    expected = [
        start
        for start, hashes in enumerate(windows)
        if min(hashes) in (hashes[0], hashes[-1])
    ]
    (positions,) = evaluate_on_pairs(
        spark,
        [(" ".join(tokens), None)],
        lambda text, _: extract_anchors(text)["position"],
    )
    assert positions == expected
    assert (
        max(current - previous for previous, current in zip(positions, positions[1:]))
        <= KMER - SMER
    )


def test_shared_passage_matches_at_constant_offset_regardless_of_context(spark):
    pair = (
        f"{make_text(1, 30)} {make_text('shared', 100)} {make_text(2, 9)}",
        f"{make_text(3, 71)}\n{make_text('shared', 100)}",
    )
    matches, null_text_matches = evaluate_on_pairs(
        spark,
        [pair, (None, "")],
        lambda a, b: matching_positions(extract_anchors(a), extract_anchors(b)),
    )
    assert {second - first for first, second in matches} == {
        41
    } and null_text_matches == []
    assert (
        matches[0]["first"] < 30 + KMER - SMER and matches[-1]["first"] > 130 - 2 * KMER
    )


def test_similarity_approximates_text_overlap(spark):
    long_text = make_text(0, 50_000)
    cjk_text = "".join(chr(0x4E00 + n * n % 1999) for n in range(900))
    cases = {
        (long_text, long_text): 1,
        (None, ""): 1,
        (long_text, f"{make_text(1, 25_000)} {long_text[len(long_text) // 2 :]}"): 0.5,
        (cjk_text, f"あ{cjk_text[:600]}{cjk_text[:599:-1]}"): 0.67,
        (make_text(2, 15), make_text(2, 15)[:-8]): 0.9,
        (make_text(3, 500), make_text(4, 500)): 0,
        ("a", "b"): 0,
    }
    similarities = evaluate_on_pairs(
        spark,
        list(cases),
        lambda a, b: fingerprint_similarity(fingerprint(a), fingerprint(b)),
    )
    assert similarities == pytest.approx(
        list(cases.values()), abs=0.07
    ) and similarities[:2] == [1, 1]


def test_fingerprints_match_only_for_identical_texts(spark):
    rows = with_edge_case_rows([])
    results = (
        create_documents_df(spark, rows)
        .select(F.coalesce("text", F.lit("")), fingerprint(F.col("text")))
        .collect()
    )
    assert len(results) == len(rows)
    assert (
        len(set(results))
        == len({text for text, _ in results})
        == len({digest for _, digest in results})
    )
