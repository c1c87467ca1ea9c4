from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from barflow.llm.byte_pairs import tokenizer_file
from barflow.llm.packing import assemble_sequences, pack, tokenize_pieces
from barflow.llm.packing_plan import best_fit, plan_sequences
from barflow.llm.queries import PACKING_TOKENIZER
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    create_documents_df,
    sort_rows,
    make_text,
    with_edge_case_rows,
)


def expand_patterns(patterns):
    return [
        sorted(pieces.elements())
        for pieces, repeats in patterns
        for _ in range(repeats)
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.integers(1, 24), max_size=60))
def test_plan_assigns_each_piece_once_and_best_fit_matches_reference(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=25)
    planned = expand_patterns(plan_sequences(counts))
    assert sorted(sum(planned, [])) == sorted(lengths) and all(
        0 < sum(pieces) <= 24 for pieces in planned
    )

    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 24), default=0)
        bin_loads = [
            *(Counter(bin_loads) - Counter([best_load])).elements(),
            best_load + length,
        ]
    assert sorted(map(sum, expand_patterns(best_fit(counts)))) == sorted(bin_loads)


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = np.bincount([51, 27, 26, 23], [6, 6, 6, 12], 101).astype(int)
    assert (
        len(expand_patterns(plan_sequences(counts))),
        len(expand_patterns(best_fit(counts))),
    ) == (9, 11)


def test_plan_size_is_bounded_regardless_of_piece_count():
    counts = np.r_[
        0, np.random.default_rng(0).integers(10**11, 10**12, 256) // np.arange(1, 257)
    ]
    patterns = plan_sequences(counts)
    assert len(patterns) < 3 * 256
    assert (
        sum(pattern.repeats for pattern in patterns)
        < 1.001 * (counts @ np.arange(257)) / 256
    )


def test_packed_sequences_contain_all_token_ids_without_gaps(spark):
    path = tokenizer_file(PACKING_TOKENIZER)
    rows = with_edge_case_rows([make_text(seed, seed) for seed in range(60)], 3000)
    packed_df = pack(
        tokenize_pieces(create_documents_df(spark, rows), path, capacity=64),
        capacity=64,
    )

    encode, expected = Tokenizer.from_file(path).encode, []
    for doc_id, text in rows:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        ]
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "ids"
    ) == sort_rows(expected)

    ids_by_sequence = {
        row["sequence_id"]: row["ids"]
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, ids_by_sequence.values())) <= 4 * 64
    assert len(ids_by_sequence) <= 2 + sum(len(piece[-1]) for piece in expected) // (
        4 * 64
    )
    for piece in packed_df.collect():
        assert (
            ids_by_sequence[piece["sequence_id"]][4 * piece["offset"] :][
                : 4 * piece["length"]
            ]
            == piece["ids"]
        )


def test_packing_is_independent_of_partitioning_with_tied_lengths_and_conflicting_columns(
    spark,
):
    pieces = spark.range(90).selectExpr(
        "id AS rank", "3L AS length", "'x' AS lane", "0 AS row", "-1 AS offset"
    )
    first, second = (
        collect_sorted_tuples(
            pack(pieces.repartition(n), 10), "sequence_id", "offset", "rank"
        )
        for n in (1, 5)
    )
    assert first == second
    assert [row[:2] for row in first] == [
        (sequence, offset) for sequence in range(30) for offset in (0, 3, 6)
    ]


def test_pack_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(make_df(spark, "length long", [(None,), (0,), (11,), (10,)]), 10)
