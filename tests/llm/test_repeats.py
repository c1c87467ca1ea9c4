import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from barflow.llm import suffix_arrays
from barflow.llm.kernels import substrings
from barflow.llm.repeats import RepeatSettings, remove_repeats, strip_repeats
from barflow.llm.suffix_index import SuffixIndex
from barflow.session import default_settings
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    NO_BROADCASTS,
    create_documents_df,
    sort_rows,
    make_text,
    with_edge_case_rows,
)


def brute_force_covered_bytes(texts, window_size):
    """Return a mask per text marking the bytes covered by any window that occurs more than once in `texts`."""
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for start in range(len(text) - window_size + 1):
            mask[start : start + window_size] |= (
                counts[text[start : start + window_size]] > 1
            )
    return masks


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=strategies.lists(
        strategies.lists(
            strategies.sampled_from([0, 255]), min_size=8, max_size=70
        ).map(bytes)
    ),
    seed_bytes=strategies.integers(1, 10),
)
def test_suffix_array_spans_match_brute_force(texts, seed_bytes):
    texts = [*texts, b"", b"0123456789"]
    locations = suffix_arrays.extract_excerpts(pa.array(texts), 10, seed_bytes)
    excerpts = substrings(
        pa.array(texts), locations.text, locations.start, locations.length
    )
    seeds = substrings(
        pa.array(texts),
        locations.text,
        locations.start + locations.seed_at,
        np.full(len(excerpts), seed_bytes),
    )
    order = pa.compute.sort_indices(seeds).to_numpy()
    masks = [np.zeros(len(text), bool) for text in texts]
    for row, start, end in suffix_arrays.repeated_spans(
        excerpts.take(order), seeds.take(order), 10
    ).T:
        masks[locations.text[order[row]]][locations.start[order[row]] :][
            start:end
        ] = True
    assert [mask.tolist() for mask in masks] == [
        mask.tolist() for mask in brute_force_covered_bytes(texts, 10)
    ]


@pytest.mark.parametrize(
    ("chosen", "session"),
    [(RepeatSettings(), {}), (RepeatSettings(batches=2, crowd=2), NO_BROADCASTS)],
)
def test_remove_repeats_matches_brute_force(spark, chosen, session):
    passage = make_text("passage", 150, "bl")
    rng = random.Random(0)
    excerpts = [
        passage[rng.randrange(300) : rng.randrange(600, 1400)] for _ in range(25)
    ]
    texts = [
        f"{make_text(seed, 30)}{excerpt}{seed}" for seed, excerpt in enumerate(excerpts)
    ]
    texts += [
        f"{delimiter}{make_text(size, 200)[:size]}{delimiter}"
        for size in (399, 400)
        for delimiter in "<>"
    ]
    full_text = make_text("halves", 200)[:500]
    texts += [full_text, full_text[:250], full_text[250:]]
    texts += [
        f"{make_text('self', 80)}+{make_text('self', 80)}",
        "y" * 400,
        "z" * 401,
        "ab" * 300,
    ]
    rows = with_edge_case_rows(texts, long_words=12_000)

    encoded = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, _), text, mask in zip(
        rows, encoded, brute_force_covered_bytes(encoded, 400)
    ):
        spans = [
            tuple(span)
            for span in np.flatnonzero(np.diff(np.r_[False, mask, False]))
            .reshape(-1, 2)
            .tolist()
        ]
        expected.append(
            (doc_id, len(text), spans, np.frombuffer(text, np.uint8)[~mask].tobytes())
        )
    with default_settings(spark, session):
        assert collect_sorted_tuples(
            remove_repeats(create_documents_df(spark, rows), chosen)
        ) == sort_rows(expected)


def test_strip_repeats_preserves_rows_columns_and_utf8_boundaries(spark):
    # The multibyte characters on either side of the passage differ only in the byte farthest from it.
    rows = [
        (1, "aé the same passage äb"),
        (2, "cĩ the same passage öd"),
        (3, "other"),
        (None, None),
    ]
    docs = create_documents_df(spark, rows)
    stripped_df = strip_repeats(
        docs, RepeatSettings(min_bytes=12, seed_bytes=4, batches=1)
    )
    assert stripped_df.columns == docs.columns
    assert collect_sorted_tuples(stripped_df, "doc_id", "text") == [
        (None, None),
        (1, "ab"),
        (2, "cd"),
        (3, "other"),
    ]


def test_index_levels_merge_in_powers_of_two_and_earlier_suffixes_still_match(spark):
    batches = [
        [(b"a", 1)],
        [(b"b", 2), (b"b", 3)],
        [(b"c", 4)],
        [],
        [(b"a", 5), (b"c", 6), (b"d", 7)],
    ]
    matches, level_sizes = [], []
    with SuffixIndex(spark) as index:
        for batch in batches:
            suffixes = make_df(
                spark,
                "seed binary, place int, uses long",
                [(*suffix, 1) for suffix in batch],
            )
            matches.append({row["place"] for row in index.add(suffixes).collect()})
            level_sizes.append([level.batches for level in index.levels])
    assert matches == [set(), {2, 3}, set(), set(), {1, 4, 5, 6}]
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert not spark.catalog.listTables()
