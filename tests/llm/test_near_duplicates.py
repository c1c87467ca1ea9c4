import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm.components import component_roots
from barflow.llm.kernels import words
from barflow.llm.near_duplicates import (
    MinHashSettings,
    _SimilaritySearch,
    drop_near_duplicates,
    find_near_duplicates,
)
from barflow.llm.shingles import minhash_signatures, shingle_sets
from barflow.llm.stored import ScratchTable
from barflow.session import default_settings
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    NO_BROADCASTS,
    create_documents_df,
    sort_rows,
    make_text,
    with_edge_case_rows,
    words_of,
)


def apply_random_edits(text, n_edits, seed):
    tokens, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] += str(rng.randrange(3))
    return " ".join(tokens)


def make_corpus():
    """Build near-duplicates above and below the threshold, a transitive chain, a shared passage and a pair at exactly 0.75."""
    base = make_text("base", 120)
    chain_tokens = make_text("chain", 200).split()
    boundary_tokens = make_text("exact", 105).split()
    texts = [apply_random_edits(base, seed % 7, seed) for seed in range(80)]
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 60, 10)]
    texts += [
        f"{make_text('shared', 60)} {make_text(seed, 8 + seed)}" for seed in range(30)
    ]
    return with_edge_case_rows(
        [
            *texts,
            " ".join(boundary_tokens[:104]),
            " ".join(boundary_tokens[:79]),
            " ".join(boundary_tokens[26:104]),
        ]
    )


def brute_force_near_duplicates(rows):
    token_lists = [words_of(text) for _, text in rows]
    shingles = [
        set(zip(*(tokens[offset:] for offset in range(5))))
        or ({tuple(tokens)} if tokens else set())
        for tokens in token_lists
    ]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            for i in (merged := clusters[a] | clusters[b]):
                clusters[i] = merged
    min_ids = [
        min((rows[j][0] for j in cluster if rows[j][0] is not None), default=None)
        for cluster in clusters
    ]
    return sort_rows(
        [
            (row[0], len(doc_shingles), root, row[0] == root)
            for row, doc_shingles, root in zip(rows, shingles, min_ids)
        ]
    )


def test_clusters_match_brute_force(spark):
    assert collect_sorted_tuples(
        find_near_duplicates(create_documents_df(spark, make_corpus()))
    ) == brute_force_near_duplicates(make_corpus())


def test_clusters_do_not_depend_on_hub_pairs_or_broadcast_joins(spark, monkeypatch):
    hub_pairs = _SimilaritySearch._hub_pairs
    monkeypatch.setattr(
        _SimilaritySearch,
        "_hub_pairs",
        lambda search: hub_pairs(search).where("node % 3 = 0"),
    )
    with default_settings(spark, NO_BROADCASTS):
        assert collect_sorted_tuples(
            find_near_duplicates(
                create_documents_df(spark, make_corpus()), MinHashSettings(crowd=2)
            )
        ) == brute_force_near_duplicates(make_corpus())


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    first, second, third = (make_text(seed, 200) for seed in range(3))
    rows = [(None, first), (5, first), (2, apply_random_edits(first, 1, 0))]
    rows += [(3, second), (3, second), (3, third), (7, ""), (8, None)]
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        [rows[2], (3, second), (3, third), (7, ""), (8, None)]
    )


@pytest.mark.parametrize("languages", [("de", "en", "fr"), ("fr", "en", "de")])
def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark, languages):
    docs = make_df(
        spark,
        "doc_id long, text string, lang string",
        [(1, make_text(0, 20), lang) for lang in languages],
    )
    assert collect_sorted_tuples(
        drop_near_duplicates(docs.coalesce(1)), "doc_id", "lang"
    ) == [(1, "de")]


def test_minhash_signatures_approximate_jaccard_similarity():
    tokens = [f"w{i}" for i in range(100_000)]
    shingles = shingle_sets(
        words(pa.array([" ".join(tokens), " ".join(tokens[:75_000]), ""])), 5
    )
    first, second, _ = minhash_signatures(shingles, 1000)
    assert np.mean(first == second) == pytest.approx(0.75, abs=0.05)


def test_connected_components_of_shuffled_chain_clique_and_star(spark):
    chain = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *combinations(range(100, 105), 2),
        *((299, leaf) for leaf in range(200, 230)),
    ]
    nodes = sorted({node for edge in edges for node in edge if node % 100})
    roots = component_roots(
        ScratchTable(make_df(spark, "node long, peer long", edges * 2))
    )
    assert collect_sorted_tuples(roots.rows) == [
        (node, node // 100 * 100) for node in nodes
    ]
