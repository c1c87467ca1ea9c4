import math
import random
import re
from collections import Counter

import pytest

from barflow.llm.quality import fit_log_ratios, score_quality
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    create_documents_df,
    sort_rows,
    make_text,
    with_edge_case_rows,
)


def compute_expected_metrics(text):
    tokens = re.findall(r"[^\x20\x09-\x0d]+", text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_token_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in text.split("\n") if line.encode().split()]
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    failed = len(tokens) < 50 or 2 * repeated_token_count > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_token_count,
        failed,
        not failed,
    )


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(0)
    unique_words = [f"w{i}" for i in range(60)]
    texts = [
        "".join(rng.choices("aAb<😀  \n\r", k=length)) for length in range(0, 400, 7)
    ]
    texts += [
        "a a a",
        "a a a a",
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
    ]
    texts += [
        " ".join(unique_words[:45] + unique_words[:n_repeated])
        for n_repeated in (15, 16)
    ]
    rows = with_edge_case_rows(texts, long_words=100_000)
    scored_df = score_quality(create_documents_df(spark, rows), [0.0]).drop("log_ratio")
    assert collect_sorted_tuples(scored_df) == sort_rows(
        [(doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows]
    )


def test_filters_out_text_unlike_trusted_corpus_regardless_of_length(spark):
    # The spam is synthetic test data.
    clean_rows = [(n, make_text(n, 60 + n)) for n in range(200)]
    spam_rows = [
        (1000 + n, make_text(-n, 60 * n).replace(" ", separator))
        for n, separator in enumerate([" | ", "!! ", "$$$ "] * 3, 1)
    ]
    docs = create_documents_df(spark, clean_rows + spam_rows)
    scored_df = score_quality(
        docs, fit_log_ratios(docs, create_documents_df(spark, clean_rows[::2]))
    )
    assert collect_sorted_tuples(
        scored_df.where("NOT kept"), "doc_id", "base_failed"
    ) == [(doc_id, False) for doc_id, _ in spam_rows]


def test_log_ratio_averages_unigrams_and_bigrams_and_threshold_is_inclusive(spark):
    docs = create_documents_df(spark, [(1, "a b"), (2, "a c"), (3, None)])
    ratios = fit_log_ratios(docs, docs.where("doc_id = 1"), prior=1)
    expected = [3 * math.log(2 / 1.5) / 4, 3 * math.log(1 / 1.5) / 4, 0]
    assert [
        row[1]
        for row in collect_sorted_tuples(
            score_quality(docs, ratios), "doc_id", "log_ratio"
        )
    ] == pytest.approx(expected)

    ratios_without_trusted_docs = fit_log_ratios(docs, docs.limit(0), buckets=8)
    assert score_quality(
        create_documents_df(spark, [(1, make_text(0, 60))]),
        ratios_without_trusted_docs,
        min_log_ratio=0,
    ).first()["kept"]
