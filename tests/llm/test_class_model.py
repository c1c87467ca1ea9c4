import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm.class_model import fit_class_model
from barflow.llm.word_classes import class_bigrams, exchange_classes
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    create_documents_df,
    sort_rows,
    with_edge_case_rows,
    words_of,
)

PARTS_OF_SPEECH = [
    ["the", "a", "one"],
    ["cat", "dog", "fox", "owl"],
    ["sees", "likes", "hears"],
]


def make_sentence(seed, length=11):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(PARTS_OF_SPEECH[position % 3]) for position in range(length)
    )


def test_model_learns_parts_of_speech_and_word_order(spark):
    model = fit_class_model(
        create_documents_df(
            spark, [(seed, make_sentence(seed)) for seed in range(100)]
        ),
        n_classes=4,
    )
    classes = [
        set(model.classes[model.units.of(pa.array(words))]) for words in PARTS_OF_SPEECH
    ]
    assert sorted(map(sorted, classes)) == [[1], [2], [3]]

    sentence = make_sentence("unseen")
    texts = [
        sentence,
        " ".join(sorted(sentence.split())),
        sentence.replace(sentence.split()[1], "qqq"),
    ]
    original, reordered, out_of_vocab = (
        model.score(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert original["base_score"] == pytest.approx(reordered["base_score"])
    assert reordered["score"] < original["base_score"] < original["score"]
    assert original["perplexity"] < 4 < out_of_vocab["perplexity"]


def test_scores_match_reference_implementation(spark):
    rows = with_edge_case_rows(
        [make_sentence(seed) for seed in range(20)], long_words=5000
    )
    training_rows = [row for row in rows if row[0] not in (3, 26)]
    model = fit_class_model(
        create_documents_df(spark, training_rows), n_classes=6, n_words=30, n_endings=10
    )

    vocabulary = sorted({word for _, text in rows for word in words_of(text)})
    token_to_class = {
        None: 0,
        **dict(
            zip(
                vocabulary,
                model.classes[model.units.of(pa.array(vocabulary, pa.string()))],
            )
        ),
    }
    token_counts = Counter()
    bigram_counts = Counter()
    class_counts = Counter()
    class_vocab_sizes = Counter()
    for tokens in ([*words_of(text), None] for _, text in training_rows):
        token_counts.update(tokens)
        class_counts.update(map(token_to_class.get, tokens))
        bigram_counts.update(
            (token_to_class[prev_token], token_to_class[token])
            for prev_token, token in zip([None, *tokens], tokens)
        )
    class_vocab_sizes.update(map(token_to_class.get, token_counts))
    total_tokens = token_counts.total()

    def token_probability(prev_token, word_class, count):
        prev_class = token_to_class[prev_token]
        class_prior = (class_counts[word_class] + 1) / (total_tokens + 6)
        transition_prob = (bigram_counts[prev_class, word_class] + 6 * class_prior) / (
            class_counts[prev_class] + 6
        )
        return transition_prob * (
            (count + 0.5)
            / (class_counts[word_class] + 0.5 * (class_vocab_sizes[word_class] + 1))
            if word_class
            else 1
        )

    in_vocab_probs = (
        token_probability(b"the", token_to_class[word], count)
        for word, count in token_counts.items()
    )
    out_of_vocab_probs = (
        token_probability(b"the", word_class, 0) for word_class in range(1, 6)
    )
    assert sum(in_vocab_probs) + sum(out_of_vocab_probs) == pytest.approx(1)

    expected = []
    for doc_id, text in rows:
        tokens = [*words_of(text), None]
        base_score = sum(
            math.log10(
                (token_counts[token] + 1) / (total_tokens + len(token_counts) + 1)
            )
            for token in tokens
        )
        score = sum(
            math.log10(
                token_probability(
                    prev_token, token_to_class[token], token_counts[token]
                )
            )
            for prev_token, token in zip([None, *tokens], tokens)
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                sum(token in token_counts for token in tokens),
                total_tokens,
                base_score,
                score,
            )
        )
    scores_df = model.score(create_documents_df(spark, rows), frequent_terms=40).drop(
        "perplexity"
    )
    assert collect_sorted_tuples(scores_df) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    result = (
        fit_class_model(create_documents_df(spark, []))
        .score(create_documents_df(spark, [(1, "two words")]))
        .first()
    )
    assert tuple(result)[:5] == (1, 3, 0, 0, 0) and -math.inf < result["score"] < 0


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = np.random.default_rng(0).poisson(2, (14, 14)) ** 3.0
    bigrams += bigrams.T

    def log_likelihood(classes):
        counts = class_bigrams(bigrams, classes, 4)
        return sum(n * math.log(n) for n in counts.ravel() if n) - 2 * sum(
            n * math.log(n) for n in counts.sum(0) if n
        )

    classes = exchange_classes(bigrams, 4, max_sweeps=100)
    neighbors = (
        np.where(np.arange(14) == unit, target, classes)
        for unit in range(1, 14)
        for target in range(1, 4)
    )
    assert max(map(log_likelihood, neighbors)) == pytest.approx(
        log_likelihood(classes), abs=1e-5
    )
