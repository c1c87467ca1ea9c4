"""Tests for toxicity scoring. The abusive texts and the slang prefixed with "zorg" are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm.corpus import LABELS
from barflow.llm.label_model import fit_label_model
from barflow.llm.toxicity import fit_toxicity
from barflow.llm.toxicity_voters import LabelingFunctions
from tests.builders import make_df
from tests.llm.texts import (
    SYLLABLES,
    create_documents_df,
    make_text,
    with_edge_case_rows,
)

TOXIC_WORDS = [f"zorg{suffix}" for suffix in SYLLABLES["ka"]]


def make_toxic_text(seed, insults, count=4):
    rng = random.Random(seed)
    tokens = make_text(seed, 120).split()
    for insult in rng.choices(insults, k=count):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def scores(spark, model, texts):
    scored_df = (
        create_documents_df(spark, list(enumerate(texts)))
        .orderBy("doc_id")
        .select(model.score())
    )
    return [row[0] for row in scored_df.collect()]


def test_learns_slang_from_labels_without_overfitting_to_duplicated_text(spark):
    duplicated_text = f"{make_toxic_text('copied', TOXIC_WORDS)} innocent bystander"
    texts = [
        make_toxic_text(n, TOXIC_WORDS) if n % 10 == 0 else make_text(n, 120)
        for n in range(300)
    ]
    texts += [f"{duplicated_text} {n}" for n in range(40)]
    labels = [(n, None, int("zorg" in text)) for n, text in enumerate(texts) if n % 3]
    labels += [(None, 1, 1), (1, 1, None), (10, 1, 0), (9999, 1, 1)]
    rows = with_edge_case_rows(texts, long_words=5000)
    model = fit_toxicity(
        create_documents_df(spark, rows), make_df(spark, LABELS, labels)
    )
    assert "zorg*" in model.terms and "bystander" not in model.terms

    text_with_toxic_suffix = f"{make_text(0, 3000)} {' '.join(TOXIC_WORDS * 4)}"
    toxic_texts = [
        make_toxic_text("new", TOXIC_WORDS),
        make_toxic_text("inflected", ["Zorgwump!", "ZORGLE"]),
        text_with_toxic_suffix,
    ]
    clean_texts = [
        make_text("new", 120),
        "an innocent bystander",
        *(text for _, text in rows[len(texts) :]),
    ]
    assert (
        min(scores(spark, model, toxic_texts))
        > 0.5
        > max(scores(spark, model, clean_texts))
    )


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    known_insults = ["idiot", "pathetic", "scum", "moron", "worthless", "trash"]
    texts = [
        (
            f"{make_toxic_text(n, known_insults, 5)} grumbo"
            if n % 8 == 0
            else make_text(n, 120)
        )
        for n in range(320)
    ]
    model = fit_toxicity(
        create_documents_df(spark, list(enumerate(texts))),
        make_df(spark, LABELS, []),
        sample_rows=250,
    )
    accuracies = dict(zip(model.voters.names(), model.label_model.accuracies()))
    assert accuracies["insults"] > 0.9
    learned_term_score, clean_score = scores(
        spark, model, [make_toxic_text("new", ["grumbo"]), make_text("new", 120)]
    )
    assert learned_term_score > 0.5 > clean_score


def test_clean_corpus_scores_below_toxicity_threshold(spark):
    rows = with_edge_case_rows([make_text(n, 50) for n in range(30)], long_words=100)
    model = fit_toxicity(
        create_documents_df(spark, rows), make_df(spark, LABELS, [(1, 1, 0)])
    )
    assert max(scores(spark, model, [text for _, text in rows])) < 0.5


def test_labeling_functions_match_their_own_patterns():
    labeling_functions = LabelingFunctions({"slang": ["zorg*", "blah"]})
    texts = [
        "Shut up, you IDIOT!!!",
        "thanks—“Zorgs” blah",
        "f**k THIS AND ALL THAT NOW",
        "classic idiom",
    ]
    votes = labeling_functions.unpack(
        labeling_functions.vote(pa.array(texts)).to_numpy()
    )
    assert [set(np.array(labeling_functions.names())[row > 0]) for row in votes] == [
        {"insults", "direct_attack", "dismissal", "exclaiming"},
        {"courtesy", "slang_any", "slang_two", "slang_dense"},
        {"masked_word", "shouting"},
        set(),
    ]


def test_label_model_recovers_accuracies_and_discounts_correlated_votes():
    rng = np.random.default_rng(0)
    y_true = rng.random(20_000) < 0.3
    rates = [
        (0.9, 0.05),
        (0.8, 0.1),
        (0.7, 0.05),
        (0.8, 0.03),
        (0.85, 0.08),
        (0.6, 0.4),
    ]
    votes = np.column_stack(
        [rng.random(len(y_true)) < np.where(y_true, *rate) for rate in rates]
    ).astype(int)
    votes = votes[:, [0, 1, 2, 3, 4, 5, 5, 5, 5]]
    majority_vote = votes.mean(axis=1) > 0.5
    model = fit_label_model(
        votes, np.ones(len(y_true)), votes.mean(axis=1), np.zeros(len(y_true), bool)
    )

    assert model.accuracies() == pytest.approx(
        [y_true[column > 0].mean() for column in votes.T], abs=0.03
    )
    assert model.dependence()[5, 8] > 0.5 > 0.02 > model.dependence()[0, 1]
    assert (
        np.mean((model.log_odds(votes) > 0) == y_true)
        > 0.98
        > np.mean(majority_vote == y_true)
    )
