import numpy as np
import pytest

from barflow.llm.language_id import fit_languages
from tests.llm.texts import (
    SYLLABLES,
    create_documents_df,
    make_text,
    with_edge_case_rows,
)

TRAINING_ROWS = [
    (seed, make_text(seed, 60, language), language)
    for seed in range(20)
    for language in SYLLABLES
]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (None, None, "ka"),
        (1, "", "empty"),
        (2, "123", "digits"),
        (3, "no language", None),
    ]
    return fit_languages(create_documents_df(spark, TRAINING_ROWS + invalid_rows))


def predict_languages(spark, identifier, texts):
    predictions_df = (
        create_documents_df(spark, list(enumerate(texts)))
        .orderBy("doc_id")
        .select(identifier.verdict())
    )
    return [row[0] for row in predictions_df.collect()]


def test_predicts_language_of_unseen_text_regardless_of_case_and_punctuation(
    spark, identifier
):
    cases = [
        (language, make_text(f"new{n}", n, language))
        for language in SYLLABLES
        for n in (4, 50, 5000)
    ]
    cases += [
        (language, "!! | ".join(text.upper().split())) for language, text in cases
    ]
    cases.append(("bl", f"{make_text(0, 100, 'ka')} {make_text(0, 2000, 'bl')}"))
    predictions = predict_languages(spark, identifier, [text for _, text in cases])
    assert identifier.languages == sorted(SYLLABLES)
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        (language, False) for language, _ in cases
    ]
    assert all(0.5 < row["score"] <= 1 for row in predictions)


def test_unknown_language_gets_a_prediction_but_is_rejected(spark, identifier):
    texts = ["the quick brown fox jumps over the lazy dog", "ελληνικό κείμενο", "𝒜𝒷"]
    for prediction in predict_languages(spark, identifier, texts):
        assert (
            prediction["lang_pred"] in SYLLABLES
            and prediction["rejected"]
            and 0 <= prediction["score"] < 0.5
        )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    texts = [text for _, text in with_edge_case_rows([])]
    for text, prediction in zip(
        texts, predict_languages(spark, identifier, texts), strict=True
    ):
        has_letter = any(character.isalpha() for character in text or "")
        assert (tuple(prediction) == ("und", 0, None, True)) != has_letter


@pytest.mark.parametrize("max_grams", [200, 1_000_000])
def test_probabilities_sum_to_one_per_context_even_with_pruned_ngrams(spark, max_grams):
    duplicated_rows = [
        (*row[:2], label)
        for row in TRAINING_ROWS
        if row[2] == "ka"
        for label in ("second", "first")
    ]
    identifier = fit_languages(
        create_documents_df(spark, duplicated_rows), max_grams=max_grams
    )
    for context in ("   ", "kak", "qka", "zzz"):
        encoded_context = np.uint64(
            int.from_bytes(context.encode("utf-16-le"), "little")
        )
        ngrams = np.arange(1 << 16, dtype=np.uint64) << np.uint64(48) | encoded_context
        assert np.exp2(-identifier.models[0].bits(ngrams)).sum() == pytest.approx(1)
    if max_grams > 200:
        assert tuple(predict_languages(spark, identifier, [make_text(0, 50)])[0])[
            :2
        ] == ("first", pytest.approx(0.5, abs=0.05))


def test_model_fit_on_unlabeled_corpus_rejects_only_texts_without_letters(spark):
    predictions = predict_languages(
        spark,
        fit_languages(create_documents_df(spark, [(1, "unlabelled")])),
        ["text", None],
    )
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
