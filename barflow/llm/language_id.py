"""Language identification using one interpolated Kneser-Ney character model per language.

Text is normalized to lowercase letters and marks, with each run of other characters collapsed to one space. Four
symbols are packed into 64 bits, with the last in the highest 16, so a right shift drops the first.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import scratch
from barflow.llm.corpus import normalized_text
from barflow.llm.kernels import (
    HashArray,
    Tokens,
    map_texts,
    mix64,
    sizes_to_offsets,
    make_text_udf,
)
from barflow.llm.stored import ScratchTable

UNDETERMINED = "und"

_ORDER = 4
_DISCOUNT = 0.75
_SYMBOLS = 1 << 16
_SPACE_SYMBOL = ord(" ")


class CharacterModel(NamedTuple):
    """Discounted n-gram probabilities and context backoff weights for each order, starting with unigrams."""

    shares: list[HashArray]
    backoffs: list[HashArray]

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each 4-gram's last symbol, given the first three."""
        probability = np.full(len(ngrams), 1 / _SYMBOLS)
        for order, (probs, backoffs) in enumerate(zip(self.shares, self.backoffs), 1):
            ngram = ngrams >> np.uint64(16 * (_ORDER - order))
            probability = (
                probs.get(mix64(ngram), 0.0)
                + backoffs.get(mix64(_context(ngram, order)), 1.0) * probability
            )
        return -np.log2(probability)

    def guessing_bits(self) -> float:
        """Return the context-free baseline: the entropy in bits of the unigram continuation distribution."""
        unigram_probs = self.shares[0].values / self.shares[0].values.sum()
        return float(-unigram_probs @ np.log2(unigram_probs))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A character model and a cross-entropy threshold (bits per symbol) for each of the sorted `languages`."""

    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray
    symbols: np.ndarray

    def verdict(self) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` for the ``text`` column.

        Predicts the language with the lowest per-symbol cross-entropy over the full text, breaking ties
        alphabetically. A text is rejected if its cross-entropy exceeds that language's threshold. The score ranges
        from 0 to 1 and decreases as the margin to the runner-up or the threshold shrinks. Texts that are null or
        have no letters are ``und`` and rejected, with score 0. If no language was trained, all other texts are also
        ``und`` but are not rejected.
        """
        schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        return make_text_udf(lambda: self._judge, schema)(normalized_text())

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        has_letter = _has_letter(texts)
        best_idx = np.zeros(len(texts), np.int64)
        min_entropy = np.zeros(len(texts))
        score = np.zeros(len(texts))
        rejected = ~has_letter
        is_scored = has_letter & bool(self.models)
        if self.models:
            ngrams = _extract_ngrams(texts, self.symbols)
            unique_ngrams = ngrams.values.to_numpy()
            codes = ngrams.codes.astype(np.intp)
            lengths = ngrams.lengths()
            costs = [
                np.add.reduceat(model.bits(unique_ngrams)[codes], ngrams.bounds[:-1])
                for model in self.models
            ]
            entropies = np.array(costs) / lengths
            best_idx = entropies.argmin(axis=0)
            min_entropy = entropies.min(axis=0)
            # Adjacent symbols are strongly correlated, so scale the evidence by the square root of the length.
            confidence = 1 / np.exp2((min_entropy - entropies) * np.sqrt(lengths)).sum(
                axis=0
            )
            score = confidence / (
                1 + np.exp2(4 * (min_entropy - self.limits[best_idx]))
            )
            rejected = rejected | (min_entropy > self.limits[best_idx])
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            np.where(is_scored, best_idx + 1, 0)
        )
        return pa.StructArray.from_arrays(
            [
                predictions,
                pa.array(score * is_scored),
                pa.array(min_entropy, mask=~is_scored),
                pa.array(rejected),
            ],
            ["lang_pred", "score", "cross_entropy", "rejected"],
        )


def fit_languages(
    docs: DataFrame, false_reject_rate: float = 0.001, max_grams: int = 2_000_000
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a ``lang`` and at least one letter, including duplicate rows.

    Each language's threshold is calibrated to reject at most `false_reject_rate` of its correctly classified
    training texts, and is never below the model's unigram baseline. Only the `max_grams` most frequent n-grams
    are stored; the probability mass of pruned n-grams backs off to the next lower order.
    """
    labelled_docs = docs.where(F.col("lang").isNotNull()).select("lang", "text")
    symbols = _symbol_table()
    with scratch.scope(docs.sparkSession):
        ngram_probs = _discounted_probabilities(
            ScratchTable(_count_ngrams(labelled_docs, symbols)).rows
        )
        top_ngrams = (
            ngram_probs.orderBy(F.desc("occurrences"), "order", "lang", "gram")
            .limit(max_grams)
            .toArrow()
        )
    languages = sorted(top_ngrams["lang"].unique().to_pylist())
    models = [
        _build_character_model(top_ngrams.filter(pc.field("lang") == language))
        for language in languages
    ]
    identifier = LanguageIdentifier(
        languages,
        models,
        np.array([model.guessing_bits() for model in models]),
        symbols,
    )

    predictions = labelled_docs.select("lang", identifier.verdict().alias("verdict"))
    entropy_if_correct = F.when(
        F.col("verdict.lang_pred") == F.col("lang"), F.col("verdict.cross_entropy")
    )
    # Round up to 0.01 bit to keep the exact percentile's aggregation state small.
    threshold = (
        F.percentile(F.ceil(entropy_if_correct * 100), 1 - false_reject_rate) / 100
    )
    thresholds = dict(
        predictions.groupBy("lang").agg(F.coalesce(threshold, F.lit(0.0))).collect()
    )
    return replace(
        identifier,
        limits=np.maximum(
            identifier.limits, [thresholds[language] for language in languages]
        ),
    )


def _count_ngrams(docs: DataFrame, symbols: np.ndarray) -> DataFrame:
    def count_per_batch(batches):
        for batch in batches:
            batch = batch.filter(_has_letter(batch["text"]))
            for language in batch["lang"].unique():
                ngrams = _extract_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language)), symbols
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams.values)),
                        "gram": ngrams.values.view(pa.int64()),
                        "occurrences": np.bincount(ngrams.codes),
                    }
                )

    partial_counts = map_texts(
        docs.select("lang", normalized_text()),
        count_per_batch,
        "lang string, gram long, occurrences long",
    )
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _discounted_probabilities(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability given its context.

    The highest order uses raw counts; lower orders use continuation counts (distinct preceding symbols).
    """
    suffixes = counts.selectExpr(
        "*", f"explode(sequence(1, {_ORDER})) AS order"
    ).selectExpr(
        "lang",
        "order",
        "occurrences",
        f"shiftrightunsigned(gram, 16 * ({_ORDER} - order)) AS gram",
        f"shiftrightunsigned(gram, 16 * greatest({_ORDER - 1} - order, 0)) AS longer",
    )
    weighted_ngrams = suffixes.groupBy("lang", "order", "gram").agg(
        F.sum("occurrences").alias("occurrences"),
        F.expr(
            f"IF(order = {_ORDER}, sum(occurrences), count(DISTINCT longer)) AS weight"
        ),
    )
    # Window partitions are bounded: a context has at most one n-gram per symbol.
    window_spec = (
        "PARTITION BY lang, order, gram & (shiftleft(1L, 16 * (order - 1)) - 1)"
    )
    return weighted_ngrams.selectExpr(
        "lang",
        "order",
        "gram",
        "occurrences",
        f"(weight - {_DISCOUNT}D) / sum(weight) OVER ({window_spec}) AS share",
    )


def _build_character_model(ngram_table: pa.Table) -> CharacterModel:
    model = CharacterModel([], [])
    for order in range(1, _ORDER + 1):
        rows = ngram_table.filter(pc.field("order") == order)
        ngrams = rows["gram"].to_numpy().view(np.uint64)
        probs = rows["share"].to_numpy()
        contexts, context_idx = np.unique(_context(ngrams, order), return_inverse=True)
        model.shares.append(HashArray.of(mix64(ngrams), probs))
        model.backoffs.append(
            HashArray.of(mix64(contexts), 1.0 - np.bincount(context_idx, probs))
        )
    return model


def _context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << 16 * (order - 1)) - 1)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _extract_ngrams(texts: pa.Array, symbol_table: np.ndarray) -> Tokens:
    """Extract the packed 4-grams of each text, padded with leading spaces and one trailing space."""
    text_ngrams = []
    for text in texts.to_pylist():
        symbols = symbol_table.take(
            np.frombuffer(f"    {text} ".encode("utf-32-le"), "<u4")
        )
        keep_mask = (symbols[1:] != _SPACE_SYMBOL) | (symbols[:-1] != _SPACE_SYMBOL)
        keep_mask[: _ORDER - 1 + (not keep_mask.any())] = True
        symbols = symbols[1:][keep_mask]
        text_ngrams.append(
            np.ndarray(len(symbols) - _ORDER + 1, "<u8", symbols, strides=2)
        )
    return Tokens.of(
        pa.array(np.concatenate(text_ngrams)),
        sizes_to_offsets([len(ngrams) for ngrams in text_ngrams]),
    )


def _symbol_table() -> np.ndarray:
    """Map every code point to a 16-bit symbol. Non-BMP letters are hashed into the unused surrogate range."""
    table = np.full(sys.maxunicode + 1, _SPACE_SYMBOL, "<u2")
    for code_point in range(len(table)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = lower if lower < _SYMBOLS else 0xD800 + lower % 0x800
    return table
