"""Text scoring with a class-based bigram language model (Brown et al., 1992).

P(word | previous word) = P(class of word | class of previous word) * P(word | its class).

Clustering operates on *units*. The end-of-text (EOS) token is unit 0 and each frequent word has its own unit. All
other words are bucketed by suffix, so every token in the corpus contributes to the clustering while the problem
size stays fixed. Emission probabilities use exact counts for all words, including rare ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.corpus import normalized_text
from barflow.llm.kernels import Tokens, map_texts, make_text_udf, words
from barflow.llm.stored import ScratchTable
from barflow.llm.vocabulary import FREQUENT_TERMS, count_terms, sum_over_terms
from barflow.llm.word_classes import class_bigrams, exchange_classes

_SUFFIX_CHARS = 3

# Additive smoothing pseudocount for every word in a class, including one unknown word per class.
_EMISSION_PRIOR = 0.5


class UnitVocabulary(NamedTuple):
    """Maps words to unit IDs: 0 for EOS, 1 for rare suffixes, then `endings`, then `frequent` words."""

    endings: pa.Array
    frequent: pa.Array

    def size(self) -> int:
        """Return the number of units."""
        return 2 + len(self.endings) + len(self.frequent)

    def of(self, terms: pa.Array) -> np.ndarray:
        """Return the unit ID of each word, including out-of-vocabulary words."""
        suffix_ids = pc.add(
            pc.index_in(pc.utf8_slice_codeunits(terms, -_SUFFIX_CHARS), self.endings), 2
        )
        word_ids = pc.add(pc.index_in(terms, self.frequent), 2 + len(self.endings))
        return pc.coalesce(word_ids, suffix_ids, 1).to_numpy()

    def bigrams(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return (previous, current) unit IDs per token. EOS is appended to each text and is its initial context."""
        unit_ids = np.insert(self.of(tokens.values)[tokens.codes], tokens.bounds[1:], 0)
        return np.roll(unit_ids, 1), unit_ids


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: training vocabulary, unit-to-class mapping, class bigram counts and distinct words per class."""

    vocabulary: DataFrame
    units: UnitVocabulary
    classes: np.ndarray
    class_pairs: np.ndarray
    class_words: np.ndarray

    def score(
        self, docs_df: DataFrame, frequent_terms: int = FREQUENT_TERMS
    ) -> DataFrame:
        """Score each full text as a sequence of ASCII-lowercased words followed by an EOS token.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``score`` (log10
        probability), per-token ``perplexity``, and ``base_score`` from a unigram model with add-one smoothing.

        Produces one row per input row, including duplicates and null IDs. Null or empty text is scored as a single
        EOS token. A model trained on an empty corpus treats all tokens as unknown and still returns finite scores.
        """
        units = self.units
        classes = self.classes
        log_probs = self._log_steps()

        def tokenize_and_score(texts: pa.Array):
            tokens = words(texts)
            previous, current = units.bigrams(tokens)
            doc_starts = tokens.bounds[:-1] + np.arange(len(texts))
            oov_scores = np.add.reduceat(
                log_probs[classes[previous], classes[current]], doc_starts
            )
            return tokens, {"n_tokens": tokens.lengths() + 1, "as_unknown": oov_scores}

        gains_df = self.vocabulary.selectExpr(
            "*",
            "1Y AS known",
            "log10(occurrences + 1) AS base",
            f"log10(occurrences / {_EMISSION_PRIOR}D + 1) AS gain",
        )
        sums = sum_over_terms(
            docs_df,
            gains_df,
            lambda: tokenize_and_score,
            ["n_tokens", "as_unknown"],
            frequent_terms,
        )
        n_train = int(self.class_pairs.sum())
        n_eos = int(self.class_pairs[0].sum())
        vocab_size = int(self.class_words.sum()) + (n_eos > 0)
        base_score = (
            F.col("base")
            + np.log10(n_eos + 1.0)
            - F.col("n_tokens") * np.log10(n_train + vocab_size + 1.0)
        )
        score = F.col("as_unknown") + F.col("gain")
        return sums.select(
            "doc_id",
            F.col("n_tokens").cast("long"),
            (F.col("known").cast("long") + int(n_eos > 0)).alias("n_known"),
            F.lit(n_train).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )

    def _log_steps(self) -> np.ndarray:
        """Return the log10 probability of each class transition emitting an unknown word (EOS for class 0)."""
        counts = self.class_pairs.sum(axis=0)
        n_classes = len(self.class_pairs)
        prior = (counts + 1) * np.isin(np.arange(n_classes), self.classes)
        transitions = (self.class_pairs + n_classes * prior / prior.sum()) / (
            counts[:, None] + n_classes
        )
        oov_probs = _EMISSION_PRIOR / (
            counts + _EMISSION_PRIOR * (self.class_words + 1)
        )
        oov_probs[0] = 1
        return np.log10(
            transitions * oov_probs,
            out=np.zeros_like(transitions),
            where=transitions > 0,
        )


def fit_class_model(
    docs_df: DataFrame, n_classes: int = 64, n_words: int = 2048, n_endings: int = 1024
) -> ClassModel:
    """Fit a model on the full texts in `docs_df`. Null text is treated as empty, and rows are not deduplicated.

    The units are the `n_words` most frequent words and `n_endings` most frequent suffixes, with ties broken
    alphabetically. Exchange clustering needs only their bigram count matrix to be collected to the driver.
    """
    vocabulary_df = ScratchTable(count_terms(docs_df, lambda: words)).rows
    suffixes_df = vocabulary_df.groupBy(
        F.right("term", F.lit(_SUFFIX_CHARS)).alias("term")
    ).agg(F.count("*").alias("occurrences"))
    units = UnitVocabulary(
        _top_terms(suffixes_df, n_endings), _top_terms(vocabulary_df, n_words)
    )
    bigrams = _count_bigrams(docs_df, units)
    classes = exchange_classes(bigrams, n_classes)

    class_udf = make_text_udf(
        lambda: lambda terms: pa.array(classes[units.of(terms)]), "long"
    )
    words_per_class = np.zeros(n_classes)
    for class_id, word_count in (
        vocabulary_df.groupBy(class_udf(F.col("term"))).count().collect()
    ):
        words_per_class[class_id] = word_count
    return ClassModel(
        vocabulary_df,
        units,
        classes,
        class_bigrams(bigrams, classes, n_classes),
        words_per_class,
    )


def _top_terms(counts_df: DataFrame, limit: int) -> pa.Array:
    return (
        counts_df.orderBy(F.desc("occurrences"), "term")
        .limit(limit)
        .toArrow()["term"]
        .combine_chunks()
    )


def _count_bigrams(docs_df: DataFrame, units: UnitVocabulary) -> np.ndarray:
    n_units = units.size()

    def count_partition(batches):
        counts = np.zeros(n_units * n_units, np.int64)
        for batch in batches:
            previous, current = units.bigrams(words(batch["text"]))
            np.add.at(counts, previous * n_units + current, 1)
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "times": counts[flat_indices]})

    partial_counts_df = map_texts(
        docs_df.select(normalized_text()), count_partition, "cell long, times long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    )
    bigrams = np.zeros(n_units * n_units)
    bigrams[totals["cell"].to_numpy()] = totals["times"].to_numpy()
    return bigrams.reshape(n_units, n_units)
