"""A toxicity classifier trained by weak supervision.

1. Labeling functions (word lists and patterns) vote on every document. Some lists are built in; others are mined
   from the labelled examples, if there are any, to cover languages and slang that the built-in ones lack.
2. A generative label model learns their accuracies and correlations from the votes on the whole corpus.
3. Logistic regression is trained on that model's posteriors, so it learns words no labeling function covers.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import scratch
from barflow.llm.corpus import bounded_sample, normalized_text
from barflow.llm.kernels import TextKernel, map_texts, make_text_udf
from barflow.llm.label_model import LabelModel, fit_label_model, logistic
from barflow.llm.shingles import minhash_signatures, shingle_sets
from barflow.llm.stored import ScratchTable
from barflow.llm.toxicity_voters import (
    DENSITY_THRESHOLD,
    PATTERNS,
    WORD_LISTS,
    TermMatches,
    LabelingFunctions,
    match_word_lists,
    tokenize_words,
)

# A term is mined if its precision and its log-likelihood ratio against the base rate pass these thresholds.
_MIN_PRECISION = 0.8
_LIKELY, _CERTAIN = 8.0, 14.0
_STEM_LENGTHS = (4, 12)

# A human label counts as an additional vote with 99.9% accuracy.
_LABEL_LOG_ODDS = np.log(999)

_DEDUP_HASHES = 7

# Number of summary features that precede the per-term features.
_N_SUMMARY_FEATURES = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the presence of `terms`, with the `voters` and `label_model` used to train it.

    `telling` masks the informative terms. The others were mostly non-toxic in this corpus and are ignored.
    """

    terms: list[str]
    telling: np.ndarray
    weights: np.ndarray
    voters: LabelingFunctions
    label_model: LabelModel

    def score(self) -> Column:
        """Return the probability that the full ``text`` is toxic. Null or empty text is scored as having no matches."""
        terms = self.terms
        is_informative = self.telling
        weights = self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            row_idx, feature_idx, values = _build_sparse_features(
                _match_terms(texts, terms), is_informative, len(texts)
            )
            return pa.array(
                logistic(
                    np.bincount(row_idx, weights[feature_idx] * values, len(texts))
                )
            )

        return _apply_text_kernel(score_batch, "double")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, max_terms: int = 5000
) -> ToxicityModel:
    """Train a classifier on `docs` and on `labels` with ``doc_id`` and ``toxic`` (0 or 1), which may be empty.

    The label model is fitted on the votes for all documents. Word lists and the classifier are fitted on at most
    `sample_rows` labelled and `sample_rows` unlabelled documents, sampled by id hash, and contain at most
    `max_terms` mined terms.

    Null labels and labels without a document are ignored, and conflicting labels resolve to toxic. The sample
    excludes null ids and keeps the maximum text per id; each group of near-duplicates has a total weight of about 1.
    A model trained on no toxic examples, or on empty input, classifies everything as non-toxic.
    """
    with scratch.scope(docs.sparkSession):
        sample = _TrainingSample(docs, labels, sample_rows)
        labeling_fns = LabelingFunctions(
            sample.mine_lists(np.nan_to_num(sample.labels), sample.labelled, max_terms)
        )
        votes = labeling_fns.unpack(
            sample.collect(_apply_text_kernel(labeling_fns.vote, "long")).to_numpy()
        )
        label_model = _fit_corpus_label_model(
            docs, labeling_fns, votes[sample.labelled], sample.labels[sample.labelled]
        )

        posteriors = logistic(
            label_model.log_odds(votes)
            + np.nan_to_num(2 * sample.labels - 1) * _LABEL_LOG_ODDS
        )
        mined_lists = sample.mine_lists(
            posteriors, np.ones_like(sample.labelled), max_terms
        )
        terms = sorted(
            {*chain(*mined_lists.values(), *map(str.split, WORD_LISTS.values()))}
        )
        matches = sample.hits(terms)
    is_informative = (
        np.bincount(
            matches.entry,
            (sample.weights * (posteriors - 0.5))[matches.text],
            len(terms),
        )
        >= 0
    )
    is_informative &= ~np.isin(terms, WORD_LISTS["courtesy"].split())
    features = _build_sparse_features(matches, is_informative, len(posteriors))
    weights = _fit_logistic(
        *features, posteriors, sample.weights, _N_SUMMARY_FEATURES + len(terms)
    )
    return ToxicityModel(terms, is_informative, weights, labeling_fns, label_model)


class _TrainingSample:
    """Training texts in a scratch table, with their labels (NaN if missing) and weights as arrays ordered by id."""

    def __init__(self, docs: DataFrame, labels: DataFrame, max_rows: int):
        doc_labels = (
            labels.where(F.col("toxic").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        ids = ScratchTable(
            docs.select("doc_id").dropna().distinct().join(doc_labels, "doc_id", "left")
        ).rows
        labelled, unlabelled = (
            bounded_sample(ids.where(condition), "doc_id", max_rows)
            for condition in ("toxic IS NOT NULL", "toxic IS NULL")
        )
        texts = docs.select("doc_id", normalized_text()).join(
            F.broadcast(labelled.union(unlabelled)), "doc_id"
        )
        self._rows = ScratchTable(
            texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        ).rows
        self._ids = self.collect(F.col("doc_id")).to_numpy()
        self.labels = self.collect(F.col("toxic").cast("double")).to_numpy(
            zero_copy_only=False
        )
        self.labelled = ~np.isnan(self.labels)
        self.weights = 1 / self._copies()

    def collect(self, column: Column) -> pa.Array:
        """Collect `column` to the driver, ordered by id. Its values should be small."""
        return (
            self._rows.select("doc_id", column.alias("value"))
            .toArrow()
            .sort_by("doc_id")["value"]
            .combine_chunks()
        )

    def mine_lists(
        self, toxic_probs: np.ndarray, mask: np.ndarray, max_terms: int
    ) -> dict[str, list[str]]:
        """Mine "likely" and "certain" toxic words and stems from the texts selected by `mask`, given `toxic_probs`."""
        ids, weights = self._ids, self.weights * mask

        def count_words(batches):
            for batch in batches:
                row_idx = np.searchsorted(ids, batch["doc_id"].to_numpy())
                tokens, row_idx = (
                    tokenize_words(batch["text"].filter(mask[row_idx])),
                    row_idx[mask[row_idx]],
                )
                text_idx, codes, _ = tokens.frequencies()
                doc_freq, toxic_freq = (
                    np.bincount(codes, w[row_idx][text_idx]).astype(float)
                    for w in (weights, weights * toxic_probs)
                )
                yield pa.record_batch(
                    {"word": tokens.values, "uses": doc_freq, "toxic": toxic_freq}
                )

        sum_exprs = [F.sum(name).alias(name) for name in ("uses", "toxic")]
        partial_counts = map_texts(
            self._rows, count_words, "word string, uses double, toxic double"
        )
        word_counts = ScratchTable(partial_counts.groupBy("word").agg(*sum_exprs)).rows
        base_rate = word_counts.agg(
            F.expr("(nvl(sum(toxic), 0) + 1) / (nvl(sum(uses), 0) + 2)")
        ).first()[0]
        stem_lengths = F.explode(
            F.lit([0, *range(_STEM_LENGTHS[0], _STEM_LENGTHS[1] + 1)])
        )
        word_forms = word_counts.withColumn("size", stem_lengths).where(
            "size <= length(word)"
        )
        term_counts = word_forms.groupBy(
            F.expr("IF(size = 0, word, left(word, size) || '*') AS term")
        ).agg(*sum_exprs)
        llr_sql = f"""toxic * ln(toxic / uses / {base_rate}D)
            + nvl((uses - toxic) * ln((1 - toxic / uses) / (1 - {base_rate}D)), 0)"""
        candidates = term_counts.where(
            F.col("toxic") > max(_MIN_PRECISION, base_rate) * F.col("uses")
        )
        significant_terms = candidates.select(
            "term", F.round(F.expr(llr_sql), 6).alias("evidence")
        ).where(f"evidence >= {_LIKELY}")

        word_lists = {
            f"{confidence}_{form}": []
            for confidence in ("certain", "likely")
            for form in ("words", "stems")
        }
        for term, llr in (
            significant_terms.orderBy(F.desc("evidence"), "term")
            .limit(max_terms)
            .collect()
        ):
            confidence, form = "certain" if llr >= _CERTAIN else "likely", (
                "stems" if term.endswith("*") else "words"
            )
            word_lists[f"{confidence}_{form}"].append(term)
        return word_lists

    def hits(self, terms: list[str]) -> TermMatches:
        """Return the matches of `terms` in all sampled texts."""
        ids = self._ids

        def extract_matches(batches):
            for batch in batches:
                matches = _match_terms(batch["text"], terms)
                row_idx = np.searchsorted(ids, batch["doc_id"].to_numpy())
                yield pa.record_batch(
                    matches._replace(text=row_idx[matches.text])._asdict()
                )

        table = map_texts(
            self._rows,
            extract_matches,
            "text long, entry long, times long, share double",
        ).toArrow()
        return TermMatches(
            *(
                column.to_numpy()
                for column in table.sort_by(
                    [(name, "ascending") for name in TermMatches._fields]
                )
            )
        )

    def _copies(self) -> np.ndarray:
        """Estimate the number of near-duplicates of each text in the sample, including the text itself."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            min_hashes = minhash_signatures(
                shingle_sets(tokenize_words(texts), 3), _DEDUP_HASHES
            )
            return pa.array(min_hashes.tolist(), pa.list_(pa.int64()))

        signatures = (
            self.collect(_apply_text_kernel(compute_signatures, "array<long>"))
            .flatten()
            .to_numpy()
            .reshape(-1, _DEDUP_HASHES)
        )
        hash_counts = (
            np.unique(column, return_inverse=True, return_counts=True)
            for column in signatures.T
        )
        return np.median(
            [counts[inverse] for _, inverse, counts in hash_counts], axis=0
        )


def _fit_corpus_label_model(
    docs: DataFrame,
    labeling_fns: LabelingFunctions,
    known_votes: np.ndarray,
    known_labels: np.ndarray,
) -> LabelModel:
    """Fit the label model on vote pattern counts. The labelled examples get the same total weight as the corpus."""
    vote_counts = (
        docs.groupBy(_apply_text_kernel(labeling_fns.vote, "long").alias("ballot"))
        .count()
        .toArrow()
        .sort_by("ballot")
    )
    votes = labeling_fns.unpack(vote_counts["ballot"].to_numpy())
    counts = vote_counts["count"].to_numpy()
    is_toxic_list = [
        name not in PATTERNS and name != "courtesy" for name in labeling_fns.names()
    ]
    return fit_label_model(
        np.concatenate([votes, known_votes]),
        weights=np.r_[
            counts, np.full(len(known_votes), counts.sum() / max(len(known_votes), 1))
        ],
        beliefs=np.r_[votes[:, is_toxic_list].sum(axis=1) >= 2, known_labels],
        known=np.arange(len(votes) + len(known_votes)) >= len(votes),
    )


def _match_terms(texts: pa.Array, terms: list[str]) -> TermMatches:
    return match_word_lists(tokenize_words(texts), [terms])[0]


def _build_sparse_features(
    matches: TermMatches, is_informative: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build features in COO format: an intercept, three match statistics, and an indicator for each term."""
    matches = matches.where(is_informative[matches.entry])
    n_distinct, n_matches, match_ratio = matches.totals(n_texts)
    density = np.minimum(match_ratio / (2 * DENSITY_THRESHOLD), 1)
    summary_features = np.array(
        [np.ones(n_texts), density, density * (n_matches > 1), np.log1p(n_distinct)]
    )
    feature_idx, text_idx = np.nonzero(summary_features)
    return (
        np.r_[text_idx, matches.text],
        np.r_[feature_idx, _N_SUMMARY_FEATURES + matches.entry],
        np.r_[summary_features[feature_idx, text_idx], np.ones(len(matches.text))],
    )


def _fit_logistic(
    row_idx: np.ndarray,
    feature_idx: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Minimise cross-entropy against soft `targets` with AdaGrad, using a Gaussian prior biased towards non-toxic."""
    prior_mean = np.r_[-3.0, np.zeros(n_features - 1)]
    l2_penalty = np.where(np.arange(n_features) < _N_SUMMARY_FEATURES, 0.1, 1.0)
    weights = prior_mean.copy()
    grad_sq_sum = np.full(n_features, 1e-9)
    for _ in range(500):
        errors = (
            logistic(np.bincount(row_idx, weights[feature_idx] * values, len(targets)))
            - targets
        ) * sample_weights
        gradient = np.bincount(
            feature_idx, errors[row_idx] * values, n_features
        ) + l2_penalty * (weights - prior_mean)
        grad_sq_sum += gradient**2
        weights -= gradient / np.sqrt(grad_sq_sum)
    return weights


def _apply_text_kernel(kernel: TextKernel, return_type: str) -> Column:
    return make_text_udf(lambda: kernel, return_type)(normalized_text())
