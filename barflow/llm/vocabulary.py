"""Corpus term counts and per-document sums of term values.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only the most frequent terms are joined map-side.
They account for nearly all tokens and would skew a shuffle join, which is used only for the remaining rare terms.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.corpus import document_key, normalized_text
from barflow.llm.kernels import HashArray, Tokens, hash_strings, map_texts

FREQUENT_TERMS = 1_000_000

# Returns the tokens of a batch of texts, plus extra per-text metrics keyed by name.
Reader = Callable[[pa.Array], tuple[Tokens, dict[str, np.ndarray]]]


def count_terms(
    docs: DataFrame, make_tokenizer: Callable[[], Callable[[pa.Array], Tokens]]
) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``term`` across all documents."""

    def count_per_batch(batches):
        tokenize = make_tokenizer()
        for batch in batches:
            terms = tokenize(batch["text"])
            counts = np.bincount(terms.codes, minlength=len(terms.values))
            yield pa.record_batch({"term": terms.values, "occurrences": counts})

    partial_counts = map_texts(
        docs.select(normalized_text()), count_per_batch, "term string, occurrences long"
    )
    return partial_counts.groupBy("term").agg(F.sum("occurrences").alias("occurrences"))


def most_frequent(vocabulary: DataFrame, max_terms: int) -> DataFrame:
    """Return up to `max_terms` most frequent terms, excluding ties that span the limit and terms that occur once."""
    histogram = (
        vocabulary.groupBy("occurrences")
        .count()
        .orderBy(F.desc("occurrences"))
        .limit(max_terms + 1)
        .toArrow()
    )
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > max_terms
    return vocabulary.where(
        F.col("occurrences")
        > int(histogram["occurrences"].to_numpy()[exceeds_limit].max(initial=1))
    )


def sum_over_terms(
    docs: DataFrame,
    vocabulary: DataFrame,
    make_reader: Callable[[], Reader],
    extra_cols: Sequence[str],
    max_frequent_terms: int = FREQUENT_TERMS,
) -> DataFrame:
    """For each row of `docs`, return ``doc_id`` with its summed term values and the reader's `extra_cols` as doubles.

    `vocabulary` must have a unique ``term`` without spaces, its ``occurrences``, and the columns to sum.
    Out-of-vocabulary terms contribute nothing. `max_frequent_terms` affects performance but not the result.
    """
    value_cols = [
        name for name in vocabulary.columns if name not in ("term", "occurrences")
    ]
    frequent_terms = (
        most_frequent(vocabulary, max_frequent_terms)
        .select(F.xxhash64("term").alias("hash"), *value_cols)
        .toArrow()
    )
    frequent_index = HashArray.of(
        frequent_terms["hash"].to_numpy(),
        np.arange(len(frequent_terms), dtype=np.int32),
    )
    frequent_values = {
        name: np.append(frequent_terms[name].to_numpy(), np.int8(0))
        for name in value_cols
    }

    def join_frequent_terms(batches):
        reader = make_reader()
        for batch in batches:
            terms, metrics = reader(batch["text"])
            text_idx, codes, counts = terms.frequencies()
            row_idx = frequent_index.get(hash_strings(terms.values), -1)[codes]
            metrics |= {
                name: np.bincount(
                    text_idx, frequent_values[name][row_idx] * counts, len(batch)
                )
                for name in value_cols
            }
            is_rare = row_idx < 0
            rare_entries = pa.StructArray.from_arrays(
                [terms.values.take(codes[is_rare]), counts[is_rare]], ["term", "times"]
            )
            rare_per_doc = pa.ListArray.from_arrays(
                np.searchsorted(text_idx[is_rare], np.arange(len(batch) + 1)),
                rare_entries,
            )
            sums = np.column_stack([metrics[name] for name in output_cols]).astype(
                np.float64
            )
            partial_sums = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(output_cols), sums.ravel()
            )
            yield pa.record_batch(
                {"key": batch["key"], "partial": partial_sums, "rare": rare_per_doc}
            )

    output_cols = [*value_cols, *extra_cols]
    partials = map_texts(
        docs.select(document_key(), normalized_text()),
        join_frequent_terms,
        "key struct<doc_id long, version long>, partial array<double>, rare array<struct<term string, times long>>",
    )
    # Carry each document's partial sums through the join on a sentinel row whose join key matches no term.
    sentinel_sql = "named_struct('term', concat(' ', hash(key)), 'times', 0L)"
    exploded = partials.selectExpr(
        "key", "partial", f"inline(array_append(rare, {sentinel_sql}))"
    ).selectExpr("key.*", "term", "times", "IF(times = 0, partial, NULL) AS partial")
    joined = exploded.join(vocabulary.drop("occurrences"), "term", "left")
    value_exprs = {name: F.col("partial")[i] for i, name in enumerate(output_cols)}
    value_exprs |= {
        name: F.coalesce(value_exprs[name], F.col("times") * F.col(name))
        for name in value_cols
    }
    totals = joined.groupBy("doc_id", "version").agg(
        F.count("partial").alias("copies"),
        *(F.sum(expr).alias(name) for name, expr in value_exprs.items()),
    )
    with_duplicates = totals.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return with_duplicates.select(
        "doc_id", *((F.col(name) / F.col("copies")).alias(name) for name in output_cols)
    )
