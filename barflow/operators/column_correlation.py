"""Single-pass Pearson correlations between the columns of a table.

Each task reduces its partition to means and centred cross products with one matrix product per batch, which is
far faster than hundreds of separate aggregates. Spark then merges the partial results (Chan et al., 1979).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# For columns a and b, aa, bb and ab are the sums of products of their deviations from the partition means.
_MOMENTS_SCHEMA = """column_a string, column_b string, n bigint, mean_a double, mean_b double,
    aa double, bb double, ab double, low_a double, low_b double, high_a double, high_b double"""


def column_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise correlations of the non-null `columns`. The result is null if either column is constant."""
    names = sorted(columns)
    # Add an empty partition so every pair appears in the result even when the input has no partitions.
    empty_df = (
        df.sparkSession.range(1, numPartitions=1)
        .where("id < 0")
        .selectExpr(*["id"] * len(names))
    )
    moments = (
        df.selectExpr(*names)
        .union(empty_df)
        .mapInPandas(partial(_partition_moments, names), _MOMENTS_SCHEMA)
    )

    pair_window = "OVER (PARTITION BY column_a, column_b)"
    shifted = moments.selectExpr(
        "*",
        f"mean_a - try_divide(sum(n * mean_a) {pair_window}, sum(n) {pair_window}) AS shift_a",
        f"mean_b - try_divide(sum(n * mean_b) {pair_window}, sum(n) {pair_window}) AS shift_b",
    )
    merged = shifted.groupBy("column_a", "column_b").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(aa + n * shift_a * shift_a) AS aa"),
        F.expr("sum(bb + n * shift_b * shift_b) AS bb"),
        F.expr("sum(ab + n * shift_a * shift_b) AS ab"),
        F.expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"),
    )
    correlation = "IF(both_vary, try_divide(ab, sqrt(aa * bb)), NULL) AS correlation"
    return merged.selectExpr("column_a", "column_b", "n_rows", correlation)


def _partition_moments(
    names: list[str], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    n_columns = len(names)
    n = 0
    mean = np.zeros(n_columns)
    comoments = np.zeros((n_columns, n_columns))
    mins = np.full(n_columns, np.inf)
    maxs = np.full(n_columns, -np.inf)
    for batch in batches:
        values = batch.to_numpy(float)
        batch_mean = values.mean(axis=0)
        batch_weight = len(values) / (n + len(values))
        centred = values - batch_mean
        delta = batch_mean - mean
        comoments += centred.T @ centred + np.outer(delta, delta) * n * batch_weight
        n = n + len(values)
        mean = mean + delta * batch_weight
        mins = np.minimum(mins, values.min(axis=0))
        maxs = np.maximum(maxs, values.max(axis=0))

    a, b = np.triu_indices(n_columns, 1)
    column_stats = pd.DataFrame(
        {"column": names, "mean": mean, "low": mins, "high": maxs}
    )
    stats_a, stats_b = (
        column_stats.iloc[indices].reset_index(drop=True) for indices in (a, b)
    )
    pairs = stats_a.join(stats_b, lsuffix="_a", rsuffix="_b")
    yield pairs.assign(n=n, aa=comoments[a, a], bb=comoments[b, b], ab=comoments[a, b])
