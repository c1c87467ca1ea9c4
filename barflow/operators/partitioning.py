"""Partitioning helpers for CPU-bound stages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barflow.session import get_shuffle_partitions


def repartition_by_keys(
    df: DataFrame, *keys: str, tasks_per_core: int = 1
) -> DataFrame:
    """Repartition by `keys` into a fixed number of partitions.

    This replaces the shuffle that a window or aggregation on `keys` already requires. Adaptive query execution
    would coalesce that shuffle's partitions based on size alone, leaving cores idle.
    """
    spark = df.sparkSession
    return df.repartition(
        max(
            get_shuffle_partitions(spark),
            tasks_per_core * spark.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table scan by `key` if it has fewer partitions than cores. Larger scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )
