"""Intermediate tables on shared storage. They truncate lineage, so losing an executor recomputes at most one step."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import scratch
from barflow.session import default_settings

BROADCAST_ROWS_SETTING = "spark.barflow.llm.maxBroadcastRows"
_DEFAULT_BROADCAST_ROWS = 500_000

# Upstream shuffle files are no longer needed once a table is written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchTable:
    """A DataFrame materialized to scratch storage."""

    def __init__(self, df: DataFrame):
        with default_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
            self.rows = scratch.materialize(df)

    @cached_property
    def count(self) -> int:
        """The number of rows."""
        return self.rows.count()

    def lookup(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Prepare this table, or a `derived_df` that is no larger, as the smaller side of a join.

        Intended for tables with narrow rows. The data is broadcast if the row count is within the threshold.
        Otherwise it is shuffled, and adaptive query execution splits the skewed partitions.
        """
        lookup_df = self.rows if derived_df is None else derived_df
        max_broadcast_rows = int(
            lookup_df.sparkSession.conf.get(
                BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS)
            )
        )
        if self.count <= max_broadcast_rows:
            return F.broadcast(lookup_df)
        return lookup_df if derived_df is None else lookup_df.hint("rebalance")


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> ScratchTable:
    """Materialize the result of `compute` and delete the intermediate scratch tables it created."""
    outer_context = copy_context()
    with scratch.scope(spark):
        return outer_context.run(ScratchTable, compute())
