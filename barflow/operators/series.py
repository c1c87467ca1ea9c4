"""Skew-aware window computations for keys that may have too many rows for one task.

A standard window sends all rows for a key to one task. That works for daily data, which is bounded by the number
of days, but not for a symbol's trades or an account's runs. `Series` first counts the rows per key. Non-skewed
keys (``short``) use standard windows. Rows of skewed keys (``long``) are numbered with a range-partitioned sort
and split into fixed-size slices. Each slice is windowed independently, with the context it needs from earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions import as_column
from barflow.operators.partitioning import repartition_by_keys
from barflow.scratch import materialize

SLICE_ROWS_SETTING = "spark.barflow.series.sliceRows"
DEFAULT_SLICE_ROWS = 16_000

# Slicing costs a shuffle and a materialization, so it only pays off for keys spanning more than this many slices.
_SKEW_THRESHOLD_SLICES = 3

# Maximum number of skewed keys to inline in the query plan. Larger sets are materialized as a table.
_MAX_LISTED_KEYS = 1000

# An aggregate function that can merge its own partial results, such as F.sum, F.min or F.max.
Fold = Callable[[str], Column]

# Adds window columns to a DataFrame, given the partition and ordering columns.
WindowTransform = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Series:
    """Ordered rows with a 1-based ``row_no`` per key. Create instances with `Series.of`."""

    short: DataFrame
    long: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]
    slice_rows: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Series:
        """Deduplicate and number the rows of each non-null key. Rows tied on `order_by` must be exact duplicates."""
        spark, short, long = df.sparkSession, df, None
        slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        skewed_keys = (
            df.groupBy(*keys)
            .count()
            .where(f"count > {slice_rows * _SKEW_THRESHOLD_SLICES}")
            .select(*keys)
        )
        if len(collected_keys := skewed_keys.limit(_MAX_LISTED_KEYS + 1).toArrow()):
            can_inline = len(collected_keys) <= _MAX_LISTED_KEYS
            inline_keys = spark.createDataFrame(collected_keys, skewed_keys.schema)
            skewed_keys = (
                F.broadcast(inline_keys) if can_inline else materialize(skewed_keys)
            )
            short, long = (
                df.join(skewed_keys, list(keys), how)[df.columns]
                for how in ("left_anti", "left_semi")
            )
            long = _with_row_numbers_by_range(long.distinct(), keys, order_by)
        row_no = (
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("bigint")
        )
        return cls(
            repartition_by_keys(short, *keys).distinct().withColumn("row_no", row_no),
            long,
            keys,
            order_by,
            slice_rows,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows of all keys, both skewed and non-skewed."""
        return self.short if self.long is None else self.short.unionByName(self.long)

    def running(self, **measures: tuple[Fold, Column | str]) -> Series:
        """Add running aggregate columns per key, e.g. ``peak=(F.max, "value")``."""
        values = {name: as_column(value) for name, (_, value) in measures.items()}

        def build_running_aggs(
            partition_by: Sequence[str], order_by: Sequence[str], end: int
        ) -> dict[str, Column]:
            window = (
                Window.partitionBy(*partition_by)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, end)
            )
            return {
                name: agg_func(name).over(window)
                for name, (agg_func, _) in measures.items()
            }

        short = self.short.withColumns(values).withColumns(
            build_running_aggs(self.keys, self.order, 0)
        )
        if self.long is None:
            return replace(self, short=short)

        slice_keys = [*self.keys, "_slice"]
        sliced = self.long.withColumns(values).selectExpr(
            "*", f"(row_no - 1) div {self.slice_rows} AS _slice"
        )
        partials = sliced.groupBy(*slice_keys).agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items())
        )
        # Seed each slice with a synthetic row 0 holding the aggregate of all preceding slices.
        seed_rows = partials.withColumns(
            {**build_running_aggs(self.keys, ["_slice"], -1), "row_no": F.lit(0)}
        )
        seeded = sliced.unionByName(
            seed_rows.where("_slice > 0"), allowMissingColumns=True
        )
        result = seeded.withColumns(build_running_aggs(slice_keys, ["row_no"], 0))
        return replace(
            self, short=short, long=result.where("row_no > 0").drop("_slice")
        )

    def windowed(
        self, transform: WindowTransform, preceding: int, following: int = 0
    ) -> DataFrame:
        """Apply a window transform whose frames span at most `preceding` rows back and `following` rows ahead.

        Rows near a slice boundary are replicated into adjacent slices, and the overlap is dropped afterwards.
        """
        short = transform(self.short, self.keys, self.order)
        slice_rows = self.slice_rows
        if self.long is None:
            return short
        first = f"greatest(row_no - 1 - {following}, 0)"
        last = f"(row_no - 1 + {preceding})"
        padded = self.long.selectExpr(
            "*",
            f"explode(sequence({first} div {slice_rows}, {last} div {slice_rows})) AS _slice",
        )
        result = transform(
            repartition_by_keys(padded, *self.keys, "_slice"),
            [*self.keys, "_slice"],
            ["row_no"],
        )
        return short.unionByName(
            result.where(f"_slice = (row_no - 1) div {slice_rows}").drop("_slice")
        )


def _with_row_numbers_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``row_no`` without shuffling a whole key to one task: number each range partition, then add its offset."""
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # Range boundaries are sampled, so materialize the IDs to keep them consistent across both downstream plans.
    ranges = materialize(
        ordered.withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    range_stats = ranges.groupBy(*keys, "_range").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    last_row_no = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = materialize(
        range_stats.select(
            *keys, "_range", (last_row_no - F.col("_last_id")).alias("_shift")
        )
    )
    return ranges.join(offsets, [*keys, "_range"]).selectExpr(
        *df.columns, "_id + _shift AS row_no"
    )
