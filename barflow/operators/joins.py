"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.partitioning import repartition_by_keys
from barflow.operators.series import Series
from barflow.scratch import materialize
from barflow.session import get_shuffle_partitions

# Lower bound on the salt bucket count, which is otherwise one eighth of the shuffle partition count.
MIN_SALT_BUCKETS = 16


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a much smaller `lookup_df`, salting the join keys with a hash of the `salt_by` column.

    Salting splits a hot key regardless of the surrounding query plan. Spark can still split it further, or
    broadcast the lookup table if it is small enough.
    """
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {_get_num_salt_buckets(df) - 1})) AS _salt"
    )
    return (
        _with_salt(df, salt_by)
        .join(replicated, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Run a salted inner join to a large `lookup_df`, replicating each row only for its key's salts in `df`."""
    salted = materialize(_with_salt(df, salt_by))
    replicated = lookup_df.join(
        salted.select(*join_keys, "_salt").distinct(), list(join_keys)
    )
    return (
        repartition_by_keys(salted, *join_keys, "_salt")
        .join(replicated, [*join_keys, "_salt"])
        .drop("_salt")
    )


def _get_num_salt_buckets(df: DataFrame) -> int:
    return max(MIN_SALT_BUCKETS, get_shuffle_partitions(df.sparkSession) // 8)


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.selectExpr(
        "*", f"pmod(hash({salt_by}), {_get_num_salt_buckets(df)}) AS _salt"
    )


def join_adaptively(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with adaptive query execution (AQE) skew handling when `right` is too large to replicate for salting.

    AQE only splits a skewed partition if both sides come directly from a shuffle, which is not the case for a
    table just aggregated on the join keys. The rebalance hint adds that shuffle.
    """
    return left.join(right.hint("rebalance"), list(join_keys), how)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    left_on: str,
    right_order: Sequence[str],
) -> DataFrame:
    """Join each distinct left row to the latest right row at or before it with the same keys, or to nulls.

    `right` is ordered by `right_order`, whose first column is compared with `left_on`. Both sides are unioned
    and the latest right row is forward-filled, which requires a sort rather than an all-pairs comparison.
    """
    left_fields = ", ".join(name for name in left.columns if name not in join_keys)
    right_value_cols = [
        name for name in right.columns if name not in (*join_keys, *right_order)
    ]
    right_fields = ", ".join([*right_order, *right_value_cols])
    combined = left.selectExpr(
        *join_keys, f"{left_on} AS _at", f"struct({left_fields}) AS _probe"
    ).unionByName(
        right.selectExpr(
            *join_keys, f"{right_order[0]} AS _at", f"struct({right_fields}) AS _mark"
        ),
        allowMissingColumns=True,
    )
    # Right rows have a null _probe and nulls sort first, so they precede left rows with the same _at.
    series = Series.of(combined, join_keys, ["_at", "_probe", "_mark"])
    matched = series.running(_match=(F.max, "_mark")).rows.where("_probe IS NOT NULL")
    return matched.select(*join_keys, "_probe.*", "_match.*")
