"""Deduplicate versioned records by key.

Deduplication uses aggregations rather than window functions. Each task partially aggregates its rows before the
shuffle, so keys with many versions or duplicates do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Aggregating per column lets fixed-width types use a hash aggregate; a struct would force a sort aggregate.
        deduplicated = grouped.agg(
            *(
                F.expr(f"{agg_func}({name}, {order_by[0]}) AS {name}")
                for name in value_cols
            )
        )
        return deduplicated.selectExpr(*df.columns)
    deduplicated = grouped.agg(
        F.expr(
            f"{agg_func}(struct({', '.join(value_cols)}), ({', '.join(order_by)})) AS picked"
        )
    )
    return deduplicated.selectExpr(
        *(name if name in keys else f"picked.{name}" for name in df.columns)
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last record per key, sorted by the SQL expressions in `order_by`. Ties must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first record per key, sorted by the SQL expressions in `order_by`. Ties must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def get_rows_to_upsert(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    newer: bool = True,
) -> DataFrame:
    """Return source rows that have a new key or sort after the matching target row (before it if `newer` is False).

    Both inputs must have at most one row per key.
    """
    sort_key = f"struct({', '.join(order_by)})"
    joined = source.join(
        target.selectExpr(*keys, f"{sort_key} AS stored_rank"), list(keys), "left"
    )
    upsert_condition = (
        f"stored_rank IS NULL OR {sort_key} {'>' if newer else '<'} stored_rank"
    )
    return joined.where(upsert_condition).selectExpr(*source.columns)
