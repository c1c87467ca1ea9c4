"""Build training and scoring features from cleaned daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow import rules
from barflow.columns import FEATURE_TABLE_COLUMNS, MODEL_FEATURES, OHLCV
from barflow.operators.indicators import with_indicators
from barflow.operators.partitioning import repartition_by_keys

# Use one predicate per column. With dropna's single predicate over all columns, the optimizer's constraint
# propagation takes time exponential in the number of columns.
_IS_COMPLETE = " AND ".join(f"abs({name}) < double('inf')" for name in MODEL_FEATURES)

# Order-independent checksum of a symbol's bars. It changes when a bar is inserted, updated or deleted.
_BARS_DIGEST = f"bit_xor(xxhash64(bar_date, {', '.join(OHLCV)})) AS bars_digest"


def compute_daily_indicators(bars: DataFrame) -> DataFrame:
    """Compute all indicators over each symbol's full history."""
    return with_indicators(repartition_by_keys(bars, "symbol"))


def build_feature_rows(bars: DataFrame) -> DataFrame:
    """Return one row per bar in the feature table schema, including rows with nulls."""
    return compute_daily_indicators(bars).selectExpr(
        "symbol", "bar_date", *OHLCV, *FEATURE_TABLE_COLUMNS
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows where any model feature is null or non-finite."""
    return df.where(_IS_COMPLETE)


def feature_table(bars: DataFrame, drop_unlabeled: bool = False) -> DataFrame:
    """Build the feature table, keeping only bars with a complete set of features.

    A symbol's last bar has no next close. It is kept with target 0 unless `drop_unlabeled` is set.
    """
    indicators = compute_daily_indicators(bars)
    if drop_unlabeled:
        indicators = indicators.where("next_return IS NOT NULL")
    return drop_incomplete_rows(indicators).selectExpr(
        "symbol", "bar_date", *OHLCV, *FEATURE_TABLE_COLUMNS
    )


def cleanup_audit(feature_rows: DataFrame) -> DataFrame:
    """Audit `build_feature_rows` per symbol: row counts before and after cleanup, null counts and bar checksum."""
    null_counts_sql = ", ".join(
        f"'{name}', count(*) - count({name})" for name in FEATURE_TABLE_COLUMNS
    )
    return feature_rows.groupBy("symbol").agg(
        F.expr("count(*) AS rows_before"),
        F.expr(f"count_if({_IS_COMPLETE}) AS rows_after"),
        F.expr(f"map_filter(map({null_counts_sql}), (name, n) -> n > 0) AS missing"),
        F.expr(_BARS_DIGEST),
    )


def explode_null_counts(audit: DataFrame) -> DataFrame:
    """Explode the `cleanup_audit` output into one row per symbol and column that contains nulls."""
    return audit.selectExpr(
        "symbol",
        "explode(missing) AS (column_name, n_missing)",
        "rows_before",
        "rows_after",
    )


def find_stale_symbols(bars: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the symbols whose bars have changed since the audited features were built."""
    current_digests = bars.groupBy("symbol").agg(F.expr(_BARS_DIGEST))
    audited_digests = audit.selectExpr("symbol", "bars_digest AS built_from")
    return (
        current_digests.join(audited_digests, "symbol", "full")
        .where("bars_digest IS DISTINCT FROM built_from")
        .select("symbol")
    )


def get_recent_bars(bars: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` bars per symbol, with ``bars_behind`` as the number of newer bars."""
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("bar_date"))
    )
    recent_bars = bars.withColumn("recency", recency_rank).where(f"recency <= {limit}")
    return recent_bars.selectExpr("* EXCEPT (recency)", "recency - 1 AS bars_behind")


def live_features(
    bars: DataFrame, lookback_bars: int = rules.LIVE_LOOKBACK_BARS
) -> DataFrame:
    """Return each symbol's latest complete feature row for daily scoring, computed from recent bars only."""
    indicators = with_indicators(get_recent_bars(bars, lookback_bars))
    complete = drop_incomplete_rows(indicators).selectExpr(
        "symbol", "bar_date", "bars_behind", "close_price", *MODEL_FEATURES
    )
    latest = complete.groupBy("symbol").agg(
        F.expr("max_by(struct(* EXCEPT (symbol)), bar_date) AS newest")
    )
    return latest.select("symbol", "newest.*")


def temporal_split(
    features: DataFrame,
    train_fraction: float = rules.TRAIN_FRACTION,
    purge_rows: int = 0,
) -> DataFrame:
    """Add a 0-based ``row_no`` per symbol and flag the earliest `train_fraction` of its rows as ``is_train``.

    The last training label depends on the first test close. To avoid this leakage, `purge_rows` drops that
    many training rows at the boundary.
    """
    window_spec = "PARTITION BY symbol ORDER BY bar_date"
    unbounded_window = (
        f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    numbered = features.selectExpr(
        "*",
        f"row_number() OVER ({window_spec}) - 1L AS row_no",
        f"floor({train_fraction!r}D * count(*) OVER ({unbounded_window})) AS first_test_row",
    )
    if purge_rows:
        numbered = numbered.where(
            f"first_test_row - row_no NOT BETWEEN 1 AND {purge_rows}"
        )
    return numbered.selectExpr(
        "* EXCEPT (first_test_row)", "row_no < first_test_row AS is_train"
    )


def with_class_weights(split_df: DataFrame) -> DataFrame:
    """Add a balanced ``class_weight`` so each class has the same total weight in a symbol's training rows."""
    window_spec = "PARTITION BY symbol"
    with_class_counts = split_df.selectExpr(
        "*",
        f"count(IF(is_train AND target = 1, 1, NULL)) OVER ({window_spec}) AS n_up",
        f"count(IF(is_train AND target = 0, 1, NULL)) OVER ({window_spec}) AS n_down",
    )
    return with_class_counts.selectExpr(
        "* EXCEPT (n_up, n_down)",
        """IF(is_train, try_divide(n_up + n_down, (sign(n_up) + sign(n_down)) * IF(target = 1, n_up, n_down)),
              NULL) AS class_weight""",
    )
