"""Queries that compute and validate technical features on daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.columns import MODEL_FEATURES
from barflow.jobs import bars as bar_jobs
from barflow.jobs import features as jobs
from barflow.operators import feature_checks, features
from barflow.operators.column_correlation import column_correlations
from barflow.session import run_concurrently
from barflow.sources.inputs import read_clean_bars, read_input
from barflow.sources.warehouse import Warehouse


def _load_indicators(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return features.compute_daily_indicators(read_clean_bars(spark, data_dir)).select(
        "symbol", "bar_date", *columns
    )


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_table(read_clean_bars(spark, data_dir))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table used for training: every complete bar with its features and label.

    The job also quarantines invalid bars and records dropped row counts and reasons per symbol.
    """
    return jobs.build_from_downloads(
        read_input(spark, data_dir, "daily_bars"), Warehouse.temporary(spark)
    )


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV downloads and incrementally refresh the feature table.

    Only symbols whose bars changed are recomputed.
    """
    warehouse = Warehouse.temporary(spark)
    history_df = bar_jobs.clean_history(
        read_input(spark, data_dir, "daily_bars"), warehouse
    )
    run_concurrently(
        spark,
        lambda: jobs.rebuild(history_df, warehouse),
        lambda: bar_jobs.upsert_files(
            read_input(spark, data_dir, "bar_files"), warehouse
        ),
    )
    return jobs.refresh(warehouse)


def return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's returns from the previous close to its open, high, low and close, and from open to close."""
    return _load_indicators(
        spark, data_dir, "return_cc", "return_oc", "overnight_gap", "upside", "downside"
    )


def moving_average_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short and long moving averages of the close, the price relative to them and their slopes per bar."""
    distance_cols = ("price_vs_ma10", "price_vs_ma50", "ma_diff")
    return _load_indicators(
        spark, data_dir, "ma_10", "ma_50", *distance_cols, "ma_10_slope", "ma_50_slope"
    )


def volatility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute short and long rolling standard deviations of returns and the volatility trend per bar."""
    derived_cols = ("vol_ratio", "volatility_annual", "vol_change")
    return _load_indicators(
        spark, data_dir, "volatility_10", "volatility_50", *derived_cols
    )


def high_low_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intraday range, the position of the close within it and Parkinson volatility per bar."""
    return _load_indicators(
        spark, data_dir, "intraday_range", "close_position", "parkinson_vol"
    )


def rsi_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period average gain, average loss and relative strength index (RSI, 0 to 100) per bar."""
    return _load_indicators(spark, data_dir, "avg_gain", "avg_loss", "rsi")


def macd_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast and slow EMAs per bar, plus the MACD lines in dollars and normalized by the close."""
    macd_cols = ("macd", "macd_signal", "macd_hist")
    return _load_indicators(
        spark,
        data_dir,
        "ema_12",
        "ema_26",
        *macd_cols,
        *(f"{name}_norm" for name in macd_cols),
    )


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's volume relative to its moving average, and the return weighted by that ratio."""
    derived_cols = ("volume_ratio", "volume_trend", "price_volume")
    return _load_indicators(
        spark, data_dir, "volume_ma_10", "volume_ma_50", *derived_cols
    )


def next_bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's target label, the next-bar return it is derived from and the day of week."""
    return _load_indicators(spark, data_dir, "day_of_week", "next_return", "target")


def feature_cleanup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per symbol, the feature columns with nulls and the row counts before and after dropping nulls."""
    features_df = features.build_feature_rows(read_clean_bars(spark, data_dir))
    return features.explode_null_counts(features.cleanup_audit(features_df))


def live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest complete feature row, computed from recent bars as in the daily trading run."""
    return features.live_features(read_clean_bars(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feature row to its symbol's train or test set and add its class weight.

    Test rows always come after training rows, to avoid look-ahead bias.
    """
    split_df = features.with_class_weights(
        features.temporal_split(_load_features(spark, data_dir))
    )
    return split_df.selectExpr(
        "symbol",
        "bar_date",
        "row_no",
        "IF(is_train, 'train', 'test') AS split_name",
        "target",
        "class_weight",
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live value minus the training value of the same bar, per symbol and feature.

    Only the EMA-based features should differ, because the live EMAs are initialized later.
    """
    bars_df = read_clean_bars(spark, data_dir)
    return feature_checks.serving_skew(
        features.live_features(bars_df), features.feature_table(bars_df)
    )


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trend change, where the short moving average crosses the long one."""
    return feature_checks.find_crossovers(
        features.compute_daily_indicators(read_clean_bars(spark, data_dir))
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the model features and the label.

    Use this to see which features are redundant and which are predictive.
    """
    return column_correlations(
        _load_features(spark, data_dir), [*MODEL_FEATURES, "target"]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean and dispersion between the training and test periods, per symbol and feature.

    A large shift means the model is scoring data outside its training distribution.
    """
    return feature_checks.drift(
        features.temporal_split(_load_features(spark, data_dir))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each model feature, grouped by target class."""
    return feature_checks.feature_quantiles(_load_features(spark, data_dir))
