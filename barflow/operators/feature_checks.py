"""Feature table diagnostics: training-serving skew, drift, quantiles and moving average crossovers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.columns import MODEL_FEATURES

# Moving averages within this relative tolerance are treated as equal, so rounding error cannot cause a crossover.
LEVEL_TOLERANCE = 1e-9

# A standard deviation below this threshold is treated as rounding error on a constant feature.
CONSTANT_STD = 1e-12

# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 5000


def _unpivot_features_sql(**field_templates: str) -> str:
    """Build SQL that generates one row per model feature, replacing ``{}`` in each template with its name."""
    structs = (
        f"struct('{feature}' AS feature, "
        + ", ".join(
            f"{template.format(feature)} AS {name}"
            for name, template in field_templates.items()
        )
        + ")"
        for feature in MODEL_FEATURES
    )
    return f"inline(array({', '.join(structs)}))"


def serving_skew(live_features: DataFrame, batch_features: DataFrame) -> DataFrame:
    """Compare each live feature with its value in the training table for the same bar."""
    joined = live_features.alias("live").join(
        batch_features.alias("batch"), ["symbol", "bar_date"]
    )
    unpivot_expr = _unpivot_features_sql(
        live_value="double(live.{})", batch_value="double(batch.{})"
    )
    return joined.selectExpr("symbol", "bar_date", unpivot_expr).selectExpr(
        "*", "live_value - batch_value AS gap"
    )


def drift(split_df: DataFrame) -> DataFrame:
    """Measure the train-to-test drift in each feature's mean and standard deviation, per symbol."""
    unpivoted = split_df.selectExpr(
        "symbol", "is_train", _unpivot_features_sql(value="double({})")
    )
    stats = unpivoted.groupBy("symbol", "feature").agg(
        F.expr("avg(value) FILTER (WHERE is_train) AS train_mean"),
        F.expr("stddev_samp(value) FILTER (WHERE is_train) AS train_std"),
        F.expr("avg(value) FILTER (WHERE NOT is_train) AS test_mean"),
        F.expr("stddev_samp(value) FILTER (WHERE NOT is_train) AS test_std"),
    )
    scale = f"IF(train_std < {CONSTANT_STD}D, NULL, train_std)"
    return stats.where("train_std IS NOT NULL AND test_std IS NOT NULL").selectExpr(
        "*",
        f"(test_mean - train_mean) / {scale} AS mean_shift",
        f"test_std / {scale} AS std_ratio",
    )


def feature_quantiles(
    features: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles per feature and class, using sketches built independently by each task."""
    unpivoted = features.selectExpr("target", _unpivot_features_sql(value="double({})"))
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = unpivoted.groupBy("feature", "target").agg(
        F.count("*").alias("n_rows"),
        F.lit(list(percentiles)).alias("pct"),
        F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("estimate"),
    )
    exploded = quantiles.selectExpr(
        "feature", "target", "n_rows", "inline(arrays_zip(pct, estimate))"
    )
    return exploded.select("feature", "target", "pct", "n_rows", "estimate")


def find_crossovers(indicators: DataFrame) -> DataFrame:
    """Return the bars where the short moving average crosses the long moving average."""
    window_spec = "PARTITION BY symbol ORDER BY bar_date"
    trends = indicators.where(f"abs(ma_diff) > {LEVEL_TOLERANCE}D").selectExpr(
        "symbol",
        "bar_date",
        "IF(ma_diff > 0, 'up', 'down') AS direction",
        "ma_10",
        "ma_50",
        "bar_no",
    )
    crossovers = trends.selectExpr(
        "*", f"direction != lag(direction) OVER ({window_spec}) AS crossed"
    ).where("crossed")
    return crossovers.selectExpr(
        "* EXCEPT (bar_no, crossed)",
        f"bigint(bar_no - lag(bar_no) OVER ({window_spec})) AS bars_since_previous",
    )
