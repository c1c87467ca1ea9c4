from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow.columns import MODEL_FEATURES
from barflow.operators import ewma, features
from barflow.operators.column_correlation import column_correlations
from barflow.operators.indicators import EWMA_LOOKBACK_BARS, with_indicators
from barflow.operators.series import SLICE_ROWS_SETTING, Series
from tests.builders import FIRST_DAY, make_bars_df, make_df, make_trending_closes
from tests.compare import assert_same_rows, collect_sorted_tuples


def test_features_require_at_least_55_bars(spark):
    bars = make_bars_df(
        spark, short=make_trending_closes(54), enough=make_trending_closes(55)
    )
    expected = [("enough", FIRST_DAY + timedelta(54))]
    assert (
        collect_sorted_tuples(features.feature_table(bars), "symbol", "bar_date")
        == expected
    )
    assert (
        collect_sorted_tuples(features.live_features(bars), "symbol", "bar_date")
        == expected
    )
    assert features.feature_table(bars, drop_unlabeled=True).isEmpty()


def test_rsi_limits_and_flat_volatility(spark):
    df = with_indicators(
        make_bars_df(
            spark, rising=range(1, 15), falling=range(15, 1, -1), flat=[0.1] * 14
        )
    )
    assert collect_sorted_tuples(df.where("bar_no = 14"), "symbol", "rsi") == [
        ("falling", 0),
        ("flat", None),
        ("rising", 100),
    ]
    assert df.where("bar_no < 14 AND avg_gain IS NOT NULL").isEmpty()
    assert collect_sorted_tuples(
        df.where("symbol = 'flat' AND bar_no IN (10, 11)"), "volatility_10"
    ) == [(None,), (0.0,)]


def test_labels_are_computed_per_symbol_and_last_label_is_zero(spark):
    df = with_indicators(make_bars_df(spark, a=[1, 2, 2.002], b=[500]))
    assert collect_sorted_tuples(df, "symbol", "bar_no", "target") == [
        ("a", 1, 1),
        ("a", 2, 0),
        ("a", 3, 0),
        ("b", 1, 0),
    ]


def test_macd_matches_pandas_on_long_series_without_overflow(spark):
    closes = pd.Series(make_trending_closes(6000) * 300)
    actual = with_indicators(make_bars_df(spark, a=closes)).orderBy("bar_no").toPandas()
    fast_ema, slow_ema = (closes.ewm(span=span).mean() for span in (12, 26))
    np.testing.assert_allclose(
        actual[["ema_12", "ema_26"]].T, [fast_ema, slow_ema], rtol=1e-13
    )
    np.testing.assert_allclose(
        actual["macd_signal"],
        (fast_ema - slow_ema).ewm(span=9).mean(),
        rtol=0,
        atol=1e-9,
    )


@pytest.mark.parametrize("block_rows", [100, 5000])
def test_ewma_rejects_block_sizes_that_lose_precision_or_overflow(spark, block_rows):
    with pytest.raises(ValueError, match="do not suit"):
        ewma.with_ewma(spark.range(1), ["id"], block_rows, {"mean": ("id", 9)})


def test_features_have_no_lookahead_and_are_price_scale_invariant(spark):
    closes = make_trending_closes(150)
    full_df, truncated_df = (
        features.feature_table(make_bars_df(spark, a=prices))
        for prices in (closes, closes[:100] * 1024)
    )
    columns = ["bar_date", *MODEL_FEATURES]
    assert_same_rows(
        full_df.where(F.col("bar_date") < FIRST_DAY + timedelta(100))[columns],
        truncated_df[columns],
    )


def test_indicators_match_for_sliced_and_unsliced_series(spark, request):
    bars = make_bars_df(
        spark, long=make_trending_closes(4000), short=make_trending_closes(70)
    )
    spark.conf.set(SLICE_ROWS_SETTING, 900)
    request.addfinalizer(lambda: spark.conf.unset(SLICE_ROWS_SETTING))
    series = Series.of(bars, ["symbol"], ["bar_date"])
    assert series.slice_rows == 900
    columns = ["symbol", "bar_date", *MODEL_FEATURES, "next_return"]
    assert_same_rows(
        series.windowed(with_indicators, EWMA_LOOKBACK_BARS, 1)[columns],
        with_indicators(bars)[columns],
    )


def test_temporal_split_with_class_weights_and_purging(spark):
    df = make_df(
        spark,
        "symbol string, bar_date int, target int",
        [("a", n, int(n < 2)) for n in range(10)],
    )
    weighted_df = features.with_class_weights(features.temporal_split(df))
    assert [
        row[1] for row in collect_sorted_tuples(weighted_df, "row_no", "class_weight")
    ] == [2.0] * 2 + [8 / 12] * 6 + [None] * 2
    purged_df = features.temporal_split(df, purge_rows=1)
    assert collect_sorted_tuples(
        purged_df.where("row_no > 5"), "row_no", "is_train"
    ) == [(6, True), (8, False), (9, False)]


def test_correlations_are_null_for_constant_columns_and_empty_input(spark):
    df = spark.range(50, numPartitions=5).selectExpr(
        "id + 1e9 AS a", "-2 * id AS b", "0.1D AS c"
    )
    expected = [
        ("a", "b", 50, pytest.approx(-1)),
        ("a", "c", 50, None),
        ("b", "c", 50, None),
    ]
    assert collect_sorted_tuples(column_correlations(df, "cba")) == expected
    assert collect_sorted_tuples(column_correlations(df.limit(0), "ab")) == [
        ("a", "b", 0, None)
    ]
