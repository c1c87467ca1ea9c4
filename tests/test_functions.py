import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from barflow.functions import arithmetic, formatting, parsing, trading
from tests.builders import make_df


def evaluate_column_function(spark, function, as_type, values):
    return [
        row[0]
        for row in make_df(spark, f"x {as_type}", [(x,) for x in values])
        .select(function("x"))
        .collect()
    ]


@pytest.mark.parametrize(
    ("function", "as_type", "cases"),
    [
        (parsing.plain_decimal, "string", {"12": 12.0, "-0.50": -0.5, "007": 7.0}),
        (
            parsing.plain_decimal,
            "string",
            dict.fromkeys([None, "", "1e3", "+1", " 1", "1\n", ".5", "5.", "NaN", "٣"]),
        ),
        (
            parsing.positive_decimal,
            "string",
            {"0.001": 0.001, "10": 10.0, "0.00": None, "-1": None},
        ),
        (
            parsing.whole_number,
            "string",
            {"12.00": 12, "12.5": None, "9007199254740993": 2**53 + 1, "9" * 20: None},
        ),
        (
            parsing.leading_date,
            "string",
            {"2024-02-29T10:00": date(2024, 2, 29), "2023-02-29": None},
        ),
        (
            parsing.leading_date,
            "string",
            dict.fromkeys(["2024-6-3", "2024", "06/14/2024", "0000-01-01", None]),
        ),
        (
            arithmetic.finite_positive,
            "double",
            {1e-300: True, **dict.fromkeys([0.0, math.inf, math.nan, None], False)},
        ),
        (
            trading.size_pct,
            "double",
            {0.5999: 0, 0.6: 5, 0.6499: 5, 0.65: 7, 0.7: 10, 1.0: 10, None: 0},
        ),
        (
            trading.exit_reason,
            "double",
            {-0.02: "stop_loss", -0.0199: None, 0.0499: None, 0.05: "take_profit"},
        ),
        (trading.predicted_class, "double", {0.5: 0, 0.5001: 1}),
        (
            lambda p_up: trading.trade_signal(F.lit(1), p_up),
            "double",
            {0.6: "BUY", 0.5999: "HOLD", None: "HOLD"},
        ),
        (lambda p_up: trading.trade_signal(F.lit(0), p_up), "double", {0.9: "HOLD"}),
    ],
)
def test_column_functions_handle_boundary_values(spark, function, as_type, cases):
    assert evaluate_column_function(spark, function, as_type, cases) == list(
        cases.values()
    )


def test_whole_shares_floors_exact_quotient(spark):
    pairs = [
        (shares * cents / 100, cents / 100)
        for shares in range(-2, 60)
        for cents in range(1, 200, 3)
    ]
    pairs += [(1.0, 0.1), (5.0, math.inf), (-7.0, -2.0), (7.0, -2.0)]
    shares_df = make_df(spark, "dollars double, price double", pairs).select(
        arithmetic.whole_shares("dollars", "price")
    )
    assert [row[0] for row in shares_df.collect()] == [
        max(int(dollars // price), 0) for dollars, price in pairs
    ]


@pytest.mark.parametrize("places", [0, 2, 4])
def test_rounding_matches_python_on_exact_and_near_ties(spark, places):
    rng = random.Random(places)
    values = [(n + 0.5) / 10**places for n in range(-1500, 1500)]
    values += [round(rng.uniform(-1e7, 1e7), places + 1) for _ in range(3000)] + [
        -0.0,
        -1e-9,
        math.inf,
    ]
    formatted = evaluate_column_function(
        spark,
        lambda x: formatting.fixed_point(x, places, thousands=True),
        "double",
        values,
    )
    assert formatted == [f"{value:,.{places}f}" for value in values]
    rounded = evaluate_column_function(
        spark, lambda x: formatting.round_exact(x, places), "double", values
    )
    assert rounded == [round(value, places) for value in values]
