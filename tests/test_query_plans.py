"""Test the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest

from barflow.models import per_symbol
from barflow.operators import bars, features
from barflow.plans.catalog import QUERIES
from barflow.sources.inputs import read_clean_bars


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize("build", [features.feature_table, features.live_features])
def test_features_add_one_shuffle_after_cleaning_and_no_python_udfs(
    spark, data_dir, plan_of, build
):
    plan = plan_of(build(read_clean_bars(spark, data_dir)))
    assert count("Exchange", plan) == 2
    assert not re.search("Python|Pandas|Arrow|Join", plan)


def test_model_fitting_uses_map_in_arrow_without_extra_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(
        per_symbol.fit_best(features.feature_table(read_clean_bars(spark, data_dir)))
    )
    assert count("Exchange", plan) == 2
    assert count("MapInArrow", plan) == 1 and "Pandas" not in plan


def test_unused_indicator_windows_are_pruned(spark, data_dir, plan_of):
    assert count("Window", plan_of(QUERIES["return_features"](spark, data_dir))) == 1


def test_decisions_avoid_broadcast_and_reuse_partitioning(
    spark, data_dir, plan_of, as_if_large
):
    plan = plan_of(QUERIES["decision_log_records"](spark, data_dir))
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert count("BroadcastExchange", plan) == 0 and not re.search(
        "Python|Pandas|Arrow", plan
    )
    # One shuffle per side of the cash balance join; sizing buy orders adds no shuffle.
    assert shuffle_keys.count("account_id") == 2
    # One shuffle each for watchlists, signals, positions and open orders.
    assert sum(keys.startswith("account_id, symbol") for keys in shuffle_keys) == 4


def test_date_range_filter_is_pushed_down_to_scan(spark, data_dir, plan_of):
    plan = plan_of(
        bars.between(
            read_clean_bars(spark, data_dir), date(2020, 1, 1), date(2021, 1, 1)
        )
    )
    assert (
        "GreaterThanOrEqual(bar_date,2020-01-01), LessThan(bar_date,2021-01-01)" in plan
    )


@pytest.mark.parametrize(
    "name", ["risk_metrics", "equity_curve", "running_drawdown", "equity_versus_index"]
)
def test_portfolio_value_reports_prune_nested_decision_columns(
    spark, data_dir, plan_of, name
):
    assert not re.search(
        "ReadSchema.*(trades|signals)", plan_of(QUERIES[name](spark, data_dir))
    )


@pytest.mark.parametrize("name", ["recent_closed_orders", "most_liquid_symbols"])
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, data_dir, plan_of, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, data_dir))
    )
