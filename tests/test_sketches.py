"""Test the approximate queries against exact results."""

from bisect import bisect_left, bisect_right

from barflow.plans.features import approx_feature_quantiles
from barflow.plans.orders import approx_active_accounts
from barflow.plans.sql import build_expected_sql
from barflow.plans.trades import approx_feed_delay
from tests.compare import run_sql


def assert_rank_within_tolerance(sorted_values, estimate, percentile):
    min_rank = bisect_left(sorted_values, estimate - 1e-9) + 1
    max_rank = bisect_right(sorted_values, estimate + 1e-9)
    tolerance = 0.001 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= percentile / 100 * len(sorted_values)
        <= max_rank + tolerance
    )


def query_exact_values_by_key(sql, data_dir):
    return {
        tuple(row.values())[:-1]: row["exact"]
        for row in run_sql(sql, data_dir).to_pylist()
    }


def test_approx_feature_quantiles_within_tolerance(spark, data_dir):
    sql = f"SELECT feature, target, list(x ORDER BY x) AS exact FROM ({build_expected_sql('feature_values')})"
    label_join_sql = f"JOIN ({build_expected_sql('next_bar_labels')}) USING (symbol, bar_date) GROUP BY ALL"
    exact = query_exact_values_by_key(f"{sql} {label_join_sql}", data_dir)
    rows = approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 26 * 2 * 7
    for feature, target, percentile, n_rows, estimate in rows:
        assert n_rows == len(exact[feature, target])
        assert_rank_within_tolerance(exact[feature, target], estimate, percentile)


def test_approx_feed_delay_within_tolerance(spark, data_dir, awkward_dir):
    sql = """SELECT coalesce(venue, 'unknown'), traded_at::DATE,
                    list_sort(list((epoch_us(reported_at) - epoch_us(traded_at)) / 1e6)) AS exact
             FROM (SELECT DISTINCT * FROM market_trades) GROUP BY ALL"""
    for input_dir in (data_dir, awkward_dir):
        exact = query_exact_values_by_key(sql, input_dir)
        rows = approx_feed_delay(spark, input_dir).collect()
        assert len(rows) == len(exact)
        for venue, day, n_trades, n_late, max_delay, *estimates in rows:
            delays = exact[venue, day]
            assert (n_trades, n_late, max_delay) == (
                len(delays),
                sum(delay > 60 for delay in delays),
                delays[-1],
            )
            for estimate, percentile in zip(estimates, (50, 95, 99)):
                assert_rank_within_tolerance(delays, estimate, percentile)


def test_approx_active_accounts_within_tolerance(spark, data_dir, awkward_dir):
    sql = """SELECT symbol, date_trunc('month', submitted_at)::DATE, list(account_id) AS exact
             FROM broker_orders GROUP BY ALL"""
    for input_dir in (data_dir, awkward_dir):
        exact, rows = (
            query_exact_values_by_key(sql, input_dir),
            approx_active_accounts(spark, input_dir).collect(),
        )
        assert len(rows) == len(exact)
        for symbol, month, n_orders, monthly_estimate, cumulative_estimate in rows:
            cumulative_accounts = {
                account_id
                for key, accounts in exact.items()
                if key[0] == symbol and key[1] <= month
                for account_id in accounts
            }
            assert n_orders == len(exact[symbol, month])
            for estimate, exact_count in (
                (monthly_estimate, len(set(exact[symbol, month]))),
                (cumulative_estimate, len(cumulative_accounts)),
            ):
                assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
