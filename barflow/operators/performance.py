"""Account performance metrics: returns, trade counts, equity, risk and market index benchmarking."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import rules
from barflow.functions.arithmetic import percent_change
from barflow.functions.parsing import plain_decimal
from barflow.operators.joins import lookup
from barflow.operators.market_index import get_valid_closes, with_nearest_closes
from barflow.operators.runs import (
    ACTION_COUNTS,
    RUN_ORDER,
    extract_portfolio_values,
    extract_run_metrics,
)
from barflow.operators.series import Series
from barflow.operators.versions import get_latest_records

# Minimum number of dated runs required for risk metrics and the benchmark comparison.
MIN_RUNS = 2

COUNT_COLUMNS = ("n_runs", *ACTION_COUNTS)
RISK_COLUMNS = (
    "peak_value",
    "lowest_value",
    "drawdown_pct",
    "first_run_date",
    "latest_run_date",
)


def compute_account_returns(accounts: DataFrame) -> DataFrame:
    """Parse each account's cash and portfolio value, and compute its total return on starting cash."""
    parsed = accounts.select(
        "account_id",
        "account_status",
        plain_decimal("cash").alias("cash"),
        plain_decimal("portfolio_value").alias("portfolio_value"),
    )
    return parsed.withColumn(
        "total_return_pct",
        percent_change("portfolio_value", F.lit(rules.STARTING_CASH)),
    )


def account_summary(accounts: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the output of `compute_account_returns` with each account's position count."""
    position_counts = positions.groupBy("account_id").agg(
        F.count("*").alias("n_positions")
    )
    return (
        compute_account_returns(accounts)
        .join(position_counts, "account_id", "left")
        .fillna(0, ["n_positions"])
    )


def _build_value_aggregates() -> list[Column]:
    """Build aggregate expressions over an account's dated runs, treating unparseable portfolio values as 0.

    ``drawdown_pct`` is the change from the highest to the lowest value, regardless of which came first. See
    `compute_max_drawdown` for the chronological peak-to-trough drawdown.
    """
    value_expr = "IF(run_date IS NULL, NULL, coalesce(value, 0))"
    return [
        F.expr("count(run_date) AS n_dated_runs"),
        F.expr("min(run_date) AS first_run_date"),
        F.expr("max(run_date) AS latest_run_date"),
        F.expr("max(run_time) FILTER (WHERE run_date IS NOT NULL) AS latest_run_time"),
        F.expr(
            f"max_by({value_expr}, (run_time, run_id)) FILTER (WHERE run_date IS NOT NULL) AS latest_value"
        ),
        F.expr(f"max({value_expr}) AS peak_value"),
        F.expr(f"min({value_expr}) AS lowest_value"),
        percent_change(
            F.expr(f"min({value_expr})"), F.expr(f"max({value_expr})")
        ).alias("drawdown_pct"),
    ]


def aggregate_account_history(
    run_metrics: DataFrame, keys: Sequence[str] = ("account_id",)
) -> DataFrame:
    """Deduplicate the output of `extract_run_metrics` and roll it up by account or finer `keys` in one aggregation."""
    counts = [
        F.count("*").alias("n_runs"),
        *(F.sum(name).alias(name) for name in ACTION_COUNTS),
    ]
    return (
        run_metrics.distinct().groupBy(*keys).agg(*counts, *_build_value_aggregates())
    )


def merge_period_histories(period_histories: DataFrame) -> DataFrame:
    """Merge per-period `aggregate_account_history` rows into each account's counts, latest value and risk metrics."""
    totals = period_histories.groupBy("account_id").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        F.max("latest_run_time").alias("latest_run_time"),
        F.max_by("latest_value", "latest_run_time").alias("latest_value"),
        F.max("peak_value").alias("peak_value"),
        F.min("lowest_value").alias("lowest_value"),
    )
    drawdown = F.when(
        F.col("n_runs") >= MIN_RUNS, percent_change("lowest_value", "peak_value")
    )
    return totals.withColumn("drawdown_pct", drawdown)


def count_actions(accounts: DataFrame, run_log: DataFrame) -> DataFrame:
    """Count the runs and logged buys, sells and skips for each account."""
    counts = aggregate_account_history(extract_run_metrics(run_log)).select(
        "account_id", *COUNT_COLUMNS
    )
    return (
        accounts.select("account_id")
        .join(counts, "account_id", "left")
        .fillna(0, list(COUNT_COLUMNS))
    )


def risk_metrics(run_log: DataFrame) -> DataFrame:
    """Compute the peak value, lowest value and their spread for accounts with at least `MIN_RUNS` dated runs."""
    history = (
        extract_portfolio_values(run_log)
        .distinct()
        .groupBy("account_id")
        .agg(*_build_value_aggregates())
    )
    eligible = history.where(f"n_dated_runs >= {MIN_RUNS}")
    return eligible.selectExpr("account_id", "n_dated_runs AS n_runs", *RISK_COLUMNS)


def equity_curve(run_log: DataFrame) -> DataFrame:
    """Return the portfolio value (0 if unparseable) and starting cash for each dated run."""
    return Series.of(
        extract_portfolio_values(run_log), ["account_id"], RUN_ORDER
    ).rows.selectExpr(
        "run_id",
        "account_id",
        "row_no AS run_no",
        "run_date",
        "coalesce(value, 0) AS equity",
        "value IS NULL AS value_missing",
        f"{rules.STARTING_CASH}D AS starting_cash",
    )


def compute_max_drawdown(run_log: DataFrame) -> DataFrame:
    """Compute each account's maximum peak-to-trough drawdown and the date it recovered to that peak."""
    runs = extract_portfolio_values(run_log).where("value > 0")
    peak_candidate = F.expr("struct(value, -row_no AS seniority, run_date)")
    peaks = (
        Series.of(runs, ["account_id"], RUN_ORDER)
        .running(peak=(F.max, peak_candidate))
        .rows
    )
    drawdowns = peaks.withColumn(
        "max_drawdown_pct", percent_change("value", "peak.value")
    )
    max_drawdowns = drawdowns.groupBy("account_id").agg(
        F.expr("count(*) AS n_runs"),
        F.expr(
            """min_by(struct(max_drawdown_pct, peak.value AS peak_value, peak.run_date AS peak_date,
                                value AS trough_value, run_date AS trough_date, (run_time, run_id) AS trough_at),
                         (max_drawdown_pct, row_no)) AS trough"""
        ),
    )
    troughs = max_drawdowns.where(f"n_runs >= {MIN_RUNS}").select(
        "account_id", "trough.*"
    )
    is_recovered = "(run_time, run_id) > trough_at AND value >= peak_value"
    recoveries = lookup(runs, troughs, ["account_id"], "run_id", "inner").groupBy(
        *troughs.columns
    )
    return recoveries.agg(
        F.expr(f"min(run_date) FILTER (WHERE {is_recovered}) AS recovery_date")
    ).drop("trough_at")


def with_benchmark(
    df: DataFrame, index_bars: DataFrame, report_date: date
) -> DataFrame:
    """Compare ``total_return_pct`` with the index's buy-and-hold return from ``first_run_date`` to the report date."""
    closes = get_valid_closes(index_bars.where(f"bar_date < DATE '{report_date}'"))
    with_closes = with_nearest_closes(df, "first_run_date", closes).selectExpr(
        *df.columns,
        "close_from AS index_start",
        "IF(close_from IS NULL, NULL, final_close) AS index_end",
    )
    return with_closes.withColumn(
        "index_return_pct", percent_change("index_end", "index_start")
    ).selectExpr(
        "*",
        """CASE WHEN total_return_pct > index_return_pct THEN 'BEATING'
                WHEN total_return_pct <= index_return_pct THEN 'UNDERPERFORMING' END AS verdict""",
    )


def compare_to_benchmark(
    accounts: DataFrame, run_log: DataFrame, index_bars: DataFrame, report_date: date
) -> DataFrame:
    """Compare each account that has enough runs with the index's buy-and-hold return since its first run."""
    account_metrics = compute_account_returns(accounts).join(
        risk_metrics(run_log), "account_id"
    )
    return with_benchmark(account_metrics, index_bars, report_date).select(
        "account_id",
        "first_run_date",
        "index_start",
        "index_end",
        "index_return_pct",
        "total_return_pct",
        "verdict",
    )


def build_report_summary(
    accounts: DataFrame,
    positions: DataFrame,
    run_log: DataFrame,
    index_bars: DataFrame,
    report_date: date,
) -> DataFrame:
    """Build summary metrics for every account in a single pass over the run log."""
    history = aggregate_account_history(extract_run_metrics(run_log)).selectExpr(
        "account_id",
        *COUNT_COLUMNS,
        *(
            f"IF(n_dated_runs >= {MIN_RUNS}, {name}, NULL) AS {name}"
            for name in RISK_COLUMNS
        ),
    )
    summary = account_summary(accounts, positions).join(history, "account_id", "left")
    benchmarked = with_benchmark(
        summary.fillna(0, list(COUNT_COLUMNS)), index_bars, report_date
    )
    return benchmarked.drop("account_status", "index_start", "index_end")


def equity_versus_index(run_log: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Compare each account's daily closing equity with the index, as cumulative returns since its first day."""
    # Deduplicating to one row per account and day bounds the window partitions below by the number of days.
    daily = get_latest_records(
        extract_portfolio_values(run_log).where("value > 0"),
        ["account_id", "run_date"],
        RUN_ORDER,
    )
    window_spec = "PARTITION BY account_id ORDER BY run_date ROWS UNBOUNDED PRECEDING"
    with_closes = with_nearest_closes(
        daily, "run_date", get_valid_closes(index_bars)
    ).selectExpr(
        "account_id",
        "run_date",
        "value AS equity",
        "close_up_to AS index_close",
        f"first(value) OVER ({window_spec}) AS first_equity",
        f"first(close_up_to) OVER ({window_spec}) AS first_close",
    )
    returns = with_closes.withColumns(
        {
            "account_return_pct": percent_change("equity", "first_equity"),
            "index_return_pct": percent_change("index_close", "first_close"),
        }
    )
    return returns.selectExpr(
        "* EXCEPT (first_equity, first_close)",
        "account_return_pct - index_return_pct AS excess_pct",
    )
