"""Build run log records and extract metrics and decisions from them.

A record can be delivered more than once. Readers project the few columns they need before deduplicating,
so the nested arrays are rarely shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import rules
from barflow.functions.parsing import (
    PLAIN_DECIMAL,
    extract_number,
    leading_date,
    plain_decimal,
)
from barflow.operators.versions import get_earliest_records

RUN_KEY = ["account_id", "run_time"]
RUN_ORDER = ["run_time", "run_id"]

# Surrogate key for runs recorded here. It is deterministic across retries and, unlike external IDs, negative.
DERIVED_RUN_ID = "xxhash64(account_id, run_time) | shiftleft(1L, 63) AS run_id"

# Maps each count column to the action text prefix it counts.
ACTION_COUNTS = {"n_buys": "BUY", "n_sells": "SELL", "n_skips": "SKIP"}

# Maps action text substrings to reason codes. The first matching entry takes precedence.
REASON_PHRASES = {
    "stop-loss": "stop_loss",
    "take-profit": "take_profit",
    "(signal)": "signal",
    "confidence)": "signal",
    "keeping": "keep",
    "already pending": "pending",
    "not enough cash": "no_cash",
    "no buy signal": "no_signal",
}


def _count_where(array_col: str, condition: str = "true") -> Column:
    """Count the array elements, bound to ``it``, that match the SQL condition. A null array yields 0."""
    return F.expr(
        f"bigint(coalesce(array_size(filter({array_col}, it -> {condition})), 0))"
    )


def extract_run_metrics(run_log: DataFrame) -> DataFrame:
    """Extract each log row's date, portfolio value and action counts. Unparseable dates and values become null."""
    counts = [
        _count_where("trades", f"startswith(it.action_text, '{prefix}')").alias(name)
        for name, prefix in ACTION_COUNTS.items()
    ]
    return run_log.select(
        "run_id",
        *RUN_KEY,
        leading_date("run_time").alias("run_date"),
        plain_decimal("portfolio_value").alias("value"),
        *counts,
    )


def extract_portfolio_values(run_log: DataFrame) -> DataFrame:
    """Extract the date and portfolio value of each log row with a valid date. Does not deduplicate."""
    return (
        extract_run_metrics(run_log).drop(*ACTION_COUNTS).where("run_date IS NOT NULL")
    )


def find_due_accounts(
    accounts: DataFrame, run_log: DataFrame, run_date: date
) -> DataFrame:
    """Return the accounts with parseable cash and no run on `run_date`, along with their ``n_earlier_runs``."""
    runs = run_log.selectExpr(
        "account_id", "run_id", f"startswith(run_time, '{run_date}') AS is_today"
    ).distinct()
    history = runs.groupBy("account_id").agg(
        F.expr("count(*) AS n_runs"), F.expr("bool_or(is_today) AS ran")
    )
    valid_accounts = accounts.where(plain_decimal("cash").isNotNull())
    due = valid_accounts.join(history, "account_id", "left").where("ran IS NOT TRUE")
    return due.selectExpr(
        "account_id", "cash", "portfolio_value", "coalesce(n_runs, 0) AS n_earlier_runs"
    )


def build_run_records(snapshots: DataFrame, decisions: DataFrame) -> DataFrame:
    """Build one run log row per account snapshot, nesting its decisions (one per symbol) in ``list_rank`` order."""
    decision_expr = (
        "struct(decided_at, ticker, trade_signal, action_text, confidence) AS decision"
    )
    account_decisions = decisions.groupBy("account_id").agg(
        F.expr(
            f"sort_array(collect_list(struct(list_rank, {decision_expr}))).decision AS decisions"
        )
    )
    return snapshots.join(account_decisions, "account_id", "left").selectExpr(
        DERIVED_RUN_ID,
        *RUN_KEY,
        "cash",
        "portfolio_value",
        """transform(coalesce(decisions, array()),
                     it -> struct(it.ticker AS ticker, it.trade_signal AS trade_signal)) AS signals""",
        "coalesce(decisions, array()) AS trades",
        "bigint(NULL) AS file_id",
    )


def deduplicate_uploaded_runs(entries: DataFrame) -> DataFrame:
    """Deduplicate parsed uploads to one run log row per account and run time, keeping the earliest upload."""
    earliest = get_earliest_records(
        entries.where("run_time IS NOT NULL"), RUN_KEY, ["file_id", "entry_no"]
    )
    return earliest.selectExpr(
        DERIVED_RUN_ID,
        *RUN_KEY,
        "cash",
        "portfolio_value",
        "signals",
        "trades",
        "file_id",
    )


def _with_typed_amounts(run_log: DataFrame) -> DataFrame:
    return run_log.withColumns(
        {name: plain_decimal(name) for name in ("cash", "portfolio_value")}
    )


def summarize_uploads(entries: DataFrame) -> DataFrame:
    """Convert the amounts in parsed uploads to numbers and replace the nested arrays with counts."""
    counts = {
        "n_signals": _count_where("signals"),
        "n_buy_signals": _count_where("signals", "it.trade_signal = 'BUY'"),
        "n_trades": _count_where("trades"),
        "n_orders": _count_where("trades", "it.action_text LIKE ANY ('BUY%', 'SELL%')"),
    }
    return _with_typed_amounts(entries).withColumns(counts).drop("signals", "trades")


def get_run_origins(run_log: DataFrame) -> DataFrame:
    """Return one row per account and run time with its origin: ``stored``, or ``appended`` from a file."""
    n_trades = _count_where("trades").alias("n_trades")
    runs = _with_typed_amounts(run_log).select(
        *RUN_KEY, "run_id", "file_id", "cash", "portfolio_value", n_trades
    )
    return get_earliest_records(runs, RUN_KEY, ["run_id"]).selectExpr(
        *RUN_KEY,
        "IF(file_id IS NULL, 'stored', 'appended') AS origin",
        "IF(file_id IS NULL, run_id, NULL) AS run_id",
        "file_id",
        "cash",
        "portfolio_value",
        "n_trades",
    )


def parse_actions(run_log: DataFrame) -> DataFrame:
    """Return one row per logged decision, parsing the type, quantity, price, P&L and reason from its action text."""
    runs = run_log.select("run_id", *RUN_KEY, "trades").dropDuplicates(["run_id"])
    entries = runs.selectExpr(
        "run_id", *RUN_KEY, "posexplode(trades) AS (place, entry)"
    ).selectExpr("run_id", "place + 1 AS entry_no", *RUN_KEY, "entry.*")
    action_type = F.regexp_substr("action_text", F.lit(r"\A(?:BUY|SELL|HOLD|SKIP)"))
    reasons = [
        F.when(F.col("action_text").contains(phrase), reason)
        for phrase, reason in REASON_PHRASES.items()
    ]
    return entries.select(
        "run_id",
        "entry_no",
        *RUN_KEY,
        "ticker",
        "trade_signal",
        "confidence",
        F.coalesce(action_type, F.lit("OTHER")).alias("action_type"),
        extract_number("action_text", r"(?<![0-9])([0-9]++) shares", "bigint").alias(
            "qty"
        ),
        extract_number(
            "action_text", rf"(?s)\A(?>.*?~\$)({PLAIN_DECIMAL})", "double"
        ).alias("price"),
        extract_number("action_text", rf"({PLAIN_DECIMAL})%\)", "double").alias(
            "pnl_pct"
        ),
        F.coalesce(*reasons).alias("reason"),
    )


def find_rule_breaches(run_log: DataFrame) -> DataFrame:
    """Return one row per dated run and breached trading rule."""
    is_low_confidence_buy = (
        f"startswith(it.action_text, 'BUY') AND it.confidence < {rules.BUY_THRESHOLD}D"
    )
    flagged = run_log.select(
        "run_id",
        *RUN_KEY,
        leading_date("run_time").alias("run_date"),
        F.expr(f"exists(trades, it -> {is_low_confidence_buy}) AS low_confidence"),
        (plain_decimal("cash") < 0).alias("negative_cash"),
    ).where("run_date IS NOT NULL")
    day_key = ["account_id", "run_date"]
    first_runs = flagged.groupBy(*day_key).agg(
        F.expr("min_by(run_id, (run_time, run_id)) AS run_id")
    )
    runs = flagged.distinct().join(
        first_runs.withColumn("is_first", F.lit(True)), [*day_key, "run_id"], "left"
    )
    breaches = """array_compact(array(
        IF(weekday(run_date) >= 5, 'weekend', NULL),
        IF(is_first, NULL, 'repeat_run'),
        IF(low_confidence, 'low_confidence', NULL),
        IF(negative_cash, 'negative_cash', NULL)))"""
    return runs.selectExpr("run_id", f"explode({breaches}) AS breach", *day_key)
