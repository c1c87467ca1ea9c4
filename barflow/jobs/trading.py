"""Daily trading job.

Each step appends to a daily journal, and the next step reads that journal rather than the inputs. Journal entries
are immutable, so a restarted run completes the original decisions even if the broker's tables have since changed,
and never duplicates an order or log record.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.parsing import plain_decimal
from barflow.jobs.logs import read_combined_log
from barflow.operators import decisions, runs
from barflow.operators.decisions import Book
from barflow.operators.orders import find_stale_orders
from barflow.operators.signals import build_watchlist_signals
from barflow.operators.sizing import FALLBACK_SHARES
from barflow.scratch import materialize
from barflow.session import run_concurrently
from barflow.sources import run_json
from barflow.sources.warehouse import Warehouse

_SATURDAY = 5


def execute_trades(
    book: Book,
    scores: DataFrame,
    run_time: datetime,
    warehouse: Warehouse,
    unquoted_shares: int = FALLBACK_SHARES,
) -> DataFrame:
    """Cancel stale buys, evaluate every watchlist symbol and write the orders. Returns the day's decisions."""
    run_date = run_time.date()
    signals, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(build_watchlist_signals(book.watchlists, scores)),
        lambda: _quarantine_accounts(book.accounts, warehouse),
    )
    trade_decisions = _cancel_and_decide(
        book, signals, run_time, warehouse, unquoted_shares
    )
    warehouse.order_intents.append(run_date, decisions.order_intents(trade_decisions))
    return trade_decisions


def run_day(
    book: Book,
    get_scores: Callable[[], DataFrame],
    run_time: datetime,
    warehouse: Warehouse,
    earlier_log: DataFrame | None = None,
    unquoted_shares: int = FALLBACK_SHARES,
) -> DataFrame:
    """Trade for every account that has not run today, and log one record per account. Returns `day_summary`.

    On weekends nothing is scored or written. `earlier_log` contains externally recorded runs, which are
    treated like those in the warehouse run log but are not copied into it.
    """
    run_date = run_time.date()
    if run_date.weekday() >= _SATURDAY:
        return day_summary(warehouse, run_date)

    log = read_combined_log(warehouse, earlier_log)
    due_accounts = runs.find_due_accounts(book.accounts, log, run_date).withColumn(
        "run_time", F.lit(run_time.isoformat())
    )
    snapshots, signals, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.account_snapshots.append(run_date, due_accounts),
        lambda: materialize(build_watchlist_signals(book.watchlists, get_scores())),
        lambda: _quarantine_accounts(book.accounts, warehouse),
    )

    trade_decisions = _cancel_and_decide(
        book.restricted_to(snapshots), signals, run_time, warehouse, unquoted_shares
    )
    records = runs.build_run_records(snapshots, decisions.log_records(trade_decisions))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.order_intents.append(
            run_date, decisions.order_intents(trade_decisions)
        ),
        lambda: warehouse.run_log.append(records, periods=[str(run_date)]),
        lambda: warehouse.run_log_json.append(
            run_date, run_json.serialize_per_run(records, run_time)
        ),
    )
    return day_summary(warehouse, run_date)


def day_summary(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return the pre-trade snapshot and decision counts for each account that ran on `run_date`."""
    count_exprs = {
        "n_decisions": "count(*)",
        "n_buy_signals": "count_if(trade_signal = 'BUY')",
        "n_buys": "count_if(action_type = 'BUY')",
        "n_sells": "count_if(action_type = 'SELL')",
        "n_holds": "count_if(action_type = 'HOLD')",
        "n_skips": "count_if(action_type = 'SKIP')",
    }
    by_account = warehouse.decisions.read(run_date).groupBy("account_id")
    decision_counts = by_account.agg(
        *(F.expr(sql).alias(name) for name, sql in count_exprs.items())
    )
    cancel_counts = (
        warehouse.cancel_intents.read(run_date)
        .groupBy("account_id")
        .agg(F.count("*").alias("n_cancels"))
    )
    snapshots = warehouse.account_snapshots.read(run_date)
    joined = snapshots.join(decision_counts, "account_id", "left").join(
        cancel_counts, "account_id", "left"
    )
    return joined.fillna(0, [*count_exprs, "n_cancels"]).selectExpr(
        "* EXCEPT (n_earlier_runs, run_date)", "n_earlier_runs + 1 AS n_logged_runs"
    )


def _quarantine_accounts(accounts: DataFrame, warehouse: Warehouse) -> None:
    invalid_accounts = accounts.where(plain_decimal("cash").isNull())
    warehouse.publish(
        "quarantine/accounts",
        invalid_accounts.withColumn("reason", F.lit("unreadable_cash")),
    )


def _cancel_and_decide(
    book: Book,
    signals: DataFrame,
    run_time: datetime,
    warehouse: Warehouse,
    unquoted_shares: int,
) -> DataFrame:
    """Journal cancellations, then decisions, for accounts that have not completed these steps today."""
    run_date = run_time.date()
    processed = warehouse.decisions.read(run_date)[["account_id"]].union(
        warehouse.run_log_json.read(run_date)[["account_id"]]
    )
    stale_orders = find_stale_orders(book.orders, signals).join(
        processed, "account_id", "left_anti"
    )
    warehouse.cancel_intents.append(run_date, stale_orders)

    trade_decisions = decisions.with_action_text(
        decisions.decide(signals, book, unquoted_shares), run_time.isoformat()
    )
    # Repartition so each account's decisions go to one file, keeping an interrupted write atomic per account.
    return warehouse.decisions.append(
        run_date, trade_decisions.repartition("account_id")
    )
