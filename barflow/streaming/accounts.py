"""Streaming jobs for account order updates and run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barflow.jobs.orders import load_snapshot
from barflow.operators import orders, performance, runs
from barflow.operators.signals import ACCOUNT_SYMBOL_KEY
from barflow.operators.versions import get_latest_records
from barflow.scratch import materialize
from barflow.session import run_concurrently
from barflow.sources.warehouse import Warehouse
from barflow.streaming.runner import Stream


def pending_symbols(
    updates: DataFrame, snapshot: DataFrame, warehouse: Warehouse
) -> Stream:
    """Upsert order updates and recompute pending order counts for the affected (account, symbol) keys.

    On the first run, the orders table is bootstrapped from the broker's `snapshot`. Open orders are also stored
    in a separate table so that recomputing the counts never scans closed orders.
    """
    load_snapshot(snapshot, warehouse)
    if not warehouse.pending_symbols.exists():
        warehouse.open_orders.replace(orders.open_orders(warehouse.orders.read()))
        warehouse.pending_symbols.replace(
            orders.pending_symbols(warehouse.open_orders.read())
        )

    def process_batch(batch_df: DataFrame) -> None:
        versions = warehouse.orders.read_matching(batch_df, "order_id").unionByName(
            batch_df
        )
        latest_orders = materialize(
            get_latest_records(versions, ["order_id"], orders.VERSION_ORDER)
        )
        previous_open = warehouse.open_orders.read()
        current_open = previous_open.join(
            latest_orders, "order_id", "left_anti"
        ).unionByName(orders.open_orders(latest_orders))
        # An update can change an order's account or symbol, so its previous key is affected too.
        affected_keys = (
            latest_orders.unionByName(
                previous_open.join(latest_orders, "order_id", "left_semi")
            )
            .select(*ACCOUNT_SYMBOL_KEY)
            .distinct()
        )
        updated_counts = orders.pending_symbols(current_open).join(
            affected_keys, ACCOUNT_SYMBOL_KEY, "left_semi"
        )
        # Write the counts first so that a replayed batch cannot miss its orders' previous keys.
        warehouse.pending_symbols.upsert(updated_counts, cleared=affected_keys)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.open_orders.upsert(
                orders.open_orders(latest_orders), cleared=latest_orders
            ),
            lambda: warehouse.orders.upsert(latest_orders),
        )

    return Stream("pending_symbols", updates, process_batch, warehouse)


def account_figures(log: DataFrame, warehouse: Warehouse) -> Stream:
    """Upsert trade counts, latest value and risk metrics for accounts with new runs, however late they arrive.

    The stream is stateless. Runs are partitioned by month. Each micro-batch re-aggregates the affected
    (account, month) keys, then rolls up the monthly aggregates for those accounts.
    """
    account_month_key = ["account_id", "month"]
    month_expr = "left(run_time, 7) AS month"

    def process_batch(batch_df: DataFrame) -> None:
        new_runs = materialize(
            runs.extract_run_metrics(batch_df).where("run_date IS NOT NULL")
        )
        journal = warehouse.streamed_runs
        journal.record(new_runs)
        affected_keys = new_runs.selectExpr("account_id", month_expr).distinct()
        stored_runs = journal.read(journal.periods_of(new_runs)).selectExpr(
            "*", month_expr
        )
        monthly_metrics = performance.aggregate_account_history(
            stored_runs.join(affected_keys, account_month_key, "left_semi"),
            account_month_key,
        )
        warehouse.account_months.upsert(monthly_metrics)
        warehouse.account_figures.upsert(
            performance.merge_period_histories(
                warehouse.account_months.read_matching(new_runs, "account_id")
            )
        )

    return Stream("account_figures", log, process_batch, warehouse)
