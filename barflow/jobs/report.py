"""Job that writes every account's performance report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from barflow.operators import performance
from barflow.operators.holdings import build_positions_report
from barflow.operators.orders import recent_closed_orders
from barflow.scratch import scope
from barflow.sources.warehouse import Warehouse


def write_report(
    accounts: DataFrame,
    positions: DataFrame,
    watchlists: DataFrame,
    orders: DataFrame,
    log: DataFrame,
    index_bars: DataFrame,
    report_date: date,
    warehouse: Warehouse,
) -> dict[str, DataFrame]:
    """Write the report's four sections for `report_date` and return them keyed by name."""
    with scope(warehouse.spark):
        sections = {
            "summary": performance.build_report_summary(
                accounts, positions, log, index_bars, report_date
            ),
            "open_positions": build_positions_report(positions, watchlists),
            "closed_orders": recent_closed_orders(orders),
            "equity_curve": performance.equity_curve(log),
        }
        return warehouse.publish_all(f"reports/performance/{report_date}", sections)
