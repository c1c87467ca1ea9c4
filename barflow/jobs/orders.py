"""Jobs that sync the order table with the broker."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barflow.operators import orders
from barflow.sources.warehouse import Warehouse


def load_snapshot(snapshot: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the order table from the broker snapshot if the table does not exist."""
    if not warehouse.orders.exists():
        warehouse.orders.replace(orders.snapshot_to_updates(snapshot))


def merge_updates(updates: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the order change feed and return the full order table with each row's upsert ``outcome``."""
    existing_orders = warehouse.orders.read()
    warehouse.orders.upsert(orders.get_order_changes(existing_orders, updates))
    previous_versions = existing_orders.selectExpr(
        "order_id", "update_id AS earlier_update_id", "true AS was_stored"
    )
    merged = warehouse.orders.read().join(previous_versions, "order_id", "left")
    return merged.selectExpr(
        "* EXCEPT (update_id, earlier_update_id, was_stored)",
        """CASE WHEN was_stored IS NULL THEN 'inserted' WHEN update_id <=> earlier_update_id THEN 'unchanged'
                ELSE 'updated' END AS outcome""",
    )
