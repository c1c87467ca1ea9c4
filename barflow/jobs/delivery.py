"""Job that delivers a day's cancellations and orders to the broker, in order and exactly once.

Message IDs are deterministic and the broker deduplicates on them, so delivery is idempotent when a task is retried
or lost. Persisted receipts prevent a restarted job from resending acknowledged messages.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.operators.partitioning import repartition_by_keys
from barflow.scratch import materialize
from barflow.session import create_empty_df
from barflow.sources import schemas
from barflow.sources.services import Broker, RetryPolicy, create_broker_client
from barflow.sources.warehouse import Warehouse

_IS_ACKNOWLEDGED = "status IN ('accepted', 'rejected')"
_ROUTE_COLUMNS = ["address", "credential_variable"]


def build_outbox(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Build the messages for `run_date`. Per account, cancellations have ``sequence_no`` 0 and orders start at 1.

    Message IDs are prefixed with the date and sequence number, so sorting an account's IDs gives the send order.
    """
    cancels = warehouse.cancel_intents.read(run_date).selectExpr(
        "account_id", "'cancel' AS kind", "symbol", "order_id"
    )
    orders = warehouse.order_intents.read(run_date).selectExpr(
        "* EXCEPT (run_date)", "'order' AS kind"
    )
    return cancels.unionByName(orders, allowMissingColumns=True).selectExpr(
        f"""format_string('{run_date}-%010d-%s', coalesce(send_no, 0),
                left(sha2(concat_ws('/', account_id, kind, order_id, symbol), 256), 24)) AS message_id""",
        "account_id",
        "coalesce(send_no, 0) AS sequence_no",
        "kind",
        "symbol",
        "order_id",
        "side",
        "qty",
        "order_type",
        "time_in_force",
    )


def deliver(
    warehouse: Warehouse,
    run_date: date,
    broker: Broker | None,
    retry: RetryPolicy = RetryPolicy(),
    routes: DataFrame | None = None,
) -> DataFrame:
    """Send every unacknowledged message, and return all messages for `run_date` with their ``status``.

    `routes` maps an ``account_id`` to its broker ``address`` and the ``credential_variable`` that holds its secret
    on the executors. Other accounts fall back to `broker`; if that is None, their messages fail.

    Cancellations are sent first, distributed across all tasks because they are independent. Each account's
    orders, at most one per symbol, are then sent sequentially. Receipts are persisted after each phase.
    A message that exhausts its retries is marked ``failed`` and the account's later messages are ``held_back``.
    The next run retries both.
    """
    routes = (
        create_empty_df(warehouse.spark, schemas.BROKER_ROUTES)
        if routes is None
        else routes.distinct()
    )
    if not routes.groupBy("account_id").count().where("count > 1").isEmpty():
        raise ValueError("an account has more than one route")
    pending = build_outbox(warehouse, run_date).join(
        warehouse.broker_receipts.read(run_date), "message_id", "left_anti"
    )
    routed = pending.join(routes, "account_id", "left").select(
        *pending.columns, *_ROUTE_COLUMNS
    )

    cancels = routed.where("kind = 'cancel'").selectExpr("*", "false AS is_blocked")
    sent_cancels = _send(repartition_by_keys(cancels, "message_id"), broker, retry)
    warehouse.broker_receipts.append(run_date, sent_cancels.where(_IS_ACKNOWLEDGED))

    blocked = (
        sent_cancels.where(f"NOT {_IS_ACKNOWLEDGED}")
        .selectExpr("account_id", "true AS is_blocked")
        .distinct()
    )
    orders = (
        routed.where("kind = 'order'")
        .join(blocked, "account_id", "left")
        .selectExpr(*cancels.columns)
    )
    sent_orders = _send(
        repartition_by_keys(orders, "account_id").sortWithinPartitions(
            "account_id", "sequence_no"
        ),
        broker,
        retry,
    )
    receipts = warehouse.broker_receipts.append(
        run_date, sent_orders.where(_IS_ACKNOWLEDGED)
    )
    return receipts.drop("run_date").union(
        sent_cancels.union(sent_orders).where(f"NOT {_IS_ACKNOWLEDGED}")
    )


def _send(messages: DataFrame, default: Broker | None, retry: RetryPolicy) -> DataFrame:
    """Send each partition's messages sequentially, and materialize the responses so later actions do not resend."""

    def send_message(message: dict[str, object]) -> tuple[str, str | None]:
        address, credential_variable = map(message.pop, _ROUTE_COLUMNS)
        broker = (
            create_broker_client(address, credential_variable) if address else default
        )
        if broker is None:
            raise ConnectionError("the account has no broker")
        return retry.call(broker.send, message)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        failed_account = None
        for batch in batches:
            responses = []
            for message in batch.to_pylist():
                if message.pop("is_blocked") or message["account_id"] == failed_account:
                    responses.append(("held_back", None))
                    continue
                try:
                    responses.append(send_message(message))
                except OSError as error:
                    failed_account = message["account_id"]
                    responses.append(("failed", repr(error)))
            statuses, details = (
                pa.array(column, pa.string()) for column in zip(*responses)
            )
            output_batch = batch.drop_columns(["is_blocked", *_ROUTE_COLUMNS])
            yield output_batch.append_column("status", statuses).append_column(
                "detail", details
            )

    return materialize(messages.mapInArrow(send_partition, schemas.BROKER_RECEIPTS))
