"""Warehouse layout for the jobs' tables, models, reports and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barflow import scratch
from barflow.session import run_concurrently
from barflow.sources import schemas
from barflow.sources.tables import (
    DailyAppendOnlyTable,
    KeyedTable,
    PartitionedAppendOnlyTable,
)

# Partition expressions for append-only tables. run_time is a free-form string that usually starts with a date.
_TRADE_HOUR = "replace(left(string(traded_at), 13), ' ', 'T')"
_RUN_MONTH = "left(run_time, 7)"
_RUN_DAY = "coalesce(regexp_substr(run_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), 'undated')"


class Warehouse:
    """Catalog of the tables stored under `root`. Nothing is created until a job writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

        def keyed(name: str, schema: str, *keys: str) -> KeyedTable:
            return KeyedTable(spark, self.path(name), schema, keys)

        def daily(name: str, schema: str, *keys: str) -> DailyAppendOnlyTable:
            return DailyAppendOnlyTable(spark, self.path(name), schema, keys)

        def partitioned(
            name: str, schema: str, partition_expr: str, *keys: str
        ) -> PartitionedAppendOnlyTable:
            return PartitionedAppendOnlyTable(
                spark, self.path(name), schema, keys, partition_expr
            )

        self.bars = keyed("bars", schemas.STORED_BARS, "symbol", "bar_date")
        self.raw_bars = keyed("raw_bars", schemas.DAILY_BARS, "symbol", "bar_date")
        self.rejected_lines = keyed(
            "quarantine/bar_lines", schemas.REJECTED_LINES, "file_id"
        )
        self.streamed_trades = partitioned(
            "streamed_trades", schemas.VALID_TRADES, _TRADE_HOUR, "trade_id"
        )
        self.minute_bars = keyed(
            "minute_bars", schemas.MINUTE_BARS, "symbol", "bar_start"
        )
        self.latest_prices = keyed("latest_prices", schemas.LATEST_PRICES, "symbol")

        self.features = keyed("features", schemas.FEATURES, "symbol")
        self.feature_audit = keyed("feature_audit", schemas.FEATURE_AUDIT, "symbol")
        self.live_features = keyed("live_features", schemas.LIVE_FEATURES, "symbol")
        self.models = keyed("models", schemas.SYMBOL_MODELS, "symbol")
        self.pooled_choices = keyed("pooled_choices", schemas.POOLED_CHOICES, "symbol")
        self.signals = keyed("signals", schemas.SYMBOL_SIGNALS, "symbol")

        self.orders = keyed("orders", schemas.ORDER_UPDATES, "order_id")
        self.open_orders = keyed("open_orders", schemas.ORDER_UPDATES, "order_id")
        self.pending_symbols = keyed(
            "pending_symbols", schemas.PENDING_SYMBOLS, "account_id", "symbol"
        )
        self.exit_alerts = keyed(
            "exit_alerts", schemas.EXIT_ALERTS, "account_id", "symbol"
        )
        self.streamed_runs = partitioned(
            "streamed_runs", schemas.RUN_METRICS, _RUN_MONTH, "run_id"
        )
        self.account_months = keyed(
            "account_months", schemas.MONTHLY_ACCOUNT_METRICS, "account_id", "month"
        )
        self.account_figures = keyed(
            "account_figures", schemas.ACCOUNT_METRICS, "account_id"
        )

        self.account_snapshots = daily(
            "account_snapshots", schemas.ACCOUNT_SNAPSHOTS, "account_id"
        )
        self.cancel_intents = daily(
            "cancel_intents", schemas.CANCEL_INTENTS, "order_id"
        )
        self.decisions = daily("decisions", schemas.DECISIONS, "account_id")
        self.order_intents = daily(
            "order_intents", schemas.ORDER_INTENTS, "account_id", "symbol"
        )
        self.broker_receipts = daily(
            "broker_receipts", schemas.BROKER_RECEIPTS, "message_id"
        )
        self.run_log_json = daily(
            "outbox/log_files.parquet", schemas.LOG_FILES, "account_id"
        )
        self.run_log = partitioned(
            "run_log", schemas.STORED_RUNS, _RUN_DAY, "account_id", "run_time"
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space for the lifetime of the application."""
        return cls(spark, scratch.create_temp_dir(spark))

    def path(self, name: str) -> str:
        """Return the path of the table or folder `name`."""
        return f"{self.root}/{name}"

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a plain Parquet table and read it back. Use for outputs a rerun can rebuild, such as reports."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def publish_all(
        self, folder: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Publish multiple independent tables concurrently under `folder`."""
        writes = (
            partial(self.publish, f"{folder}/{name}", df) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes)))
