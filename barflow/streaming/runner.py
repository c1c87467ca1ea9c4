"""Run streaming queries with checkpoints stored in the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barflow import scratch
from barflow.session import default_settings, get_shuffle_partitions
from barflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and its micro-batch handler. Restarting resumes from the checkpoint."""

    name: str
    rows: DataFrame
    store_batch: Callable[[DataFrame], object]
    warehouse: Warehouse

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Run a micro-batch every `trigger_interval` (e.g. ``30 seconds``), or until caught up if it is omitted."""
        spark = self.warehouse.spark

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch.scope(spark):
                self.store_batch(batch_df)

        writer = self.rows.writeStream.outputMode("update").foreachBatch(process_batch)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with default_settings(
            spark, {"spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))}
        ):
            return writer.start(
                checkpointLocation=self.warehouse.path(f"checkpoints/{self.name}")
            )

    def drain(self) -> None:
        """Process all available input and block until done."""
        self.start().awaitTermination()
