"""Streaming jobs for daily bars and downloaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barflow import rules
from barflow.jobs.bars import upsert_files
from barflow.models import per_symbol
from barflow.operators import bars, features
from barflow.operators.signals import with_signal
from barflow.operators.versions import get_rows_to_upsert
from barflow.scratch import materialize
from barflow.sources.warehouse import Warehouse
from barflow.streaming.runner import Stream


def file_ingest(files: DataFrame, warehouse: Warehouse) -> Stream:
    """Upsert bars from incoming CSV files. A late-arriving file never overwrites a more recent download."""
    return Stream(
        "file_ingest",
        files,
        lambda batch_df: upsert_files(batch_df, warehouse),
        warehouse,
    )


def live_features(downloads: DataFrame, warehouse: Warehouse) -> Stream:
    """Recompute scoring features for symbols with new or revised bars.

    The latest version of a bar is stored even if it is invalid, so that a stale version cannot be reinserted.
    """

    def process_batch(batch_df: DataFrame) -> None:
        affected_symbols = batch_df.select("symbol").distinct()
        stored_bars = warehouse.raw_bars.read_matching(affected_symbols, "symbol")
        warehouse.raw_bars.upsert(
            get_rows_to_upsert(
                bars.get_latest_bars(batch_df),
                stored_bars,
                bars.BAR_KEY,
                ["fetched_at"],
            )
        )
        valid_bars = bars.filter_valid_bars(
            warehouse.raw_bars.read_matching(affected_symbols, "symbol")
        )
        warehouse.live_features.upsert(
            features.live_features(valid_bars), cleared=affected_symbols
        )

    return Stream("live_features", downloads, process_batch, warehouse)


def model_signals(files: DataFrame, warehouse: Warehouse) -> Stream:
    """Upsert bars from incoming CSV files and score the affected symbols with the saved models."""
    warehouse.models.require()

    def process_batch(batch_df: DataFrame) -> None:
        incoming_bars, _ = upsert_files(batch_df, warehouse)
        affected_symbols = materialize(incoming_bars.select("symbol").distinct())
        features_df = features.live_features(
            warehouse.bars.read_matching(affected_symbols, "symbol")
        )
        scores = per_symbol.score(
            features_df, warehouse.models.read_matching(affected_symbols, "symbol")
        )
        signals = with_signal(
            affected_symbols.join(scores, "symbol", "left")
        ).selectExpr(
            "symbol",
            "bar_date",
            "p_up IS NOT NULL AS scored",
            f"coalesce(p_up, {rules.DEFAULT_CONFIDENCE}D) AS confidence",
            "trade_signal",
        )
        warehouse.signals.upsert(signals)

    return Stream("model_signals", files, process_batch, warehouse)
