"""Jobs that load and update the bar table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from barflow import rules
from barflow.operators import bars
from barflow.scratch import materialize, scope
from barflow.session import run_concurrently
from barflow.sources import bar_csv
from barflow.sources.warehouse import Warehouse


def quarantine_bars(raw_bars: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine bars whose latest version is invalid, along with the rejection reason."""
    return warehouse.publish("quarantine/bars", bars.rejected_bars(raw_bars))


def clean_history(raw_bars: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the bar table with one valid bar per symbol and date from `raw_bars`."""
    valid_bars = bars.clean_bars(raw_bars).selectExpr("*", "bigint(NULL) AS file_id")
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_bars(raw_bars, warehouse),
        lambda: warehouse.bars.replace(valid_bars),
    )
    return warehouse.bars.read()


def ingest_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the bar table with bars from CSV files, and the quarantine table with their invalid lines."""
    with scope(warehouse.spark):
        lines = materialize(bar_csv.parse_lines(files))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.rejected_lines.replace(bar_csv.rejected_lines(lines)),
            lambda: warehouse.bars.replace(bar_csv.get_latest_valid_bars(lines)),
        )
    return warehouse.bars.read()


def upsert_files(files: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Upsert bars from CSV files and quarantine invalid lines.

    Returns the incoming bars, and the inserted or updated subset with an ``outcome`` column.
    """
    lines = materialize(bar_csv.parse_lines(files))
    incoming = bar_csv.get_latest_valid_bars(lines)
    changes = bars.detect_bar_changes(
        warehouse.bars.read_matching(lines, "symbol"), incoming
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.rejected_lines.upsert(bar_csv.rejected_lines(lines)),
        lambda: warehouse.bars.upsert(changes),
    )
    return incoming, changes


def refresh_history(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert new downloads and return the full bar table with each row's upsert ``outcome``."""
    _, changes = upsert_files(files, warehouse)
    outcomes = changes.select(*bars.BAR_KEY, "outcome")
    return (
        warehouse.bars.read()
        .join(outcomes, bars.BAR_KEY, "left")
        .fillna("kept", ["outcome"])
    )


def export_files(
    valid_bars: DataFrame,
    warehouse: Warehouse,
    end: date,
    start: date = rules.HISTORY_START,
) -> DataFrame:
    """Overwrite the CSV export with bars from `start` (inclusive) to `end` (exclusive), and read it back."""
    export_dir = warehouse.path("export/bars")
    bar_csv.write_export(bars.between(valid_bars, start, end), export_dir)
    return bar_csv.read_export(warehouse.spark, export_dir)
