"""Queries that ingest, clean, audit and export daily bars."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.columns import OHLCV
from barflow.jobs import bars as jobs
from barflow.operators import bars
from barflow.plans import AS_OF
from barflow.scratch import materialize
from barflow.sources import bar_csv
from barflow.sources.inputs import read_clean_bars, read_input
from barflow.sources.warehouse import Warehouse


def ingest_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV downloads and return the bars, deduplicated by symbol and date.

    The latest download takes precedence. Invalid lines and files are quarantined instead of failing the load.
    """
    bars_df = jobs.ingest_files(
        read_input(spark, data_dir, "bar_files"), Warehouse.temporary(spark)
    )
    return bars_df.select(*bars.BAR_KEY, *OHLCV, "file_id", "fetched_at")


def bar_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per CSV download, with its status and line counts by outcome.

    Use this to identify downloads that need to be retried.
    """
    return bar_csv.audit_files(
        bar_csv.parse_lines(read_input(spark, data_dir, "bar_files"))
    )


def rejected_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines and files rejected during CSV ingestion, with the rejection reason."""
    return bar_csv.rejected_lines(
        materialize(bar_csv.parse_lines(read_input(spark, data_dir, "bar_files")))
    )


def clean_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each downloaded bar, if it passes validation.

    All features are derived from these rows. Invalid bars are quarantined.
    """
    return jobs.clean_history(
        read_input(spark, data_dir, "daily_bars"), Warehouse.temporary(spark)
    ).drop("file_id")


def refresh_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV downloads into the stored bars and return the result.

    The ``outcome`` column indicates whether each bar was kept, inserted, revised or confirmed unchanged.
    """
    warehouse = Warehouse.temporary(spark)
    jobs.clean_history(read_input(spark, data_dir, "daily_bars"), warehouse)
    return jobs.refresh_history(
        read_input(spark, data_dir, "bar_files"), warehouse
    ).drop("file_id")


def export_bar_files(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the clean bars before the `as_of` date to per-symbol CSV files and read them back.

    The export is intended for tools that cannot read Parquet.
    """
    return jobs.export_files(
        read_clean_bars(spark, data_dir), Warehouse.temporary(spark), as_of.date()
    )


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, superseded, invalid, flat and inconsistent bars per symbol.

    Use this to diagnose why a symbol has few or no feature rows.
    """
    return bars.quality_audit(read_input(spark, data_dir, "daily_bars"))


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per range of consecutive market sessions in which a symbol has no clean bar.

    Windows are row-based rather than date-based, so each gap silently extends their lookback period.
    """
    return bars.find_missing_sessions(
        read_clean_bars(spark, data_dir), read_input(spark, data_dir, "index_bars")
    )


def most_liquid_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five symbols by dollar volume for each month, as watchlist candidates."""
    return bars.most_liquid(read_clean_bars(spark, data_dir))
