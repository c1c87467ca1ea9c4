"""Queries that ingest, parse and audit the run log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs import logs as jobs
from barflow.operators import runs
from barflow.plans import AS_OF
from barflow.sources.inputs import read_input, read_inputs
from barflow.sources.warehouse import Warehouse


def ingest_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded JSON logs and return one summary row per run.

    The job stores the runs with their nested arrays and quarantines files that are not valid arrays of objects.
    """
    files_df = read_input(spark, data_dir, "log_files")
    return runs.summarize_uploads(
        jobs.ingest_uploads(files_df, Warehouse.temporary(spark))
    )


def append_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uploads to the run log and return the deduplicated runs with their origin."""
    files_df, run_log_df = read_inputs(spark, data_dir, "log_files", "run_log")
    return runs.get_run_origins(
        jobs.append_uploads(files_df, Warehouse.temporary(spark), run_log_df)
    )


def export_run_logs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export each account's run log as JSON files that can be re-ingested."""
    return jobs.export_json(
        read_input(spark, data_dir, "run_log"), Warehouse.temporary(spark), as_of
    )


def parse_logged_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logged decision, with the numeric values in its action text parsed into columns."""
    return runs.parse_actions(read_input(spark, data_dir, "run_log")).drop("run_time")


def trading_rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekend runs, duplicate daily runs, and runs with low-confidence buys or negative cash."""
    return runs.find_rule_breaches(read_input(spark, data_dir, "run_log"))
