"""Jobs that ingest uploaded run logs and export the stored log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from barflow.operators import runs
from barflow.scratch import materialize, scope
from barflow.session import run_concurrently
from barflow.sources import run_json
from barflow.sources.warehouse import Warehouse


def ingest_uploads(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the uploaded runs table with all entries from valid files, and quarantine invalid files."""
    with scope(warehouse.spark):
        entries = materialize(run_json.parse_entries(files))
        invalid_files = entries.where("reason IS NOT NULL").select(
            "file_id", "account_id", "reason"
        )
        uploaded_runs, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.publish(
                "uploaded_runs", entries.where("entry_no IS NOT NULL").drop("reason")
            ),
            lambda: warehouse.publish("quarantine/log_files", invalid_files),
        )
    return uploaded_runs


def append_uploads(
    files: DataFrame, warehouse: Warehouse, earlier_log: DataFrame | None = None
) -> DataFrame:
    """Append uploaded runs not already in the stored log or `earlier_log`, and return the combined log."""
    uploaded_runs = ingest_uploads(files, warehouse)
    missing_run_time = uploaded_runs.where("run_time IS NULL").selectExpr(
        "*", "'no_run_time' AS reason"
    )
    new_runs = runs.deduplicate_uploaded_runs(uploaded_runs)
    if earlier_log is not None:
        new_runs = new_runs.join(
            earlier_log.select(*runs.RUN_KEY).distinct(), runs.RUN_KEY, "left_anti"
        )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish("quarantine/log_entries", missing_run_time),
        lambda: warehouse.run_log.append(new_runs),
    )
    return read_combined_log(warehouse, earlier_log)


def read_combined_log(
    warehouse: Warehouse, earlier_log: DataFrame | None = None
) -> DataFrame:
    """Return the union of the warehouse run log (empty if missing) and any externally recorded runs."""
    log = warehouse.run_log.read()
    return (
        log
        if earlier_log is None
        else log.unionByName(earlier_log, allowMissingColumns=True)
    )


def export_json(
    log: DataFrame, warehouse: Warehouse, exported_at: datetime
) -> DataFrame:
    """Serialize the log to JSON and overwrite the ``log_files`` input table under ``export/``."""
    with scope(warehouse.spark):
        return warehouse.publish(
            "export/log_files.parquet", run_json.serialize_per_account(log, exported_at)
        )
