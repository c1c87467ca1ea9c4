"""Job that downloads the price history of every watchlist symbol."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame

from barflow import rules
from barflow.scratch import materialize
from barflow.sources import bar_csv
from barflow.sources.services import MarketData, RetryPolicy
from barflow.sources.warehouse import Warehouse


def download_bars(
    watchlists: DataFrame,
    client: MarketData,
    fetched_at: datetime,
    warehouse: Warehouse,
    parallelism: int | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch each watchlist symbol once, persist the raw responses and write one cleaned CSV file per symbol.

    Requests run on the executors in `parallelism` tasks, by default one per core. Raw responses are stored as a
    ``bar_files`` input under ``downloads/``, ready for a refresh. A symbol that is unknown or exhausts its retries
    keeps its existing file and does not fail the job. Returns one row per symbol with its ``status``.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for symbol in batch["symbol"]:
                csv_text, error = None, None
                try:
                    csv_text = retry.call(
                        client.daily_bars_csv,
                        symbol,
                        rules.HISTORY_START,
                        fetched_at.date(),
                    )
                except OSError as exc:
                    error = repr(exc)
                yield pd.DataFrame(
                    [{"symbol": symbol, "csv_text": csv_text, "error": error}]
                )

    num_partitions = parallelism or warehouse.spark.sparkContext.defaultParallelism
    symbols = (
        watchlists.select("symbol").distinct().repartition(num_partitions, "symbol")
    )
    responses = symbols.mapInPandas(
        fetch_partition, "symbol string, csv_text string, error string"
    ).selectExpr(
        f"xxhash64(symbol, '{fetched_at}') AS file_id",
        "symbol || '.csv' AS file_name",
        f"TIMESTAMP_NTZ '{fetched_at}' AS fetched_at",
        "csv_text",
        "error",
        "CASE WHEN error IS NOT NULL THEN 'failed' WHEN csv_text IS NULL THEN 'unknown_symbol' END AS failure",
    )
    files = warehouse.publish("downloads/bar_files.parquet", responses)
    lines = materialize(bar_csv.parse_lines(files))
    bar_csv.write_export(
        bar_csv.get_latest_valid_bars(lines),
        warehouse.path("downloads/csv"),
        keep_others=True,
    )
    file_audit = bar_csv.audit_files(lines).join(files, "file_id")
    return file_audit.selectExpr(
        "symbol",
        "coalesce(failure, file_status) AS status",
        "n_kept AS n_bars",
        "first_date",
        "last_date",
        "error",
    )


def require_complete(statuses: DataFrame) -> None:
    """Raise `ConnectionError` if a `download_bars` result has any failed symbol or no bars at all."""
    failed_count, fetched_count = statuses.selectExpr(
        "count_if(status = 'failed')", "count_if(n_bars > 0)"
    ).first()
    if failed_count or not fetched_count:
        raise ConnectionError(
            f"{fetched_count} symbols were downloaded and {failed_count} failed"
        )
