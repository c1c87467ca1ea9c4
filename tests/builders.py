"""Builders for small test datasets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.models.settings import ModelSettings
from barflow.operators.series import SLICE_ROWS_SETTING
from barflow.sources import schemas

FIRST_DAY = date(2020, 1, 1)
FETCHED_AT = datetime(2024, 1, 1)
MONDAY = datetime(2024, 7, 1, 13)

# For tests of job persistence and restart behavior, where ensemble size is irrelevant.
SMALL_MODEL_SETTINGS = ModelSettings(forest_trees=10, boosting_trees=6)

# Force small inputs through the large-data code paths: sliced series, multiple range partitions, no broadcast joins.
LARGE_DATA_SETTINGS = {
    SLICE_ROWS_SETTING: "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_bar_rows(
    symbol: str, closes: Sequence[float], fetched_at: datetime = FETCHED_AT
) -> list[tuple]:
    """Build one valid bar per closing price, on consecutive days."""
    return [
        (
            symbol,
            FIRST_DAY + timedelta(n),
            close * 1.001,
            close * 1.01,
            close * 0.98,
            close,
            100 + n % 7,
            fetched_at,
        )
        for n, close in enumerate(map(float, closes))
    ]


def make_bars_df(spark: SparkSession, **closes: Sequence[float]) -> DataFrame:
    return make_df(
        spark,
        schemas.DAILY_BARS,
        [row for item in closes.items() for row in make_bar_rows(*item)],
    )


def make_trending_closes(
    length: int, seed: int = 0, persistence: float = 0.7
) -> np.ndarray:
    """Generate a random walk with autocorrelated AR(1) returns, so that models have a signal to learn."""
    returns = np.random.default_rng(seed).normal(0, 0.01, length)
    for n in range(1, length):
        returns[n] += persistence * returns[n - 1]
    return 100 * np.exp(returns.cumsum())


def make_csv_file(file_id: int, rows: Sequence[tuple], fetched_at: datetime) -> tuple:
    """Build a downloaded CSV file record from one symbol's `make_bar_rows` output."""
    lines = [
        "Date,Open,High,Low,Close,Volume",
        *(",".join(map(str, row[1:7])) for row in rows),
    ]
    return file_id, f"{rows[0][0]}.csv", fetched_at, "\n".join(lines)


def stop(*_arguments, **_options):
    """Simulate a job interruption when patched in place of a step."""
    raise InterruptedError("stopped for the test")
