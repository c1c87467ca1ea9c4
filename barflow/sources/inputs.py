"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet`` under a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barflow.operators.bars import clean_bars
from barflow.operators.decisions import Book
from barflow.operators.trades import latest_prices
from barflow.session import create_empty_df
from barflow.sources import storage
from barflow.sources.schemas import INPUTS

# No log exists before the first run, so these tables are treated as empty when missing.
OPTIONAL_INPUTS = ("run_log", "log_files")


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, dropping any extra partition columns."""
    path = f"{data_dir}/{table}.parquet"
    if table in OPTIONAL_INPUTS and not storage.exists(spark, path):
        return create_empty_df(spark, INPUTS[table])
    schema = StructType.fromDDL(INPUTS[table])
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, data_dir, table) for table in tables]


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(INPUTS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # File streams require a literal path to be a directory; a single-alternative glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def read_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``daily_bars``, keeping one valid bar per symbol and date."""
    return clean_bars(read_input(spark, data_dir, "daily_bars"))


def read_book(spark: SparkSession, data_dir: str) -> Book:
    """Load the broker tables, watchlists and latest trade prices into a `Book`."""
    return Book(
        accounts=read_input(spark, data_dir, "accounts"),
        watchlists=read_input(spark, data_dir, "watchlists"),
        positions=read_input(spark, data_dir, "open_positions"),
        orders=read_input(spark, data_dir, "broker_orders"),
        prices=latest_prices(read_input(spark, data_dir, "market_trades")),
    )
