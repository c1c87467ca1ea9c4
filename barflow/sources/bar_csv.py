"""Read and write daily bars as CSV, one file per symbol.

Downloads vary in column order, header case and number of header lines, and some are truncated or contain error
pages. Each file is therefore parsed using its own header, and every line is accounted for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import rules
from barflow.columns import OHLCV, PRICES
from barflow.functions.arithmetic import finite_positive
from barflow.functions.parsing import leading_date, plain_decimal, whole_number
from barflow.operators.partitioning import ensure_min_parallelism
from barflow.operators.versions import get_latest_records

# Maps CSV header names to bar columns, in export order.
CSV_COLUMNS = {
    "Date": "bar_date",
    "Close": "close_price",
    "High": "high_price",
    "Low": "low_price",
    "Open": "open_price",
    "Volume": "volume",
}
_EXPORT_SCHEMA = "Date date, Close double, High double, Low double, Open double, Volume bigint, symbol string"


def read_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's CSV files as ``bar_files`` rows, using the modification time as ``fetched_at``.

    Files are either named ``<symbol>.csv`` or stored in the ``symbol=<symbol>`` partitions from `write_export`.
    """
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    partition_symbol = "url_decode(replace(regexp_substr(path, '(?<=/symbol=)[^/]+(?=/[^/]+$)'), '+', '%2B'))"
    return files.selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        f"coalesce({partition_symbol} || '.csv', substring_index(path, '/', -1)) AS file_name",
        "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz)) AS fetched_at",
        "CAST(content AS string) AS csv_text",
    )


def _with_column_positions(files: DataFrame) -> DataFrame:
    """Split each file into lines and add each OHLCV column's header position, or 0 if it is missing."""
    split_files = files.select(
        "file_id",
        F.regexp_replace("file_name", r"\.csv\z", "").alias("symbol"),
        "fetched_at",
        F.expr("coalesce(csv_text, '') = '' AS is_empty"),
        F.split("csv_text", r"\r?\n").alias("lines"),
    ).selectExpr("*", "split(lower(lines[0]), ',') AS header")
    positions = [
        f"array_position(slice(header, 2, size(header)), '{header.lower()}') AS {column}_at"
        for header, column in CSV_COLUMNS.items()
        if column in OHLCV
    ]
    has_all_columns = " AND ".join(f"{column}_at > 0" for column in OHLCV)
    return split_files.selectExpr(
        "*", "size(header) AS n_fields", *positions, f"{has_all_columns} AS has_header"
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse files into one row per data line. A file with no data lines yields one row with a null ``line_no``.

    ``reason`` is the rejection reason for the line or file, or null for valid lines. ``in_range`` is false for
    valid lines dated before the history start, or on or after the download date, whose bar is incomplete.

    Materialize the result before filtering it, or Spark re-parses each line for every predicate in the filter.
    """
    lines = _with_column_positions(ensure_min_parallelism(files, "file_id")).selectExpr(
        "* EXCEPT (lines, header)",
        """inline_outer(filter(
               transform(lines, (line, i) -> struct(i + 1 AS line_no, line AS line)),
               it -> has_header AND it.line_no > 1 AND it.line != ''
                     AND substring_index(it.line, ',', 1) NOT IN ('Ticker', 'Date')))""",
    )
    fields = lines.selectExpr("*", "split(line, ',') AS fields").selectExpr(
        "*", *(f"get(fields, CAST({column}_at AS int)) AS {column}" for column in OHLCV)
    )
    typed = fields.withColumns(
        {
            "bar_date": leading_date("line"),
            "volume": whole_number("volume"),
            **{price: plain_decimal(price) for price in PRICES},
        }
    ).withColumn("has_prices", F.least(*map(finite_positive, PRICES)))
    return typed.selectExpr(
        "file_id",
        "symbol",
        "fetched_at",
        "line_no",
        "bar_date",
        *OHLCV,
        """CASE WHEN is_empty THEN 'empty'
                WHEN NOT has_header THEN 'bad_header'
                WHEN line_no IS NULL THEN 'no_data'
                WHEN size(fields) != n_fields THEN 'field_count'
                WHEN bar_date IS NULL THEN 'bad_date'
                WHEN NOT has_prices THEN 'bad_price'
                WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
           END AS reason""",
        "IF(reason IS NULL, NULL, line) AS line",
        f"bar_date >= DATE '{rules.HISTORY_START}' AND bar_date < CAST(fetched_at AS date) AS in_range",
    )


def get_latest_valid_bars(lines: DataFrame) -> DataFrame:
    """Return the latest valid, in-range bar per symbol and date, by fetch time, then file ID, then line number."""
    valid_lines = lines.where("reason IS NULL AND in_range")
    versions = valid_lines.select(
        "symbol", "bar_date", *OHLCV, "file_id", "fetched_at", "line_no"
    )
    return get_latest_records(
        versions, ["symbol", "bar_date"], ["fetched_at", "file_id", "line_no"]
    ).drop("line_no")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines and unusable files with their rejection reasons."""
    return lines.where("reason IS NOT NULL").select(
        "file_id", "symbol", "line_no", "line", "reason"
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Summarize each file's status, date range and counts of invalid, out-of-range and accepted lines."""
    accepted_date = "IF(reason IS NULL AND in_range, bar_date, NULL)"
    is_invalid = "line_no IS NOT NULL AND reason IS NOT NULL"
    return lines.groupBy("file_id", "symbol").agg(
        F.expr(
            f"""coalesce(max(IF(line_no IS NULL, reason, NULL)), IF(bool_or({is_invalid}), 'damaged', 'ok'))
                   AS file_status"""
        ),
        F.expr("count(line_no) AS n_lines"),
        F.expr(f"count_if({is_invalid}) AS n_invalid"),
        F.expr("count_if(reason IS NULL AND NOT in_range) AS n_out_of_range"),
        F.expr(f"count({accepted_date}) AS n_kept"),
        F.expr(f"min({accepted_date}) AS first_date"),
        F.expr(f"max({accepted_date}) AS last_date"),
    )


def write_export(bars: DataFrame, folder: str, keep_others: bool = False) -> None:
    """Write one date-sorted CSV file per symbol under ``symbol=<symbol>/``, with prices in plain decimal notation.

    Overwrites all of `folder` by default. With `keep_others`, overwrites only the partitions present in `bars`.
    """
    formatted_prices = {
        name: F.when(
            F.col(name).between(1e-3, 1e6), F.col(name).cast("string")
        ).otherwise(F.expr(f"format_number({name}, '0.0' || repeat('#', 339))"))
        for name in PRICES
    }
    sorted_bars = (
        bars.repartition("symbol")
        .sortWithinPartitions("symbol", "bar_date")
        .withColumns(formatted_prices)
    )
    export_df = sorted_bars.selectExpr(
        "symbol", *(f"{column} AS {header}" for header, column in CSV_COLUMNS.items())
    )
    writer = export_df.write.partitionBy("symbol").option("maxRecordsPerFile", 0)
    writer.option("partitionOverwriteMode", "dynamic" if keep_others else "static")
    writer.csv(folder, mode="overwrite", header=True)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read bars written by `write_export`, failing fast on malformed records."""
    export_df = spark.read.csv(
        folder, schema=_EXPORT_SCHEMA, header=True, mode="FAILFAST"
    )
    # Spark stores an empty partition value as null.
    return export_df.withColumnsRenamed(CSV_COLUMNS).selectExpr(
        "coalesce(symbol, '') AS symbol", "bar_date", *OHLCV
    )
