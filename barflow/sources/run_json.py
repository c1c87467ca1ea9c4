"""Parse and serialize JSON run logs. Each file is an array of one account's runs, with nested signals and decisions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.partitioning import ensure_min_parallelism
from barflow.operators.series import Series
from barflow.session import create_empty_df
from barflow.sources import schemas, storage

# JSON keys of run and decision objects. Nested arrays and objects are read as strings and parsed separately,
# so a type mismatch affects only that field.
RUN_KEYS = ("run_time", "cash", "portfolio_value", "signals", "trades")
DECISION_KEYS = ("timestamp", "ticker", "signal", "action", "confidence")

# Patterns for a JSON string and for a JSON number that is not in key position.
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"(-?(?>0|[1-9][0-9]*)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?!\s*:)"

# Maximum runs per file, to keep file size bounded as an account's log grows.
RUNS_PER_FILE = 500


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<account_id>/*.json`` files as ``log_files`` rows. The result is empty if `folder` is missing."""
    if not storage.exists(spark, folder):
        return create_empty_df(spark, schemas.LOG_FILES)
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files.selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        "CAST(split_part(path, '/', -2) AS bigint) AS account_id",
        "convert_timezone('UTC', CAST(modificationTime AS timestamp_ntz)) AS uploaded_at",
        "CAST(content AS string) AS json_text",
    )


def _with_runs(files: DataFrame) -> DataFrame:
    """Add ``runs``, which is null unless the text is exactly one JSON array. Non-object elements become null.

    Spark's parser does not distinguish 5 from "5" and reformats numbers, so tokens are first tagged by type:
    strings, including keys, become ``":text"`` and numbers become ``"digits:"``. The parser also ignores content
    after the first value, so the text is wrapped in an array ending in a sentinel it cannot contain: its own hash.
    """
    tagged = F.regexp_replace(
        "json_text", f"{_STRING_PATTERN}|{_NUMBER_PATTERN}", '"$2:$1"'
    )
    sentinel = F.sha2("json_text", 256)
    document = F.concat(
        F.lit("["), tagged, F.lit(',[{":run_time":"'), sentinel, F.lit('"}]]')
    )
    parsed = files.withColumn(
        "framed", _parse_json(document, f"array<array<{_build_struct_ddl(RUN_KEYS)}>>")
    )
    is_well_formed = (F.size("framed") == 2) & (
        F.get(F.get("framed", 1), 0)[":run_time"] == sentinel
    )
    return parsed.select(
        *files.columns, F.when(is_well_formed, F.get("framed", 0)).alias("runs")
    )


def _build_struct_ddl(keys: tuple[str, ...]) -> str:
    return f"struct<{', '.join(f'`:{key}` string' for key in keys)}>"


def _parse_json(text: Column, schema: str) -> Column:
    return F.from_json(text, schema, {"allowSingleQuotes": "false"})


def _decode_string(tagged: Column) -> Column:
    return F.when(tagged.startswith(":"), F.substr(tagged, F.lit(2)))


def _decode_amount(tagged: Column) -> Column:
    """Decode a tagged string or number as a string, preserving the number's original formatting."""
    return F.coalesce(
        _decode_string(tagged),
        F.when(tagged.endswith(":"), F.substring_index(tagged, ":", 1)),
    )


def _decode_signal(entry: Column) -> Column:
    return F.struct(
        _decode_string(entry["key"]).alias("ticker"),
        _decode_string(entry["value"]).alias("trade_signal"),
    )


def _decode_decision(fields: Column) -> Column:
    return F.struct(
        _decode_string(fields[":timestamp"]).alias("decided_at"),
        _decode_string(fields[":ticker"]).alias("ticker"),
        _decode_string(fields[":signal"]).alias("trade_signal"),
        _decode_string(fields[":action"]).alias("action_text"),
        _decode_amount(fields[":confidence"]).try_cast("double").alias("confidence"),
    )


def parse_entries(files: DataFrame) -> DataFrame:
    """Parse files into one run log row per run. A file with no runs yields one row with a null ``entry_no``.

    That row's ``reason`` is the file's rejection reason, or null for an empty array. Amounts may be strings or
    numbers, and all other values must be strings; other types become null. Duplicate keys use the last value.
    """
    validated = _with_runs(ensure_min_parallelism(files, "file_id")).selectExpr(
        "*",
        """CASE WHEN coalesce(json_text, '') = '' THEN 'empty'
                WHEN runs IS NULL OR exists(runs, run -> run IS NULL) THEN 'not_an_array_of_objects'
           END AS reason""",
    )
    entries = validated.selectExpr(
        "file_id",
        "account_id",
        "reason",
        "posexplode_outer(IF(reason IS NULL, runs, NULL)) AS (place, run)",
    )
    run = F.col("run")
    decisions = F.transform(
        _parse_json(run[":trades"], "array<string>"),
        lambda x: _parse_json(x, _build_struct_ddl(DECISION_KEYS)),
    )
    return entries.select(
        "file_id",
        (F.col("place") + 1).alias("entry_no"),
        "account_id",
        _decode_string(run[":run_time"]).alias("run_time"),
        _decode_amount(run[":cash"]).alias("cash"),
        _decode_amount(run[":portfolio_value"]).alias("portfolio_value"),
        F.transform(
            F.map_entries(_parse_json(run[":signals"], "map<string, string>")),
            _decode_signal,
        ).alias("signals"),
        F.transform(decisions, _decode_decision).alias("trades"),
        "reason",
    )


def _with_json_entry(runs: DataFrame) -> DataFrame:
    """Serialize each run to JSON in ``entry``. Map keys must be unique, so only a ticker's first signal is kept."""
    with_valid_signals = runs.selectExpr(
        "*", "filter(signals, it -> it.ticker IS NOT NULL) AS named"
    )
    return with_valid_signals.selectExpr(
        "* EXCEPT (signals, trades, named)",
        """to_json(struct(
               run_time, cash, portfolio_value,
               map_from_entries(IF(size(array_distinct(named.ticker)) = size(named), named,
                   filter(named, (it, i) -> array_position(named.ticker, it.ticker) = i + 1))) AS signals,
               transform(trades, it -> struct(it.decided_at AS timestamp, it.ticker AS ticker,
                   it.trade_signal AS signal, it.action_text AS action, it.confidence AS confidence)) AS trades
           )) AS entry""",
    )


def _to_log_files(documents: DataFrame, uploaded_at: datetime) -> DataFrame:
    return documents.selectExpr(
        "run_id AS file_id",
        "account_id",
        f"TIMESTAMP_NTZ '{uploaded_at.isoformat()}' AS uploaded_at",
        "concat('[', entry, ']') AS json_text",
    )


def serialize_per_run(runs: DataFrame, uploaded_at: datetime) -> DataFrame:
    """Serialize each run as a separate ``log_files`` row."""
    return _to_log_files(_with_json_entry(runs), uploaded_at)


def serialize_per_account(runs: DataFrame, uploaded_at: datetime) -> DataFrame:
    """Serialize each account's runs, in time order, into ``log_files`` rows of at most `RUNS_PER_FILE` runs."""
    entries = _with_json_entry(runs).select("account_id", "run_time", "run_id", "entry")
    numbered = Series.of(entries, ["account_id"], ["run_time", "run_id"]).rows
    documents = numbered.groupBy(
        "account_id", F.expr(f"(row_no - 1) div {RUNS_PER_FILE}")
    ).agg(
        F.expr("min(run_id) AS run_id"),
        F.expr(
            "array_join(sort_array(collect_list(struct(row_no, entry))).entry, ',') AS entry"
        ),
    )
    return _to_log_files(documents, uploaded_at)
