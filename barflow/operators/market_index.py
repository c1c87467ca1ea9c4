"""Market index operators. Index closes are the account benchmark, and index dates define the trading calendar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.arithmetic import finite_positive
from barflow.operators.versions import get_latest_records


def skipped_sessions(
    df: DataFrame,
    key: str,
    date_col: str,
    index_bars: DataFrame,
    ends: tuple[str, str],
    until: date | None = None,
) -> DataFrame:
    """Summarize trading sessions missing between each key's consecutive dates. `ends` names those two columns.

    If `until` is set, also report sessions between a key's last date and `until`, with a null end column.
    """
    start_col, end_col = ends
    next_date_sql = f"lead({date_col}) OVER (PARTITION BY {key} ORDER BY {date_col})"
    gaps = df.selectExpr(
        key, f"{date_col} AS {start_col}", f"{next_date_sql} AS {end_col}"
    )
    gaps = gaps.withColumn("gap_end", F.coalesce(end_col, F.lit(until)))
    # Bucket the range join by week to limit both the rows per gap and the sessions per join key.
    gap_weeks = gaps.where(f"datediff(gap_end, {start_col}) > 1").selectExpr(
        "*",
        f"explode(sequence(unix_date({start_col} + 1) div 7, unix_date(gap_end - 1) div 7)) AS week",
    )
    sessions = index_bars.selectExpr(
        "bar_date AS session", "unix_date(bar_date) div 7 AS week"
    ).distinct()
    # Safe to broadcast: there is at most one session per calendar day, regardless of data volume.
    missing_sessions = gap_weeks.join(F.broadcast(sessions), "week").where(
        f"session > {start_col} AND session < gap_end"
    )
    return missing_sessions.groupBy(key, start_col, end_col).agg(
        F.min("session").alias("first_missing"),
        F.max("session").alias("last_missing"),
        F.count("*").alias("n_missing"),
    )


def get_valid_closes(index_bars: DataFrame) -> DataFrame:
    """Return the most recently fetched close for each date, provided it is finite and positive."""
    latest = get_latest_records(
        index_bars.select("bar_date", "close_price", "fetched_at"),
        ["bar_date"],
        ["fetched_at"],
    )
    return latest.where(finite_positive("close_price")).drop("fetched_at")


def with_nearest_closes(df: DataFrame, date_col: str, closes: DataFrame) -> DataFrame:
    """Add ``close_up_to`` and ``close_from``, the nearest closes on either side of `date_col`, and ``final_close``.

    Both lookups use a single equi-join to a calendar of closes, which has one row per day regardless of data
    volume and is broadcast. Dates outside the calendar are clamped to its range for the join.
    """
    date_range = closes.agg(
        F.expr("struct(min(bar_date) AS first, max(bar_date) AS last)")
    ).scalar()
    clamped = df.withColumn(
        "calendar_day",
        F.least(F.greatest(date_col, date_range["first"]), date_range["last"]),
    )
    return clamped.join(
        F.broadcast(_build_close_calendar(closes)), "calendar_day", "left"
    ).selectExpr(
        *df.columns,
        f"IF(standing.bar_date <= {date_col}, standing.close_price, NULL) AS close_up_to",
        f"""CASE WHEN standing.bar_date >= {date_col} THEN standing.close_price
                 WHEN upcoming.bar_date >= {date_col} THEN upcoming.close_price END AS close_from""",
        "final_close",
    )


def _build_close_calendar(closes: DataFrame) -> DataFrame:
    """Build a daily calendar spanning `closes`, with the forward-filled (``standing``) and next (``upcoming``) close."""
    sorted_closes = closes.agg(
        F.expr("sort_array(collect_list(struct(bar_date, close_price))) AS closes"),
        F.expr("max_by(close_price, bar_date) AS final_close"),
    )
    close_pairs = sorted_closes.selectExpr(
        "inline(arrays_zip(closes, slice(closes, 2, size(closes)))) AS (standing, upcoming)",
        "final_close",
    )
    end_date_sql = "coalesce(upcoming.bar_date - 1, standing.bar_date)"
    return close_pairs.selectExpr(
        "*", f"explode(sequence(standing.bar_date, {end_date_sql})) AS calendar_day"
    )
