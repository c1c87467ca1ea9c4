"""Arithmetic on timezone-naive UTC timestamps. Casting them directly would apply the session time zone."""

from __future__ import annotations

from pyspark.sql import Column

from barflow.functions import as_column


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")
