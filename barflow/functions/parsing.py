"""Strict parsers for numeric and date strings. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions import as_column

# Optional minus, digits, optional fraction: no whitespace, exponents, currency symbols or separators.
PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"


def plain_decimal(text: Column | str, as_type: str = "double") -> Column:
    """Cast `text` to `as_type` if the entire string matches `PLAIN_DECIMAL`."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{PLAIN_DECIMAL}\z"), text.try_cast(as_type))


def positive_decimal(text: Column | str, as_type: str = "double") -> Column:
    """Parse like `plain_decimal`, but return null unless the number is positive."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A(?=[0.]*[1-9]){PLAIN_DECIMAL}\z"), text.try_cast(as_type)
    )


def extract_number(text: Column | str, pattern: str, as_type: str) -> Column:
    """Extract the first capture group of `pattern` and cast it to `as_type`."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast(as_type)


def whole_number(text: Column | str) -> Column:
    """Parse an integer-valued decimal string, such as ``12`` or ``12.0``, as a bigint."""
    return extract_number(text, r"\A(-?[0-9]+)(?:\.0+)?\z", "bigint")


def leading_date(text: Column | str) -> Column:
    """Parse the first ten characters of `text` as a valid ``yyyy-MM-dd`` date."""
    prefix = F.substring(text, 1, 10)
    return F.when(
        prefix.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), prefix.try_cast("date")
    )
