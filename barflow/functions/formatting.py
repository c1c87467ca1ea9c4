"""Half-even decimal rounding of doubles based on their exact binary value.

Spark's ``round``, ``bround`` and ``format_string`` use a double's shortest decimal representation instead. They
round 2.675 to 2.68 although the double is below 2.675, which does not match logs written by C or Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions import as_column

# Multiplier for splitting a double into high and low parts whose products are exact (Dekker, 1971).
_VELTKAMP_FACTOR = 2.0**27 + 1


def _scale_and_round(value: Column, places: int) -> Column:
    """Round the exact product of `value` and ``10 ** places`` to the nearest integer."""
    if places == 0:
        return F.rint(value)
    scale = 10.0**places
    product = value * scale
    split_product = value * _VELTKAMP_FACTOR
    high_part = split_product - (split_product - value)
    product_error = (high_part * scale - product) + (value - high_part) * scale
    is_apparent_tie = F.abs(product - F.rint(product)) == 0.5
    return F.rint(
        F.when(is_apparent_tie, product + F.signum(product_error) * 0.5).otherwise(
            product
        )
    )


def round_exact(value: Column | str, places: int) -> Column:
    """Round `value` to `places` decimal places."""
    return _scale_and_round(as_column(value), places) / 10.0**places


def fixed_point(value: Column | str, places: int, thousands: bool = False) -> Column:
    """Format `value` with `places` decimal places. Negative values keep their sign even when rounded to zero."""
    value = as_column(value)
    digits = F.format_string(
        f"%{',' if thousands else ''}.{places}f", round_exact(F.abs(value), places)
    )
    sign = F.when(value.cast("string").startswith("-"), "-").otherwise("")
    return F.concat(sign, F.regexp_replace(digits, "Infinity", "inf"))
