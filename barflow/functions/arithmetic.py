"""Arithmetic on prices and amounts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow.functions import as_column


def finite_positive(value: Column | str) -> Column:
    """Check that `value` is finite and positive. Spark sorts NaN above infinity, so the upper bound rejects both."""
    value = as_column(value)
    return value.isNotNull() & (value > 0) & (value < math.inf)


def percent_change(new: Column | str, old: Column | str) -> Column:
    """Return the percentage change from `old` to `new`, or null if `old` is zero."""
    return F.try_divide(as_column(new) - as_column(old), old) * 100


def whole_shares(budget: Column | str, price: Column | str) -> Column:
    """Return the number of whole shares `budget` buys, clamped between 0 and the maximum order quantity (a bigint).

    Flooring the floating-point quotient can overcount: the double 0.1 is slightly more than a tenth, so 1.0 buys
    nine shares, not ten. The remainder is exact, so subtracting it first leaves an exact multiple of the price.
    """
    multiple = as_column(budget) - F.try_mod(budget, price)
    return F.greatest(F.floor(F.rint(F.try_divide(multiple, price))), F.lit(0))
