"""Rounding, ratios and equal-width bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    least,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from siftwell.functions.columns import nan_to_null

DEFAULT_BINS = 30


def round_half_even(number: Column, digits: int = 0) -> Column:
    """Round half to even in double precision, matching NumPy and pandas.

    Spark's ``round`` and ``bround`` use the decimal representation instead, which changes some
    prices by a cent.
    """
    scale = float(10**digits)
    return rint(number * scale) / scale


def convert_currency(amount: Column, rate: float) -> Column:
    """Convert an amount at a fixed exchange rate and round to two decimals. NaN becomes null."""
    return round_half_even(nan_to_null(amount) * rate, 2)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def bin_range(value: Column) -> Column:
    """Aggregate the min and max into a ``(lo, hi)`` struct, widened by 0.5 on each side if they are equal."""
    lo, hi = F.min(value), F.max(value)
    margin = when(lo == hi, 0.5).otherwise(0.0)
    return struct((lo - margin).alias("lo"), (hi + margin).alias("hi"))


def bin_index(value: Column, bounds: Column, bins: int) -> Column:
    """Return the value's zero-based equal-width bin within ``bounds``. The last bin includes its upper edge."""
    index = floor((value - bounds["lo"]) * bins / (bounds["hi"] - bounds["lo"]))
    return when(value.isNotNull(), least(index, lit(bins - 1)))


def bin_lower_edge(index: Column, bounds: Column, bins: int) -> Column:
    """Return the lower edge of a bin assigned by :func:`bin_index`."""
    return bounds["lo"] + index * (bounds["hi"] - bounds["lo"]) / bins


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has at least two distinct values. Variance is unreliable here due to rounding error."""
    return F.min(value) < F.max(value)
