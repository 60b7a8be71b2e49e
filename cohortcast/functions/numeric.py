"""Null-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become null, so averages and comparisons skip them."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double; null when either side is null or the divisor is 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def round_half_even(c: Column, scale: int = 0) -> Column:
    """Banker's rounding, as Python and pandas round."""
    return F.bround(c, scale)


def parse_decimal(text: Column) -> Column:
    """A decimal number from text after trimming; null unless it is plain digits with an optional sign and point."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))


def parse_bracket_percent(text: Column) -> Column:
    """Rate from a cell such as ``1234.56 (12.34%)`` or ``1234.56（12.34%）``: 0.1234.

    The number is the one inside the first bracket pair, ASCII or full-width,
    ignoring spaces and the percent sign; the sign is kept.
    """
    inner = F.regexp_extract(text, r"[(（]([^)）]*)[)）]", 1)
    cleaned = F.regexp_replace(inner, r"[\s%]", "")
    return F.when(cleaned != "", parse_decimal(cleaned)) / F.lit(100.0)
