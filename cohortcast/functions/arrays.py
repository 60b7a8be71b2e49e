"""Array expressions: floor lookups over small literal or scalar arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_in(values: Column, x: Column) -> Column:
    """Largest element of ``values`` not above ``x``; null when none (or x is null)."""
    return F.array_max(F.filter(values, lambda v: v <= x))


def int_array(values) -> Column:
    return F.array(*[F.lit(int(v)) for v in values])
