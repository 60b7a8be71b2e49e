"""Date and time expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def as_date_col(value) -> Column:
    """A date literal from a date or ISO text, or a Column passed through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def local_date(ts: Column | str, offset_hours: int = config.LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Local calendar date of a zone-less UTC timestamp."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(offset_hours), F.col(ts) if isinstance(ts, str) else ts))


def local_day_bounds(start: _dt.date, end: _dt.date, offset_hours: int = config.LOCAL_UTC_OFFSET_HOURS):
    """Half-open UTC timestamp bounds of the local dates ``start``..``end`` inclusive.

    Filtering the raw timestamp (rather than a derived date) lets the predicate
    reach the Parquet scan.
    """
    lo = _dt.datetime.combine(start, _dt.time()) - _dt.timedelta(hours=offset_hours)
    hi = _dt.datetime.combine(end + _dt.timedelta(days=1), _dt.time()) - _dt.timedelta(hours=offset_hours)
    return lo, hi


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (zone-less timestamps)."""
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start,
                            F.col(end) if isinstance(end, str) else end)


def whole_units(elapsed_us: Column, unit_micros: int) -> Column:
    """Whole elapsed units (floor); ``age <= k`` then means ``end < start + (k+1) units``."""
    return F.floor(elapsed_us / F.lit(unit_micros)).cast("long")


def yyyymmdd(d: Column | str) -> Column:
    """Integer yyyyMMdd of a date."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def parse_yyyymmdd(text: Column) -> Column:
    """Date from ``yyyyMMdd`` text (or an int cast to text); null when it does not parse."""
    t = text.cast("string")
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def parse_iso_date(text: Column) -> Column:
    """Date from ``yyyy-MM-dd`` text; null when it does not parse."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
