"""Time features of a trip: hour, weekday name, duration and time band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabmetrics.config import DEFAULT_RULES, CleaningRules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pickup_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 of a zone-less timestamp, as stored."""
    return F.hour(_col(ts))


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(_col(ts), "EEEE")


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from start to end, microseconds kept.

    On zone-less timestamps the difference is wall-clock time, whatever the
    session time zone.
    """
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a Python ``datetime``, whatever the session zone.

    A plain ``F.lit(datetime)`` becomes a zoned timestamp through the Python
    process's zone; going through text keeps the wall-clock value exactly.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    """The zone-less timestamp truncated to its hour (no zone conversion)."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def second_start(ts: Column | str) -> Column:
    """The zone-less timestamp with its fraction of a second dropped."""
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
    )


def time_band(hour: Column | str, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Label an hour with its band; hours outside every band get the fallback."""
    h = _col(hour)
    expr = None
    for label, first, stop in rules.time_bands:
        cond = (h >= first) & (h < stop)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(rules.fallback_band)
    return expr.otherwise(F.lit(rules.fallback_band))
