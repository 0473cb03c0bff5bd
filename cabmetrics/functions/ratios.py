"""Per-trip ratios and percentage shares; a zero denominator gives NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fare_per_mile(fare: Column | str, miles: Column | str) -> Column:
    return F.try_divide(_col(fare), _col(miles))


def fare_per_min(fare: Column | str, minutes: Column | str) -> Column:
    return F.try_divide(_col(fare), _col(minutes))


def speed_mph(miles: Column | str, minutes: Column | str) -> Column:
    return F.try_divide(_col(miles), _col(minutes) / F.lit(60.0))


def percent_removed(before: Column | str, after: Column | str) -> Column:
    """(before - after) / before * 100 as a double; NULL when before is 0."""
    b = _col(before).cast("double")
    a = _col(after).cast("double")
    return F.try_divide(b - a, b) * F.lit(100.0)


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """part / whole * 100 as a double; NULL when whole is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)
