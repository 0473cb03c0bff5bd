"""Turning loosely typed values into typed ones, all as native expressions.

Everything here is a Spark ``Column`` expression: no Python runs per row, so
the parsing stays inside whole-stage code generation.  Failing values become
NULL (the lenient functions) rather than failing the job, except
``strict_timestamp``, which raises under ANSI mode the way a strict load should.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, ASCII digits with an optional decimal
# point, optional exponent.  NaN, thousands separators, units and non-ASCII
# digits do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A zone id: ASCII digits only (leading zeros allowed).
ZONE_ID_PATTERN = r"^[0-9]+\z"
# ISO-like date-time with a space or 'T' between date and time and an
# optional 1-6 digit fraction.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# US month/day/year with hours and minutes.
US_TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so it is 'missing' for every filter, sum and count."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def blank_to_null(c: Column | str) -> Column:
    """Text trimmed of spaces; empty or blank text becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def lenient_double(c: Column | str) -> Column:
    """Any value as a double; unparseable text and NaN become NULL."""
    return nan_to_null(_col(c).try_cast("double"))


def ascii_int_id(c: Column | str) -> Column:
    """Zone id text as an int: trimmed, ASCII digits only, else NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(ZONE_ID_PATTERN), t.try_cast("int"))


def strict_timestamp(c: Column | str) -> Column:
    """Cast to a zone-less timestamp; a malformed value raises under ANSI."""
    return _col(c).cast("timestamp_ntz")


def lenient_timestamp(c: Column | str) -> Column:
    """Cast to a zone-less timestamp; a malformed value becomes NULL."""
    return _col(c).try_cast("timestamp_ntz")


def text_timestamp(c: Column | str) -> Column:
    """Hand-keyed time text as a zone-less timestamp, NULL when it fails.

    Accepted after trimming spaces: ``yyyy-MM-dd HH:mm:ss`` with a space or
    ``T`` separator and an optional 1-6 digit fraction, or
    ``MM/dd/yyyy HH:mm``.  The value must be a real date and time.
    """
    t = blank_to_null(c)
    iso = F.regexp_replace(t, "T", " ")
    us = F.regexp_replace(t, US_TIME_PATTERN, "$3-$1-$2 $4:$5:00")
    return (
        F.when(t.rlike(ISO_TIME_PATTERN), iso.try_cast("timestamp_ntz"))
        .when(t.rlike(US_TIME_PATTERN), us.try_cast("timestamp_ntz"))
    )


def timestamp_in_layout(c: Column | str, layout: str) -> Column:
    """Time text read by a stated layout (Spark's datetime patterns), NULL when it does not fit.

    The text is read as UTC and counted from the epoch, so clock changes of
    the session time zone do not shift it.
    """
    instant = F.try_to_timestamp(F.concat(_col(c), F.lit(" Z")), F.lit(f"{layout} X"))
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def text_number(c: Column | str) -> Column:
    """Hand-keyed number text as a double, NULL when it does not parse."""
    t = blank_to_null(c)
    return F.when(t.rlike(NUMBER_PATTERN), nan_to_null(t.try_cast("double")))


def text_zone_id(c: Column | str) -> Column:
    """Hand-keyed zone id text as an int, NULL when it does not parse."""
    return ascii_int_id(blank_to_null(c))
