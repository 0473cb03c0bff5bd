"""Report text: percentages, money and ISO-8601 run stamps.

``format_number`` rounds exact binary halves to even, the same as Python's
``format(x, '.2f')``, so 0.125 becomes ``0.12``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_text(c: Column | str) -> Column:
    """``12.5`` -> ``12.50%``; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.concat(F.regexp_replace(F.format_number(c, 2), ",", ""), F.lit("%")))


def money_text(c: Column | str) -> Column:
    """``1234567.891`` -> ``$1,234,567.89``; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.concat(F.lit("$"), F.format_number(c, 2)))


def iso_timestamp_text(c: Column | str) -> Column:
    """ISO-8601 text with microseconds, e.g. ``2027-01-10T09:31:00.000000``."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
