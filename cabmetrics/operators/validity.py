"""Row rules of the trusted layer, and the rows each rule rejects.

A rule is a boolean ``Column``.  ``keep`` drops rows where it is false or
NULL; ``reject`` returns exactly the complement, NULL included, so kept plus
rejected always equals the input.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cabmetrics.config import DEFAULT_RULES, CleaningRules
from cabmetrics.functions.parsing import nan_to_null
from cabmetrics.functions.time import ntz_literal

PICKUP = "pickup_datetime"
DROPOFF = "dropoff_datetime"
DISTANCE = "trip_distance"
FARE = "fare_amount"
PASSENGERS = "passenger_count"


def in_year(ts: str = PICKUP, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Pickup inside the rules' year, written as a range so Parquet can skip row groups."""
    c = F.col(ts)
    return (c >= ntz_literal(rules.year_start)) & (c < ntz_literal(rules.year_end))


def filter_year(df: DataFrame, ts: str = PICKUP, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose pickup falls in the year; a NULL pickup drops out."""
    return df.where(in_year(ts, rules))


def time_order(pickup: str = PICKUP, dropoff: str = DROPOFF) -> Column:
    """Pickup strictly before dropoff."""
    return F.col(pickup) < F.col(dropoff)


def positive_measures(distance: str = DISTANCE, fare: str = FARE) -> Column:
    """Distance and fare both strictly positive."""
    return (F.col(distance) > 0) & (F.col(fare) > 0)


def within_caps(
    distance: str = DISTANCE, fare: str = FARE, rules: CleaningRules = DEFAULT_RULES
) -> Column:
    """Distance and fare strictly under the caps."""
    return (F.col(distance) < F.lit(rules.distance_cap)) & (F.col(fare) < F.lit(rules.fare_cap))


def holds(rule: Column) -> Column:
    """The rule with NULL read as false."""
    return F.coalesce(rule, F.lit(False))


def keep(df: DataFrame, rule: Column) -> DataFrame:
    return df.where(holds(rule))


def reject(df: DataFrame, rule: Column) -> DataFrame:
    """Rows where the rule is false or NULL: the exact complement of ``keep``."""
    return df.where(~holds(rule))


def basic_validity(df: DataFrame) -> DataFrame:
    """Time order and positive measures in one pass, no outlier removal."""
    return keep(df, time_order() & positive_measures())


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows missing any of ``columns``; NaN counts as missing."""
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in columns:
        col = nan_to_null(c) if types[c] in ("double", "float") else F.col(c)
        cond = cond & col.isNotNull()
    return df.where(cond)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each column by its default (zero stays zero)."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()}
    )


def fill_passenger_default(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return fill_defaults(df, {PASSENGERS: rules.passenger_default})


def measures_as_double(df: DataFrame, columns: Iterable[str] = (DISTANCE, FARE)) -> DataFrame:
    """Cast decimal or text measures to double; NaN becomes NULL.

    Decimals and integers cannot hold NaN, so they are only cast.
    """
    types = dict(df.dtypes)

    def as_double(c: str):
        cast = F.col(c).cast("double")
        exact = types[c].startswith("decimal") or types[c] in ("int", "bigint", "smallint", "tinyint")
        return cast if exact else nan_to_null(cast)

    return df.withColumns({c: as_double(c) for c in columns})


def floats_nan_to_null(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every double or float column."""
    return df.withColumns(
        {
            f.name: nan_to_null(f.name)
            for f in df.schema.fields
            if isinstance(f.dataType, (DoubleType, FloatType))
        }
    )
