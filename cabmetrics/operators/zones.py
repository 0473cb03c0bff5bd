"""Attaching zone attributes to trips, and checks on the zone lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.config import DEFAULT_RULES, CleaningRules

ZONE_COLUMNS = ("LocationID", "Borough", "Zone", "service_zone")


class LookupError_(ValueError):
    """The zone lookup breaks its key rules (missing or repeated ids)."""


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A bigger table is left
    to a shuffle join, where adaptive execution can still split skewed keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def validate_lookup_ids(zones: DataFrame) -> None:
    """Fail if a LocationID is NULL or appears twice (one small aggregate)."""
    row = zones.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("LocationID").alias("present"),
        F.count_distinct("LocationID").alias("distinct"),
    ).first()
    if row["present"] != row["rows"]:
        raise LookupError_(f"{row['rows'] - row['present']} zone rows have no LocationID")
    if row["distinct"] != row["present"]:
        raise LookupError_(f"{row['present'] - row['distinct']} LocationID values are repeated")


def checked_lookup(zones: DataFrame) -> DataFrame:
    """The lookup, after failing if an id is missing or repeated (a repeat would multiply trips)."""
    validate_lookup_ids(zones)
    return zones


def attach_zones(
    trips: DataFrame,
    zones: DataFrame,
    key: Column,
    rules: CleaningRules = DEFAULT_RULES,
    prefix: str = "",
    columns: tuple[str, ...] = ZONE_COLUMNS,
) -> DataFrame:
    """Left join of trips to zones on ``key == LocationID``.

    Every trip survives; a NULL or unmatched key leaves the zone columns NULL.
    The lookup is broadcast when its size is within the rules' bound, so the
    trip side is never shuffled and a hot pickup zone causes no skew.
    ``prefix`` renames the attached columns (for a second, dropoff join).
    """
    z = zones.select(*[F.col(c).alias(prefix + c) for c in columns])
    z = bounded_broadcast(z, rules.max_broadcast_rows)
    key_name = f"__{prefix}zone_key"
    joined = trips.withColumn(key_name, key).join(
        z, F.col(key_name) == z[prefix + "LocationID"], "left"
    )
    return joined.drop(key_name)
