"""The raw, trusted and refined layers.

raw      one year of trips, all columns unchanged, repeats kept
trusted  raw trips cleaned by the ordered rules, with pickup-zone attributes
refined  trusted trips plus hour, weekday, fractional minutes and time band

Rule order matters because the outlier fences are data dependent: distance
fences are fitted on the rows left after rules 1-2, fare fences on the rows
left after the distance fences.  The fences are fitted with small jobs that
read only the columns they need, and then applied as literal predicates, so
the final trusted plan is a single scan-filter-broadcast-join stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.config import DEFAULT_RULES, CleaningRules
from cabmetrics.functions.parsing import ascii_int_id
from cabmetrics.functions.time import duration_minutes, pickup_hour, time_band, weekday_name
from cabmetrics.operators import validity as V
from cabmetrics.operators.outliers import Fences, few_values, fences_from_histogram
from cabmetrics.operators.zones import ZONE_COLUMNS, attach_zones


@dataclass(frozen=True)
class CleanedTrips:
    """The result of the ordered rules, before and after the zone join."""

    validated: DataFrame  # after rules 1-2 (time order, positive measures)
    after_distance: DataFrame  # after rule 3 (distance fences)
    cleaned: DataFrame  # after rules 1-6, before zones are attached
    trusted: DataFrame  # cleaned rows with zone attributes
    distance_fences: Fences
    fare_fences: Fences
    # Raw rows removed by rule 1 (time order) and rule 2 (positive measures).
    rule_rejects: dict[str, int]

    @property
    def fences(self) -> list[Fences]:
        return [self.distance_fences, self.fare_fences]

    def kept(self, rules: CleaningRules = DEFAULT_RULES) -> Column:
        """Predicate over raw rows with double measures: the row survives rules 1-6."""
        return V.holds(
            V.time_order()
            & V.positive_measures()
            & self.distance_fences.keeps()
            & self.fare_fences.keeps()
            & V.within_caps(rules=rules)
        )


def raw_year(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips picked up inside the rules' year; NULL pickups drop out."""
    return V.filter_year(trips, V.PICKUP, rules)


def rename_aliases(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Rename driver-side names to the plain ones; a table holding both is an error."""
    present = set(df.columns)
    clash = [f"{a}/{p}" for a, p in aliases.items() if a in present and p in present]
    if clash:
        raise ValueError(f"both a driver-side name and its plain name are present: {clash}")
    return df.withColumnsRenamed({a: p for a, p in aliases.items() if a in present})


def clean_trips(
    raw: DataFrame,
    zones: DataFrame,
    zone_key: Column | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    exact: bool = True,
) -> CleanedTrips:
    """Apply the ordered trusted-layer rules to raw rows and attach zones.

    1. pickup before dropoff; 2. positive distance and fare; 3. distance
    inside its fences; 4. fare inside its fences (fitted after 3);
    5. missing passenger count becomes the default; 6. distance and fare
    under the caps.  A NULL fails every test.  Measures become doubles.
    ``zone_key`` is the pickup id expression to join on; by default the
    ``pickup_location_id`` text read as ASCII digits.
    """
    typed = V.measures_as_double(raw)
    validated = V.keep(typed, V.time_order() & V.positive_measures())
    distance, fare, rejects = _fit(typed, rules, exact)
    after_distance = validated.where(distance.keeps())
    after_fare = after_distance.where(fare.keeps())
    filled = V.fill_passenger_default(after_fare, rules)
    cleaned = V.keep(filled, V.within_caps(rules=rules))
    key = ascii_int_id("pickup_location_id") if zone_key is None else zone_key
    trusted = attach_zones(cleaned, zones, key, rules)
    return CleanedTrips(validated, after_distance, cleaned, trusted, distance, fare, rejects)


MEASURES = (V.DISTANCE, V.FARE)
#: Grid steps per factor of e; a measure moves by a quarter of a percent at most.
GRID_STEPS = 200


def _rule_stage() -> Column:
    """1 where rule 1 fails, 2 where rule 2 fails, 0 for rows that pass both."""
    return (
        F.when(~V.holds(V.time_order()), F.lit(1))
        .when(~V.holds(V.positive_measures()), F.lit(2))
        .otherwise(F.lit(0))
    )


def _on_grid(measure: Column) -> Column:
    """A positive measure moved to the nearest step of a logarithmic grid."""
    return F.exp(F.round(F.ln(measure) * GRID_STEPS) / GRID_STEPS)


def _fit(typed: DataFrame, rules: CleaningRules, exact: bool) -> tuple[Fences, Fences, dict[str, int]]:
    """Both fences and the rule 1-2 reject counts from one scan of the raw rows.

    The scan builds a histogram of (stage, distance, fare) with counts, where
    rejected rows carry no measures and so collapse into one row per stage.
    The reject counts and both chained fences are then read off the cached
    histogram.  Unless ``exact``, the measures are first moved to a grid, so
    the histogram stays small however many distinct values there are.
    """
    stage = _rule_stage()
    value = F.col if exact else lambda c: _on_grid(F.col(c))
    hist = (
        typed.select(stage.alias("__stage"), *[F.when(stage == 0, value(c)).alias(c) for c in MEASURES])
        .groupBy("__stage", *MEASURES)
        .agg(F.count(F.lit(1)).alias("__w"))
        .persist()
    )
    try:
        few = few_values(hist)
        valid = F.col("__stage") == 0
        rejects = tuple(
            F.coalesce(F.sum(F.when(F.col("__stage") == code, F.col("__w"))), F.lit(0)).alias(name)
            for code, name in ((1, "time_order"), (2, "positive"))
        )
        # The distance fences and the reject counts come from one pass over the histogram.
        distance, row = fences_from_histogram(hist, V.DISTANCE, rules, few, where=valid, extra=rejects)
        fare, _ = fences_from_histogram(hist.where(valid & distance.keeps()), V.FARE, rules, few)
    finally:
        hist.unpersist()
    return distance, fare, {"time_order": int(row["time_order"]), "positive": int(row["positive"])}


def refine(trusted: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add hour, weekday name, fractional trip minutes and time band; no rows change."""
    hour = pickup_hour(V.PICKUP)
    return trusted.withColumns(
        {
            "hour": hour,
            "day_of_week": weekday_name(V.PICKUP),
            "trip_duration": duration_minutes(V.PICKUP, V.DROPOFF),
            "time_band": time_band(hour, rules),
        }
    )


def trusted_columns(raw: DataFrame) -> list[str]:
    """Column order of the trusted layer: the source columns, then the zone's."""
    return list(raw.columns) + [c for c in ZONE_COLUMNS if c not in raw.columns]


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in columns])
