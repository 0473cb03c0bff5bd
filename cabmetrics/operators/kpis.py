"""Trip ratios, zone-efficiency KPIs and demand summaries.

Zone KPIs are plain means of per-trip ratios (not ratios of sums), grouped by
whatever keys the caller names.  Aggregations are hash aggregates with a
map-side partial step, so a zone holding a large share of trips is combined
inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.config import DEFAULT_RULES, CleaningRules
from cabmetrics.functions.ratios import fare_per_mile, fare_per_min, speed_mph
from cabmetrics.operators.ranking import average_rank

DURATION = "trip_duration"
RATIO_COLUMNS = ("fare_per_mile", "fare_per_min", "speed_mph")
KPI_COLUMNS = ("avg_fare_per_mile", "avg_fare_per_min", "avg_speed_mph")


def kpi_eligible(
    refined: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    required: Sequence[str] = ("Zone", "Borough"),
) -> DataFrame:
    """Trips usable for zone KPIs: positive measures, more than the minimum
    minutes (exactly the minimum is out), and the grouping attributes present."""
    cond = (
        (F.col("trip_distance") > 0)
        & (F.col("fare_amount") > 0)
        & (F.col(DURATION) > F.lit(rules.min_kpi_minutes))
    )
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return refined.where(F.coalesce(cond, F.lit(False)))


def with_ratios(df: DataFrame) -> DataFrame:
    """Per-trip fare per mile, fare per minute and miles per hour."""
    return df.withColumns(
        {
            "fare_per_mile": fare_per_mile("fare_amount", "trip_distance"),
            "fare_per_min": fare_per_min("fare_amount", DURATION),
            "speed_mph": speed_mph("trip_distance", DURATION),
        }
    )


def efficiency_kpis(
    eligible: DataFrame,
    keys: Sequence[str],
    rank_within: Sequence[str] = (),
    ranks: bool = True,
) -> DataFrame:
    """Per group: trips, mean ratios, and average-tie descending ranks.

    ``rank_within`` names the leading keys inside which ranks restart (for
    example the month); the ranks then run over the rows sharing them.
    """
    kpis = with_ratios(eligible).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("fare_per_mile").alias("avg_fare_per_mile"),
        F.avg("fare_per_min").alias("avg_fare_per_min"),
        F.avg("speed_mph").alias("avg_speed_mph"),
    )
    if not ranks:
        return kpis
    return kpis.withColumns(
        {
            "profitability_rank": average_rank("avg_fare_per_mile", rank_within),
            "efficiency_rank": average_rank("avg_speed_mph", rank_within),
        }
    )


def demand_summary(refined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: trips, mean duration in minutes and mean fare."""
    return refined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg(DURATION).alias("avg_duration_min"),
        F.avg("fare_amount").alias("avg_fare_usd"),
    )


def overall_kpis(zone_kpis: DataFrame) -> DataFrame:
    """Unweighted means over zone rows of the three zone means."""
    return zone_kpis.agg(
        F.count(F.lit(1)).alias("zone_count"),
        *[F.avg(c).alias(c) for c in KPI_COLUMNS],
    )
