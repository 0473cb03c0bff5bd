"""Demand and zone-efficiency reports over the refined trips.

All of these aggregate first (partial aggregation absorbs hot zones) and only
then apply windows, which therefore run over small grouped results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmetrics.config import DEFAULT_RULES, CleaningRules
from cabmetrics.functions.parsing import ascii_int_id
from cabmetrics.functions.ratios import percent_of
from cabmetrics.operators.kpis import (
    KPI_COLUMNS,
    demand_summary,
    efficiency_kpis,
    kpi_eligible,
    overall_kpis as overall_of,
    with_ratios,
)
from cabmetrics.operators.positions import with_rows_below
from cabmetrics.operators.quality import money_sum
from cabmetrics.operators.ranking import average_rank, top_k
from cabmetrics.operators.zones import attach_zones
from cabmetrics.plans.context import TripContext
from cabmetrics.plans.output import persist_table

ZONE_KPI_COLUMNS = ["trip_count", *KPI_COLUMNS, "profitability_rank", "efficiency_rank"]


def zone_efficiency(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per (Zone, Borough): trips, mean fare per mile and minute, mean speed, ranks."""
    return TripContext(spark, tables_dir, rules).zone_efficiency.select("Zone", "Borough", *ZONE_KPI_COLUMNS)


def top_profitable_zones(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The ten zone rows with the highest mean fare per mile; ties by Zone, Borough."""
    return TripContext(spark, tables_dir, rules).top_zones().select(
        "Zone", "Borough", *ZONE_KPI_COLUMNS, F.col("position").cast("int")
    )


def top_zones_brief(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Name, borough, mean fare per mile and trips of the ten most profitable zones."""
    return top_profitable_zones(spark, tables_dir, rules).select(
        "Zone", "Borough", "avg_fare_per_mile", "trip_count", "position"
    )


def overall_kpis(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Unweighted means over zone rows of the three zone means."""
    return overall_of(TripContext(spark, tables_dir, rules).zone_efficiency)


def zone_kpis_by_location_id(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Zone KPIs per lookup id, so ids sharing a name stay apart."""
    ctx = TripContext(spark, tables_dir, rules)
    eligible = kpi_eligible(ctx.refined, rules, required=("LocationID",))
    return efficiency_kpis(eligible, ["LocationID", "Zone", "Borough"]).select(
        "LocationID", "Zone", "Borough", *ZONE_KPI_COLUMNS
    )


def borough_kpis(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Efficiency KPIs per pickup borough."""
    ctx = TripContext(spark, tables_dir, rules)
    eligible = kpi_eligible(ctx.refined, rules, required=("Borough",))
    return efficiency_kpis(eligible, ["Borough"]).select("Borough", *ZONE_KPI_COLUMNS)


def service_zone_kpis(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Efficiency KPIs per service zone of the pickup."""
    ctx = TripContext(spark, tables_dir, rules)
    eligible = kpi_eligible(ctx.refined, rules, required=("service_zone",))
    return efficiency_kpis(eligible, ["service_zone"]).select("service_zone", *ZONE_KPI_COLUMNS)


def zone_efficiency_by_band(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Zone KPIs within each time band, ranked among the band's zones."""
    ctx = TripContext(spark, tables_dir, rules)
    return efficiency_kpis(ctx.eligible, ["time_band", "Zone", "Borough"], rank_within=["time_band"]).select(
        "time_band", "Zone", "Borough", *ZONE_KPI_COLUMNS
    )


def monthly_kpis(ctx: TripContext) -> DataFrame:
    eligible = ctx.eligible.withColumn("month", F.month("pickup_datetime"))
    kpis = efficiency_kpis(eligible, ["month", "Zone", "Borough"], ranks=False)
    return kpis.withColumn("profitability_rank", average_rank("avg_fare_per_mile", ["month"]))


def monthly_zone_kpis(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Zone KPIs per pickup month, ranked by fare per mile within the month."""
    ctx = TripContext(spark, tables_dir, rules)
    return monthly_kpis(ctx).select(
        F.col("month").cast("int"), "Zone", "Borough", "trip_count", *KPI_COLUMNS, "profitability_rank"
    )


def zone_rank_changes_by_month(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Each zone's monthly rank next to its rank in the month before, and the change."""
    ctx = TripContext(spark, tables_dir, rules)
    m = monthly_kpis(ctx).select(F.col("month").cast("int").alias("month"), "Zone", "Borough", "profitability_rank")
    prev = m.select(
        (F.col("month") + 1).alias("month"), "Zone", "Borough", F.col("profitability_rank").alias("prev_rank")
    )
    joined = m.join(prev, ["month", "Zone", "Borough"], "left")
    return joined.select(
        "month",
        "Zone",
        "Borough",
        "profitability_rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("profitability_rank")).alias("rank_change"),
    )


def demand_by_day_band(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips, mean minutes and mean fare per weekday and time band, sorted by both."""
    ctx = TripContext(spark, tables_dir, rules)
    return demand_summary(ctx.refined, ["day_of_week", "time_band"]).orderBy("day_of_week", "time_band")


def demand_by_borough_band(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips, mean minutes and mean fare per pickup borough and time band."""
    ctx = TripContext(spark, tables_dir, rules)
    return demand_summary(ctx.refined.where(F.col("Borough").isNotNull()), ["Borough", "time_band"])


def demand_by_zone_band(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips, mean minutes and mean fare per pickup zone id and time band."""
    ctx = TripContext(spark, tables_dir, rules)
    d = demand_summary(ctx.refined.where(F.col("LocationID").isNotNull()), ["LocationID", "time_band", "Zone"])
    return d.select("LocationID", "time_band", "Zone", "trip_count", "avg_duration_min", "avg_fare_usd")


def demand_by_weekday_hour(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips, mean fare and share of all refined trips per weekday and pickup hour."""
    ctx = TripContext(spark, tables_dir, rules)
    d = ctx.refined.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("fare_amount").alias("avg_fare_usd")
    )
    # At most 168 rows: the total is a window over the grouped result.
    total = F.sum("trip_count").over(Window.partitionBy())
    return d.select(
        "day_of_week", F.col("hour").cast("int"), "trip_count", "avg_fare_usd",
        percent_of("trip_count", total).alias("share_pct"),
    )


def top_zones_per_day_band(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, k: int = 3) -> DataFrame:
    """The three busiest pickup zones in each weekday and time band."""
    ctx = TripContext(spark, tables_dir, rules)
    counts = (
        ctx.refined.where(F.col("Zone").isNotNull() & F.col("Borough").isNotNull())
        .groupBy("day_of_week", "time_band", "Zone", "Borough")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    order = [F.col("trip_count").desc(), F.col("Zone").asc(), F.col("Borough").asc()]
    top = top_k(counts, order, k, partition_by=["day_of_week", "time_band"])
    return top.select("day_of_week", "time_band", F.col("position").cast("int"), "Zone", "Borough", "trip_count")


def pickup_dropoff_flows(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips, mean fare and mean distance between matched pickup and dropoff zones."""
    ctx = TripContext(spark, tables_dir, rules)
    trusted = ctx.trusted.where(F.col("LocationID").isNotNull())
    both = attach_zones(
        trusted, ctx.zones, ascii_int_id("dropoff_location_id"), rules, prefix="dropoff_",
        columns=("LocationID", "Zone"),
    ).where(F.col("dropoff_LocationID").isNotNull())
    return both.groupBy(
        F.col("LocationID").alias("pickup_id"),
        F.col("dropoff_LocationID").alias("dropoff_id"),
        F.col("Zone").alias("pickup_zone"),
        F.col("dropoff_Zone").alias("dropoff_zone"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("fare_amount").alias("avg_fare_usd"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def daily_trip_series(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Daily trips and revenue, zero-filled between first and last date, with a 7-day mean.

    The date spine is generated from the min and max dates of the daily
    aggregate, so the window below runs over one row per calendar day.
    """
    ctx = TripContext(spark, tables_dir, rules)
    daily = ctx.refined.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), money_sum("fare_amount").alias("revenue")
    )
    # One row per day, used twice below: stored so that the trips are read once.
    daily = persist_table(spark, daily, "daily_trip_series", "daily")
    spine = daily.agg(F.min("pickup_date").alias("lo"), F.max("pickup_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("pickup_date")
    )
    filled = spine.join(daily, "pickup_date", "left").select(
        "pickup_date",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
    w = Window.orderBy("pickup_date").rowsBetween(-6, 0)
    return filled.withColumn("trips_7d_avg", F.avg("trips").over(w))


def unmatched_pickup_ids(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trusted trips whose pickup id matches no zone, grouped by the raw id text."""
    ctx = TripContext(spark, tables_dir, rules)
    return (
        ctx.trusted.where(F.col("LocationID").isNull())
        .groupBy("pickup_location_id")
        .agg(F.count(F.lit(1)).alias("trip_count"), money_sum("fare_amount").alias("revenue"))
    )


def trip_ratios(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per eligible trip: fare per mile, fare per minute and miles per hour."""
    ctx = TripContext(spark, tables_dir, rules)
    return with_ratios(ctx.eligible).select(
        "trip_id", "pickup_datetime", "LocationID", "Zone", "Borough", "trip_duration",
        "fare_per_mile", "fare_per_min", "speed_mph",
    )


def zone_fare_per_mile_outliers(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, k: float = 3.0) -> DataFrame:
    """Eligible trips whose fare per mile is more than k population deviations from the zone mean.

    Zone statistics come from a grouped aggregate (partial per task, so the
    hot zone is not a straggler) and are joined back by broadcast when the
    zone count is within bounds, instead of a window that would shuffle every
    trip of a zone into one task.
    """
    ctx = TripContext(spark, tables_dir, rules)
    trips = with_ratios(ctx.eligible)
    stats = trips.groupBy("Zone", "Borough").agg(
        F.avg("fare_per_mile").alias("zone_mean"), F.stddev_pop("fare_per_mile").alias("zone_std")
    )
    # There are no more zone names than rows in the lookup.
    if ctx.zones.limit(rules.max_broadcast_rows + 1).count() <= rules.max_broadcast_rows:
        stats = F.broadcast(stats)
    joined = trips.join(stats, ["Zone", "Borough"])
    dev = F.col("fare_per_mile") - F.col("zone_mean")
    return joined.where((F.col("zone_std") > 0) & (F.abs(dev) > F.lit(k) * F.col("zone_std"))).select(
        "trip_id", "pickup_datetime", "Zone", "Borough", "fare_per_mile", "zone_mean", "zone_std",
        (dev / F.col("zone_std")).alias("z_score"),
    )


def approx_zone_fare_quantiles(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Approximate median and 90th percentile of fare per mile per zone (fixed-size sketches)."""
    ctx = TripContext(spark, tables_dir, rules)
    q = with_ratios(ctx.eligible).groupBy("Zone", "Borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx("fare_per_mile", [0.5, 0.9], rules.approx_accuracy).alias("q"),
    )
    return q.select(
        "Zone", "Borough", "trip_count",
        F.col("q")[0].alias("median_fare_per_mile"), F.col("q")[1].alias("p90_fare_per_mile"),
    )


def approx_distinct_destinations(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, lg_k: int = 14) -> DataFrame:
    """Approximate distinct dropoff ids per pickup zone id, from mergeable HLL sketches.

    ``lg_k=14`` gives about 0.8% relative standard error; small sets are
    counted exactly by the sketch's coupon mode.
    """
    ctx = TripContext(spark, tables_dir, rules)
    t = ctx.trusted.where(F.col("LocationID").isNotNull())
    return t.groupBy("LocationID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.trim("dropoff_location_id"), lg_k))).cast("bigint").alias("distinct_dropoffs"),
    )


def trip_profit_rank(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every eligible trip's place among all by fare per mile, highest first; equal ones share the mean of their places.

    Trips are counted by ratio, and positions run over the distinct ratios
    range by range, so no task sorts all trips.
    """
    ratio = F.round("fare_per_mile", 9).alias("ratio")
    trips = with_ratios(TripContext(spark, tables_dir, rules).eligible).select(
        "trip_id", "pickup_datetime", "Zone", "Borough", "fare_per_mile", ratio
    )
    trips = persist_table(spark, trips, "trip_profit_rank", "ratios")
    counts = persist_table(spark, trips.groupBy("ratio").agg(F.count(F.lit(1)).alias("ties")), "trip_profit_rank", "counts")
    n = F.lit(trips.count())
    ranks = with_rows_below(counts, "ratio", "ties").select(
        "ratio",
        (n - F.col("below") - (F.col("ties") - 1) / 2).alias("profit_rank"),
        (F.col("below") / n * 100).alias("lower_pct"),
    )
    return trips.join(ranks, "ratio").drop("ratio")
