"""Each cleaning, enrichment and reporting step on its own, over the whole tables.

These jobs expose one step's output for inspection: what the year filter
keeps, what one fence removes, what a single cast turns a column into.
Steps that depend on earlier ones (the fences, the KPI filter) run on the
rows those earlier steps leave, exactly as in the trusted layer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.config import DEFAULT_RULES, CleaningRules
from cabmetrics.functions.formatting import iso_timestamp_text, money_text, percent_text
from cabmetrics.functions.parsing import ascii_int_id, lenient_double, lenient_timestamp, strict_timestamp
from cabmetrics.functions.ratios import percent_removed
from cabmetrics.functions.time import duration_minutes, pickup_hour, time_band as band_of, weekday_name
from cabmetrics.operators import validity as V
from cabmetrics.operators.kpis import efficiency_kpis, with_ratios
from cabmetrics.operators.ranking import average_rank, first_by_time
from cabmetrics.operators.zones import attach_zones
from cabmetrics.plans import layers as L
from cabmetrics.plans.context import TripContext
from cabmetrics.plans.report_jobs import build_report, kept_flagged, quality_impact, raw_and_clean_totals
from cabmetrics.sources.readers import read_text_feed, read_trip_files, table_path
from cabmetrics.sources.schemas import TRIP_COLUMN_ALIASES

# --- scans and sinks -------------------------------------------------------


def scan_trips_year(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, limit: int | None = None) -> DataFrame:
    """One year's trips, all columns; an optional cap takes the first rows by pickup time, then id."""
    raw = TripContext(spark, tables_dir, rules).raw
    return first_by_time(raw, limit, "pickup_datetime", ["trip_id"]) if limit else raw


def scan_parquet(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """A monthly trip file in its public layout, read with its declared schema."""
    return read_trip_files(spark, table_path(tables_dir, "trip_files"))


def sink_report_json(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, output_dir: str | None = None) -> DataFrame:
    """The run report (without stage timings) written as JSON with nulls kept, read back."""
    from cabmetrics.plans.report_jobs import REPORT_SCHEMA
    from cabmetrics.sources.sinks import write_json
    from cabmetrics.workspace import run_folder

    ctx = TripContext(spark, tables_dir, rules)
    report = build_report(quality_impact(spark, tables_dir, rules), ctx.zone_efficiency, {})
    path = f"{run_folder(spark, 'sink_report_json', output_dir)}/report"
    write_json(report, path)
    return spark.read.schema(REPORT_SCHEMA).json(path)


# --- row rules ---------------------------------------------------------------


def filter_year(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trips whose pickup falls in the year; a missing pickup drops out."""
    return TripContext(spark, tables_dir, rules).raw


def filter_time_order(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw trips picked up strictly before they were dropped off."""
    return V.keep(TripContext(spark, tables_dir, rules).raw, V.time_order())


def filter_positive(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw trips with positive distance and fare."""
    return V.keep(TripContext(spark, tables_dir, rules).raw, V.positive_measures())


def filter_iqr(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows left after the distance fences (rule 3), measures as double."""
    return TripContext(spark, tables_dir, rules).cleaning.after_distance


def filter_iqr_chain(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows left after the distance fences and then the fare fences (rules 3-4)."""
    c = TripContext(spark, tables_dir, rules).cleaning
    return c.after_distance.where(c.fare_fences.keeps())


def drop_missing(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw trips with both times, distance and fare present."""
    raw = TripContext(spark, tables_dir, rules).raw
    return V.drop_missing(raw, (V.PICKUP, V.DROPOFF, V.DISTANCE, V.FARE))


def fill_defaults(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw trips with a missing passenger count set to the default."""
    return V.fill_passenger_default(TripContext(spark, tables_dir, rules).raw, rules)


def filter_caps(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw trips (measures as double) under the distance and fare caps."""
    typed = V.measures_as_double(TripContext(spark, tables_dir, rules).raw)
    return V.keep(typed, V.within_caps(rules=rules))


def rename_aliases(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Monthly-file trips with their time and pickup columns under the plain names."""
    files = read_trip_files(spark, table_path(tables_dir, "trip_files"))
    return L.rename_aliases(files, TRIP_COLUMN_ALIASES)


def filter_kpi_eligible(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Refined trips that feed the zone KPIs."""
    return TripContext(spark, tables_dir, rules).eligible


def filter_basic_validity(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw trips passing time order and positive measures in one pass."""
    return V.basic_validity(TripContext(spark, tables_dir, rules).raw)


def select_columns(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Four columns of the ten most profitable zones."""
    return TripContext(spark, tables_dir, rules).top_zones().select("Zone", "Borough", "avg_fare_per_mile", "trip_count")


def join_zone_lookup(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Every raw trip with its pickup zone's attributes (NULL when unmatched)."""
    ctx = TripContext(spark, tables_dir, rules)
    return attach_zones(ctx.raw, ctx.zones, ascii_int_id("pickup_location_id"), rules)


# --- aggregates and ranks ------------------------------------------------------


def row_counts(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One row: raw rows, rows rejected by each rule in order, rows after the fences, final rows."""
    from cabmetrics.plans.cleaning_jobs import with_reject_reason

    ctx = TripContext(spark, tables_dir, rules)
    r = F.col("reason")
    return with_reject_reason(ctx).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(r == "time_order").alias("rejected_time_order"),
        F.count_if(r == "positive").alias("rejected_positive"),
        F.count_if(r == "distance_iqr").alias("rejected_distance_iqr"),
        F.count_if(r == "fare_iqr").alias("rejected_fare_iqr"),
        F.count_if(r.isin("caps", "kept")).alias("after_outliers"),
        F.count_if(r == "caps").alias("rejected_caps"),
        F.count_if(r == "kept").alias("final_rows"),
    )


def revenue_total(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One row: fare revenue of the raw and of the cleaned trips (missing fares skipped, 0 if none)."""
    totals = raw_and_clean_totals(kept_flagged(TripContext(spark, tables_dir, rules)))
    return totals.select(F.col("raw_revenue").alias("gross_revenue"), F.col("clean_revenue").alias("net_revenue"))


def zone_kpis(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per zone and borough: trips and the three mean ratios, without ranks."""
    return efficiency_kpis(TripContext(spark, tables_dir, rules).eligible, ["Zone", "Borough"], ranks=False)


def revenue_gross_vs_net(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Two labelled rows, gross and net fare revenue."""
    from cabmetrics.operators.quality import gross_vs_net

    return gross_vs_net(quality_impact(spark, tables_dir, rules))


def rank_profitability(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Zone KPIs with the average-tie rank by mean fare per mile."""
    return zone_kpis(spark, tables_dir, rules).withColumn("profitability_rank", average_rank("avg_fare_per_mile"))


def rank_efficiency(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Zone KPIs with the average-tie rank by mean speed."""
    return zone_kpis(spark, tables_dir, rules).withColumn("efficiency_rank", average_rank("avg_speed_mph"))


def limit_rows(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, n: int = 10_000) -> DataFrame:
    """The first ``n`` raw trips by pickup time, then id."""
    return scan_trips_year(spark, tables_dir, rules, limit=n)


def sort_group_keys(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Zone KPIs in key order (zone, then borough), with their position in that order."""
    from pyspark.sql import Window

    kpis = TripContext(spark, tables_dir, rules).zone_efficiency
    # One row per zone: the numbering window runs over the grouped result.
    return kpis.withColumn("position", F.row_number().over(Window.orderBy("Zone", "Borough"))).orderBy("position")


# --- casts and time features ---------------------------------------------------


def cast_timestamp_strict(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trip times written as text and cast back strictly (a malformed value would fail)."""
    trips = TripContext(spark, tables_dir, rules).trips
    return trips.select(
        "trip_id",
        strict_timestamp(F.col("pickup_datetime").cast("string")).alias("pickup_datetime"),
        strict_timestamp(F.col("dropoff_datetime").cast("string")).alias("dropoff_datetime"),
    )


def cast_timestamp_lenient(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Hand-keyed times cast leniently: values the cast cannot read become missing."""
    feed = read_text_feed(spark, table_path(tables_dir, "trip_text_feed"))
    return feed.select(
        "record_id",
        lenient_timestamp("tpep_pickup_datetime").alias("pickup_datetime"),
        lenient_timestamp("tpep_dropoff_datetime").alias("dropoff_datetime"),
    )


def cast_numeric_lenient(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Hand-keyed distance and fare cast leniently to double; NaN and junk become missing."""
    feed = read_text_feed(spark, table_path(tables_dir, "trip_text_feed"))
    return feed.select(
        "record_id",
        lenient_double("trip_distance").alias("trip_distance"),
        lenient_double("fare_amount").alias("fare_amount"),
    )


def cast_int_key(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Pickup and dropoff ids of the warehouse trips as integers (a malformed id would fail)."""
    trips = TripContext(spark, tables_dir, rules).trips
    return trips.select(
        "trip_id",
        F.col("pickup_location_id").cast("int").alias("pickup_location_id"),
        F.col("dropoff_location_id").cast("int").alias("dropoff_location_id"),
    )


def pickup_hour_step(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Pickup hour of every raw trip."""
    raw = TripContext(spark, tables_dir, rules).raw
    return raw.select("trip_id", "pickup_datetime", pickup_hour("pickup_datetime").alias("hour"))


def pickup_day_name(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """English weekday name of every raw pickup."""
    raw = TripContext(spark, tables_dir, rules).raw
    return raw.select("trip_id", "pickup_datetime", weekday_name("pickup_datetime").alias("day_of_week"))


def trip_duration(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Fractional minutes of every raw trip (negative when dropoff precedes pickup)."""
    raw = TripContext(spark, tables_dir, rules).raw
    return raw.select(
        "trip_id", "pickup_datetime", "dropoff_datetime",
        duration_minutes("pickup_datetime", "dropoff_datetime").alias("trip_duration"),
    )


def time_band(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Time band of every raw pickup."""
    raw = TripContext(spark, tables_dir, rules).raw
    hour = pickup_hour("pickup_datetime")
    return raw.select("trip_id", "pickup_datetime", hour.alias("hour"), band_of(hour, rules).alias("time_band"))


def _ratio(spark: SparkSession, tables_dir: str, rules: CleaningRules, column: str) -> DataFrame:
    trips = with_ratios(TripContext(spark, tables_dir, rules).eligible)
    return trips.select("trip_id", "pickup_datetime", "Zone", "Borough", column)


def fare_per_mile(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Fare per mile of every KPI-eligible trip."""
    return _ratio(spark, tables_dir, rules, "fare_per_mile")


def fare_per_min(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Fare per minute of every KPI-eligible trip."""
    return _ratio(spark, tables_dir, rules, "fare_per_min")


def speed_mph(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Miles per hour of every KPI-eligible trip."""
    return _ratio(spark, tables_dir, rules, "speed_mph")


# --- report values -------------------------------------------------------------


def percent_removed_step(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Share of rows and of fare revenue removed by cleaning, as percentages."""
    totals = raw_and_clean_totals(kept_flagged(TripContext(spark, tables_dir, rules)))
    return totals.select(
        percent_removed("raw_rows", "clean_rows").alias("rows_removed_pct"),
        F.when(F.col("raw_revenue") != 0, percent_removed("raw_revenue", "clean_revenue")).alias("revenue_removed_pct"),
    )


def format_report_values(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The quality figures as report text: two-decimal percentages and dollar amounts."""
    q = quality_impact(spark, tables_dir, rules)
    return q.select(
        percent_text("discarded_pct").alias("discarded_pct_text"),
        percent_text("revenue_impact_pct").alias("revenue_impact_pct_text"),
        money_text("gross_revenue").alias("gross_revenue_text"),
        money_text("net_revenue").alias("net_revenue_text"),
    )


def stamp_report(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, run_at: datetime | None = None) -> DataFrame:
    """The nested report record stamped with an ISO-8601 run time."""
    ctx = TripContext(spark, tables_dir, rules)
    report = build_report(quality_impact(spark, tables_dir, rules), ctx.zone_efficiency, {}, run_at)
    return report.select("run_at", "records", "kpis")


# --- layers ------------------------------------------------------------------


def trusted_layer(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The trusted layer as a plan (not written)."""
    return TripContext(spark, tables_dir, rules).trusted


def refined_layer(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The refined layer as a plan (not written)."""
    return TripContext(spark, tables_dir, rules).refined

