"""Jobs over the other trip feeds, the zone lookup and the raw layer.

* the monthly-file layout (driver-side names, float measures with NaN)
* the hand-keyed text export (every field text as typed)
* one unified trip schema over all three feeds
* schema checks, the zone dimension load and its quirks
* the raw layer written by delivery month, in one go or one delivery at a time
* delivery diagnostics: repeated records, late deliveries, pickup years, skew
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmetrics.config import DEFAULT_RULES, CleaningRules
from cabmetrics.functions.parsing import ascii_int_id, blank_to_null, text_number, text_timestamp, text_zone_id
from cabmetrics.functions.ratios import percent_of
from cabmetrics.operators import validity as V
from cabmetrics.operators.kpis import efficiency_kpis, kpi_eligible
from cabmetrics.operators.ranking import first_by_time
from cabmetrics.operators.quality import impact_columns
from cabmetrics.operators.zones import checked_lookup, validate_lookup_ids
from cabmetrics.plans import layers as L
from cabmetrics.plans.kpi_jobs import ZONE_KPI_COLUMNS
from cabmetrics.plans.output import persist_table
from cabmetrics.plans.report_jobs import raw_and_clean_totals
from cabmetrics.sources.checks import check_sources, require_ok, require_stored
from cabmetrics.sources.readers import (
    read_taxi_trips,
    read_text_feed,
    read_trip_files,
    read_zone_lookup,
    table_path,
)
from cabmetrics.sources.schemas import (
    BIGINT,
    REQUIRED_TRIP_FIELDS,
    REQUIRED_ZONE_FIELDS,
    TAXI_TRIPS_SCHEMA,
    TIMESTAMP_NTZ,
    TRIP_COLUMN_ALIASES,
    ZONES_SCHEMA,
    schema,
)
from cabmetrics.sources.sinks import read_table, write_table
from cabmetrics.workspace import run_folder

log = logging.getLogger("cabmetrics")

DELIVERY = ("data_file_year", "data_file_month")


# --- monthly-file layout -------------------------------------------------


def file_layout_raw(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Monthly-file trips of the year, plain names, NaN read as NULL."""
    path = table_path(tables_dir, "trip_files")
    require_stored(spark, path, "trip_files")
    files = read_trip_files(spark, path)
    renamed = L.rename_aliases(files, TRIP_COLUMN_ALIASES)
    return L.raw_year(V.floats_nan_to_null(renamed), rules)


def _file_layout_cleaning(spark: SparkSession, tables_dir: str, rules: CleaningRules):
    raw = file_layout_raw(spark, tables_dir, rules)
    zones = checked_lookup(read_zone_lookup(spark, table_path(tables_dir, "zones")))
    cleaning = L.clean_trips(raw, zones, zone_key=F.col("pickup_location_id"), rules=rules)
    return raw, cleaning, L.select_columns(cleaning.trusted, L.trusted_columns(raw))


def file_layout_trusted_trips(
    spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, output_dir: str | None = None
) -> DataFrame:
    """The trusted layer of the monthly-file layout; writes the table."""
    *_, trusted = _file_layout_cleaning(spark, tables_dir, rules)
    return persist_table(spark, trusted, "file_layout_trusted_trips", "trusted", output_dir)


def file_layout_zone_efficiency(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Zone KPIs and ranks from monthly-file trips."""
    *_, trusted = _file_layout_cleaning(spark, tables_dir, rules)
    eligible = kpi_eligible(L.refine(trusted, rules), rules)
    return efficiency_kpis(eligible, ["Zone", "Borough"]).select("Zone", "Borough", *ZONE_KPI_COLUMNS)


def file_layout_quality_impact(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows and fare revenue removed by cleaning monthly-file trips (float fares), in one scan."""
    raw, cleaning, _ = _file_layout_cleaning(spark, tables_dir, rules)
    flagged = V.measures_as_double(raw).withColumn("__kept", cleaning.kept(rules))
    return impact_columns(raw_and_clean_totals(flagged, cents=False))


# --- hand-keyed text export ----------------------------------------------

TEXT_FIELDS = {
    "tpep_pickup_datetime": ("pickup_datetime", text_timestamp),
    "tpep_dropoff_datetime": ("dropoff_datetime", text_timestamp),
    "trip_distance": ("trip_distance", text_number),
    "fare_amount": ("fare_amount", text_number),
    "passenger_count": ("passenger_count", text_number),
    "PULocationID": ("pickup_location_id", text_zone_id),
    "DOLocationID": ("dropoff_location_id", text_zone_id),
}


def type_text_feed(feed: DataFrame) -> DataFrame:
    """Typed trips from the text export; values that do not parse become NULL."""
    typed = [parse(F.col(src)).alias(dst) for src, (dst, parse) in TEXT_FIELDS.items()]
    return feed.select("record_id", *typed, "remarks")


def text_feed_typed_trips(
    spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, output_dir: str | None = None
) -> DataFrame:
    """Typed trips from the hand-keyed export; writes the typed table."""
    feed = read_text_feed(spark, table_path(tables_dir, "trip_text_feed"))
    return persist_table(spark, type_text_feed(feed), "text_feed_typed_trips", "typed", output_dir)


class ParseErrors(ValueError):
    """The strict text load found values that do not parse."""


def parse_errors(feed: DataFrame) -> DataFrame:
    """(record_id, field, raw_value) for every non-blank value that does not parse."""
    cells = F.array(
        *[
            F.struct(
                F.lit(src).alias("field"),
                F.col(src).alias("raw_value"),
                (blank_to_null(src).isNotNull() & parse(F.col(src)).isNull()).alias("failed"),
            )
            for src, (_, parse) in TEXT_FIELDS.items()
        ]
    )
    failing = F.filter(cells, lambda c: c["failed"])
    return feed.select("record_id", F.explode(failing).alias("c")).select("record_id", "c.field", "c.raw_value")


def text_feed_parse_errors(
    spark: SparkSession,
    tables_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine list of unparseable text fields; ``strict`` fails the load if any exist."""
    feed = read_text_feed(spark, table_path(tables_dir, "trip_text_feed"))
    stored = persist_table(spark, parse_errors(feed), "text_feed_parse_errors", "quarantine", output_dir)
    if strict and stored.limit(1).count() > 0:
        raise ParseErrors(f"{stored.count()} text fields do not parse; see the quarantine table")
    return stored


def text_feed_trusted_trips(
    spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, output_dir: str | None = None
) -> DataFrame:
    """The trusted layer of the typed text export; writes the table."""
    feed = read_text_feed(spark, table_path(tables_dir, "trip_text_feed"))
    typed = type_text_feed(feed)
    zones = checked_lookup(read_zone_lookup(spark, table_path(tables_dir, "zones")))
    raw = L.raw_year(typed, rules)
    cleaning = L.clean_trips(raw, zones, zone_key=F.col("pickup_location_id"), rules=rules)
    trusted = L.select_columns(cleaning.trusted, L.trusted_columns(typed))
    return persist_table(spark, trusted, "text_feed_trusted_trips", "trusted", output_dir)


# --- one schema over all feeds -------------------------------------------

def unify_sources(taxi: DataFrame, files: DataFrame, feed: DataFrame) -> DataFrame:
    """The three feeds in one standard schema with a source label; no filtering."""
    a = taxi.select(
        F.lit("taxi_trips").alias("source"),
        F.col("trip_id").alias("source_id"),
        "pickup_datetime",
        "dropoff_datetime",
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("passenger_count").cast("double").alias("passenger_count"),
        ascii_int_id("pickup_location_id").alias("pickup_location_id"),
        ascii_int_id("dropoff_location_id").alias("dropoff_location_id"),
    )
    f = V.floats_nan_to_null(files).select(
        F.lit("trip_files").alias("source"),
        F.lit(None).cast("bigint").alias("source_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        "trip_distance",
        "fare_amount",
        "passenger_count",
        F.col("PULocationID").cast("int").alias("pickup_location_id"),
        F.col("DOLocationID").cast("int").alias("dropoff_location_id"),
    )
    t = type_text_feed(feed).select(
        F.lit("trip_text_feed").alias("source"),
        F.col("record_id").alias("source_id"),
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
        "fare_amount",
        "passenger_count",
        "pickup_location_id",
        "dropoff_location_id",
    )
    return a.unionByName(f).unionByName(t)


def unified_trip_sources(
    spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, output_dir: str | None = None
) -> DataFrame:
    """All three feeds in one trip schema, schemas checked first; writes the table."""
    taxi = read_taxi_trips(spark, table_path(tables_dir, "taxi_trips"))
    files = read_trip_files(spark, table_path(tables_dir, "trip_files"))
    feed = read_text_feed(spark, table_path(tables_dir, "trip_text_feed"))
    for name in ("taxi_trips", "trip_files", "trip_text_feed"):
        require_stored(spark, table_path(tables_dir, name), name)
    return persist_table(spark, unify_sources(taxi, files, feed), "unified_trip_sources", "unified", output_dir)


# --- schema check and the zone lookup ------------------------------------


def source_schema_check(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Required fields of each source with the column and type found; fails unless all ok."""
    sources = {
        name: spark.read.parquet(table_path(tables_dir, name))
        for name in ("taxi_trips", "trip_files", "trip_text_feed", "zones")
    }
    report = check_sources(spark, sources)
    for name, df in sources.items():
        require_ok(name, df.schema, REQUIRED_ZONE_FIELDS if name == "zones" else REQUIRED_TRIP_FIELDS)
    return report


def zone_lookup_load(
    spark: SparkSession,
    tables_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
    fmt: str = "parquet",
    path: str | None = None,
) -> DataFrame:
    """Load the lookup with its declared schema, 'N/A' as NULL, validate ids, write it."""
    zones = read_zone_lookup(spark, path or table_path(tables_dir, "zones"), fmt=fmt)
    validate_lookup_ids(zones)
    return persist_table(spark, zones, "zone_lookup_load", "zones", output_dir)


def zone_lookup_issues(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Lookup quirks that shift KPIs: missing tokens, shared names, near-duplicate names, edge spaces."""
    zones = spark.read.schema(ZONES_SCHEMA).parquet(table_path(tables_dir, "zones"))
    token = F.lit("N/A")
    norm = F.lower(F.trim("Zone"))
    shared = (
        zones.where(F.col("Zone") != token)
        .groupBy("Zone")
        .agg(F.count(F.lit(1)).alias("ids_with_name"))
    )
    near = zones.groupBy(norm.alias("norm")).agg(F.count_distinct("Zone").alias("spellings"))
    z = (
        zones.withColumn("norm", norm)
        .join(shared, "Zone", "left")
        .join(near, "norm", "left")
    )
    checks = F.array(
        F.struct(F.lit("missing_borough").alias("issue"), (F.col("Borough") == token).alias("hit")),
        F.struct(F.lit("missing_zone").alias("issue"), (F.col("Zone") == token).alias("hit")),
        F.struct(F.lit("missing_service_zone").alias("issue"), (F.col("service_zone") == token).alias("hit")),
        F.struct(F.lit("shared_zone_name").alias("issue"), (F.col("ids_with_name") > 1).alias("hit")),
        F.struct(F.lit("near_duplicate_name").alias("issue"), (F.col("spellings") > 1).alias("hit")),
        F.struct(
            F.lit("edge_spaces").alias("issue"),
            (F.col("Zone").startswith(" ") | F.col("Zone").endswith(" ")).alias("hit"),
        ),
    )
    return (
        z.select("LocationID", "Zone", F.explode(checks).alias("c"))
        .where(F.coalesce(F.col("c.hit"), F.lit(False)))
        .select("LocationID", F.col("c.issue").alias("issue"), F.col("Zone").alias("detail"))
    )


# --- the raw layer ---------------------------------------------------------


def raw_year_trips(
    spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, output_dir: str | None = None
) -> DataFrame:
    """Write one year's trips unchanged, partitioned by delivery; only written partitions are replaced."""
    trips = read_taxi_trips(spark, table_path(tables_dir, "taxi_trips"))
    return persist_table(spark, L.raw_year(trips, rules), "raw_year_trips", "raw", output_dir, partition_by=DELIVERY)


def capped_year_extract(
    spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, n: int = 10_000
) -> DataFrame:
    """The first ``n`` raw trips of the year by pickup time, then trip id."""
    trips = read_taxi_trips(spark, table_path(tables_dir, "taxi_trips"))
    return first_by_time(L.raw_year(trips, rules), n, "pickup_datetime", ["trip_id"])


LEDGER_SCHEMA = schema(
    ("data_file_year", BIGINT), ("data_file_month", BIGINT), ("rows", BIGINT), ("completed_at", TIMESTAMP_NTZ)
)


def load_deliveries(
    spark: SparkSession,
    trips: DataFrame,
    target: str,
    rules: CleaningRules = DEFAULT_RULES,
    stop_after: int | None = None,
) -> DataFrame:
    """Append the raw rows of each delivery to ``target``, oldest delivery first.

    A ledger beside the table records completed deliveries; a restart skips
    them.  Each delivery is written with dynamic partition overwrite into its
    own (year, month) partition, so re-running a delivery that stopped half
    way replaces its rows instead of doubling them.  ``stop_after`` ends the
    run after that many deliveries (to exercise restarts).
    """
    table = f"{target}/raw"
    ledger = f"{target}/_deliveries"
    done = set()
    if path_exists(spark, ledger):
        # One ledger row per completed delivery: small by construction.
        done = {
            (r[0], r[1])
            for r in spark.read.schema(LEDGER_SCHEMA).parquet(ledger).select(*DELIVERY).collect()
        }
    # The delivery list has one row per month of feed: small by construction.
    deliveries = [tuple(r) for r in trips.select(*DELIVERY).distinct().orderBy(*DELIVERY).collect()]
    pending = [d for d in deliveries if d not in done][:stop_after]
    if pending:
        # One scan splits the rows by delivery, so that each load below reads its own delivery only.
        wanted = F.concat_ws("-", *DELIVERY).isin([f"{year}-{month}" for year, month in pending])
        staged = persist_table(
            spark, L.raw_year(trips, rules).where(wanted), "incremental_raw_load", "staged", partition_by=DELIVERY
        )
    for year, month in pending:
        batch = staged.where((F.col(DELIVERY[0]) == year) & (F.col(DELIVERY[1]) == month))
        write_table(batch, table, partition_by=DELIVERY)
        rows = spark.read.schema(TAXI_TRIPS_SCHEMA).parquet(table).where(
            (F.col(DELIVERY[0]) == year) & (F.col(DELIVERY[1]) == month)
        ).count()
        spark.createDataFrame(
            [(year, month, rows, datetime.now(timezone.utc).replace(tzinfo=None))], LEDGER_SCHEMA
        ).write.mode("append").parquet(ledger)
        log.info("delivery %d-%02d: %d raw rows", year, month, rows)
    return read_table(spark, table, like=trips) if path_exists(spark, table) else trips.limit(0)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def incremental_raw_load(
    spark: SparkSession,
    tables_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Load the raw layer one monthly delivery at a time, restartable; returns the target."""
    trips = read_taxi_trips(spark, table_path(tables_dir, "taxi_trips"))
    target = run_folder(spark, "incremental_raw_load", output_dir)
    return load_deliveries(spark, trips, target, rules, stop_after)


# --- delivery diagnostics --------------------------------------------------


def duplicate_trip_records(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trip ids delivered more than once: copies, whether identical, versions, months.

    A narrow count finds the ids seen more than once; only their rows are
    compared in full.  Those are first collapsed into distinct versions (a hot
    repeated record is combined inside each task), then grouped by trip id.
    """
    trips = read_taxi_trips(spark, table_path(tables_dir, "taxi_trips"))
    repeated = trips.groupBy(F.col("trip_id").alias("__id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    again = trips.join(repeated, F.col("trip_id").eqNullSafe(F.col("__id")), "left_semi")
    versions = again.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("n"))
    # The month set of one trip id is bounded by the number of deliveries, so
    # its size replaces a distinct count (which would add a shuffle).
    per_id = versions.groupBy("trip_id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.size(F.collect_set("data_file_month")).cast("bigint").alias("months"),
    )
    return per_id.where(F.col("copies") > 1).select(
        "trip_id",
        F.col("copies").cast("bigint"),
        (F.col("distinct_versions") == 1).alias("identical"),
        "distinct_versions",
        "months",
    )


def late_delivered_trips(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows delivered in a month other than their pickup month, by delivery and pickup month."""
    trips = read_taxi_trips(spark, table_path(tables_dir, "taxi_trips"))
    t = trips.where(F.col("pickup_datetime").isNotNull()).select(
        *DELIVERY,
        F.year("pickup_datetime").alias("pickup_year"),
        F.month("pickup_datetime").alias("pickup_month"),
    )
    late = t.where(
        (F.col("pickup_year") != F.col("data_file_year")) | (F.col("pickup_month") != F.col("data_file_month"))
    )
    g = late.groupBy(*DELIVERY, "pickup_year", "pickup_month").agg(F.count(F.lit(1)).alias("rows"))
    lag = F.lit(12) * (F.col("data_file_year") - F.col("pickup_year")) + (F.col("data_file_month") - F.col("pickup_month"))
    return g.withColumn("lag_months", lag.cast("int"))


def pickup_year_distribution(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows per pickup year over the whole table (NULL pickups as their own row)."""
    trips = read_taxi_trips(spark, table_path(tables_dir, "taxi_trips"))
    g = trips.groupBy(F.year("pickup_datetime").alias("pickup_year")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per year: the total is a window over the grouped result.
    return g.withColumn("share_pct", percent_of("rows", F.sum("rows").over(Window.partitionBy())))


def zone_trip_share(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Share of raw trips per pickup id text, busiest first, with the cumulative share.

    The ordering window runs over one row per distinct id text, after the
    grouped count has collapsed the trips.
    """
    trips = read_taxi_trips(spark, table_path(tables_dir, "taxi_trips"))
    g = L.raw_year(trips, rules).groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    order = Window.orderBy(F.col("rows").desc(), F.col("pickup_location_id").asc_nulls_last())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = g.withColumn("share_pct", percent_of("rows", total))
    return shared.select(
        "pickup_location_id",
        "rows",
        "share_pct",
        F.row_number().over(order).cast("int").alias("position"),
        F.sum("share_pct").over(running).alias("cumulative_pct"),
    )
