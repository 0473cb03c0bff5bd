"""Results kept up to date delivery by delivery, from small summaries instead of all trips.

Summaries of new deliveries go to a folder of their own, and a ledger says which
folder holds which delivery.  The ledger is written last, so a run that stopped
half way counts for nothing and is repeated; a delivery that arrives again gets
a new entry, which replaces the old one.  Nothing is deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmetrics.config import DEFAULT_RULES, CleaningRules
from cabmetrics.functions.parsing import ascii_int_id
from cabmetrics.functions.time import duration_minutes
from cabmetrics.operators import validity as V
from cabmetrics.operators.kpis import DURATION, KPI_COLUMNS, RATIO_COLUMNS, with_ratios
from cabmetrics.operators.outliers import fit_counted_fences, with_fences
from cabmetrics.operators.zones import attach_zones
from cabmetrics.plans.context import TripContext
from cabmetrics.plans.output import persist_table
from cabmetrics.plans.source_jobs import path_exists
from cabmetrics.workspace import run_folder

YEAR, MONTH = DELIVERY = ("data_file_year", "data_file_month")
#: Size of a stored quantile sketch; positions are off by about a thousandth.
SKETCH_SIZE = 4096


def number(year: Column | str = YEAR, month: Column | str = MONTH) -> Column:
    """A delivery as one number, such as 202203."""
    return (F.col(year) * 100 + F.col(month)).cast("long")


def summarise(
    spark: SparkSession, trips: DataFrame, target: str, summary: Callable[[DataFrame], DataFrame], again: Iterable[int] = ()
) -> DataFrame:
    """Add the ``summary`` of every delivery in ``trips`` that ``target`` lacks, or that came ``again``; return those of all deliveries.

    ``summary`` takes trips with a column ``delivery`` and keeps that column.
    """
    ledger, folder = f"{target}/ledger", f"{target}/summaries/{uuid.uuid4().hex}"
    trips = trips.withColumn("delivery", number())
    done = {r[0] for r in spark.read.parquet(ledger).select("delivery").distinct().collect()} if path_exists(spark, ledger) else set()
    present = {r[0] for r in trips.select("delivery").distinct().collect()}  # one row per month
    pending = sorted(present - (done - set(again)))
    if pending:
        months = [(F.col(YEAR) == d // 100) & (F.col(MONTH) == d % 100) for d in pending]
        chosen = months[0]
        for month in months[1:]:
            chosen = chosen | month
        summary(trips.where(chosen)).write.parquet(folder)
        entries = spark.createDataFrame([(d, folder) for d in pending], "delivery long, folder string")
        entries.withColumn("written_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(ledger)
    latest = spark.read.parquet(ledger).groupBy("delivery").agg(F.max_by("folder", "written_at").alias("folder")).collect()
    found = None
    for own in sorted({r["folder"] for r in latest}):
        stored = spark.read.parquet(own).where(F.col("delivery").isin([r["delivery"] for r in latest if r["folder"] == own]))
        found = stored if found is None else found.unionByName(stored)
    return found


def sketches(trips: DataFrame) -> DataFrame:
    """A quantile sketch of the distances and one of the fares of each delivery."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in (V.DISTANCE, V.FARE)])
    return trips.select("delivery", F.explode(cells).alias("c")).groupBy("delivery", "c.column").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("c.value", SKETCH_SIZE).alias("sketch")
    )


def fences_from_stored_sketches(
    spark: SparkSession,
    tables_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
    again: Iterable[int] = (),
) -> DataFrame:
    """Distance and fare fences of every span of deliveries, from one stored sketch per delivery and column."""
    target = run_folder(spark, "fences_from_stored_sketches", output_dir)
    valid = V.basic_validity(TripContext(spark, tables_dir, rules).raw)
    stored = summarise(spark, valid, target, sketches, again)
    months = F.array(*[F.lit(r[0]) for r in stored.select("delivery").distinct().orderBy("delivery").collect()]).cast("array<long>")
    first = F.filter(months, lambda m: m <= F.col("delivery"))
    last = F.filter(months, lambda m: m >= F.col("delivery"))
    spans = stored.withColumn("from_delivery", F.explode(first)).withColumn("to_delivery", F.explode(last))
    merged = spans.groupBy("from_delivery", "to_delivery", "column").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")
    )
    quartiles = merged.select(
        "from_delivery", "to_delivery", "column", "n",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(share).cast("double")).alias(q) for q, share in (("q1", 0.25), ("q3", 0.75))],
    )
    return with_fences(quartiles, rules.iqr_factor)


def partial_sums(trips: DataFrame, zones: DataFrame, rules: CleaningRules) -> DataFrame:
    """Counts and sums of the trip ratios per delivery, distance, fare and zone.

    Rows that fail the row rules share one row without measures, so that every
    delivery has at least one.  ``valid`` rows shape the fences; ``eligible``
    ones also count for the KPIs.
    """
    in_year = (F.col(V.PICKUP) >= F.lit(rules.year_start.isoformat(" ")).cast("timestamp_ntz")) & (
        F.col(V.PICKUP) < F.lit(rules.year_end.isoformat(" ")).cast("timestamp_ntz")
    )
    typed = V.measures_as_double(trips).withColumn("valid", V.holds(in_year & V.time_order() & V.positive_measures()))
    rated = with_ratios(
        attach_zones(typed, zones, ascii_int_id("pickup_location_id"), rules).withColumn(DURATION, duration_minutes(V.PICKUP, V.DROPOFF))
    )
    eligible = F.col("valid") & (F.col(DURATION) > rules.min_kpi_minutes) & F.col("Zone").isNotNull() & F.col("Borough").isNotNull()
    keys = [F.when(F.col("valid"), F.col(c)).alias(c) for c in (V.DISTANCE, V.FARE, "Zone", "Borough")]
    return rated.groupBy("delivery", *keys).agg(
        F.count_if("valid").alias("valid"),
        F.count_if(eligible).alias("eligible"),
        *[F.sum(F.when(eligible, F.col(c))).alias(c) for c in RATIO_COLUMNS],
    )


def zone_kpis_incremental(
    spark: SparkSession,
    tables_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
    again: Iterable[int] = (),
) -> DataFrame:
    """The zone KPIs as they stood after each delivery, from partial sums stored per delivery.

    The fences move with every delivery, so trips of earlier ones may come in
    or drop out: partial sums are kept per distance and fare, and each
    delivery's fences choose among those received so far.
    """
    context = TripContext(spark, tables_dir, rules)
    target = run_folder(spark, "zone_kpis_incremental", output_dir)
    stored = summarise(spark, context.trips, target, lambda t: partial_sums(t, context.zones, rules), again)
    counts = stored.where("valid > 0").groupBy("delivery", V.DISTANCE, V.FARE).agg(F.sum("valid").alias("__w")).persist()
    bounds = []
    try:
        for (month,) in stored.select("delivery").distinct().orderBy("delivery").collect():
            so_far = counts.where(F.col("delivery") <= month)
            fences = fit_counted_fences(so_far, (V.DISTANCE, V.FARE), rules)
            bounds.append((month, *[b for f in fences for b in (f.lower, f.upper)]))
    finally:
        counts.unpersist()
    names = ("month", "low_miles", "high_miles", "low_fare", "high_fare")
    fitted = F.array(*[
        F.struct(*[F.lit(v).cast("long" if n == "month" else "double").alias(n) for n, v in zip(names, row)]) for row in bounds
    ])
    miles, fare = F.col(V.DISTANCE), F.col(V.FARE)
    kept = F.filter(
        fitted,
        lambda b: (b["month"] >= F.col("delivery")) & miles.between(b["low_miles"], b["high_miles"]) & fare.between(b["low_fare"], b["high_fare"]),
    )
    capped = stored.where((F.col("eligible") > 0) & V.within_caps(rules=rules))
    sums = capped.withColumn("month", F.explode(kept["month"])).groupBy("month", "Zone", "Borough").agg(
        F.sum("eligible").alias("trip_count"), *[F.sum(c).alias(c) for c in RATIO_COLUMNS]
    )
    means = [(F.col(c) / F.col("trip_count")).alias(k) for c, k in zip(RATIO_COLUMNS, KPI_COLUMNS)]
    year, month = F.floor(F.col("month") / 100).alias(YEAR), (F.col("month") % 100).alias(MONTH)
    return sums.select(year, month, "Zone", "Borough", "trip_count", *means)


def month_completion(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Each pickup month's trips as received up to every delivery, and their estimated final number.

    The growth from one delivery after a month to the next is taken over all
    months that had reached it by then.  The trips are read once into counts per
    pickup month and delivery; months are numbered from the start of the year.
    """
    delivery = ((F.col(YEAR) - rules.year) * 12 + F.col(MONTH)).cast("int")
    counts = persist_table(
        spark,
        TripContext(spark, tables_dir, rules).raw.groupBy(F.month(V.PICKUP).alias("month"), *DELIVERY, delivery.alias("delivery"))
        .agg(F.count(F.lit(1)).alias("trips")),
        "month_completion",
        "counts",
    )
    latest = counts.agg(F.max("delivery")).first()[0] or 1
    lag = F.greatest(F.col("delivery") - F.col("month"), F.lit(0)).alias("lag")
    arrived = counts.groupBy("month", lag).agg(F.sum("trips").alias("trips"))
    grid = spark.range(1, 13).select(
        F.col("id").cast("int").alias("month"), F.explode(F.sequence(F.lit(0), F.lit(max(latest - 1, 0)))).alias("lag")
    )
    in_time = Window.partitionBy("month").orderBy("lag")
    received = grid.join(arrived, ["month", "lag"], "left").select(
        "month", "lag", F.coalesce(F.sum("trips").over(in_time), F.lit(0)).alias("received")
    )
    received = received.withColumn("before", F.lag("received").over(in_time))
    up_to = Window.partitionBy("lag").orderBy("month")
    growth = F.coalesce(F.try_divide(F.sum("received").over(up_to), F.sum("before").over(up_to)), F.lit(1.0))
    known = received.select(F.col("month").alias("latest_month"), "lag", "received", growth.alias("growth"))
    age = F.col("delivery") - F.col("month")
    # The first lag listed is the one reached; the others are still to come.
    lags = (
        counts.select(*DELIVERY, "delivery").distinct()
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .where(age >= 0)
        .withColumn("lag", F.explode(F.sequence(age, F.col("delivery") - 1)))
        .withColumn("latest_month", F.least(F.col("delivery") - F.col("lag"), F.lit(12)))
    )
    reached = F.col("lag") == age
    return (
        lags.join(known, ["latest_month", "lag"])
        .groupBy(*DELIVERY, F.col("month").alias("pickup_month"))
        .agg(
            F.max(F.when(reached, F.col("received"))).alias("received"),
            F.product(F.when(reached, F.lit(1.0)).otherwise(F.col("growth"))).alias("growth"),
        )
        .select(*DELIVERY, "pickup_month", "received", (F.col("received") * F.col("growth")).alias("estimate"))
    )
