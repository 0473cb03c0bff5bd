"""Where cabs go and how deliveries change: pooling, cab balance, cabs in use, hubs and drift between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmetrics.config import DEFAULT_RULES, CleaningRules
from cabmetrics.functions.parsing import ascii_int_id
from cabmetrics.functions.time import duration_minutes, hour_start, ntz_literal
from cabmetrics.operators import validity as V
from cabmetrics.operators.hubs import hub_scores
from cabmetrics.operators.queues import waiting_times
from cabmetrics.operators.zones import bounded_broadcast
from cabmetrics.plans.context import TripContext
from cabmetrics.plans.kpi_jobs import pickup_dropoff_flows
from cabmetrics.plans.output import persist_table


def zone_cab_balance(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Pickups, dropoffs and the running balance of cabs per zone and hour.

    Trips are counted by id text and hour before the lookup is joined, so the
    running sum sees one row per zone and hour.
    """
    ctx = TripContext(spark, tables_dir, rules)
    pickup, dropoff = (
        F.struct(F.col(f"{end}_location_id").alias("id"), hour_start(f"{end}_datetime").alias("hour_start"),
                 F.lit(a).alias("pickup"), F.lit(1 - a).alias("dropoff"))
        for end, a in (("pickup", 1), ("dropoff", 0))
    )
    events = V.basic_validity(ctx.raw).select(F.explode(F.array(pickup, dropoff)).alias("e")).select("e.*")
    counts = events.groupBy(ascii_int_id("id").alias("LocationID"), "hour_start").agg(
        F.sum("pickup").alias("pickups"), F.sum("dropoff").alias("dropoffs")
    )
    known = bounded_broadcast(ctx.zones.select("LocationID"), rules.max_broadcast_rows)
    so_far = Window.partitionBy("LocationID").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return counts.join(known, "LocationID", "left_semi").withColumn(
        "balance", F.sum(F.col("dropoffs") - F.col("pickups")).over(so_far)
    )


def cab_idle_time(
    spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, minutes: int = 60
) -> DataFrame:
    """Per zone and hour of day: pickups, those served by a cab waiting in the zone, and how long these cabs had waited.

    Cabs leave after ``minutes`` without a fare; it must divide an hour.
    """
    ctx = TripContext(spark, tables_dir, rules)
    ends = F.array(*[
        F.struct(F.col(f"{end}_location_id").alias("id"), F.col(f"{end}_datetime").alias("time"), F.lit(end == "pickup").alias("pickup"))
        for end in ("pickup", "dropoff")
    ])
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    events = V.basic_validity(ctx.raw).select(F.explode(ends).alias("e")).select(
        ascii_int_id("e.id").alias("LocationID"), F.timestamp_diff("MICROSECOND", epoch, F.col("e.time")).alias("at"), "e.pickup"
    )
    known = bounded_broadcast(ctx.zones.select("LocationID"), rules.max_broadcast_rows)
    matched = events.join(known, "LocationID", "left_semi").withColumnRenamed("LocationID", "zone")
    slots = waiting_times(matched, minutes * 60_000_000)
    hour = F.pmod(F.floor(F.col("slot") * minutes / 60), F.lit(24)).cast("int")
    totals = slots.groupBy(F.col("zone").alias("LocationID"), hour.alias("hour")).agg(
        *[F.sum(c).alias(c) for c in ("pickups", "served", "waited")]
    )
    idle = F.try_divide(F.col("waited") / 60_000_000, "served")
    return totals.select("LocationID", "hour", "pickups", "served", idle.alias("avg_idle_min"))


def cabs_in_use_by_hour(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Most cabs with passengers at one moment, and their mean number, for every hour of the year.

    Pickups and dropoffs are first summed per moment, then run through within
    each hour; what is under way at the start of an hour comes from the sums of
    the hours before it.  Long trips therefore need no row for each hour.
    """
    trips = V.basic_validity(TripContext(spark, tables_dir, rules).raw).select("trip_id", V.PICKUP, V.DROPOFF).distinct()
    ends = F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).alias("cabs")) for c, n in ((V.PICKUP, 1), (V.DROPOFF, -1))])
    an_hour = F.expr("INTERVAL 1 HOUR")
    start, end = ntz_literal(rules.year_start), ntz_literal(rules.year_end)
    hours = spark.range(1).select(F.explode(F.sequence(start, end - an_hour, an_hour)).alias("at"), F.lit(0).alias("cabs"))
    changes = trips.select(F.explode(ends).alias("e")).select("e.*").where(F.col("at") < end).unionByName(hours)
    moments = changes.groupBy(hour_start("at").alias("hour_start"), "at").agg(F.sum("cabs").alias("cabs"))
    running = F.sum("cabs").over(Window.partitionBy("hour_start").orderBy("at"))
    to_go = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("hour_start") + an_hour)
    hourly = moments.withColumn("running", running).groupBy("hour_start").agg(
        F.sum("cabs").alias("more"), F.max("running").alias("most"), F.sum(F.col("cabs") * to_go).alias("cab_time")
    )
    earlier = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)  # one row per hour
    waiting = hourly.withColumn("already", F.coalesce(F.sum("more").over(earlier), F.lit(0)))
    hour = 3_600_000_000
    return waiting.select(
        "hour_start",
        (F.col("already") + F.col("most")).alias("peak_cabs"),
        ((F.col("already") * hour + F.col("cab_time")) / hour).alias("avg_cabs"),
    )


def zone_flow_rank(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Zones ranked as hubs: many trips arrive there from zones that score high themselves."""
    flows = pickup_dropoff_flows(spark, tables_dir, rules).select(
        F.col("pickup_id").alias("start"), F.col("dropoff_id").alias("goal"), F.col("trip_count").alias("trips")
    )
    names = TripContext(spark, tables_dir, rules).zones.select("LocationID", "Zone")
    best_first = Window.orderBy(F.round("flow_score", 9).desc())  # one row per zone
    scores = hub_scores(flows).select(F.col("place").alias("LocationID"), F.col("score").alias("flow_score"))
    return scores.join(names, "LocationID").select(
        "LocationID", "Zone", "flow_score", F.rank().over(best_first).cast("long").alias("flow_rank")
    )


def shared_ride_potential(
    spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, seconds: int = 300
) -> DataFrame:
    """Share of each pickup zone's trips with another trip between the same zones starting within ``seconds``.

    Trips are compared inside slots of 12 times ``seconds``; those near an edge also
    visit the next slot, so busy pairs of zones spread over many tasks.  In
    time order, the nearest other trip before a row is the one before the
    present run of rows with the same trip id, so each slot takes one pass a
    direction, however many trips it holds.
    """
    ctx = TripContext(spark, tables_dir, rules)
    named = ctx.zones.where(F.col("Zone").isNotNull() & F.col("Borough").isNotNull())
    trips = V.basic_validity(ctx.raw).select(
        "trip_id",
        ascii_int_id("pickup_location_id").alias("LocationID"),
        ascii_int_id("dropoff_location_id").alias("to_id"),
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(V.PICKUP)).alias("at"),
    )
    for key in ("LocationID", "to_id"):
        ids = named.select(F.col("LocationID").alias(key))
        trips = trips.join(bounded_broadcast(ids, rules.max_broadcast_rows), key, "left_semi")
    reach = seconds * 1_000_000

    def slot(at):
        return F.floor(at / (12 * reach))

    own = slot(F.col("at"))
    visits = trips.distinct().select(
        "*", F.explode(F.array_distinct(F.array(own, slot(F.col("at") - reach), slot(F.col("at") + reach)))).alias("slot")
    )
    group = Window.partitionBy("LocationID", "to_id", "slot")
    near = F.lit(False)
    for order in ((F.col("at"), F.col("trip_id")), (F.col("at").desc(), F.col("trip_id").desc())):
        w = group.orderBy(*order)
        run = F.lag("trip_id").over(w) != F.col("trip_id")
        name = f"other_{len(visits.columns)}"
        visits = visits.withColumn(name, F.when(run, F.lag("at").over(w)))
        visits = visits.withColumn(name, F.last(name, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        near = near | F.coalesce(F.abs(F.col("at") - F.col(name)) <= reach, F.lit(False))
    per_trip = visits.groupBy("LocationID", "trip_id").agg(F.max(near.cast("long")).alias("poolable"))
    return (
        per_trip.groupBy("LocationID")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("poolable").alias("poolable_trips"))
        .withColumn("poolable_pct", F.col("poolable_trips") / F.col("trips") * 100)
    )


def delivery_drift_check(
    spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, ranges: int = 200
) -> DataFrame:
    """Largest gap between the distributions of each measure in a delivery and in the one before it.

    The trips are read once into a histogram per delivery.  Its values are cut
    into about ``ranges`` ranges of like size; running counts are taken inside
    each range and continued from the totals of the ranges below, so no task
    has to hold all values of a measure.
    """
    delivery = ["data_file_year", "data_file_month"]
    measures = {
        "trip_distance": F.col(V.DISTANCE),
        "fare_amount": F.col(V.FARE),
        "passenger_count": F.col("passenger_count"),
        "trip_minutes": duration_minutes(V.PICKUP, V.DROPOFF),
    }
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), c.cast("double").alias("value")) for m, c in measures.items()])
    histogram = persist_table(
        spark,
        TripContext(spark, tables_dir, rules).trips.select(*delivery, F.explode(cells).alias("c"))
        .groupBy(*delivery, "c.measure", "c.value").agg(F.count(F.lit(1)).alias("n")),
        "delivery_drift_check",
        "histogram",
    )
    in_order = Window.partitionBy("measure").orderBy(*delivery)
    known = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
    deliveries = (  # one row per delivery and measure
        histogram.groupBy(*delivery, "measure").agg(F.sum("n").alias("rows"), known.alias("known"))
        .select("*", F.row_number().over(in_order).alias("position"), F.lag("known").over(in_order).alias("known_before"))
    )
    values = histogram.where(F.col("value").isNotNull())
    cuts = values.groupBy("measure").agg(
        F.percentile_approx("value", [i / ranges for i in range(1, ranges)]).alias("cuts")
    )
    # Every count stands for its own delivery and, as the one before, for the next.
    counted = (
        values.join(deliveries.select(*delivery, "measure", "position"), [*delivery, "measure"])
        .join(F.broadcast(cuts), "measure")  # one row per measure
        .select("measure", "value", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("range"), F.explode(F.array(
            F.struct("position", F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
            F.struct((F.col("position") + 1).alias("position"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")),
        )).alias("c"))
        .groupBy("measure", "c.position", "range", "value").agg(F.sum("c.now").alias("now"), F.sum("c.before").alias("before"))
    )
    key = ["measure", "position", "range"]
    below = Window.partitionBy(*key[:2]).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = counted.groupBy(*key).agg(F.sum("now").alias("now"), F.sum("before").alias("before")).select(
        *key, *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("now", "before")]
    )
    inside = Window.partitionBy(*key).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = counted.select(*key, *[F.sum(c).over(inside).alias(c) for c in ("now", "before")]).join(totals, key)
    shares = running.join(deliveries.select("measure", "position", "known", "known_before"), ["measure", "position"])
    gap = F.abs(
        F.try_divide(F.col("now") + F.col("now_below"), F.col("known"))
        - F.try_divide(F.col("before") + F.col("before_below"), F.col("known_before"))
    )
    drift = shares.groupBy("measure", "position").agg(F.max(gap).alias("drift"))
    return deliveries.join(drift, ["measure", "position"], "left").select(
        *delivery, "measure", "rows", ((F.col("rows") - F.col("known")) / F.col("rows") * 100).alias("missing_pct"), "drift"
    )
