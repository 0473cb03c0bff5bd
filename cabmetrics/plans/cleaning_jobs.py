"""Jobs of the trusted layer: cleaning, rejects, fences, profiles, stage counts.

Each job takes a session and the folder holding the tables, and returns a
DataFrame.  Jobs that produce a layer or a quarantine list also write it
(to ``output_dir``, or to a run folder under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.config import DEFAULT_RULES, CleaningRules
from cabmetrics.functions.parsing import ascii_int_id
from cabmetrics.operators import validity as V
from cabmetrics.operators.outliers import fences_frame
from cabmetrics.operators.profiling import profile_missing, profile_present
from cabmetrics.operators.quality import money_sum
from cabmetrics.operators.zones import bounded_broadcast
from cabmetrics.plans import layers as L
from cabmetrics.plans.context import TripContext
from cabmetrics.plans.output import persist_table
from cabmetrics.workspace import run_folder

log = logging.getLogger("cabmetrics")


def trusted_trips(
    spark: SparkSession,
    tables_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean one year of raw trips by the ordered rules, attach pickup zones, write the layer."""
    ctx = TripContext(spark, tables_dir, rules)
    folder = run_folder(spark, "trusted_trips", output_dir)
    record_rule_rejects(spark, ctx, folder)
    return persist_table(spark, ctx.trusted, "trusted_trips", "trusted", folder)


def record_rule_rejects(spark: SparkSession, ctx: TripContext, folder: str) -> None:
    """Log the rule 1-2 reject counts and fences, and store the counts beside the layer."""
    counts = ctx.cleaning.rule_rejects
    log.info("rejected by time order: %d, by positive measures: %d", counts["time_order"], counts["positive"])
    for f in ctx.cleaning.fences:
        log.info("fences %s: n=%d q1=%s q3=%s [%s, %s]", f.column, f.n, f.q1, f.q3, f.lower, f.upper)
    spark.createDataFrame(
        [(rule, n) for rule, n in counts.items()], "rule string, rejected_rows bigint"
    ).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/rule_rejects")


def approx_trusted_trips(
    spark: SparkSession,
    tables_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """The trusted layer with fences from approximate quartiles (one pass each)."""
    return TripContext(spark, tables_dir, rules, exact=False).trusted


def refined_trips(
    spark: SparkSession,
    tables_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Trusted trips plus hour, weekday, minutes and time band; writes the layer."""
    ctx = TripContext(spark, tables_dir, rules)
    folder = run_folder(spark, "refined_trips", output_dir)
    record_rule_rejects(spark, ctx, folder)
    trusted = persist_table(spark, ctx.trusted, "refined_trips", "trusted", folder)
    return persist_table(spark, L.refine(trusted, rules), "refined_trips", "refined", folder)


def _quarantine(spark: SparkSession, rejected: DataFrame, job: str, output_dir: str | None) -> DataFrame:
    """Write the rejected rows to a quarantine table and report their count beside it."""
    folder = run_folder(spark, job, output_dir)
    stored = persist_table(spark, rejected, job, "quarantine", folder)
    count = stored.count()
    log.info("%s: %d rejected rows", job, count)
    spark.createDataFrame([(job, count)], "rule string, rejected_rows bigint").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{folder}/reject_count")
    return stored


def rejects_time_order(
    spark: SparkSession,
    tables_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Raw rows failing pickup-before-dropoff, missing times included; quarantined."""
    ctx = TripContext(spark, tables_dir, rules)
    return _quarantine(spark, V.reject(ctx.raw, V.time_order()), "rejects_time_order", output_dir)


def rejects_positive(
    spark: SparkSession,
    tables_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Rows passing time order but not positive distance and fare; quarantined."""
    ctx = TripContext(spark, tables_dir, rules)
    ordered = V.keep(ctx.raw, V.time_order())
    return _quarantine(spark, V.reject(ordered, V.positive_measures()), "rejects_positive", output_dir)


def basic_valid_trips(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Raw rows passing time order and positive measures in one pass."""
    return V.basic_validity(TripContext(spark, tables_dir, rules).raw)


def iqr_fences(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, exact: bool = True) -> DataFrame:
    """Quartiles and Tukey fences for distance (after rule 2) and fare (after rule 3)."""
    c = TripContext(spark, tables_dir, rules).cleaning
    if exact:
        fitted = [tuple(f.as_row().values()) for f in c.fences]
        return spark.createDataFrame(fitted, "column string, n bigint, q1 double, q3 double, lower double, upper double")
    return fences_frame(c.validated, V.DISTANCE, rules, exact).unionByName(
        fences_frame(c.after_distance, V.FARE, rules, exact)
    )


def approx_iqr_fences(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The same fences from approximate quartiles of the same rows."""
    return iqr_fences(spark, tables_dir, rules, exact=False)


def profile_non_null(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Present values per column of the raw rows."""
    return profile_present(TripContext(spark, tables_dir, rules).raw)


def profile_nulls(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Missing values per column of the cleaned rows before the zone join."""
    return profile_missing(TripContext(spark, tables_dir, rules).cleaning.cleaned)


REASONS = ("time_order", "positive", "distance_iqr", "fare_iqr", "caps")


def with_reject_reason(ctx: TripContext) -> DataFrame:
    """Raw rows (measures as double) with the first rule that drops each, else 'kept'."""
    c = ctx.cleaning
    typed = V.measures_as_double(ctx.raw)
    t = V.holds(V.time_order())
    p = V.holds(V.positive_measures())
    d = V.holds(c.distance_fences.keeps())
    f = V.holds(c.fare_fences.keeps())
    caps = V.holds(V.within_caps(rules=ctx.rules))
    reason = (
        F.when(~t, "time_order")
        .when(~p, "positive")
        .when(~d, "distance_iqr")
        .when(~f, "fare_iqr")
        .when(~caps, "caps")
        .otherwise("kept")
    )
    return typed.withColumn("reason", reason)


def reject_reasons_by_zone(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per raw pickup id text: rows removed first by each rule, and rows kept."""
    ctx = TripContext(spark, tables_dir, rules)
    return (
        with_reject_reason(ctx)
        .groupBy("pickup_location_id", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


STAGES = ("raw", "time_order", "positive", "distance_iqr", "fare_iqr", "caps", "zone_matched", "kpi_eligible")


def cleaning_stage_counts(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows and fare revenue left after each cleaning stage, in one scan after the fences.

    Each raw row gets the number of stages it survives (1 = raw only, 6 =
    trusted, 7 = zone matched, 8 = KPI eligible); one aggregate then counts
    and sums, per stage, the rows that reach it.
    """
    ctx = TripContext(spark, tables_dir, rules)
    zones = bounded_broadcast(
        ctx.zones.select(F.col("LocationID").alias("__zone_id"), "Zone", "Borough"),
        rules.max_broadcast_rows,
    )
    tagged = with_reject_reason(ctx).withColumn("__key", ascii_int_id("pickup_location_id"))
    joined = tagged.join(zones, F.col("__key") == F.col("__zone_id"), "left")
    minutes = F.timestamp_diff("MICROSECOND", V.PICKUP, V.DROPOFF) / F.lit(60_000_000.0)
    kept = F.col("reason") == "kept"
    matched = kept & F.col("__zone_id").isNotNull()
    eligible = (
        matched
        & F.col("Zone").isNotNull()
        & F.col("Borough").isNotNull()
        & V.holds((F.col(V.DISTANCE) > 0) & (F.col(V.FARE) > 0) & (minutes > F.lit(rules.min_kpi_minutes)))
    )
    level = (
        F.when(F.col("reason") == "time_order", 1)
        .when(F.col("reason") == "positive", 2)
        .when(F.col("reason") == "distance_iqr", 3)
        .when(F.col("reason") == "fare_iqr", 4)
        .when(F.col("reason") == "caps", 5)
        .when(eligible, 8)
        .when(matched, 7)
        .otherwise(6)
    )
    leveled = joined.select(level.alias("level"), F.col(V.FARE))
    aggs = []
    for i, _ in enumerate(STAGES, start=1):
        reach = F.col("level") >= i
        aggs.append(F.count_if(reach).alias(f"rows_{i}"))
        aggs.append(money_sum(F.when(reach, F.col(V.FARE))).alias(f"rev_{i}"))
    totals = leveled.agg(*aggs)
    structs = []
    for i, name in enumerate(STAGES, start=1):
        removed = F.lit(None).cast("bigint") if i == 1 else F.col(f"rows_{i - 1}") - F.col(f"rows_{i}")
        structs.append(
            F.struct(
                F.lit(name).alias("stage"),
                F.lit(i).alias("stage_order"),
                F.col(f"rows_{i}").cast("bigint").alias("rows"),
                removed.cast("bigint").alias("removed"),
                F.col(f"rev_{i}").alias("revenue"),
            )
        )
    return totals.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
