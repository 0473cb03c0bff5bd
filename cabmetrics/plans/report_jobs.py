"""Cleaning impact, the nested run report, and the whole batch run.

``run_pipeline`` is the batch job end to end: it reads the raw year, builds
and writes the trusted and refined layers, computes the demand, zone and
quality outputs, and writes the run report as JSON.  Each timed stage ends in
an action, so the timings measure work actually done.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.config import DEFAULT_RULES, CleaningRules
from cabmetrics.functions.formatting import iso_timestamp_text
from cabmetrics.functions.ratios import percent_removed
from cabmetrics.functions.time import ntz_literal
from cabmetrics.operators.kpis import demand_summary, efficiency_kpis, kpi_eligible, overall_kpis
from cabmetrics.operators.quality import gross_vs_net, impact_columns, money_sum, side_by_side
from cabmetrics.operators.ranking import top_k
from cabmetrics.plans import layers as L
from cabmetrics.plans.context import TripContext
from cabmetrics.plans.output import persist_table
from cabmetrics.sources.schemas import BIGINT, DOUBLE, STRING, schema
from cabmetrics.sources.sinks import write_json
from cabmetrics.workspace import run_folder

REPORT_SCHEMA = schema(
    ("run_at", STRING),
    (
        "records",
        schema(
            ("raw_rows", BIGINT),
            ("discarded_rows", BIGINT),
            ("gross_revenue", DOUBLE),
            ("net_revenue", DOUBLE),
            ("revenue_impact_pct", DOUBLE),
        ),
    ),
    ("kpis", schema(("avg_fare_per_mile", DOUBLE), ("avg_fare_per_min", DOUBLE), ("avg_speed_mph", DOUBLE))),
    (
        "timings",
        schema(
            ("extract_seconds", DOUBLE),
            ("transform_seconds", DOUBLE),
            ("load_seconds", DOUBLE),
            ("total_seconds", DOUBLE),
        ),
    ),
)


def kept_flagged(ctx: TripContext) -> DataFrame:
    """Raw rows (double measures) with ``__kept``: whether the row reaches the refined layer.

    Cleaning only removes rows and the zone join neither adds nor drops any,
    so raw and clean totals come from one scan of the raw rows.
    """
    from cabmetrics.operators.validity import measures_as_double

    return measures_as_double(ctx.raw).withColumn("__kept", ctx.cleaning.kept(ctx.rules))


def raw_and_clean_totals(flagged: DataFrame, keys: list[str] | None = None, cents: bool = True) -> DataFrame:
    """Raw and clean rows and fare revenue, overall or per ``keys``, in one aggregate."""
    kept = F.col("__kept")
    aggs = [
        F.count(F.lit(1)).alias("raw_rows"),
        money_sum("fare_amount", cents).alias("raw_revenue"),
        F.count_if(kept).alias("clean_rows"),
        money_sum(F.when(kept, F.col("fare_amount")), cents).alias("clean_revenue"),
    ]
    return flagged.groupBy(*keys).agg(*aggs) if keys else flagged.agg(*aggs)


def quality_impact(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows and fare revenue removed between the raw and the refined trips (one scan)."""
    ctx = TripContext(spark, tables_dir, rules)
    return impact_columns(raw_and_clean_totals(kept_flagged(ctx)))


def gross_vs_net_revenue(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Two labelled rows, gross and net fare revenue."""
    return gross_vs_net(quality_impact(spark, tables_dir, rules))


def monthly_quality_impact(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Cleaning impact per monthly delivery; cleaning itself runs over the whole year."""
    ctx = TripContext(spark, tables_dir, rules)
    keys = ["data_file_year", "data_file_month"]
    joined = raw_and_clean_totals(kept_flagged(ctx), keys)
    return joined.select(
        *keys,
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("clean_rows").cast("bigint").alias("clean_rows"),
        percent_removed("raw_rows", "clean_rows").alias("discarded_pct"),
        F.col("raw_revenue").alias("gross_revenue"),
        F.col("clean_revenue").alias("net_revenue"),
        F.when(F.col("raw_revenue") != 0, percent_removed("raw_revenue", "clean_revenue")).alias("revenue_impact_pct"),
    )


def revenue_breakdown(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean revenue by pickup month and payment type, split into fares, tips, tolls and surcharges.

    Subtotals leave the month, the payment type or both NULL.  The trips are
    summed once; the subtotals are sums of these sums.
    """
    parts = {
        "fares": ["fare_amount"],
        "tips": ["tip_amount"],
        "tolls": ["tolls_amount"],
        "surcharges": ["extra", "mta_tax", "imp_surcharge", "airport_fee"],
        "charged": ["total_amount"],
    }
    money = {name: sum(F.coalesce(F.col(c).cast("decimal(18,2)"), F.lit(0)) for c in columns) for name, columns in parts.items()}
    keys = ["pickup_month", "payment_type"]
    sums = TripContext(spark, tables_dir, rules).trusted.groupBy(F.month("pickup_datetime").alias(keys[0]), keys[1]).agg(
        F.count(F.lit(1)).alias("trips"), *[F.sum(c).alias(name) for name, c in money.items()]
    )
    # A row of zeros keeps the grand total when there are no trips.
    nothing = spark.range(1).select(*[F.lit(0).alias(c) for c in ("trips", *money)])
    levels = F.array(*[
        F.struct(*[(F.col(k) if k in kept else F.lit(None)).alias(k) for k in keys], F.lit(len(kept)).alias("level"), F.lit(kept[:1] == keys[:1]).alias("by_month"))
        for kept in (keys, keys[:1], keys[1:], [])
    ])
    stacked = sums.withColumn("of", F.explode(levels)).select("of.*", "trips", *money)
    total = nothing.select(F.lit(0).alias("level"), F.lit(False).alias("by_month"), "*")
    totals = stacked.unionByName(total, allowMissingColumns=True).groupBy(*keys, "level", "by_month").agg(
        F.sum("trips").alias("trips"), *[F.sum(c).cast("double").alias(c) for c in money]
    )
    return totals.select(*keys, "trips", *money, (F.try_divide("tips", "fares") * 100).alias("tip_pct"))


def build_report(
    impact: DataFrame,
    zone_kpis: DataFrame,
    timings: dict[str, float],
    run_at: datetime | None = None,
) -> DataFrame:
    """One nested report row: records from the impact, KPIs from the zone means."""
    stamp = ntz_literal(run_at) if run_at else F.localtimestamp()
    kpis = overall_kpis(zone_kpis)
    return side_by_side(impact, kpis).select(
        iso_timestamp_text(stamp).alias("run_at"),
        F.struct("raw_rows", "discarded_rows", "gross_revenue", "net_revenue", "revenue_impact_pct").alias("records"),
        F.struct("avg_fare_per_mile", "avg_fare_per_min", "avg_speed_mph").alias("kpis"),
        F.struct(
            *[
                F.lit(timings.get(k)).cast("double").alias(k)
                for k in ("extract_seconds", "transform_seconds", "load_seconds", "total_seconds")
            ]
        ).alias("timings"),
    )


@dataclass
class PipelineRun:
    """Everything one batch run produced."""

    folder: str
    trusted: DataFrame
    refined: DataFrame
    demand: DataFrame
    zone_kpis: DataFrame
    top_zones: DataFrame
    quality: DataFrame
    report: DataFrame
    timings: dict[str, float] = field(default_factory=dict)

    def summary(self) -> DataFrame:
        """One row: message, raw and clean counts, quality and report records."""
        q = self.quality.select(F.struct("*").alias("quality"), "raw_rows", "clean_rows")
        r = self.report.select(F.struct("*").alias("report"))
        return side_by_side(q, r).select(
            F.concat(F.lit("Run completed. Raw rows: "), F.col("raw_rows").cast("string")).alias("message"),
            "raw_rows",
            "clean_rows",
            "quality",
            "report",
        )


def run_pipeline(
    spark: SparkSession,
    tables_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> PipelineRun:
    """The full batch run: raw -> trusted -> refined -> reports, with stage timings."""
    folder = run_folder(spark, "run", output_dir)
    run_at = datetime.now()
    start = time.perf_counter()

    ctx = TripContext(spark, tables_dir, rules)
    raw = ctx.raw
    raw_stats = raw.agg(F.count(F.lit(1)).alias("raw_rows"), money_sum("fare_amount").alias("raw_revenue")).first()
    extract_end = time.perf_counter()

    trusted = persist_table(spark, ctx.trusted, "run", "trusted", folder)
    transform_end = time.perf_counter()

    refined = persist_table(spark, L.refine(trusted, rules), "run", "refined", folder)
    demand = persist_table(
        spark, demand_summary(refined, ["day_of_week", "time_band"]).orderBy("day_of_week", "time_band"),
        "run", "demand_by_day_band", folder,
    )
    zone_kpis = persist_table(
        spark, efficiency_kpis(kpi_eligible(refined, rules), ["Zone", "Borough"]), "run", "zone_efficiency", folder
    )
    order = [F.round("avg_fare_per_mile", 9).desc_nulls_last(), F.col("Zone").asc(), F.col("Borough").asc()]
    top = persist_table(spark, top_k(zone_kpis, order, rules.top_k), "run", "top_profitable_zones", folder)
    raw_one = spark.range(1).select(
        F.lit(raw_stats["raw_rows"]).cast("bigint").alias("raw_rows"),
        F.lit(raw_stats["raw_revenue"]).cast("double").alias("raw_revenue"),
    )
    clean_one = refined.agg(
        F.count(F.lit(1)).alias("clean_rows"), money_sum("fare_amount").alias("clean_revenue")
    )
    quality = persist_table(spark, impact_columns(side_by_side(raw_one, clean_one)), "run", "quality_impact", folder)
    load_end = time.perf_counter()

    timings = {
        "extract_seconds": round(extract_end - start, 2),
        "transform_seconds": round(transform_end - extract_end, 2),
        "load_seconds": round(load_end - transform_end, 2),
        "total_seconds": round(time.perf_counter() - start, 2),
    }
    report_path = f"{folder}/run_report"
    write_json(build_report(quality, zone_kpis, timings, run_at), report_path)
    report = spark.read.schema(REPORT_SCHEMA).json(report_path)
    return PipelineRun(folder, trusted, refined, demand, zone_kpis, top, quality, report, timings)


def run_report(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, output_dir: str | None = None) -> DataFrame:
    """The nested run report, as written to JSON by the full batch run."""
    return run_pipeline(spark, tables_dir, rules, output_dir).report


def run_summary(spark: SparkSession, tables_dir: str, rules: CleaningRules = DEFAULT_RULES, output_dir: str | None = None) -> DataFrame:
    """One summary row of the full batch run: counts, quality impact and report."""
    return run_pipeline(spark, tables_dir, rules, output_dir).summary()
