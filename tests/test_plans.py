"""Physical plans: pushdown, pruning, broadcast joins, partial aggregation, no Python."""

from __future__ import annotations

from cabmetrics.plans.context import TripContext


def plan_text(df) -> str:
    """The formatted physical plan, with scan metadata shown in full."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_year_bounds_reach_the_parquet_scan(spark, data_root):
    text = plan_text(TripContext(spark, f"{data_root}/sf0.001").raw)
    assert "GreaterThanOrEqual(pickup_datetime" in text and "LessThan(pickup_datetime" in text


def test_trusted_layer_broadcasts_the_lookup_and_runs_no_python(spark, data_root):
    text = plan_text(TripContext(spark, f"{data_root}/sf0.001").trusted)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in text


def test_zone_kpis_aggregate_partially_and_prune_columns(spark, data_root):
    ctx = TripContext(spark, f"{data_root}/sf0.001")
    text = plan_text(ctx.zone_efficiency)
    assert "partial_avg" in text and "partial_count" in text
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "pickup_datetime" in line]
    assert schemas and all("tip_amount" not in line for line in schemas)


def test_zones_over_the_bound_are_not_broadcast(spark, data_root):
    from dataclasses import replace

    from cabmetrics.config import DEFAULT_RULES

    rules = replace(DEFAULT_RULES, max_broadcast_rows=10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(TripContext(spark, f"{data_root}/sf0.001", rules).trusted)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in text


def trip_scans(text: str) -> int:
    return sum(1 for line in text.splitlines() if line.startswith("Location") and "taxi_trips" in line)


def test_trusted_layer_is_one_stage_after_the_fences(spark, data_root):
    text = plan_text(TripContext(spark, f"{data_root}/sf0.001").trusted)
    tree = text.split("\n\n")[0]
    assert "Exchange" not in tree.replace("BroadcastExchange", "")
    assert trip_scans(text) == 1


def test_quality_impact_scans_the_trips_once(spark, data_root):
    from cabmetrics.plans.report_jobs import monthly_quality_impact, quality_impact

    tables = f"{data_root}/sf0.001"
    assert trip_scans(plan_text(quality_impact(spark, tables))) == 1
    assert trip_scans(plan_text(monthly_quality_impact(spark, tables))) == 1


def test_stage_counts_scan_the_trips_once(spark, data_root):
    from cabmetrics.plans.cleaning_jobs import cleaning_stage_counts

    assert trip_scans(plan_text(cleaning_stage_counts(spark, f"{data_root}/sf0.001"))) == 1
