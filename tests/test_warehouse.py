"""Named tables, stated time layouts and the report steps that SQL does not cover."""

from __future__ import annotations

import datetime
import json
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cabmetrics.functions.parsing import lenient_timestamp, strict_timestamp, timestamp_in_layout
from cabmetrics.plans import kpi_jobs, report_jobs, step_jobs
from cabmetrics.plans.context import NamedTableContext
from cabmetrics.plans.warehouse_jobs import load_csv_export, save_layers
from cabmetrics.sources.checks import SchemaCheckFailed


@pytest.fixture()
def named(spark, data_root):
    """The smallest tables under names, trips with the driver-side column names."""
    trips = spark.read.parquet(f"{data_root}/sf0.001/taxi_trips.parquet")
    trips.withColumnRenamed("pickup_datetime", "tpep_pickup_datetime").createOrReplaceTempView("named_trips")
    spark.read.parquet(f"{data_root}/sf0.001/zones.parquet").createOrReplaceTempView("named_zones")
    return "named_trips", "named_zones"


def test_zone_efficiency_from_named_tables(spark, data_root, named):
    by_name = NamedTableContext(spark, *named).zone_efficiency
    expected = kpi_jobs.zone_efficiency(spark, f"{data_root}/sf0.001")
    common = ["Zone", "Borough", "trip_count"]
    assert sorted(map(str, by_name.select(common).collect())) == sorted(map(str, expected.select(common).collect()))


def test_saved_layers_are_replaced_not_grown(spark, named):
    first, second = (sorted(save_layers(spark, *named, prefix="test_layer_").collect()) for _ in range(2))
    assert first == second and [r["column_count"] for r in first] == [21, 29, 25]
    assert spark.table("test_layer_trusted").count() == first[2]["rows"] > 0
    with pytest.raises(AnalysisException):
        save_layers(spark, "no_such_table", named[1])
    spark.table(named[0]).drop("fare_amount").createOrReplaceTempView("named_without_fare")
    with pytest.raises(SchemaCheckFailed):
        save_layers(spark, "named_without_fare", named[1])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_are_read_by_the_stated_layout_only(spark, zone):
    # 13 March 2022, 02:30 does not exist on New York clocks but is a fine wall-clock time.
    texts = ["13.03.2022 02:30", "2022-03-13 02:30", "31.02.2022 10:00", "", None, "13.03.2022 02:30 x"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(timestamp_in_layout("t", "dd.MM.yyyy HH:mm")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[0] for r in rows] == [datetime.datetime(2022, 3, 13, 2, 30)] + [None] * 5


def test_lines_with_other_times_are_loaded_and_quarantined(spark, scratch):
    header = "trip_id,pickup_datetime,dropoff_datetime,passenger_count,trip_distance,fare_amount,pickup_location_id,dropoff_location_id"
    lines = [(header,), ("1,01/02/2022 10:00,01/02/2022 10:05,1,2.5,9.0,12,x",), ("2,2022-02-01 10:00,,,,,,",)]
    spark.createDataFrame(lines, "value string").coalesce(1).write.text(f"{scratch}/csv")
    got = sorted(load_csv_export(spark, f"{scratch}/csv", "dd/MM/yyyy HH:mm", f"{scratch}/out").collect())
    assert [r["time_errors"] for r in got] == [0, 1]
    assert got[0]["pickup_datetime"] == datetime.datetime(2022, 2, 1, 10) and got[0]["dropoff_location_id"] is None
    kept = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert [r["pickup_datetime_text"] for r in kept] == ["2022-02-01 10:00"]


def test_strict_times_fail_where_lenient_ones_are_missing(spark):
    bad = spark.createDataFrame([("not a time",)], "t string")
    assert bad.select(lenient_timestamp("t")).first()[0] is None
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
            bad.select(strict_timestamp("t")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_report_and_summary_agree(spark, data_root):
    tables = f"{data_root}/sf0.001"
    summary = report_jobs.run_summary(spark, tables).first().asDict(recursive=True)
    impact = report_jobs.quality_impact(spark, tables).first()
    text = json.dumps(summary, default=str)
    assert str(impact["raw_rows"]) in text and str(impact["clean_rows"]) in text
    assert step_jobs.sink_report_json(spark, tables).count() == 1
    stamped = step_jobs.stamp_report(spark, tables)
    assert re.search(r"\d{4}-\d\d-\d\dT\d\d:\d\d", stamped.select(F.to_json(F.struct("*"))).first()[0])
