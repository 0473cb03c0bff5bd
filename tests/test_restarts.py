"""Restartable loads: the incremental raw load and the streaming jobs."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from cabmetrics.plans.source_jobs import load_deliveries
from cabmetrics.sources.schemas import TAXI_TRIPS_SCHEMA

BASE = datetime(2022, 1, 3, 8, 0)


def trip(i, month, pickup_month=None, dup=False, fare="12.50", pickup=True):
    """One made-up trip row in the warehouse layout."""
    pm = pickup_month or month
    pu = datetime(2022 if pm <= 12 else 2023, (pm - 1) % 12 + 1, 3, 8, 0) + timedelta(minutes=i) if pickup else None
    do = pu + timedelta(minutes=12) if pu else None
    return (
        i, "2", pu, do, None if i % 5 == 0 else 1, Decimal("2.10"), "1", "N", "1",
        None if fare is None else Decimal(fare), Decimal("0"), Decimal("0.5"), Decimal("1"), Decimal("0"),
        Decimal("0.3"), None, Decimal("15.00"), str(100 + i % 3), "7", 2022, month,
    )


def trips_frame(spark, rows):
    return spark.createDataFrame(rows, TAXI_TRIPS_SCHEMA)


def sample_rows():
    rows = [trip(i, m) for m in (1, 2, 3) for i in range(m * 100, m * 100 + 6)]
    rows.append(trip(999, 3, pickup_month=13))  # picked up in 2023: not raw
    rows.append(trip(998, 2, pickup=False))  # no pickup time: not raw
    rows.append(rows[0])  # an exact repeat counts twice
    return rows


def test_incremental_load_restarts_without_losing_or_doubling(spark, scratch):
    trips = trips_frame(spark, sample_rows())
    expected = sorted(trips.where(F.year("pickup_datetime") == 2022).collect())
    first = load_deliveries(spark, trips, scratch, stop_after=1)
    assert first.select("data_file_month").distinct().count() == 1
    # A stop in the middle of delivery 2: a stray file sits in its partition, no ledger row.
    part = f"{scratch}/raw/data_file_year=2022/data_file_month=2"
    os.makedirs(part, exist_ok=True)
    trips.where("data_file_month = 2").limit(2).drop("data_file_year", "data_file_month").write.mode(
        "overwrite"
    ).parquet(f"{scratch}/stray")
    for name in os.listdir(f"{scratch}/stray"):
        if name.endswith(".parquet"):
            os.link(f"{scratch}/stray/{name}", f"{part}/{name}")
    final = load_deliveries(spark, trips, scratch)
    assert sorted(final.collect()) == expected
    again = load_deliveries(spark, trips, scratch)
    assert again.count() == len(expected)
    ledger = spark.read.parquet(f"{scratch}/_deliveries")
    assert ledger.count() == 3


def write_batch(spark, rows, folder, name):
    trips_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp-{name}")
    for f in os.listdir(f"{folder}/tmp-{name}"):
        if f.endswith(".parquet"):
            os.link(f"{folder}/tmp-{name}/{f}", f"{folder}/in/{name}.parquet")


def folder_tables(spark, scratch, *partition_by, more=()):
    """Tables whose trips (those of ``sample_rows`` and ``more``) lie in a folder of several files."""
    tables = f"{scratch}/tables"
    trips_frame(spark, [*sample_rows(), *more]).repartition(3).write.partitionBy(*partition_by).parquet(f"{tables}/taxi_trips.parquet")
    spark.createDataFrame([(100, "B", "Z", "Core"), (101, "B", "Y", "Core")], ZONES_DDL).write.parquet(f"{tables}/zones.parquet")
    return tables


ZONES_DDL = "LocationID int, Borough string, Zone string, service_zone string"


def test_run_report_json_keeps_null_fields(spark, data_root, scratch):
    import glob
    import json
    import shutil

    from cabmetrics.plans.report_jobs import run_pipeline

    tables = f"{scratch}/tables"
    os.makedirs(tables)
    shutil.copyfile(f"{data_root}/sf0.001/zones.parquet", f"{tables}/zones.parquet")
    # Made-up trips whose fares are all missing: gross revenue is 0, so the revenue share is null.
    rows = [trip(i, 1, fare=None) for i in range(5)]
    trips_frame(spark, rows).write.parquet(f"{tables}/taxi_trips.parquet")
    run = run_pipeline(spark, tables, output_dir=f"{scratch}/run")
    text = "".join(open(f).read() for f in glob.glob(f"{scratch}/run/run_report/*.json"))
    record = json.loads(text)
    assert record["records"]["revenue_impact_pct"] is None
    assert "revenue_impact_pct" in record["records"] and "avg_fare_per_mile" in record["kpis"]
    assert record["records"]["raw_rows"] == 5 and record["records"]["discarded_rows"] == 5
    assert set(record["timings"]) == {"extract_seconds", "transform_seconds", "load_seconds", "total_seconds"}
    assert run.report.first()["records"]["gross_revenue"] == 0.0
