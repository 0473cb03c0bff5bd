"""Source checks, the lookup load, the capped extract and the raw-layer writes."""

from __future__ import annotations

import os
import pytest
from pyspark.sql import functions as F

from cabmetrics.operators.zones import LookupError_, validate_lookup_ids
from cabmetrics.plans import source_jobs as S
from cabmetrics.sources.checks import SchemaCheckFailed, check_schema, require_ok
from cabmetrics.sources.readers import missing_token_to_null, read_zone_lookup
from cabmetrics.sources.schemas import REQUIRED_TRIP_FIELDS, TAXI_TRIPS_SCHEMA, TRIP_FILES_SCHEMA, schema, STRING, BIGINT
from compare import duck_connection


def test_schema_check_of_the_given_sources(spark, data_root):
    rows = {(r["source"], r["field"]): r for r in S.source_schema_check(spark, f"{data_root}/sf0.01").collect()}
    assert len(rows) == 3 * 6 + 4
    assert all(r["status"] == "ok" for r in rows.values())
    assert rows[("trip_files", "pickup_datetime")]["found_column"] == "tpep_pickup_datetime"
    assert rows[("taxi_trips", "trip_distance")]["found_type"] == "decimal(9,2)"
    assert rows[("trip_text_feed", "pickup_location_id")]["found_column"] == "PULocationID"
    assert rows[("zones", "LocationID")]["found_type"] == "int"


def test_schema_check_reports_conflicts_and_missing_fields():
    both = schema(("pickup_datetime", STRING), ("tpep_pickup_datetime", STRING), ("fare_amount", BIGINT))
    status = {r[1]: r[4] for r in check_schema("x", both, REQUIRED_TRIP_FIELDS)}
    assert status["pickup_datetime"] == "conflict"
    assert status["dropoff_datetime"] == "missing"
    assert status["fare_amount"] == "ok"
    with pytest.raises(SchemaCheckFailed):
        require_ok("x", both)
    require_ok("taxi_trips", TAXI_TRIPS_SCHEMA)
    require_ok("trip_files", TRIP_FILES_SCHEMA)


def test_lookup_token_is_exact(spark):
    # Made-up lookup rows for the test.
    zones = spark.createDataFrame(
        [(1, "N/A", " n/a", "Core"), (2, "B", "Name ", "N/A")], "LocationID int, Borough string, Zone string, service_zone string"
    )
    rows = missing_token_to_null(zones).orderBy("LocationID").collect()
    assert rows[0]["Borough"] is None and rows[0]["Zone"] == " n/a"
    assert rows[1]["Zone"] == "Name " and rows[1]["service_zone"] is None


def test_lookup_load_fails_on_missing_or_repeated_ids(spark):
    repeated = spark.createDataFrame([(1, "A", "Z", "C"), (1, "B", "Y", "C")], "LocationID int, Borough string, Zone string, service_zone string")
    with pytest.raises(LookupError_):
        validate_lookup_ids(repeated)
    missing = spark.createDataFrame([(None, "A", "Z", "C")], "LocationID int, Borough string, Zone string, service_zone string")
    with pytest.raises(LookupError_):
        validate_lookup_ids(missing)


def test_lookup_csv_keeps_spaces_quotes_and_accents(spark, scratch):
    path = f"{scratch}/lookup.csv"
    with open(path, "w", encoding="utf-8") as f:
        # A made-up export in the lookup's CSV layout.
        f.write('"LocationID","Borough","Zone","service_zone"\n')
        f.write('1,"EWR","Newark Airport","EWR"\n')
        f.write('2,"Queens","Jamaica Bay ","Boro Zone"\n')
        f.write('3,"Bronx","Allerton/Pelham Gardens, Café","Boro Zone"\n')
        f.write('264,"Unknown","N/A","N/A"\n')
        f.write('265,"N/A","Outside of NYC",""\n')
    rows = {r["LocationID"]: r for r in read_zone_lookup(spark, path, fmt="csv").collect()}
    assert rows[2]["Zone"] == "Jamaica Bay "
    assert rows[3]["Zone"] == "Allerton/Pelham Gardens, Café"
    assert rows[264]["Zone"] is None and rows[264]["Borough"] == "Unknown"
    assert rows[265]["Borough"] is None and rows[265]["service_zone"] == ""


def test_strict_text_load_fails_when_fields_do_not_parse(spark, data_root, scratch):
    with pytest.raises(S.ParseErrors):
        S.text_feed_parse_errors(spark, f"{data_root}/sf0.001", output_dir=scratch, strict=True)


def test_capped_extract_takes_the_first_keys_by_pickup_then_id(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = S.capped_year_extract(spark, tables, n=500).select("pickup_datetime", "trip_id").toPandas()
    ref = duck_connection(tables).sql(
        "SELECT pickup_datetime, trip_id FROM taxi_trips WHERE pickup_datetime >= TIMESTAMP '2022-01-01' "
        "AND pickup_datetime < TIMESTAMP '2023-01-01' ORDER BY pickup_datetime, trip_id LIMIT 500"
    ).df()
    key = lambda d: sorted(zip(d.pickup_datetime.astype("datetime64[us]"), d.trip_id))
    assert key(got) == key(ref)


def test_raw_layer_rewrite_replaces_only_the_written_partitions(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    full = S.raw_year_trips(spark, tables, output_dir=scratch)
    n = full.count()
    months = full.select("data_file_month").distinct().count()
    # Rewrite one delivery only: the others stay, the rewritten one is not doubled.
    from cabmetrics.sources.sinks import write_table

    write_table(full.where("data_file_month = 3"), f"{scratch}/raw", partition_by=S.DELIVERY)
    again = spark.read.schema(full.schema).parquet(f"{scratch}/raw")
    assert again.count() == n
    assert again.select("data_file_month").distinct().count() == months


def test_unified_sources_keep_every_row(spark, data_root):
    tables = f"{data_root}/sf0.001"
    u = S.unified_trip_sources(spark, tables)
    counts = {r["source"]: r["count"] for r in u.groupBy("source").count().collect()}
    for name in ("taxi_trips", "trip_files", "trip_text_feed"):
        assert counts[name] == spark.read.parquet(f"{tables}/{name}.parquet").count()
    assert u.where(F.col("source") == "trip_files").where(F.isnan("fare_amount")).count() == 0


def test_first_by_time_equals_a_full_sort(spark):
    from datetime import datetime, timedelta

    from cabmetrics.operators.ranking import first_by_time

    base = datetime(2022, 1, 1)
    # Made-up rows: bursts inside one hour, ties on time, and missing times.
    rows = [(i, base + timedelta(minutes=(i * 7) % 300)) for i in range(400)]
    rows += [(1000 + i, base + timedelta(minutes=5)) for i in range(30)] + [(2000, None)]
    rows += [(3000 + i, base + timedelta(minutes=5, microseconds=500_000)) for i in range(5)]
    df = spark.createDataFrame(rows, "trip_id bigint, pickup_datetime timestamp_ntz")
    expected = sorted((r[1], r[0]) for r in rows if r[1] is not None)
    for n in (1, 25, 31, 36, 40, 100, 435, 1000):
        got = [(r["pickup_datetime"], r["trip_id"]) for r in first_by_time(df, n, "pickup_datetime", ["trip_id"]).collect()]
        assert sorted(got) == expected[:n]


def test_jobs_refuse_a_lookup_with_repeated_ids(spark, data_root, scratch):
    import shutil

    from cabmetrics.plans.context import TripContext

    tables = f"{scratch}/tables"
    os.makedirs(tables)
    shutil.copyfile(f"{data_root}/sf0.001/taxi_trips.parquet", f"{tables}/taxi_trips.parquet")
    zones = spark.read.parquet(f"{data_root}/sf0.001/zones.parquet")
    zones.unionByName(zones.limit(1)).coalesce(1).write.parquet(f"{tables}/zones.parquet")
    with pytest.raises(LookupError_):
        TripContext(spark, tables).zones


def test_jobs_refuse_trip_files_with_missing_or_doubled_columns(spark, data_root, scratch):
    from cabmetrics.plans.source_jobs import file_layout_trusted_trips, unified_trip_sources
    from cabmetrics.sources.checks import SchemaCheckFailed

    files = spark.read.parquet(f"{data_root}/sf0.001/trip_files.parquet")
    doubled = files.withColumn("pickup_datetime", F.col("tpep_pickup_datetime"))
    for name, changed in (("missing", files.drop("fare_amount")), ("doubled", doubled)):
        os.makedirs(f"{scratch}/{name}")
        changed.write.parquet(f"{scratch}/{name}/trip_files.parquet")
        for table in ("taxi_trips", "trip_text_feed", "zones"):
            os.symlink(f"{data_root}/sf0.001/{table}.parquet", f"{scratch}/{name}/{table}.parquet")
        for job in (file_layout_trusted_trips, unified_trip_sources):
            with pytest.raises(SchemaCheckFailed):
                job(spark, f"{scratch}/{name}")


def test_reject_jobs_write_the_quarantine_and_its_count(spark, data_root, scratch):
    from cabmetrics.plans.cleaning_jobs import rejects_time_order

    rows = rejects_time_order(spark, f"{data_root}/sf0.001", output_dir=scratch)
    count = spark.read.parquet(f"{scratch}/reject_count").first()["rejected_rows"]
    assert count == rows.count() == spark.read.parquet(f"{scratch}/quarantine").count()
