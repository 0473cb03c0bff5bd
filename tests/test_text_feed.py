"""Parsing of the hand-keyed text export."""

from __future__ import annotations

from datetime import datetime

import pytest

from cabmetrics.functions.parsing import text_number, text_timestamp, text_zone_id
from cabmetrics.plans.source_jobs import parse_errors, type_text_feed


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2022-01-12 12:23:42", datetime(2022, 1, 12, 12, 23, 42)),
        ("2022-06-08T12:31:41", datetime(2022, 6, 8, 12, 31, 41)),
        ("2022-01-05 11:27:23.000", datetime(2022, 1, 5, 11, 27, 23)),
        ("2022-01-05 11:27:23.123456", datetime(2022, 1, 5, 11, 27, 23, 123456)),
        ("  2022-12-18 20:21:05 ", datetime(2022, 12, 18, 20, 21, 5)),
        ("02/22/2022 22:52", datetime(2022, 2, 22, 22, 52)),
        ("2022-02-30 10:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("13/01/2022 10:00", None),
        ("2022-01-05 11:27:23.1234567", None),
        ("not recorded", None),
        ("N/A", None),
        ("", None),
        ("   ", None),
        (None, None),
    ],
)
def test_text_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(text_timestamp("t")).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2.52", 2.52), (" 1.8 ", 1.8), ("-20.50", -20.5), ("1e3", 1000.0), ("18", 18.0), ("+3", 3.0),
        ("NaN", None), ("1,234.50", None), ("abc", None), ("１２.5", None), ("-", None),
        ("12.5 USD 12.5 USD", None), ("", None), (None, None), ("5.0", 5.0),
    ],
)
def test_text_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(text_number("t")).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("191", 191), (" 161", 161), ("144 ", 144), ("0161", 161), ("111.0", None), ("abc", None),
     ("１３２", None), ("", None), (None, None), ("99999999999", None)],
)
def test_text_zone_id(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(text_zone_id("t")).first()[0] == expected


def feed(spark, rows):
    # Made-up export lines for the test.
    return spark.createDataFrame(
        rows,
        "record_id bigint, tpep_pickup_datetime string, tpep_dropoff_datetime string, trip_distance string, "
        "fare_amount string, passenger_count string, PULocationID string, DOLocationID string, remarks string",
    )


def test_typed_rows_and_parse_errors(spark):
    df = feed(
        spark,
        [
            (1, "2022-01-01 10:00:00", "2022-01-01 10:20:00", "2.5", "12.0", "1", "12", "14", None),
            (2, "not recorded", "   ", "abc", "NaN", None, "12.0", "7", "a remark"),
        ],
    )
    typed = {r["record_id"]: r for r in type_text_feed(df).collect()}
    assert typed[1]["pickup_location_id"] == 12 and typed[1]["trip_distance"] == 2.5
    assert typed[2]["pickup_datetime"] is None and typed[2]["dropoff_datetime"] is None
    assert typed[2]["remarks"] == "a remark"
    errors = sorted((r["record_id"], r["field"], r["raw_value"]) for r in parse_errors(df).collect())
    assert errors == [
        (2, "PULocationID", "12.0"),
        (2, "fare_amount", "NaN"),
        (2, "tpep_pickup_datetime", "not recorded"),
        (2, "trip_distance", "abc"),
    ]
