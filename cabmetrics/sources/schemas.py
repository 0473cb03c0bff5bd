"""Declared schemas of the inputs.

Reading with a declared schema skips inference, fails early on a drifted file
and lets the Parquet reader prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()
DISTANCE_DECIMAL = DecimalType(9, 2)
MONEY_DECIMAL = DecimalType(10, 2)


def schema(*fields: tuple[str, DataType]) -> StructType:
    """A nullable struct from (name, type) pairs."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Warehouse copy of the trip feed: one row per delivered trip record.
TAXI_TRIPS_SCHEMA = schema(
    ("trip_id", BIGINT),
    ("vendor_id", STRING),
    ("pickup_datetime", TIMESTAMP_NTZ),
    ("dropoff_datetime", TIMESTAMP_NTZ),
    ("passenger_count", BIGINT),
    ("trip_distance", DISTANCE_DECIMAL),
    ("rate_code", STRING),
    ("store_and_fwd_flag", STRING),
    ("payment_type", STRING),
    ("fare_amount", MONEY_DECIMAL),
    ("extra", MONEY_DECIMAL),
    ("mta_tax", MONEY_DECIMAL),
    ("tip_amount", MONEY_DECIMAL),
    ("tolls_amount", MONEY_DECIMAL),
    ("imp_surcharge", MONEY_DECIMAL),
    ("airport_fee", MONEY_DECIMAL),
    ("total_amount", MONEY_DECIMAL),
    ("pickup_location_id", STRING),
    ("dropoff_location_id", STRING),
    ("data_file_year", BIGINT),
    ("data_file_month", BIGINT),
)

# The same fleet in the layout of the public monthly trip files.
TRIP_FILES_SCHEMA = schema(
    ("VendorID", BIGINT),
    ("tpep_pickup_datetime", TIMESTAMP_NTZ),
    ("tpep_dropoff_datetime", TIMESTAMP_NTZ),
    ("passenger_count", DOUBLE),
    ("trip_distance", DOUBLE),
    ("RatecodeID", DOUBLE),
    ("store_and_fwd_flag", STRING),
    ("PULocationID", BIGINT),
    ("DOLocationID", BIGINT),
    ("payment_type", BIGINT),
    ("fare_amount", DOUBLE),
    ("extra", DOUBLE),
    ("mta_tax", DOUBLE),
    ("tip_amount", DOUBLE),
    ("tolls_amount", DOUBLE),
    ("improvement_surcharge", DOUBLE),
    ("total_amount", DOUBLE),
    ("congestion_surcharge", DOUBLE),
    ("airport_fee", DOUBLE),
)

# Hand-keyed text export: every field is text as typed.
TEXT_FEED_SCHEMA = schema(
    ("record_id", BIGINT),
    ("tpep_pickup_datetime", STRING),
    ("tpep_dropoff_datetime", STRING),
    ("trip_distance", STRING),
    ("fare_amount", STRING),
    ("passenger_count", STRING),
    ("PULocationID", STRING),
    ("DOLocationID", STRING),
    ("remarks", STRING),
)

# Zone lookup; text columns may hold the missing-value token.
ZONES_SCHEMA = schema(
    ("LocationID", INT),
    ("Borough", STRING),
    ("Zone", STRING),
    ("service_zone", STRING),
)

# Names that a trip source may use for the plain column names.
TRIP_COLUMN_ALIASES: dict[str, str] = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "PULocationID": "pickup_location_id",
}

# Fields every trip source must provide, and those of the lookup.
REQUIRED_TRIP_FIELDS = (
    "pickup_datetime",
    "dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "passenger_count",
    "pickup_location_id",
)
REQUIRED_ZONE_FIELDS = ("LocationID", "Borough", "Zone", "service_zone")
