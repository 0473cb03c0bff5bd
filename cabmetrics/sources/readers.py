"""Readers of the trip sources and the zone lookup, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cabmetrics.config import MISSING_TOKEN
from cabmetrics.sources.schemas import (
    TAXI_TRIPS_SCHEMA,
    TEXT_FEED_SCHEMA,
    TRIP_FILES_SCHEMA,
    ZONES_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_taxi_trips(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, TAXI_TRIPS_SCHEMA)


def read_trip_files(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, TRIP_FILES_SCHEMA)


def read_text_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, TEXT_FEED_SCHEMA)


def missing_token_to_null(df: DataFrame, token: str = MISSING_TOKEN) -> DataFrame:
    """Every text value exactly equal to ``token`` becomes NULL.

    The comparison is exact: case and spaces count, so ``' n/a'`` is kept.
    """
    return df.withColumns(
        {
            f.name: F.when(F.col(f.name) != F.lit(token), F.col(f.name))
            for f in df.schema.fields
            if isinstance(f.dataType, StringType)
        }
    )


def read_zone_lookup(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    token: str = MISSING_TOKEN,
) -> DataFrame:
    """The zone lookup with its declared schema and ``token`` read as NULL.

    ``fmt='csv'`` reads the quoted, headed CSV export.  The CSV reader's own
    null marker is set to a character that never occurs, so quoted empty
    text stays empty text (an absent field is still NULL); the token is
    replaced exactly afterwards for both formats.
    """
    if fmt == "csv":
        raw = (
            spark.read.schema(ZONES_SCHEMA)
            .option("header", True)
            .option("nullValue", "\u0000")
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        raw = spark.read.schema(ZONES_SCHEMA).format(fmt).load(path)
    return missing_token_to_null(raw, token)
