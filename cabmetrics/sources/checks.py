"""Checking that a source carries the fields the jobs need, before any job runs.

Only schemas are read (Parquet footers); no row is scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cabmetrics.sources.schemas import (
    REQUIRED_TRIP_FIELDS,
    REQUIRED_ZONE_FIELDS,
    STRING,
    TRIP_COLUMN_ALIASES,
    schema,
)

CHECK_SCHEMA = schema(
    ("source", STRING), ("field", STRING), ("found_column", STRING), ("found_type", STRING), ("status", STRING)
)

# Field kinds and the stored types each accepts; text is accepted for all.
FIELD_KINDS: dict[str, str] = {
    "pickup_datetime": "time",
    "dropoff_datetime": "time",
    "trip_distance": "number",
    "fare_amount": "number",
    "passenger_count": "number",
    "pickup_location_id": "number",
    "LocationID": "number",
    "Borough": "text",
    "Zone": "text",
    "service_zone": "text",
}


class SchemaCheckFailed(ValueError):
    """A source lacks a required field, holds it twice, or stores it unusably."""


def usable(kind: str, data_type: DataType) -> bool:
    if isinstance(data_type, StringType):
        return True
    if kind == "time":
        return isinstance(data_type, (TimestampNTZType, TimestampType))
    return kind == "number" and isinstance(data_type, NumericType)


def check_schema(source: str, schema: StructType, fields: tuple[str, ...]) -> list[tuple]:
    """Rows (source, field, found_column, found_type, status) for one source."""
    by_name = {f.name: f for f in schema.fields}
    aliases_of = {plain: alias for alias, plain in TRIP_COLUMN_ALIASES.items()}
    rows = []
    for field in fields:
        alias = aliases_of.get(field)
        has_plain = field in by_name
        has_alias = alias is not None and alias in by_name
        if has_plain and has_alias:
            status, column = "conflict", field
        elif not has_plain and not has_alias:
            status, column = "missing", None
        else:
            status, column = "ok", field if has_plain else alias
        found_type = by_name[column].dataType.simpleString() if column else None
        if status == "ok" and not usable(FIELD_KINDS[field], by_name[column].dataType):
            status = "unusable_type"
        rows.append((source, field, column, found_type, status))
    return rows


def check_sources(spark: SparkSession, sources: dict[str, DataFrame]) -> DataFrame:
    """The check table for trip sources and the ``zones`` lookup (schemas only)."""
    rows = []
    for name, df in sources.items():
        fields = REQUIRED_ZONE_FIELDS if name == "zones" else REQUIRED_TRIP_FIELDS
        rows.extend(check_schema(name, df.schema, fields))
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def require_stored(spark: SparkSession, path: str, source: str) -> None:
    """Check the trip fields that the files at ``path`` hold; a declared schema would hide missing ones."""
    require_ok(source, spark.read.option("mergeSchema", True).parquet(path).schema)


def require_ok(source: str, schema: StructType, fields: tuple[str, ...] = REQUIRED_TRIP_FIELDS) -> None:
    """Raise unless every required field of ``source`` is present once with a usable type."""
    bad = [r for r in check_schema(source, schema, fields) if r[4] != "ok"]
    if bad:
        raise SchemaCheckFailed(f"{source}: " + ", ".join(f"{r[1]}={r[4]}" for r in bad))
