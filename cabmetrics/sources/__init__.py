"""Declared schemas, readers and writers of the trip sources and the lookup."""

from cabmetrics.sources.readers import (
    read_taxi_trips,
    read_text_feed,
    read_trip_files,
    read_zone_lookup,
    table_path,
)
from cabmetrics.sources.schemas import (
    TAXI_TRIPS_SCHEMA,
    TEXT_FEED_SCHEMA,
    TRIP_FILES_SCHEMA,
    ZONES_SCHEMA,
)

__all__ = [
    "TAXI_TRIPS_SCHEMA",
    "TEXT_FEED_SCHEMA",
    "TRIP_FILES_SCHEMA",
    "ZONES_SCHEMA",
    "read_taxi_trips",
    "read_text_feed",
    "read_trip_files",
    "read_zone_lookup",
    "table_path",
]
