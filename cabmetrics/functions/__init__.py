"""Column -> Column functions: parsing, time features, ratios, formatting."""

from cabmetrics.functions.formatting import money_text, percent_text, iso_timestamp_text
from cabmetrics.functions.parsing import (
    ascii_int_id,
    nan_to_null,
    strict_timestamp,
    lenient_double,
    lenient_timestamp,
    text_number,
    text_timestamp,
    text_zone_id,
    blank_to_null,
)
from cabmetrics.functions.ratios import fare_per_mile, fare_per_min, percent_removed, speed_mph
from cabmetrics.functions.time import (
    duration_minutes,
    hour_start,
    ntz_literal,
    pickup_hour,
    second_start,
    time_band,
    weekday_name,
)

__all__ = [
    "ascii_int_id",
    "blank_to_null",
    "duration_minutes",
    "fare_per_mile",
    "fare_per_min",
    "hour_start",
    "iso_timestamp_text",
    "lenient_double",
    "lenient_timestamp",
    "money_text",
    "nan_to_null",
    "ntz_literal",
    "percent_removed",
    "percent_text",
    "pickup_hour",
    "second_start",
    "speed_mph",
    "strict_timestamp",
    "text_number",
    "text_timestamp",
    "text_zone_id",
    "time_band",
    "weekday_name",
]
