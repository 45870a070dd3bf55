"""Column expressions used across operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from barsmith.functions.json import is_json_object, json_text_length, parse_objects
from barsmith.functions.order import arrival_key, last_non_null, last_by
from barsmith.functions.time import (
    MICROS_PER_SECOND,
    duration_micros,
    event_time_from_micros,
    floor_time,
    seconds_between,
    utc_day,
)

__all__ = [
    "MICROS_PER_SECOND", "arrival_key", "duration_micros", "event_time_from_micros",
    "floor_time", "is_json_object", "json_text_length", "last_by", "last_non_null", "parse_objects",
    "seconds_between", "utc_day",
]
