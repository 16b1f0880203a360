"""Declared schemas of the input and stored tables, and the fixed vocabulary of the loader."""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE = "Open-Meteo"
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"

# Run and check status words.
RUNNING, SKIPPED, FAILED, SUCCESS = "RUNNING", "SKIPPED", "FAILED", "SUCCESS"
PASS, FAIL = "PASS", "FAIL"
QUALITY_PREFIX = "Quality checks failed: "

# The five data-quality rules in their fixed order: (name, failure message).
QUALITY_RULES = [
    ("high_temperature_not_null", "High temperature is missing."),
    ("low_temperature_not_null", "Low temperature is missing."),
    ("low_temp_below_high_temp", "Low temperature is not below high temperature."),
    ("precipitation_not_negative", "Precipitation cannot be negative."),
    ("no_duplicate_observations", "Duplicate observations found."),
]
RULE_NAMES = [name for name, _ in QUALITY_RULES]

# Key of the curated table.
OBS_KEY = ["city", "source", "observation_date"]


_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "date": T.DateType(), "timestamp": T.TimestampType(), "boolean": T.BooleanType(),
}


def _schema(columns: str) -> T.StructType:
    """A schema from ``name type, ...`` with the simple types above (no session needed)."""
    fields = []
    for item in columns.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


CITIES = _schema("city string, latitude double, longitude double, timezone string")
REQUESTS = _schema(
    "request_seq bigint, batch_id string, run_type string, city string, requested_date string, "
    "submitted_at timestamp"
)
RANGES = _schema("range_id bigint, city string, start_date string, end_date string, submitted_at timestamp")
RESPONSES = _schema(
    "response_id bigint, request_seq bigint, range_id bigint, requested_date string, fetched_at timestamp, "
    "status_code int, body string, error string"
)
RAW_WEATHER_EVENTS = _schema(
    "raw_event_id bigint, batch_id string, source string, city string, requested_date string, "
    "ingestion_timestamp timestamp, raw_payload string, created_at timestamp"
)
WEATHER_OBSERVATIONS = _schema(
    "city string, source string, observation_date date, high_temperature_f double, low_temperature_f double, "
    "precipitation_inches double, weather_condition string, weather_code int, batch_id string, "
    "updated_at timestamp"
)
PIPELINE_RUNS = _schema(
    "batch_id string, run_type string, city string, requested_date string, status string, "
    "started_at timestamp, finished_at timestamp, rows_loaded bigint, error_message string"
)
DATA_QUALITY_RESULTS = _schema(
    "check_id bigint, batch_id string, check_name string, status string, failed_count bigint, "
    "details string, checked_at timestamp"
)
LOAD_RUNS = _schema("batch_id string, load_id bigint")
FETCH_TIMINGS = _schema("response_id bigint, duration_ms bigint")

TABLES: dict[str, T.StructType] = {
    "cities": CITIES,
    "requests": REQUESTS,
    "ranges": RANGES,
    "responses": RESPONSES,
    "raw_weather_events": RAW_WEATHER_EVENTS,
    "weather_observations": WEATHER_OBSERVATIONS,
    "pipeline_runs": PIPELINE_RUNS,
    "data_quality_results": DATA_QUALITY_RESULTS,
    "load_runs": LOAD_RUNS,
    "fetch_timings": FETCH_TIMINGS,
}

# Stored tables a load appends to.
STORED_TABLES = ["raw_weather_events", "weather_observations", "pipeline_runs", "data_quality_results"]

# NOT NULL columns of the stored tables.
REQUIRED = {
    "raw_weather_events": ["raw_event_id", "batch_id", "source", "city", "requested_date",
                           "ingestion_timestamp", "raw_payload"],
    "weather_observations": ["city", "source", "observation_date", "batch_id"],
    "pipeline_runs": ["batch_id", "run_type", "city", "requested_date", "status", "started_at"],
    "data_quality_results": ["check_id", "batch_id", "check_name", "status"],
}
