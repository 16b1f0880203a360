"""Request intake: date resolution, validation, city lookup, URLs, backfill date spines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import sql_snippets as _s
from stratus.functions.dates import iso_text, resolve_today, valid_iso_date
from stratus.functions.urls import forecast_url
from stratus.operators.common import lookup_join, stable_uuid


def resolve_requested_dates(requests: DataFrame) -> DataFrame:
    """Replace the exact text ``today`` by the UTC date of submission; keep all other text."""
    return requests.withColumn("requested_date", resolve_today(F.col("requested_date"), F.col("submitted_at")))


def attach_city_coordinates(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Exact-text city lookup: coordinates and time zone, or nulls and ``known = false``."""
    lookup = cities.select("city", "latitude", "longitude", "timezone", F.lit(True).alias("known"))
    out = lookup_join(requests, lookup, "city", "left")
    return out.withColumn("known", F.coalesce(F.col("known"), F.lit(False)))


def request_intake_validation(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Each request with a reason it cannot load: ``unknown_city``, ``bad_date`` or null when valid."""
    resolved = attach_city_coordinates(resolve_requested_dates(requests), cities)
    reason = (
        F.when(~F.col("known"), F.lit("unknown_city"))
        .when(valid_iso_date(F.col("requested_date")).isNull(), F.lit("bad_date"))
    )
    return resolved.select(
        "request_seq", "city", "requested_date", reason.isNull().alias("valid"), reason.alias("reason")
    )


def build_request_urls(requests: DataFrame, cities: DataFrame, base_url: str = schemas.FORECAST_URL) -> DataFrame:
    """The forecast URL of each request whose city is known (the resolved date is used as text)."""
    resolved = attach_city_coordinates(resolve_requested_dates(requests), cities).filter("known")
    return resolved.select(
        "request_seq",
        forecast_url(base_url, F.col("latitude"), F.col("longitude"), F.col("timezone"),
                     F.col("requested_date")).alias("request_url"),
    )


def backfill_date_spine(ranges: DataFrame) -> DataFrame:
    """One row per day of each valid range, both ends included: range_id, city, requested_date, day_index.

    A range with a malformed date or a start after its end gives no rows.
    """
    start = valid_iso_date(F.col("start_date"))
    end = valid_iso_date(F.col("end_date"))
    days = F.when(start.isNotNull() & end.isNotNull() & (start <= end), F.sequence(start, end))
    return ranges.select("range_id", "city", F.posexplode(days).alias("day_index", "requested_date")).select(
        "range_id", "city", "requested_date", F.col("day_index").cast("int").alias("day_index")
    )


def duplicate_request_report(requests: DataFrame) -> DataFrame:
    """City-days (exact text, resolved date) requested two or more times."""
    resolved = resolve_requested_dates(requests)
    return (
        resolved.groupBy("city", "requested_date")
        .agg(
            F.count("*").alias("requests"),
            F.min("request_seq").alias("first_seq"),
            F.max("request_seq").alias("last_seq"),
            F.count_distinct("run_type").alias("run_types"),
        )
        .filter(F.col("requests") >= 2)
    )


def stored_source_keys(observations: DataFrame, source: str = schemas.SOURCE) -> DataFrame:
    """Distinct (city, observation_date) stored for one source."""
    return observations.filter(F.col("source") == F.lit(source)).select("city", "observation_date").distinct()


def skip_known_keys_before_fetch(requests: DataFrame, observations: DataFrame,
                                 source: str = schemas.SOURCE) -> DataFrame:
    """Flag requests whose resolved day is already stored for their city, so they need no fetch."""
    resolved = resolve_requested_dates(requests).withColumn(
        "observation_date", valid_iso_date(F.col("requested_date"))
    )
    keys = stored_source_keys(observations, source).withColumn("already_stored", F.lit(True))
    out = resolved.join(keys, ["city", "observation_date"], "left")
    return out.select(
        "request_seq", "city", "requested_date", F.coalesce("already_stored", F.lit(False)).alias("already_stored")
    )


def request_batch_ids(requests: DataFrame) -> DataFrame:
    """The caller's batch id when given, else a stable id derived from the request."""
    return requests.withColumn(
        "batch_id", F.coalesce(F.col("batch_id"), stable_uuid(F.lit("request"), F.col("request_seq")))
    )


def backfill_requests(spine: DataFrame) -> DataFrame:
    """Backfill days as requests: run_type ``backfill``, requested_date as text, a stable batch id."""
    return spine.select(
        "range_id", "city", "day_index",
        iso_text(F.col("requested_date")).alias("requested_date"),
        F.lit("backfill").alias("run_type"),
        stable_uuid(F.lit("backfill"), F.col("range_id"), F.col("requested_date")).alias("batch_id"),
    )


# Reference SQL (DuckDB) for the intake queries above.
RESOLVE_REQUESTED_DATES_SQL = f"SELECT request_seq, {_s.resolved()} AS requested_date FROM requests"

ATTACH_CITY_COORDINATES_SQL = """
SELECT r.request_seq, r.city, c.latitude, c.longitude, c.timezone, c.city IS NOT NULL AS known
FROM requests r LEFT JOIN cities c ON r.city = c.city
"""

REQUEST_INTAKE_VALIDATION_SQL = f"""
WITH r AS (SELECT request_seq, city, {_s.resolved()} AS requested_date FROM requests),
v AS (SELECT r.*, CASE WHEN c.city IS NULL THEN 'unknown_city'
                       WHEN {_s.valid_date('r.requested_date')} IS NULL THEN 'bad_date' END AS reason
      FROM r LEFT JOIN cities c ON r.city = c.city)
SELECT request_seq, city, requested_date, reason IS NULL AS valid, reason FROM v
"""

BACKFILL_DATE_SPINE_SQL = f"""
WITH r AS (SELECT range_id, city, {_s.valid_date('start_date')} AS s, {_s.valid_date('end_date')} AS e FROM ranges),
k AS (SELECT range_id, city, s, unnest(range(0, datediff('day', s, e) + 1)) AS k
      FROM r WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e)
SELECT range_id, city, CAST(s + CAST(k AS INTEGER) AS DATE) AS requested_date, CAST(k AS INTEGER) AS day_index FROM k
"""

DUPLICATE_REQUEST_REPORT_SQL = f"""
WITH r AS (SELECT request_seq, run_type, city, {_s.resolved()} AS requested_date FROM requests)
SELECT city, requested_date, CAST(count(*) AS BIGINT) AS requests, min(request_seq) AS first_seq,
       max(request_seq) AS last_seq, CAST(count(DISTINCT run_type) AS BIGINT) AS run_types
FROM r GROUP BY city, requested_date HAVING count(*) >= 2
"""

SKIP_KNOWN_KEYS_BEFORE_FETCH_SQL = f"""
WITH r AS (SELECT request_seq, city, {_s.resolved()} AS requested_date FROM requests),
k AS (SELECT DISTINCT city, observation_date FROM weather_observations WHERE source = 'Open-Meteo')
SELECT r.request_seq, r.city, r.requested_date, k.city IS NOT NULL AS already_stored
FROM r LEFT JOIN k ON k.city = r.city AND k.observation_date = {_s.valid_date('r.requested_date')}
"""
