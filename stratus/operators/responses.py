"""Recorded responses: the stand-in for the HTTP fetch, payload parsing and raw envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.payload import parse_payload_columns, raw_envelope
from stratus.operators.common import spread


def latest_response(responses: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the response with the latest fetched_at, then the highest response_id.

    Identical copies collapse on their own. The choice has a map-side partial step, so a key with
    many attempts never gathers in one task. Bodies travel with it: use ``latest_parsed_response``
    where only their values are needed.
    """
    cols = ["response_id", "fetched_at", "status_code", "body", "error"]
    order = F.struct(F.col("fetched_at"), F.col("response_id"))
    picked = responses.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("r"))
    return picked.select(*keys, *[F.col("r." + c).alias(c) for c in cols])


def with_usable(df: DataFrame) -> DataFrame:
    """Add ``payload`` (variant) and ``usable``: status 200 and a body that is a JSON object."""
    # The parser stops after the first JSON value. So the body is put in an array, followed by its own hash:
    # if anything comes after the body's object, the hash is not the second element, as no text holds its
    # own hash. Two steps, so the body is parsed once.
    own = F.xxhash64("body")
    wrapped = df.withColumn("_wrapped", F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(","), own.cast("string"), F.lit("]"))))
    parsed = wrapped.withColumn("payload", F.try_variant_get(F.col("_wrapped"), "$[0]", "variant")).withColumn(
        "_alone", F.try_variant_get(F.col("_wrapped"), "$[1]", "bigint") == own).drop("_wrapped")
    is_object = F.coalesce(F.col("_alone"), F.lit(False)) & F.col("body").rlike(r"^\s*\{")
    return parsed.withColumn("usable", F.coalesce((F.col("status_code") == 200) & is_object, F.lit(False))).drop("_alone")


def latest_parsed_response(responses: DataFrame, keys: list[str]) -> DataFrame:
    """As ``latest_response``, with each body already parsed, so that only its values are shuffled."""
    cols = ["response_id", "fetched_at", "usable", "fault", "observation_date", "high_temperature_f",
            "low_temperature_f", "precipitation_inches", "weather_code"]
    parsed = with_parsed_payload(with_usable(spread(responses))).select(*keys, F.struct(*cols).alias("r"))
    picked = parsed.groupBy(*keys).agg(F.max_by("r", F.struct("r.fetched_at", "r.response_id")).alias("r"))
    return picked.select(*keys, "r.*")


def match_recorded_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Each request's chosen recorded response and whether it is usable."""
    tried = with_usable(spread(responses.filter(F.col("request_seq").isNotNull()))).groupBy("request_seq").agg(
        F.max(F.struct("fetched_at", "response_id", "usable")).alias("r"))
    out = requests.select("request_seq").join(tried.select("request_seq", "r.*"), "request_seq", "left")
    return out.select("request_seq", "response_id", F.coalesce("usable", F.lit(False)).alias("usable"))


def with_parsed_payload(df: DataFrame) -> DataFrame:
    """Add fault class and first-day measures from ``payload``/``usable`` columns."""
    return parse_payload_columns(df, "payload", "usable")


def parse_daily_payload(responses: DataFrame) -> DataFrame:
    """One row per distinct response: fault class and first-day measures."""
    # Parse first, then collapse copies: the shuffle carries the parsed columns, not the bodies.
    parsed = with_parsed_payload(with_usable(spread(responses))).select(
        "response_id", "request_seq", "range_id", "fault", "observation_date", "high_temperature_f",
        "low_temperature_f", "precipitation_inches", "weather_code",
    )
    return parsed.dropDuplicates(["response_id"])


def raw_payload_fields(raw: DataFrame) -> DataFrame:
    """Parse the ``payload`` member of stored raw envelopes like a response body."""
    envelope = F.try_parse_json(F.col("raw_payload"))
    payload = F.try_variant_get(envelope, "$.payload", "variant")
    # A payload that is not an object has no ``daily`` member, so it is an early fault anyway.
    staged = raw.withColumn("payload", payload).withColumn("usable", payload.isNotNull())
    return with_parsed_payload(staged).drop("payload", "usable")


def envelope_column(body_col: str = "body", url_col: str = "request_url"):
    return raw_envelope(F.col(body_col), F.col(url_col))


# Reference SQL (DuckDB) for the response choice above.
MATCH_RECORDED_RESPONSES_SQL = """
WITH d AS (SELECT DISTINCT * FROM responses WHERE request_seq IS NOT NULL),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_seq
                                                   ORDER BY fetched_at DESC, response_id DESC) AS rn FROM d)
      WHERE rn = 1)
SELECT r.request_seq, c.response_id,
       COALESCE(c.status_code = 200 AND CASE WHEN json_valid(c.body) THEN json_type(c.body) = 'OBJECT' ELSE false END,
                false) AS usable
FROM requests r LEFT JOIN c USING (request_seq)
"""
