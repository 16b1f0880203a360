"""Every version of each day's fetched weather, with the period in which it was current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators.common import spread
from stratus.operators.responses import raw_payload_fields

VALUES = ["high_temperature_f", "low_temperature_f", "precipitation_inches", "weather_code"]


def valid_fetches(raw: DataFrame) -> DataFrame:
    """Per key and moment, the fetch with usable temperatures that counts: the one with the highest raw_event_id."""
    parsed = raw_payload_fields(spread(raw.select("city", "source", "raw_event_id", "ingestion_timestamp", "raw_payload")))
    good = F.col("fault").isNull() & F.col("high_temperature_f").isNotNull() & F.col("low_temperature_f").isNotNull()
    last = parsed.groupBy(*schemas.OBS_KEY, "ingestion_timestamp").agg(F.max(F.when(good, F.struct("raw_event_id", *VALUES))).alias("v"))
    return last.filter("v IS NOT NULL").select(*schemas.OBS_KEY, "ingestion_timestamp", *[F.col(f"v.{c}").alias(c) for c in VALUES])


def observation_versions(raw: DataFrame) -> DataFrame:
    """The history of each city, source and day: a fetch with other values than the one before starts a version.

    A version holds from ``valid_from`` until before ``valid_to`` (null for the last one). ``fetches`` counts those
    that showed it. Values that return after a change are a new version.
    """
    in_order = Window.partitionBy(*schemas.OBS_KEY).orderBy("ingestion_timestamp")
    values = F.struct(*VALUES)
    before = F.lag(values).over(in_order)
    marked = valid_fetches(raw).withColumn("new", (~values.eqNullSafe(before)).cast("long"))
    versions = marked.withColumn("version", F.sum("new").over(in_order)).groupBy(*schemas.OBS_KEY, "version").agg(
        F.min("ingestion_timestamp").alias("valid_from"), F.first(values).alias("v"), F.count("*").alias("fetches"))
    following = F.lead("valid_from").over(Window.partitionBy(*schemas.OBS_KEY).orderBy("version"))
    return versions.select(*schemas.OBS_KEY, "version", "valid_from", following.alias("valid_to"), "v.*", "fetches")


def versions_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The daily table as it stood at a moment: at most one row per city, source and day."""
    at = F.lit(moment).cast("timestamp")
    return history.filter((F.col("valid_from") <= at) & F.coalesce(at < F.col("valid_to"), F.lit(True))).select(
        *schemas.OBS_KEY, *VALUES, "version")
