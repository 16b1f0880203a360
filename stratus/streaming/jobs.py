"""Streaming jobs. Each keeps its progress (and any aggregate state) in a checkpoint folder.

* ``incremental_request_load``: the request inbox as a stream; every micro-batch runs the
  set-based load against the store. Batch ids derive from ``request_seq`` and every append
  skips rows already written, so a replayed micro-batch changes nothing.
* ``streaming_raw_landing``: recorded responses as a stream; each response version is kept,
  and the landed view takes the latest fetched version per request, whatever the arrival order.
* ``streaming_monthly_summary`` / ``streaming_run_monitor``: stateful aggregations in update
  mode with no watermark (late rows for old months or hours still count), written per epoch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.dates import utc_hour_start, year_month
from stratus.functions.rounding import dec6, mean_midpoint, midpoint_sum_term, round_dec
from stratus.functions.urls import forecast_url
from stratus.operators.intake import attach_city_coordinates, request_batch_ids, resolve_requested_dates
from stratus.operators.responses import envelope_column, with_usable
from stratus.plans.load import load_daily_requests, now_literal, request_numbers
from stratus.sources.tables import Store, has_parquet
from stratus.streaming.sources import epoch_sink, latest_by_key

OUTCOME_COLUMNS = ["request_seq", "batch_id", "run_type", "city", "requested_date", "status", "rows_loaded",
                   "error_message"]


def _run(stream_writer, checkpoint: str, trigger_once: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


# -- incremental load ---------------------------------------------------------------------
def incremental_request_load(store: Store, request_stream: DataFrame, responses: DataFrame, cities: DataFrame,
                             checkpoint: str, trigger_once: bool = True, now: dt.datetime | None = None):
    """Load each micro-batch of new requests; outcomes accumulate in ``<store>/load_outcomes``."""
    outcomes_path = f"{store.root}/load_outcomes"

    def process(batch: DataFrame, epoch_id: int) -> None:
        numbers = request_numbers(batch)
        if numbers is None:
            return
        out = load_daily_requests(store, batch, responses, cities, now=now)
        if has_parquet(store.spark, outcomes_path):
            # The range reaches the scan: outcomes of earlier triggers, which have lower numbers, are not read.
            done = store.spark.read.parquet(outcomes_path).select("request_seq").filter(F.col("request_seq").between(*numbers))
            out = out.join(done, "request_seq", "left_anti")
        out.select(*OUTCOME_COLUMNS).write.mode("append").parquet(outcomes_path)

    return _run(request_stream.writeStream.foreachBatch(process), checkpoint, trigger_once)


def load_outcomes(store: Store) -> DataFrame:
    return store.spark.read.parquet(f"{store.root}/load_outcomes").select(*OUTCOME_COLUMNS)


# -- raw landing --------------------------------------------------------------------------
VERSION_COLUMNS = ["response_id", "request_seq", "fetched_at", "usable", "batch_id", "source", "city",
                   "requested_date", "ingestion_timestamp", "raw_payload"]


def streaming_raw_landing(store: Store, response_stream: DataFrame, requests: DataFrame, cities: DataFrame,
                          checkpoint: str, trigger_once: bool = True, source: str = schemas.SOURCE,
                          base_url: str = schemas.FORECAST_URL, now: dt.datetime | None = None):
    """Land usable responses of known-city requests as raw envelopes, continuously."""
    versions_path = f"{store.root}/landing_versions"
    reqs = request_batch_ids(resolve_requested_dates(requests)).select("request_seq", "batch_id", "city",
                                                                       "requested_date")
    located = attach_city_coordinates(reqs, cities).filter("known")

    def process(batch: DataFrame, epoch_id: int) -> None:
        ts = now_literal(now)
        fresh = batch.filter(F.col("request_seq").isNotNull()).dropDuplicates(["response_id"]).select(
            "response_id", "request_seq", "fetched_at", "status_code", "body")
        least, most = fresh.agg(F.min("response_id"), F.max("response_id")).first()
        if least is None:
            return
        if has_parquet(store.spark, versions_path):
            # Only responses with ids in the range of this trigger's are read.
            seen = store.spark.read.parquet(versions_path).select("response_id").filter(F.col("response_id").between(least, most))
            fresh = fresh.join(seen, "response_id", "left_anti")
        joined = with_usable(fresh.join(located, "request_seq", "inner")).withColumn(
            "request_url", forecast_url(base_url, F.col("latitude"), F.col("longitude"), F.col("timezone"),
                                        F.col("requested_date")))
        versions = store.stage(joined.select(
            "response_id", "request_seq", "fetched_at", "usable", "batch_id", F.lit(source).alias("source"), "city",
            "requested_date", ts.alias("ingestion_timestamp"),
            F.when(F.col("usable"), envelope_column()).alias("raw_payload")), "landing")
        # Raw ids go on above those in use, whoever wrote them. A replayed batch is known by its responses,
        # which the raw rows carry as negative numbers, apart from the request numbers of loads.
        earlier = store.read_log("raw_weather_events").filter(F.col("load_seq").between(-most - 1, -least - 1))
        landed = versions.filter("usable").withColumn("load_seq", -F.col("response_id") - 1).join(
            earlier.select("load_seq"), "load_seq", "left_anti")
        base = store.last_id("raw_weather_events", "raw_event_id")
        store.append("raw_weather_events", landed.withColumn(
            "raw_event_id", F.lit(base + 1 - least) + F.col("response_id")).withColumn("created_at", ts))
        store.note_totals("raw_weather_events", {"raw_event_id": base + 1 + most - least})
        versions.write.mode("append").parquet(versions_path)
        store.release("landing")

    return _run(response_stream.writeStream.foreachBatch(process), checkpoint, trigger_once)


def landed_raw_events(store: Store) -> DataFrame:
    """Per request, the latest fetched response seen so far, when it is usable."""
    versions = store.spark.read.parquet(f"{store.root}/landing_versions")
    cols = [c for c in VERSION_COLUMNS if c != "request_seq"]
    latest = versions.groupBy("request_seq").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "response_id")).alias("v"))
    return latest.filter("v.usable").select(
        "request_seq", "v.batch_id", "v.source", "v.city", "v.requested_date", "v.ingestion_timestamp",
        "v.raw_payload")


# -- live aggregates ----------------------------------------------------------------------
def streaming_monthly_summary(obs_stream: DataFrame, checkpoint: str, sink: str, trigger_once: bool = True):
    """Monthly summary kept up to date as curated rows are appended (exact decimal state)."""
    both = F.col("high_temperature_f").isNotNull() & F.col("low_temperature_f").isNotNull()
    agg = obs_stream.groupBy("city", year_month(F.col("observation_date")).alias("year_month")).agg(
        F.sum(midpoint_sum_term(F.col("high_temperature_f"), F.col("low_temperature_f"))).alias("mid_sum"),
        F.count_if(both).alias("mid_n"),
        F.max(dec6(F.col("high_temperature_f"))).alias("hi"),
        F.min(dec6(F.col("low_temperature_f"))).alias("lo"),
        F.sum(dec6(F.col("precipitation_inches"))).alias("pr"),
        F.count("*").alias("observation_count"),
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(epoch_sink(sink))
    return _run(writer, checkpoint, trigger_once)


def monthly_summary_view(spark: SparkSession, sink: str) -> DataFrame:
    state = latest_by_key(spark, sink, ["city", "year_month"])
    return state.select(
        "city", "year_month", mean_midpoint(F.col("mid_sum"), F.col("mid_n"), 1).alias("avg_temperature_f"),
        round_dec(F.col("hi"), 1).alias("max_temperature_f"), round_dec(F.col("lo"), 1).alias("min_temperature_f"),
        round_dec(F.col("pr"), 3).alias("total_precipitation_inches"), "observation_count",
    ).orderBy("city", "year_month")


def streaming_run_monitor(run_stream: DataFrame, checkpoint: str, sink: str, trigger_once: bool = True):
    """Runs per UTC start hour and status, updated as run rows arrive (late rows still count)."""
    agg = run_stream.groupBy(utc_hour_start(F.col("started_at")).alias("hour_start"), "status").agg(
        F.count("*").alias("runs"))
    writer = agg.writeStream.outputMode("update").foreachBatch(epoch_sink(sink))
    return _run(writer, checkpoint, trigger_once)


def run_monitor_view(spark: SparkSession, sink: str) -> DataFrame:
    return latest_by_key(spark, sink, ["hour_start", "status"]).select("hour_start", "status", "runs")
