"""Loads and backfills that fetch from the forecast API instead of reading recorded responses.

The fetch results take the shape of the ``responses`` table and are staged once (fetches are
not repeatable); the set-based load and backfill then run on them unchanged. RUNNING rows are
written before any fetch, so a crash during the fetch leaves a trace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.urls import forecast_url
from stratus.operators.intake import attach_city_coordinates, request_batch_ids, resolve_requested_dates
from stratus.plans.backfill import backfill_days, run_backfill
from stratus.plans.load import Loader, load_daily_requests
from stratus.sources.http import Transport, fetch_payloads, urllib_transport
from stratus.sources.tables import Store


def _with_urls(df: DataFrame, cities: DataFrame, base_url: str) -> DataFrame:
    located = attach_city_coordinates(df, cities)
    return located.withColumn("request_url", F.when(F.col("known"), forecast_url(
        base_url, F.col("latitude"), F.col("longitude"), F.col("timezone"), F.col("requested_date"))))


def _as_responses(fetched: DataFrame, keys: DataFrame) -> DataFrame:
    out = keys.join(fetched, "load_seq", "inner")
    return out.select(
        F.col("load_seq").alias("response_id"), "request_seq", "range_id", "requested_date", "fetched_at",
        "status_code", "body", "error")


def load_live_requests(store: Store, requests: DataFrame, cities: DataFrame, transport: Transport = urllib_transport,
                       partitions: int = 64, now: dt.datetime | None = None,
                       base_url: str = schemas.FORECAST_URL) -> DataFrame:
    """Open runs, fetch every known-city request, stage the responses, then load them."""
    reqs = request_batch_ids(resolve_requested_dates(requests)).withColumn("load_seq", F.col("request_seq"))
    Loader(store, cities, base_url=base_url, now=now).open_runs(
        reqs.select("load_seq", "batch_id", "run_type", "city", "requested_date"))
    urls = _with_urls(reqs, cities, base_url)
    keys = urls.select("load_seq", "request_seq", F.lit(None).cast("long").alias("range_id"), "requested_date")
    responses = store.stage(_as_responses(fetch_payloads(urls, transport, partitions), keys), "fetched")
    out = load_daily_requests(store, requests, responses, cities, now=now, base_url=base_url)
    store.release("fetched")
    return out


def backfill_live(store: Store, ranges: DataFrame, cities: DataFrame, transport: Transport = urllib_transport,
                  partitions: int = 64, now: dt.datetime | None = None,
                  base_url: str = schemas.FORECAST_URL) -> DataFrame:
    """Fetch every day of every range, stage the responses, then backfill with per-range stops.

    Days after a range's stop may have been fetched, but nothing is written for them.
    """
    days = _with_urls(backfill_days(ranges), cities, base_url)
    keys = days.select("load_seq", F.lit(None).cast("long").alias("request_seq"), "range_id", "requested_date")
    responses = store.stage(_as_responses(fetch_payloads(days, transport, partitions), keys), "fetched")
    out = run_backfill(store, ranges, responses, cities, now=now, base_url=base_url)
    store.release("fetched")
    return out
