"""Streaming jobs end equal to their batch counterparts, across several triggers and a restart."""

from __future__ import annotations

import json
import os
import shutil
import time

import pyarrow.parquet as pq

from stratus.operators.views import monthly_weather_summary
from stratus.plans.load import load_daily_requests
from stratus.plans.rewrite import land_raw_events
from stratus.sources.tables import Store, read_table
from stratus.streaming import jobs
from stratus.streaming.sources import table_stream
from tests.conftest import assert_same_rows, sf, spark_rows

TABLES = ["cities", "requests", "ranges", "responses", "raw_weather_events", "weather_observations",
          "pipeline_runs", "data_quality_results"]


def split_copy(src: str, dst: str, name: str, parts: int, sort_by: str | None = None, reverse: bool = False):
    """Copy the tables to ``dst``; ``name`` becomes a folder of ``parts`` files, held back in a staging area."""
    os.makedirs(dst, exist_ok=True)
    for t in TABLES:
        if t != name:
            shutil.copy(f"{src}/{t}.parquet", f"{dst}/{t}.parquet")
    table = pq.read_table(f"{src}/{name}.parquet")
    if sort_by:
        table = table.sort_by([(sort_by, "descending" if reverse else "ascending")])
    step = -(-table.num_rows // parts)
    pending = []
    for i in range(parts):
        path = f"{dst}/_pending/{name}-{i:03d}.parquet"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(table.slice(i * step, step), path)
        pending.append(path)
    os.makedirs(f"{dst}/{name}.parquet", exist_ok=True)
    return pending


def release(pending: list[str], dst: str, name: str, count: int):
    """Move the next ``count`` files into the streamed folder, with increasing modification times."""
    for path in pending[:count]:
        target = f"{dst}/{name}.parquet/{os.path.basename(path)}"
        shutil.move(path, target)
        time.sleep(0.05)
        os.utime(target)
    del pending[:count]


def test_incremental_load_equals_batch_load(spark, workdir):
    folder = f"{workdir}/in"
    pending = split_copy(sf("sf0.001"), folder, "requests", 4, sort_by="request_seq")
    requests_all = read_table(spark, sf("sf0.001"), "requests")
    responses = read_table(spark, folder, "responses")
    cities = read_table(spark, folder, "cities")
    store = Store(spark, f"{workdir}/store", seed=folder)
    ckpt = f"{workdir}/checkpoint"

    release(pending, folder, "requests", 2)
    jobs.incremental_request_load(store, table_stream(spark, folder, "requests", 1), responses, cities, ckpt)
    first = jobs.load_outcomes(store).count()
    release(pending, folder, "requests", 2)
    # Restart from the checkpoint: only the two new files are read.
    jobs.incremental_request_load(store, table_stream(spark, folder, "requests", 1), responses, cities, ckpt)
    streamed = jobs.load_outcomes(store)
    assert 0 < first < streamed.count() == requests_all.count()

    batch_store = Store(spark, f"{workdir}/batch", seed=folder)
    batch = load_daily_requests(batch_store, requests_all, responses, cities)
    cols = ["request_seq", "batch_id", "status", "rows_loaded", "error_message"]
    assert_same_rows(spark_rows(streamed.select(cols)), spark_rows(batch.select(cols)))
    for t in ("weather_observations", "raw_weather_events", "data_quality_results"):
        assert store.read(t).count() == batch_store.read(t).count(), t
    assert store.read("pipeline_runs").count() == batch_store.read("pipeline_runs").count()


def test_streaming_raw_landing_equals_batch_landing(spark, workdir):
    folder = f"{workdir}/in"
    # Responses arrive newest first, so older attempts come after later-fetched ones.
    pending = split_copy(sf("sf0.001"), folder, "responses", 3, sort_by="fetched_at", reverse=True)
    requests = read_table(spark, folder, "requests")
    cities = read_table(spark, folder, "cities")
    store = Store(spark, f"{workdir}/store", seed=folder)
    ckpt = f"{workdir}/checkpoint"
    release(pending, folder, "responses", 1)
    jobs.streaming_raw_landing(store, table_stream(spark, folder, "responses", 1), requests, cities, ckpt)
    release(pending, folder, "responses", 2)
    jobs.streaming_raw_landing(store, table_stream(spark, folder, "responses", 1), requests, cities, ckpt)
    raw_after = store.read("raw_weather_events").count()
    jobs.streaming_raw_landing(store, table_stream(spark, folder, "responses", 1), requests, cities, ckpt)
    assert store.read("raw_weather_events").count() == raw_after

    streamed = {r.request_seq: (r.batch_id, r.city, r.requested_date, json.loads(r.raw_payload))
                for r in jobs.landed_raw_events(store).collect()}
    batch_store = Store(spark, f"{workdir}/batch", seed=folder)
    responses_all = read_table(spark, sf("sf0.001"), "responses")
    batch = {r.request_seq: (r.batch_id, r.city, r.requested_date, json.loads(r.raw_payload))
             for r in land_raw_events(batch_store, requests, responses_all, cities).collect()}
    assert streamed == batch


def test_streamed_responses_survive_a_batch_load_into_the_same_store(spark, workdir):
    folder = f"{workdir}/in"
    pending = split_copy(sf("sf0.001"), folder, "responses", 2, sort_by="fetched_at")
    requests, cities = (read_table(spark, folder, n) for n in ("requests", "cities"))
    store, ckpt = Store(spark, f"{workdir}/store"), f"{workdir}/checkpoint"
    release(pending, folder, "responses", 1)
    jobs.streaming_raw_landing(store, table_stream(spark, folder, "responses", 1), requests, cities, ckpt)
    load_daily_requests(store, requests, read_table(spark, sf("sf0.001"), "responses"), cities)
    before = store.read("raw_weather_events").count()
    release(pending, folder, "responses", 1)
    jobs.streaming_raw_landing(store, table_stream(spark, folder, "responses", 1), requests, cities, ckpt)
    versions = spark.read.parquet(f"{store.root}/landing_versions").filter("usable").count()
    raw = store.read_log("raw_weather_events")
    assert raw.filter("load_seq < 0").count() == versions and raw.count() > before
    assert raw.select("raw_event_id").distinct().count() == raw.count()


def test_streaming_monthly_summary_equals_view(spark, workdir):
    folder = f"{workdir}/in"
    pending = split_copy(sf("odd"), folder, "weather_observations", 3)
    release(pending, folder, "weather_observations", 3)
    ckpt, sink = f"{workdir}/checkpoint", f"{workdir}/sink"
    jobs.streaming_monthly_summary(table_stream(spark, folder, "weather_observations", 1), ckpt, sink)
    got = jobs.monthly_summary_view(spark, sink)
    want = monthly_weather_summary(read_table(spark, sf("odd"), "weather_observations"))
    assert_same_rows(spark_rows(got), spark_rows(want), ordered=True)


def test_streaming_run_monitor_counts_every_run(spark, workdir):
    folder = f"{workdir}/in"
    pending = split_copy(sf("sf0.001"), folder, "pipeline_runs", 3, sort_by="started_at", reverse=True)
    ckpt, sink = f"{workdir}/checkpoint", f"{workdir}/sink"
    release(pending, folder, "pipeline_runs", 1)
    jobs.streaming_run_monitor(table_stream(spark, folder, "pipeline_runs", 1), ckpt, sink)
    release(pending, folder, "pipeline_runs", 2)
    jobs.streaming_run_monitor(table_stream(spark, folder, "pipeline_runs", 1), ckpt, sink)
    got = jobs.run_monitor_view(spark, sink)
    runs = read_table(spark, sf("sf0.001"), "pipeline_runs")
    from pyspark.sql import functions as F
    from stratus.functions.dates import utc_hour_start
    want = runs.groupBy(utc_hour_start(F.col("started_at")).alias("hour_start"), "status").agg(
        F.count("*").alias("runs"))
    assert_same_rows(spark_rows(got), spark_rows(want))
