"""Jobs that publish: reports from the tables as a load leaves them, and a daily table without silent gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators import curate, views
from stratus.operators.intake import request_batch_ids
from stratus.plans.load import load_daily_requests
from stratus.plans.rewrite import emit_requests, emitted_requests
from stratus.sources.csv import export_curated
from stratus.sources.tables import Store, write_owned


def load_and_publish(store: Store, requests: DataFrame, responses: DataFrame, cities: DataFrame,
                     now: dt.datetime | None = None) -> DataFrame:
    """Load the inbox and return the monthly summary, with the rows this load added to each month.

    Writes the latest runs, observations, quality results and raw events to ``<store>/reports``, and the CSV
    export to ``<store>/export``. Repeating the job on the same store adds no row and gives the same summary.
    """
    months = views.monthly_weather_summary(store.read("weather_observations"), ordered=False)
    before = store.stage(months.select(
        F.col("city").alias("_city"), F.col("year_month").alias("_month"), F.col("observation_count").alias("_rows")), "months")
    load_daily_requests(store, requests, responses, cities, now=now)
    obs = store.read("weather_observations")
    reports = {
        "latest_runs": views.latest_runs(store.read("pipeline_runs")),
        "latest_observations": views.latest_observations(obs),
        "latest_quality_results": views.latest_quality_results(store.read("data_quality_results")),
        "latest_raw_events": views.latest_raw_events(store.read("raw_weather_events")),
    }
    for name, report in reports.items():
        write_owned(store.spark, report, f"{store.root}/reports/{name}")
    export_curated(store.spark, obs, f"{store.root}/export")
    same = F.col("city").eqNullSafe(F.col("_city")) & F.col("year_month").eqNullSafe(F.col("_month"))
    summary = views.monthly_weather_summary(obs, ordered=False).join(before, same, "left").withColumn(
        "loaded_rows", F.col("observation_count") - F.coalesce("_rows", F.lit(0)))
    return summary.drop("_city", "_month", "_rows").orderBy("city", "year_month")


def publish_with_pending_days(store: Store, requests: DataFrame, responses: DataFrame, cities: DataFrame,
                              now: dt.datetime | None = None) -> DataFrame:
    """Write the daily table of all requested, fetched and stored days, and request the pending ones again.

    The stored tables stay as they are. A pending day that waits in the store's inbox already, because no run
    has taken its last request yet, is not requested once more.
    """
    path = f"{store.root}/published_days"
    candidates = curate.load_candidates(requests, responses, cities)
    write_owned(store.spark, curate.published_days(candidates, requests, cities, store.read("weather_observations")), path)
    published = store.spark.read.parquet(path)
    waiting = request_batch_ids(emitted_requests(store)).join(store.read("pipeline_runs").select("batch_id"), "batch_id", "left_anti")
    pending = published.filter("status = 'PENDING'").select(
        "city", F.date_format("observation_date", "yyyy-MM-dd").alias("day"), F.col("observation_date").alias("requested_date"),
        F.lit(None).cast("timestamp").alias("last_failed_at"))
    open_days = pending.join(waiting.select("city", F.col("requested_date").alias("day")), ["city", "day"], "left_anti")
    emit_requests(store, requests, store.stage(open_days, "pending"), now)
    return published
