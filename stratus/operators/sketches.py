"""Approximate aggregates: distinct counts, quantiles and heavy hitters, all mergeable map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.dates import utc_date, year_month

# Rank accuracy of percentile_approx: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cities_per_day(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct city texts per UTC submission day."""
    return requests.groupBy(utc_date(F.col("submitted_at")).alias("submit_date")).agg(
        F.approx_count_distinct("city", rsd).cast("double").alias("approx_cities"))


def high_temperature_quantiles(obs: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the daily high per city and month."""
    q = F.percentile_approx("high_temperature_f", [0.5, 0.9], QUANTILE_ACCURACY)
    g = obs.groupBy("city", year_month(F.col("observation_date")).alias("year_month")).agg(
        F.count("high_temperature_f").alias("n_values"), q.alias("q"))
    return g.select("city", "year_month", "n_values", F.col("q")[0].alias("p50_high_f"),
                    F.col("q")[1].alias("p90_high_f"))


def run_duration_percentiles(runs: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile of run duration (seconds) per run type."""
    finished = runs.filter(F.col("finished_at").isNotNull())
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    g = finished.groupBy("run_type").agg(
        F.count("*").alias("runs"), F.percentile_approx(seconds, [0.5, 0.95], QUANTILE_ACCURACY).alias("q"))
    return g.select("run_type", "runs", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p95_seconds"))


def request_city_heavy_hitters(requests: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Cities drawing at least ``min_share`` of all requests, with their request counts.

    Counting is a map-side combined aggregate (one small partial per task per city), so the
    counts are exact at the cost of one row per distinct city, and a hot city never lands
    whole in one task.
    """
    per_city = requests.groupBy("city").agg(F.count("*").alias("n"))
    total = requests.count()  # one number to the driver; the threshold becomes a literal
    return per_city.filter(F.col("n") >= F.lit(min_share * total)).select(
        "city", F.col("n").cast("double").alias("approx_requests"))
