"""The curated table's summary views and the inspection (latest-n) queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions import sql_snippets as _s
from stratus.functions.dates import year_month
from stratus.functions.rounding import dec6, mean_midpoint, midpoint_sum_term, round_dec


def daily_weather_summary(obs: DataFrame, ordered: bool = True) -> DataFrame:
    """Each stored row with its day's average temperature ``(high + low) / 2`` to one decimal."""
    avg = round_dec(midpoint_sum_term(F.col("high_temperature_f"), F.col("low_temperature_f")) / F.lit(2), 1)
    out = obs.select(
        "city", "observation_date", "high_temperature_f", "low_temperature_f", avg.alias("avg_temperature_f"),
        "precipitation_inches", "weather_condition", "weather_code",
    )
    return out.orderBy("city", "observation_date") if ordered else out


def _summary_aggs(prefix_avg: str, prefix_hi: str, prefix_lo: str, total: str, count: str):
    both = F.col("high_temperature_f").isNotNull() & F.col("low_temperature_f").isNotNull()
    mid = midpoint_sum_term(F.col("high_temperature_f"), F.col("low_temperature_f"))
    return [
        F.sum(mid).alias("_mid_sum"),
        F.count_if(both).alias("_mid_n"),
        F.max(dec6(F.col("high_temperature_f"))).alias("_hi"),
        F.min(dec6(F.col("low_temperature_f"))).alias("_lo"),
        F.sum(dec6(F.col("precipitation_inches"))).alias("_pr"),
        F.count("*").alias(count),
    ], [
        mean_midpoint(F.col("_mid_sum"), F.col("_mid_n"), 1).alias(prefix_avg),
        round_dec(F.col("_hi"), 1).alias(prefix_hi),
        round_dec(F.col("_lo"), 1).alias(prefix_lo),
        round_dec(F.col("_pr"), 3).alias(total),
    ]


def monthly_weather_summary(obs: DataFrame, ordered: bool = True) -> DataFrame:
    """Per city and month over all sources: average, extremes, rainfall total and row count."""
    aggs, finals = _summary_aggs("avg_temperature_f", "max_temperature_f", "min_temperature_f",
                                 "total_precipitation_inches", "observation_count")
    grouped = obs.groupBy("city", year_month(F.col("observation_date")).alias("year_month")).agg(*aggs)
    out = grouped.select("city", "year_month", *finals, "observation_count")
    return out.orderBy("city", "year_month") if ordered else out


def city_weather_dimension(obs: DataFrame) -> DataFrame:
    """One row per city: count, first and last day, overall average, record high and low, total rainfall."""
    aggs, finals = _summary_aggs("overall_avg_temperature_f", "record_high_f", "record_low_f",
                                 "total_precipitation_inches", "total_observations")
    grouped = obs.groupBy("city").agg(
        *aggs, F.min("observation_date").alias("first_observation_date"),
        F.max("observation_date").alias("last_observation_date"),
    )
    return grouped.select(
        "city", "total_observations", "first_observation_date", "last_observation_date", *finals
    )


def latest_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """The n most recently started runs (ties: batch_id descending)."""
    return runs.orderBy(F.col("started_at").desc(), F.col("batch_id").desc()).limit(n).select(
        "batch_id", "run_type", "city", "requested_date", "status", "started_at", "rows_loaded"
    )


def latest_observations(obs: DataFrame, n: int = 10) -> DataFrame:
    """The n stored rows with the latest observation dates."""
    return obs.orderBy(
        F.col("observation_date").desc(), "city", "source", "batch_id", "updated_at"
    ).limit(n).select(
        "city", "source", "observation_date", "high_temperature_f", "low_temperature_f", "precipitation_inches",
        "weather_condition", "batch_id", "updated_at",
    )


def latest_quality_results(results: DataFrame, n: int = 10) -> DataFrame:
    """The n most recent quality-check results."""
    return results.orderBy(F.col("checked_at").desc(), F.col("check_id").desc()).limit(n).select(
        "check_id", "batch_id", "check_name", "status", "failed_count", "checked_at"
    )


def latest_raw_events(raw: DataFrame, n: int = 5) -> DataFrame:
    """The n most recently ingested raw events, without payloads."""
    return raw.orderBy(F.col("ingestion_timestamp").desc(), F.col("raw_event_id").desc()).limit(n).select(
        "raw_event_id", "city", "requested_date", "ingestion_timestamp", "batch_id"
    )


# Reference SQL (DuckDB) for the views above, over tables registered under their names.

DAILY_WEATHER_SUMMARY_SQL = f"""
SELECT city, observation_date, high_temperature_f, low_temperature_f,
       {_s.rounded_ratio(_s.dec6('high_temperature_f') + ' + ' + _s.dec6('low_temperature_f'), '2', 1)}
           AS avg_temperature_f,
       precipitation_inches, weather_condition, weather_code
FROM weather_observations
ORDER BY city, observation_date
"""

MONTHLY_WEATHER_SUMMARY_SQL = f"""
SELECT city, strftime(observation_date, '%Y-%m') AS year_month,
       {_s.mean_midpoint()} AS avg_temperature_f,
       {_s.round_dec('max(' + _s.dec6('high_temperature_f') + ')', 1)} AS max_temperature_f,
       {_s.round_dec('min(' + _s.dec6('low_temperature_f') + ')', 1)} AS min_temperature_f,
       {_s.round_dec('sum(' + _s.dec6('precipitation_inches') + ')', 3)} AS total_precipitation_inches,
       CAST(count(*) AS BIGINT) AS observation_count
FROM weather_observations
GROUP BY 1, 2
ORDER BY 1, 2
"""

CITY_WEATHER_DIMENSION_SQL = f"""
SELECT city, CAST(count(*) AS BIGINT) AS total_observations,
       min(observation_date) AS first_observation_date, max(observation_date) AS last_observation_date,
       {_s.mean_midpoint()} AS overall_avg_temperature_f,
       {_s.round_dec('max(' + _s.dec6('high_temperature_f') + ')', 1)} AS record_high_f,
       {_s.round_dec('min(' + _s.dec6('low_temperature_f') + ')', 1)} AS record_low_f,
       {_s.round_dec('sum(' + _s.dec6('precipitation_inches') + ')', 3)} AS total_precipitation_inches
FROM weather_observations
GROUP BY city
"""

LATEST_RUNS_SQL = """
SELECT batch_id, run_type, city, requested_date, status, started_at, rows_loaded
FROM pipeline_runs ORDER BY started_at DESC, batch_id DESC LIMIT 10
"""

LATEST_OBSERVATIONS_SQL = """
SELECT city, source, observation_date, high_temperature_f, low_temperature_f, precipitation_inches,
       weather_condition, batch_id, updated_at
FROM weather_observations
ORDER BY observation_date DESC, city, source, batch_id, updated_at LIMIT 10
"""

LATEST_QUALITY_RESULTS_SQL = """
SELECT check_id, batch_id, check_name, status, failed_count, checked_at
FROM data_quality_results ORDER BY checked_at DESC, check_id DESC LIMIT 10
"""

LATEST_RAW_EVENTS_SQL = """
SELECT raw_event_id, city, requested_date, ingestion_timestamp, batch_id
FROM raw_weather_events ORDER BY ingestion_timestamp DESC, raw_event_id DESC LIMIT 5
"""
