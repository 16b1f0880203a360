"""Jobs that write: landing, insert, upsert, rebuild, quarantines, de-duplication, retry lists.

Each returns the rows it reports, read back from what it wrote where the write is the point.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators import audit, curate, intake, quality
from stratus.operators.responses import envelope_column
from stratus.plans.load import Loader, daily_requests_with_responses, now_literal
from stratus.sources.tables import Store, has_parquet, write_owned

decode_weather_codes = curate.decode_weather_codes
source_priority_merge = curate.source_priority_merge


def land_raw_events(store: Store, requests: DataFrame, responses: DataFrame, cities: DataFrame,
                    now: dt.datetime | None = None) -> DataFrame:
    """Append one raw envelope per request with a known city and a usable response."""
    loader = Loader(store, cities, now=now)
    parsed = loader.stage_parsed(daily_requests_with_responses(requests, responses))
    bounds = parsed.agg(F.min("load_seq")).first()[0]
    loader.land_raw(parsed, int(bounds) if bounds is not None else 0)
    return parsed.filter(F.col("known") & F.col("usable")).select(
        "request_seq", "batch_id", F.lit(loader.source).alias("source"), "city", "requested_date",
        loader.now.alias("ingestion_timestamp"), envelope_column().alias("raw_payload"))


def insert_new_observations(store: Store, requests: DataFrame, responses: DataFrame, cities: DataFrame,
                            now: dt.datetime | None = None) -> DataFrame:
    """Append the curated rows a load adds: first valid request per new key wins."""
    existing = store.read("weather_observations")
    new = store.stage(curate.new_observations(curate.load_candidates(requests, responses, cities), existing), "insert")
    store.append("weather_observations", new.withColumn("updated_at", now_literal(now)))
    return new.select("city", "source", "observation_date", "high_temperature_f", "low_temperature_f",
                      "precipitation_inches", "weather_condition", "weather_code", "request_seq")


def upsert_observations(store: Store, requests: DataFrame, responses: DataFrame, cities: DataFrame,
                        now: dt.datetime | None = None) -> DataFrame:
    """Rewrite the curated table with the latest valid request replacing each of its keys."""
    candidates = store.stage(curate.load_candidates(requests, responses, cities), "candidates")
    merged = curate.upserted_table(candidates, store.read_log("weather_observations"), now_literal(now))
    store.rewrite("weather_observations", merged)
    return store.read("weather_observations")


def rebuild_observations_from_raw(store: Store, raw: DataFrame) -> DataFrame:
    """Rebuild a fresh curated table from raw payloads, written apart from the live one."""
    path = f"{store.root}/rebuilt_weather_observations"
    write_owned(store.spark, curate.rebuilt_observations(raw), path)
    return store.spark.read.parquet(path)


def enforce_observation_constraints(store: Store, obs: DataFrame) -> DataFrame:
    """Split stored rows into valid and rejected outputs by the table's declared rules."""
    with_ids = store.stage(obs.withColumn("_rid", F.monotonically_increasing_id()), "constraints")
    checked = store.stage(curate.constraint_check(with_ids), "checked")
    write_owned(store.spark, checked.filter(F.col("rejected_reason").isNull()).drop("rejected_reason"),
                f"{store.root}/valid_weather_observations")
    write_owned(store.spark, checked.filter(F.col("rejected_reason").isNotNull()),
                f"{store.root}/rejected_weather_observations")
    return checked


def enforce_log_constraints(store: Store, now: dt.datetime | None = None) -> DataFrame:
    """Split raw events, runs and quality results into valid and rejected outputs; count rejects by table, key and reason."""
    reports = []
    for name in ("raw_weather_events", "pipeline_runs", "data_quality_results"):
        rows = store.stage(store.read(name).withColumn("_rid", F.monotonically_increasing_id()), name)
        checked = store.stage(curate.enforce_constraints(rows, name, now_literal(now)), f"checked_{name}")
        rejected = checked.filter(F.col("rejected_reason").isNotNull())
        write_owned(store.spark, checked.filter(F.col("rejected_reason").isNull()).drop("rejected_reason"), f"{store.root}/valid_{name}")
        write_owned(store.spark, rejected, f"{store.root}/rejected_{name}")
        key = F.col(curate.TABLE_KEYS[name][0]).cast("string")
        reports.append(rejected.groupBy(F.lit(name).alias("table_name"), key.alias("row_key"), "rejected_reason").agg(
            F.count("*").alias("rejected_rows")))
    return reduce(DataFrame.unionByName, reports)


def repair_curated_table(store: Store, now: dt.datetime | None = None) -> DataFrame:
    """Replace the curated table with one that breaks no quality rule, so that old rows no longer fail new loads.

    Stored rows that did not stay go to a quarantine output, repeats included.
    """
    obs = store.read_log("weather_observations")
    repaired = store.stage(curate.repaired_observations(obs, store.read("raw_weather_events"), now_literal(now)), "repaired")
    kept = repaired.filter("outcome = 'kept'").select(obs.columns)
    write_owned(store.spark, obs.exceptAll(kept).drop("load_seq"), f"{store.root}/dropped_weather_observations")
    store.rewrite("weather_observations", repaired.filter("outcome != 'removed'"))
    return repaired.drop("load_seq")


def quarantine_violations(store: Store, obs: DataFrame) -> DataFrame:
    """Write every stored row breaking a quality rule to a quarantine output."""
    path = f"{store.root}/quarantined_weather_observations"
    write_owned(store.spark, quality.quality_violation_rows(obs), path)
    return store.spark.read.parquet(path)


def quarantine_invalid_requests(store: Store, requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Validate requests and write the rejected ones, with their reason, to a quarantine output."""
    checked = store.stage(intake.request_intake_validation(requests, cities), "intake")
    write_owned(store.spark, checked.filter(~F.col("valid")), f"{store.root}/rejected_requests")
    return checked


def raw_event_dedup(store: Store) -> DataFrame:
    """Report raw events stored more than once, then rewrite the raw table with one copy each."""
    report = store.stage(audit.raw_event_dedup(store.read("raw_weather_events")), "raw-dedup")
    repeated = report.filter("copies > 1").select("raw_event_id")
    store.rewrite("raw_weather_events", audit.dedup_raw_events(store.read_log("raw_weather_events"), repeated))
    return report


def emitted_requests(store: Store) -> DataFrame:
    """Requests that jobs have put into the store's inbox, to be loaded like any others."""
    path = f"{store.root}/requests"
    schema = schemas.TABLES["requests"]
    return store.spark.read.schema(schema).parquet(path) if has_parquet(store.spark, path) else store.spark.createDataFrame([], schema)


def emit_requests(store: Store, requests: DataFrame, days: DataFrame, now: dt.datetime | None = None) -> None:
    """Put days (city, requested_date, last_failed_at) into the store's inbox as new ``retry`` requests.

    They are numbered after all of requests and all earlier retries, so a load takes each as a new request;
    ``emitted_requests`` reads them.
    """
    known = requests.select("request_seq").union(emitted_requests(store).select("request_seq"))
    first_seq = (known.agg(F.max("request_seq")).first()[0] or 0) + 1
    audit.retries_as_requests(days, first_seq, now_literal(now)).write.mode("append").parquet(f"{store.root}/requests")


def retry_failed_requests(store: Store, runs: DataFrame, obs: DataFrame, requests: DataFrame,
                          now: dt.datetime | None = None) -> DataFrame:
    """Build the re-run list and emit it as new requests into the store's inbox."""
    retries = store.stage(audit.retry_failed_requests(runs, obs, ordered=False), "retries")
    emit_requests(store, requests, retries, now)
    return retries.orderBy(F.col("last_failed_at").desc(), "city", "requested_date")
