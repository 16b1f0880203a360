"""Backfills: every day of each range as a request, stopping each range at its first hard failure.

Days are ordered by range, then date, after all stored rows. A range stops at its first day
that FAILED for a reason other than a quality check; later days of that range are neither
logged nor loaded. Whether a late-fault day fails depends on loads by earlier days (which
may belong to other ranges), so stops are found by a short fixpoint: start from stops that
ignore in-flight loads (never later than the true ones) and move them later until nothing changes.
Only late-fault days whose key an earlier valid day could store are looked at again; they are few,
and each turn leaves fewer of them failing, so this terminates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.payload import LATE
from stratus.operators.common import running_sums
from stratus.operators.intake import backfill_date_spine, backfill_requests
from stratus.operators.responses import latest_response
from stratus.plans.load import Loader, prior_key_winners
from stratus.sources.tables import Store


def backfill_days(ranges: DataFrame) -> DataFrame:
    """Backfill requests with a dense ``load_seq`` in (range_id, date) order."""
    spine = backfill_date_spine(ranges)
    sizes = spine.groupBy("range_id").agg(F.count("*").alias("n_days"))
    offsets = running_sums(sizes, "range_id", ["n_days"]).select(
        "range_id", (F.col("cum_n_days") - F.col("n_days")).alias("offset"))
    return backfill_requests(spine).join(offsets, "range_id", "inner").withColumn(
        "load_seq", F.col("offset") + F.col("day_index")).drop("offset")


def backfill_with_responses(ranges: DataFrame, responses: DataFrame) -> DataFrame:
    days = backfill_days(ranges)
    chosen = latest_response(responses.filter(F.col("range_id").isNotNull()), ["range_id", "requested_date"])
    return days.join(chosen.hint("merge"), ["range_id", "requested_date"], "left")


def find_stops(store: Store, parsed: DataFrame, prior_obs: DataFrame, source: str) -> DataFrame:
    """The stop day of every range that has one: range_id and stop (fixpoint described in the module docstring)."""
    key = ["city", "observation_date"]
    stored = prior_key_winners(prior_obs, source).select(*key).distinct()
    reaches = F.col("gate").isNull()
    late = store.stage(parsed.filter(reaches & (F.col("fault") == LATE)).select("range_id", "day_index", "load_seq", *key).join(
        stored, key, "left_anti"), "stops")
    # Valid days that could store the key of such a day before it runs.
    rivals = parsed.filter(reaches & F.col("fault").isNull()).select(
        *key, F.col("range_id").alias("rival_range"), F.col("day_index").alias("rival_day"), F.col("load_seq").alias("rival_seq"))
    open_days = store.stage(late.join(rivals, key).filter("rival_seq < load_seq").drop(*key), "stops")
    fixed = parsed.filter(F.col("gate").isin("fetch", "early")).select("range_id", "day_index").union(
        late.join(open_days, "load_seq", "left_anti").select("range_id", "day_index"))
    fixed = store.stage(fixed.groupBy("range_id").agg(F.min("day_index").alias("stop")), "stops")

    def with_failures(days: DataFrame) -> DataFrame:
        return fixed.union(days.select("range_id", F.col("day_index").alias("stop"))).groupBy("range_id").agg(F.min("stop").alias("stop"))

    stops, failing = store.stage(with_failures(open_days), "stops"), open_days.select("load_seq").distinct().count()
    while failing:
        reached = open_days.join(stops.withColumnsRenamed({"range_id": "rival_range", "stop": "rival_stop"}), "rival_range", "left")
        runs = F.col("rival_stop").isNull() | (F.col("rival_day") <= F.col("rival_stop"))
        still = reached.groupBy("range_id", "day_index", "load_seq").agg(F.bool_or(runs).alias("taken")).filter("not taken")
        still = store.stage(still, "stops")
        left = still.count()
        if left == failing:
            break
        stops, failing = store.stage(with_failures(still), "stops"), left
    return stops


def run_backfill(store: Store, ranges: DataFrame, responses: DataFrame, cities: DataFrame,
                 now: dt.datetime | None = None, source: str = schemas.SOURCE,
                 base_url: str = schemas.FORECAST_URL, on_error: str = "stop",
                 quality_scope: str = "table") -> DataFrame:
    """Backfill every range and return one outcome row per processed day.

    ``on_error="stop"`` (the default) ends each range at its first hard failure;
    ``on_error="continue"`` processes every day of every range.
    """
    loader = Loader(store, cities, source=source, base_url=base_url, now=now, quality_scope=quality_scope)
    parsed = loader.stage_parsed(backfill_with_responses(ranges, responses))
    if on_error == "continue":
        active = parsed
    else:
        prior = loader.prior_observations(parsed.select("batch_id", "load_seq"))
        stops = find_stops(store, parsed, prior, source)
        active = parsed.join(stops, "range_id", "left").filter(
            F.col("stop").isNull() | (F.col("day_index") <= F.col("stop"))).drop("stop")
    reqs = active.select("load_seq", "batch_id", "run_type", "city", "requested_date")
    result = loader.finish(reqs, active, open_first=False)
    return result.outcomes.select(
        "range_id", "requested_date", "batch_id", "city", "status", "rows_loaded", "error_message")
