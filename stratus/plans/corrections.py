"""Jobs that set stored tables right after the fact: take back a load, correct published figures, keep versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators import curate
from stratus.operators.history import observation_versions
from stratus.operators.views import monthly_weather_summary
from stratus.plans.load import now_literal
from stratus.sources.tables import Store, write_owned

FIGURES = ["avg_temperature_f", "max_temperature_f", "min_temperature_f", "total_precipitation_inches", "observation_count"]


def worst_load(load_runs: DataFrame, runs: DataFrame) -> int | None:
    """The load with the most runs that failed their quality checks, the lowest id on ties; None if none failed."""
    failed = runs.filter(F.col("error_message").startswith(schemas.QUALITY_PREFIX)).select("batch_id")
    counted = load_runs.join(failed, "batch_id").groupBy("load_id").agg(F.count("*").alias("runs"))
    found = counted.agg(F.max(F.struct("runs", (-F.col("load_id")).alias("id")))["id"]).first()[0]
    return None if found is None else -found


def undo_load(store: Store, load_runs: DataFrame, load_id: int | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Remove the curated rows of a load's batches, refill their days from other batches' raw events, and report each key.

    Without a load_id the worst load is taken back. ``outcome`` is ``kept`` if another stored row has the key,
    ``refilled`` if a raw event of another batch gave one, else ``removed``. Removed rows go to an output of their
    own; raw events stay. Undoing the same load again changes nothing.
    """
    if load_id is None:
        load_id = worst_load(load_runs, store.read("pipeline_runs"))
    batches = load_runs.filter(F.col("load_id") == F.lit(load_id)).select("batch_id").distinct()
    obs = store.read_log("weather_observations")
    taken = store.stage(obs.join(batches, "batch_id", "left_semi").select(obs.columns), "taken-back")
    left = obs.join(batches, "batch_id", "left_anti").select(obs.columns)
    lost = taken.groupBy(*schemas.OBS_KEY).agg(F.count("*").alias("removed_rows"))
    held = left.select(*schemas.OBS_KEY).distinct().withColumn("held", F.lit(True))
    raw = store.read("raw_weather_events").join(batches, "batch_id", "left_anti")
    fields = [*curate.MEASURES, "weather_condition", "batch_id"]
    refill = curate.rebuilt_observations(raw).select(*schemas.OBS_KEY, F.struct(*fields).alias("refill"))
    found = lost.join(held, schemas.OBS_KEY, "left").join(refill, schemas.OBS_KEY, "left")
    refilled = F.when(F.col("held").isNull(), F.col("refill"))
    outcome = F.when(F.col("held"), "kept").when(F.col("refill").isNotNull(), "refilled").otherwise("removed")
    report = store.stage(found.select(*schemas.OBS_KEY, "removed_rows", outcome.alias("outcome"), refilled.alias("r")).select(
        *schemas.OBS_KEY, "removed_rows", "outcome", "r.*"), "undone")
    write_owned(store.spark, taken.drop("load_seq"), f"{store.root}/undone_weather_observations")
    new = report.filter("outcome = 'refilled'").withColumn("updated_at", now_literal(now))
    store.rewrite("weather_observations", left.unionByName(new.drop("removed_rows", "outcome"), allowMissingColumns=True))
    return report.select(*schemas.OBS_KEY, "removed_rows", "outcome", "batch_id", *curate.MEASURES)


def correct_monthly_summary(store: Store, now: dt.datetime | None = None) -> DataFrame:
    """Write the monthly summary of the repaired curated table, and list every figure that differs from the old one.

    The stored tables stay as they are. A month that loses all its rows has a new observation_count of 0.
    """
    obs = store.read("weather_observations")
    repaired = store.stage(curate.repaired_observations(obs, store.read("raw_weather_events"), now_literal(now)).filter(
        "outcome != 'removed'"), "repaired")
    corrected = monthly_weather_summary(repaired, ordered=False)
    write_owned(store.spark, corrected, f"{store.root}/monthly_weather_summary")

    def figures(summary: DataFrame, old: bool) -> DataFrame:
        rows = summary.select("city", "year_month", F.inline(F.array(*[
            F.struct(F.lit(name).alias("figure"), F.col(name).cast("double").alias("value")) for name in FIGURES])))
        none = F.lit(None).cast("double")
        return rows.select("city", "year_month", "figure", (F.col("value") if old else none).alias("old_value"),
                           (none if old else F.col("value")).alias("new_value"))

    both = figures(monthly_weather_summary(obs, ordered=False), True).union(figures(corrected, False)).groupBy(
        "city", "year_month", "figure").agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
    gone = F.when(F.col("figure") == "observation_count", F.coalesce("new_value", F.lit(0.0))).otherwise(F.col("new_value"))
    return both.withColumn("new_value", gone).filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def keep_version_history(store: Store) -> DataFrame:
    """Write the history of all fetched weather as a table, and read it back."""
    path = f"{store.root}/observation_versions"
    write_owned(store.spark, observation_versions(store.read("raw_weather_events")), path)
    return store.spark.read.parquet(path)
