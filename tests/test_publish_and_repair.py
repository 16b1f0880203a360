"""Jobs that report from a load's own tables, repair the curated table, and split logs by their rules."""

from __future__ import annotations

import json

import pytest

from stratus.operators import audit
from stratus.operators.quality import store_quality_checks
from stratus.plans.publish import load_and_publish
from stratus.plans.rewrite import enforce_log_constraints, repair_curated_table
from stratus.sources.tables import Store, read_table
from tests.conftest import sf


def test_publishing_reports_from_the_loaded_tables_and_can_be_repeated(spark, workdir):
    folder = sf("sf0.001")
    inputs = [read_table(spark, folder, n) for n in ("requests", "responses", "cities")]
    store = Store(spark, f"{workdir}/store", seed=folder)
    before = store.read("weather_observations").count()
    first = load_and_publish(store, *inputs).collect()
    stored = store.read("weather_observations").count()
    assert sum(r.loaded_rows for r in first) == stored - before > 0
    assert sum(r.observation_count for r in first) == stored
    runs = spark.read.parquet(f"{store.root}/reports/latest_runs").collect()
    assert len({r.batch_id for r in runs}) == 10 and all(r.status != "RUNNING" for r in runs)
    assert spark.read.option("header", True).csv(f"{store.root}/export/weather_observations").count() == stored
    again = load_and_publish(store, *inputs).collect()
    assert [r[:-1] for r in again] == [r[:-1] for r in first] and not any(r.loaded_rows for r in again)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_repaired_table_breaks_no_rule_and_every_row_is_kept_or_dropped(spark, workdir, folder):
    store = Store(spark, f"{workdir}/store", seed=sf(folder))
    obs = store.read("weather_observations")
    rows, keys = obs.count(), obs.select("city", "source", "observation_date").distinct().count()
    outcomes = {r.outcome: r["count"] for r in repair_curated_table(store).groupBy("outcome").count().collect()}
    assert sum(outcomes.values()) == keys
    assert store.read("weather_observations").count() == keys - outcomes.get("removed", 0)
    assert not any(r.failed_count for r in store_quality_checks(store.read("weather_observations")).collect())
    assert spark.read.parquet(f"{store.root}/dropped_weather_observations").count() == rows - outcomes["kept"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_logged_rows_are_valid_or_rejected(spark, workdir, folder):
    store = Store(spark, f"{workdir}/store", seed=sf(folder))
    rejected = enforce_log_constraints(store).collect()
    for name, key in [("raw_weather_events", "raw_event_id"), ("pipeline_runs", "batch_id"), ("data_quality_results", "check_id")]:
        valid = spark.read.parquet(f"{store.root}/valid_{name}")
        assert valid.count() == valid.select(key).distinct().count()
        assert valid.count() + sum(r.rejected_rows for r in rejected if r.table_name == name) == store.read(name).count()


def test_revisions_compare_each_fetch_with_the_last_of_its_day(spark):
    # Made-up raw events: one day fetched three times, with a stored copy of the first fetch, and one fetched once.
    def event(i, day, fetched, high):
        daily = {"time": [day], "temperature_2m_max": [high], "temperature_2m_min": [40.0], "precipitation_sum": [0], "weather_code": [1]}
        return i, "A", "s", f"{fetched} 12:00:00", json.dumps({"payload": {"daily": daily}})

    rows = [event(1, "2026-01-02", "2026-01-01", 50.0), event(1, "2026-01-02", "2026-01-01", 50.0),
            event(2, "2026-01-02", "2026-01-03", 53.0), event(3, "2026-01-02", "2026-01-04", 53.0), event(4, "2026-01-05", "2026-01-05", 9.0)]
    raw = spark.createDataFrame(rows, "raw_event_id long, city string, source string, ingestion_timestamp string, raw_payload string")
    raw = raw.withColumn("ingestion_timestamp", raw.ingestion_timestamp.cast("timestamp"))
    assert sorted(map(tuple, audit.temperature_revisions_by_age(raw).collect())) == [(-1, 1, 1, 3.0, 0.0), (1, 1, 0, 0.0, 0.0)]
