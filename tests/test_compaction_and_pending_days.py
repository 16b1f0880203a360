"""The stored tables by month in few files, and the daily table that marks pending days."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.operators.curate import MEASURES, load_candidates
from stratus.operators.intake import request_intake_validation
from stratus.plans.compact import PERIOD, compact_stored_tables
from stratus.plans.load import load_daily_requests
from stratus.plans.publish import publish_with_pending_days
from stratus.plans.rewrite import emitted_requests
from stratus.sources import tables
from stratus.sources.tables import Store, read_table
from tests.conftest import sf


def rows_of(store: Store) -> dict[str, Counter]:
    return {name: Counter(map(str, store.read_log(name).collect())) for name in PERIOD}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compaction_keeps_every_row_in_one_file_a_month(spark, workdir, folder):
    inputs = [read_table(spark, sf(folder), n) for n in ("requests", "responses", "cities")]
    store = Store(spark, f"{workdir}/store", seed=sf(folder))
    load_daily_requests(store, *inputs)
    before, runs = rows_of(store), store.read("pipeline_runs").count()
    report = {(r.table_name, r.year_month): r for r in compact_stored_tables(store).collect()}
    assert rows_of(store) == before and store.read("pipeline_runs").count() == runs
    months = Counter((name, str(r[column])[:7] if r[column] else None)
                     for name, column in PERIOD.items() for r in store.read_log(name).select(column).collect())
    assert {k: r.row_count for k, r in report.items()} == months and {r.files for r in report.values()} == {1}

    # Loads go on as before, and so does compaction.
    load_daily_requests(store, *inputs)
    assert rows_of(store)["raw_weather_events"] == before["raw_weather_events"]
    load_daily_requests(store, inputs[0].limit(5).withColumn("request_seq", F.col("request_seq") + 10_000_000).drop("batch_id").withColumn(
        "batch_id", F.lit(None).cast("string")), *inputs[1:])
    assert store.read("pipeline_runs").count() == runs + 5
    before = rows_of(store)
    assert {r.files for r in compact_stored_tables(store).collect()} == {1} and rows_of(store) == before


def test_large_months_get_several_files_and_a_lost_row_stops_compaction(spark, workdir, monkeypatch):
    store = Store(spark, f"{workdir}/store", seed=sf("sf0.001"))
    before = rows_of(store)
    prepare = Store.prepare
    with monkeypatch.context() as patch:
        patch.setattr(Store, "prepare", lambda self, name, df, folders: prepare(self, name, df.filter("batch_id <> (select min(batch_id) from one)"), folders))
        store.read("pipeline_runs").createOrReplaceTempView("one")
        with pytest.raises(RuntimeError, match="nothing was replaced"):
            compact_stored_tables(store)
    assert rows_of(store) == before and not tables.path_exists(spark, f"{store.root}/_raw_weather_events_versions")
    # These pieces are so small that Spark would join them again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files = [r.files for r in compact_stored_tables(store, file_bytes=2000).collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(files) > 1 and rows_of(store) == before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_no_requested_day_is_absent(spark, workdir, folder):
    requests, responses, cities = [read_table(spark, sf(folder), n) for n in ("requests", "responses", "cities")]
    store = Store(spark, f"{workdir}/store", seed=sf(folder))
    stored, fetched, days = defaultdict(list), {}, set()
    obs = store.read("weather_observations").collect()
    for r in obs:
        key = r.city, str(r.observation_date)
        days.add(key)
        if r.high_temperature_f is not None and r.low_temperature_f is not None:
            order = [(v is None, v) for v in (r.updated_at, r.batch_id, *[r[c] for c in MEASURES], r.weather_condition)]
            stored[key].append((r.source != "Open-Meteo", r.source, order, [r[c] for c in MEASURES]))
    for r in load_candidates(requests, responses, cities).orderBy(F.col("request_seq").desc()).collect():
        if r.ok:
            fetched[r.city, str(r.observation_date)] = [r[c] for c in MEASURES]
    asked = {(r.city, r.requested_date) for r in request_intake_validation(requests, cities).collect() if r.valid}
    want = {}
    for key in days | set(fetched) | asked:
        other, source, _, values = min(stored[key], default=(True, None, None, [None] * 4), key=lambda x: x[:3])
        if other and key in fetched:
            want[key] = ("LOADED", "Open-Meteo", *fetched[key])
        else:
            want[key] = ("PENDING" if source is None else "FALLBACK" if other else "LOADED", source, *values)

    published = publish_with_pending_days(store, requests, responses, cities)
    rows = published.collect()
    assert {(r.city, str(r.observation_date)): tuple(r[2:]) for r in rows} == want and len(rows) == len(want)
    pending = {key for key, row in want.items() if row[0] == "PENDING"}
    emitted = emitted_requests(store).collect()
    assert {(r.city, r.requested_date) for r in emitted} == pending and len(emitted) == len(pending) > 0
    assert store.read("weather_observations").count() == len(obs)

    # What waits in the inbox is not requested again; what was tried in vain is.
    publish_with_pending_days(store, requests, responses, cities)
    assert emitted_requests(store).count() == len(pending)
    load_daily_requests(store, emitted_requests(store), responses, cities)
    still = publish_with_pending_days(store, requests, responses, cities).filter("status = 'PENDING'").count()
    assert emitted_requests(store).count() == len(pending) + still
