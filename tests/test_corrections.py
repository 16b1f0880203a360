"""Undoing a load, correcting published figures, the version history, and shifts within a city."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus import queries
from stratus.operators.history import VALUES, versions_at
from stratus.operators.plausibility import best_cuts
from stratus.operators.responses import raw_payload_fields
from stratus.operators.views import monthly_weather_summary
from stratus.plans import corrections, rewrite
from stratus.sources.tables import Store, read_table
from tests.conftest import sf

KEY = ["city", "source", "observation_date"]


def test_undoing_a_load_takes_out_its_rows_and_refills_their_days(spark, workdir):
    folder = sf("sf0.01")
    store = Store(spark, f"{workdir}/store", seed=folder)
    load_runs = read_table(spark, folder, "load_runs")
    before = [r.asDict() for r in store.read("weather_observations").collect()]
    load = corrections.worst_load(load_runs, store.read("pipeline_runs"))
    batches = {r.batch_id for r in load_runs.filter(F.col("load_id") == load).collect()}
    report = {tuple(r[k] for k in KEY): r for r in corrections.undo_load(store, load_runs).collect()}
    after = [r.asDict() for r in store.read("weather_observations").collect()]

    lost, kept = defaultdict(int), set()
    for row in before:
        key = tuple(row[k] for k in KEY)
        if row["batch_id"] in batches:
            lost[key] += 1
        else:
            kept.add(key)
    others = read_table(spark, folder, "raw_weather_events").filter(~F.col("batch_id").isin(*batches))
    rebuilt = {tuple(r[k] for k in KEY): r for r in rewrite.rebuild_observations_from_raw(store, others).collect()}
    assert {k: r.removed_rows for k, r in report.items()} == dict(lost) and lost
    for key, r in report.items():
        assert r.outcome == ("kept" if key in kept else "refilled" if key in rebuilt else "removed")
        if r.outcome == "refilled":
            assert (r.batch_id, r.high_temperature_f) == (rebuilt[key].batch_id, rebuilt[key].high_temperature_f)
    assert not batches & {r["batch_id"] for r in after}
    assert len(after) == len(before) - sum(lost.values()) + sum(r.outcome == "refilled" for r in report.values())
    assert spark.read.parquet(f"{store.root}/undone_weather_observations").count() == sum(lost.values())
    assert corrections.undo_load(store, load_runs, load).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrections_turn_the_old_summary_into_the_new_one(spark, workdir, folder):
    store = Store(spark, f"{workdir}/store", seed=sf(folder))
    old = {(r.city, r.year_month): r.asDict() for r in monthly_weather_summary(store.read("weather_observations")).collect()}
    changes = corrections.correct_monthly_summary(store).collect()
    assert changes
    for r in changes:
        row = old[r.city, r.year_month]
        assert row[r.figure] == r.old_value != r.new_value
        row[r.figure] = r.new_value
    rewrite.repair_curated_table(store)
    new = {(r.city, r.year_month): r.asDict() for r in monthly_weather_summary(store.read("weather_observations")).collect()}
    assert {k: r for k, r in old.items() if r["observation_count"]} == new
    assert corrections.correct_monthly_summary(store).count() == 0
    assert spark.read.parquet(f"{store.root}/monthly_weather_summary").count() == len(new)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_follow_the_fetches_one_by_one(spark, folder):
    fetches = defaultdict(dict)
    raw = read_table(spark, sf(folder), "raw_weather_events")
    for r in sorted(raw_payload_fields(raw).collect(), key=lambda r: r.raw_event_id):
        if r.fault is None and r.high_temperature_f is not None and r.low_temperature_f is not None:
            fetches[tuple(r[k] for k in KEY)][r.ingestion_timestamp] = tuple(r[c] for c in VALUES)
    want = {}
    for key, found in fetches.items():
        runs = [(v, [t for t, _ in g]) for v, g in itertools.groupby(sorted(found.items()), key=lambda x: x[1])]
        for n, (values, times) in enumerate(runs, 1):
            want[*key, n] = (times[0], runs[n][1][0] if n < len(runs) else None, len(times), values)
    history = queries.observation_version_history(spark, sf(folder))
    rows = history.collect()
    assert {(*(r[k] for k in KEY), r.version): (r.valid_from, r.valid_to, r.fetches, tuple(r[c] for c in VALUES)) for r in rows} == want
    moment = sorted(r.valid_from for r in rows)[len(rows) // 2]
    then = versions_at(history, moment.replace(tzinfo=dt.timezone.utc)).collect()
    assert {(*(r[k] for k in KEY), r.version) for r in then} == {k for k, v in want.items() if v[0] <= moment and (v[1] is None or moment < v[1])}


def test_cuts_are_the_best_of_all(spark):
    draw = np.random.default_rng(3)
    for turn in range(60):
        values = np.round(draw.normal(0, 1, 8) + (np.arange(8) > 4) * draw.integers(0, 5), turn % 2)

        def cost(cuts: tuple, penalty: float = 1.5) -> tuple:
            parts = np.split(values, cuts[1:])
            return round(sum(((p - p.mean()) ** 2).sum() + penalty for p in parts), 7), len(cuts), cuts

        every = [(0, *c) for n in range(8) for c in itertools.combinations(range(1, 8), n)]
        assert tuple(best_cuts(values, 1.5)) == min(map(cost, every))[2]

    shifts = queries.city_temperature_shifts(spark, sf("sf0.01")).collect()
    days = read_table(spark, sf("sf0.01"), "weather_observations").filter(
        "high_temperature_f IS NOT NULL AND low_temperature_f IS NOT NULL").select("city", "observation_date").distinct().count()
    assert sum(r.days for r in shifts) == days
