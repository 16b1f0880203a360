"""The set-based load and backfill give every request the outcome of a one-at-a-time run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratus.plans import load as load_module
from stratus.plans import rewrite
from stratus.plans.backfill import run_backfill
from stratus.plans.load import load_daily_requests
from stratus.sources.tables import Store, read_table
from tests import sequential_model as model
from tests.conftest import sf


def _inputs(spark, folder):
    return [read_table(spark, folder, n) for n in ("requests", "responses", "cities")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_load_matches_sequential_model(spark, workdir, folder):
    path = sf(folder)
    store = Store(spark, workdir + "/store", seed=path)
    requests, responses, cities = _inputs(spark, path)
    out = load_daily_requests(store, requests, responses, cities)
    got = {r.request_seq: (r.status, r.rows_loaded, r.error_message) for r in out.collect()}
    expected = model.daily_outcomes(path)
    assert set(got) == set(expected)
    mismatches = []
    for seq, (status, loaded, msg) in expected.items():
        g_status, g_loaded, g_msg = got[seq]
        if (g_status, g_loaded) != (status, loaded):
            mismatches.append((seq, got[seq], expected[seq]))
        elif msg is not None and g_msg != msg:
            mismatches.append((seq, got[seq], expected[seq]))
        elif status == "SKIPPED" and g_msg is not None:
            mismatches.append((seq, got[seq], expected[seq]))
    assert not mismatches, mismatches[:10]

    # Stored-table effects: one run row per request, one curated row and five checks per load.
    loaded = sum(1 for v in expected.values() if v[1] == 1)
    seed_obs = read_table(spark, path, "weather_observations").count()
    assert store.read("weather_observations").count() == seed_obs + loaded
    seed_dq = read_table(spark, path, "data_quality_results").count()
    assert store.read("data_quality_results").count() == seed_dq + 5 * loaded
    runs = store.read("pipeline_runs")
    mine = runs.join(out.select("batch_id"), "batch_id", "inner")
    assert mine.count() == out.count()
    assert mine.filter("status = 'RUNNING'").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_matches_sequential_model(spark, workdir, folder):
    path = sf(folder)
    store = Store(spark, workdir + "/store", seed=path)
    ranges = read_table(spark, path, "ranges")
    _, responses, cities = _inputs(spark, path)
    out = run_backfill(store, ranges, responses, cities)
    got = {(r.range_id, r.requested_date): (r.status, r.rows_loaded, r.error_message) for r in out.collect()}
    expected = model.backfill_outcomes(path)
    assert set(got) == set(expected)
    bad = [(k, got[k], v) for k, v in expected.items()
           if got[k][:2] != v[:2] or (v[2] is not None and got[k][2] != v[2])]
    assert not bad, bad[:10]


def test_daily_load_retry_adds_nothing(spark, workdir):
    path = sf("sf0.001")
    store = Store(spark, workdir + "/store", seed=path)
    requests, responses, cities = _inputs(spark, path)
    first = load_daily_requests(store, requests, responses, cities)
    sizes = {t: store.read(t).count() for t in ("weather_observations", "raw_weather_events",
                                                 "data_quality_results")}
    runs = store.read("pipeline_runs").count()
    second = load_daily_requests(store, requests, responses, cities)
    assert {t: store.read(t).count() for t in sizes} == sizes
    assert store.read("pipeline_runs").count() == runs
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_partitioning_of_inputs_changes_no_outcome(spark, workdir):
    path = sf("sf0.001")
    requests, responses, cities = _inputs(spark, path)
    results = []
    for i, parts in enumerate((1, 7)):
        store = Store(spark, f"{workdir}/store{i}", seed=path)
        out = load_daily_requests(store, requests.repartition(parts), responses.repartition(parts), cities)
        results.append(sorted(tuple(r) for r in out.select("request_seq", "batch_id", "status", "rows_loaded",
                                                          "error_message").collect()))
    assert results[0] == results[1]


def test_retry_after_crash_equals_clean_load(spark, workdir, monkeypatch):
    from stratus.plans import load as load_module

    path = sf("sf0.001")
    requests, responses, cities = _inputs(spark, path)
    clean_store = Store(spark, f"{workdir}/clean", seed=path)
    clean = load_daily_requests(clean_store, requests, responses, cities)

    crashed_store = Store(spark, f"{workdir}/crashed", seed=path)
    original = load_module.Loader.append_quality

    def crash(self, outcomes, min_seq):
        raise RuntimeError("simulated crash after raw and curated rows were written")

    monkeypatch.setattr(load_module.Loader, "append_quality", crash)
    with pytest.raises(RuntimeError):
        load_daily_requests(crashed_store, requests, responses, cities)
    assert crashed_store.read("weather_observations").count() > clean_store.read("weather_observations").count() - 1
    monkeypatch.setattr(load_module.Loader, "append_quality", original)
    retried = load_daily_requests(crashed_store, requests, responses, cities)

    cols = ["request_seq", "batch_id", "status", "rows_loaded", "error_message"]
    assert sorted(map(tuple, retried.select(cols).collect())) == sorted(map(tuple, clean.select(cols).collect()))
    for table in ("weather_observations", "raw_weather_events", "data_quality_results"):
        assert crashed_store.read(table).count() == clean_store.read(table).count(), table
    key = ["city", "source", "observation_date", "batch_id", "high_temperature_f"]
    assert sorted(map(tuple, crashed_store.read("weather_observations").select(key).collect())) == sorted(
        map(tuple, clean_store.read("weather_observations").select(key).collect()))
    runs = crashed_store.read("pipeline_runs")
    assert runs.count() == clean_store.read("pipeline_runs").count()
    assert runs.join(retried.select("batch_id"), "batch_id").filter("status = 'RUNNING'").count() == 0


def test_loads_that_share_a_batch_id_keep_all_rows(spark, workdir):
    path = sf("sf0.001")
    requests, responses, cities = _inputs(spark, path)
    first = Store(spark, workdir + "/first")
    done = load_daily_requests(first, requests, responses, cities).filter("rows_loaded = 1")
    one, two = [r.request_seq for r in done.orderBy("request_seq").limit(2).collect()]
    store = Store(spark, workdir + "/store")
    for turn in (one, two, two):  # the last is a retry and adds nothing
        request = requests.filter(F.col("request_seq") == turn).withColumn("batch_id", F.lit("given-by-caller"))
        load_daily_requests(store, request, responses, cities).collect()
    assert store.read("pipeline_runs").filter("status != 'RUNNING'").count() == store.read("pipeline_runs").count() == 2
    assert store.read("raw_weather_events").count() == store.read("weather_observations").count() == 2
    assert store.read("data_quality_results").count() == 10


def test_a_retry_adds_nothing_after_tables_were_rewritten(spark, workdir):
    path = sf("odd")
    store = Store(spark, workdir + "/store", seed=path)
    requests, responses, cities = _inputs(spark, path)
    first = load_daily_requests(store, requests, responses, cities)
    rewrite.raw_event_dedup(store)
    for rewrite_table in (lambda: None, lambda: rewrite.repair_curated_table(store),
                          lambda: rewrite.upsert_observations(store, requests, responses, cities)):
        rewrite_table()
        sizes = {t: store.read(t).count() for t in ("raw_weather_events", "weather_observations", "data_quality_results", "pipeline_runs")}
        again = load_daily_requests(store, requests, responses, cities)
        assert {t: store.read(t).count() for t in sizes} == sizes
        assert again.count() == first.count()


def test_a_load_after_another_reads_no_whole_table_and_counts_alike(spark, workdir, monkeypatch):
    path = sf("sf0.001")
    requests, responses, cities = _inputs(spark, path)
    half = requests.agg(F.percentile_approx("request_seq", 0.5)).first()[0]
    parts = [requests.filter(F.col("request_seq") <= half), requests.filter(F.col("request_seq") > half)]

    def load_both(name, forget):
        store = Store(spark, f"{workdir}/{name}", seed=path)
        first = load_daily_requests(store, parts[0], responses, cities)
        with monkeypatch.context() as patch:
            if forget:
                patch.setattr(Store, "totals", lambda *args: None)
            else:
                patch.setattr(load_module, "prior_rule_counts", lambda *args: pytest.fail("read the whole table"))
            second = load_daily_requests(store, parts[1], responses, cities)
        checks = store.read("data_quality_results").groupBy("check_name").agg(F.sum("failed_count"), F.count_distinct("check_id"))
        ids = store.read_log("raw_weather_events").filter("load_seq is not null")
        assert ids.count() == ids.select("raw_event_id").distinct().count()
        return sorted(map(tuple, first.union(second).drop("batch_id").collect())), sorted(map(tuple, checks.collect()))

    assert load_both("noted", False) == load_both("counted", True)


def test_noted_totals_do_not_outlive_a_change(spark, workdir):
    store = Store(spark, workdir + "/store")
    row = read_table(spark, sf("odd"), "weather_observations").limit(1)
    store.append("weather_observations", row)
    store.note_totals("weather_observations", {"n": 1})
    assert store.totals("weather_observations") == {"n": 1}
    store.append("weather_observations", row)
    assert store.totals("weather_observations") is None
