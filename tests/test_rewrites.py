"""Side outputs of the rewrite jobs: emitted retry requests, quarantines, splits and de-duplicated raw."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratus.plans import rewrite
from stratus.plans.load import load_daily_requests
from stratus.sources import tables
from stratus.sources.tables import Store, read_table
from tests.conftest import sf


def test_retry_list_is_emitted_as_requests_in_order(spark, workdir):
    folder = sf("odd")
    store = Store(spark, f"{workdir}/store", seed=folder)
    requests = read_table(spark, folder, "requests")
    retries = rewrite.retry_failed_requests(store, read_table(spark, folder, "pipeline_runs"),
                                            read_table(spark, folder, "weather_observations"), requests).collect()
    emitted = rewrite.emitted_requests(store).orderBy("request_seq").collect()
    assert len(emitted) == len(retries) > 0
    assert {r.run_type for r in emitted} == {"retry"}
    assert emitted[0].request_seq > requests.agg(F.max("request_seq")).first()[0] and len({r.request_seq for r in emitted}) == len(emitted)
    assert [(r.city, r.requested_date) for r in emitted] == [
        (r.city, r.requested_date.isoformat()) for r in retries]

    # A load takes each of them as a new request.
    before = store.read("pipeline_runs").count()
    load_daily_requests(store, rewrite.emitted_requests(store), read_table(spark, folder, "responses"),
                        read_table(spark, folder, "cities"))
    assert store.read("pipeline_runs").count() == before + len(emitted)


@pytest.mark.parametrize("stop", ["write", "switch"])
def test_an_interrupted_rewrite_leaves_the_old_table(spark, workdir, monkeypatch, stop):
    store = Store(spark, f"{workdir}/store", seed=sf("odd"))
    before = store.read("raw_weather_events").count()
    fewer = store.read("raw_weather_events").dropDuplicates(["raw_event_id"])

    def crash(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        if stop == "switch":
            patch.setattr(tables, "touch", crash)
        else:
            fewer_now, fewer = fewer, fewer.withColumn("source", F.raise_error(F.lit("stopped")).cast("string"))
        with pytest.raises(Exception, match="stopped"):
            store.rewrite("raw_weather_events", fewer)
    assert store.read("raw_weather_events").count() == before
    fewer = fewer_now if stop == "write" else fewer
    store.rewrite("raw_weather_events", fewer)
    assert store.read("raw_weather_events").count() == fewer.count() < before


def test_quarantines_and_constraint_split_are_written(spark, workdir):
    folder = sf("odd")
    obs = read_table(spark, folder, "weather_observations")
    store = Store(spark, f"{workdir}/store", seed=folder)
    checked = rewrite.enforce_observation_constraints(store, obs)
    valid = spark.read.parquet(f"{store.root}/valid_weather_observations").count()
    rejected = spark.read.parquet(f"{store.root}/rejected_weather_observations").count()
    assert valid + rejected == obs.count() == checked.count()
    assert rejected == checked.filter(F.col("rejected_reason").isNotNull()).count() > 0

    quarantined = rewrite.quarantine_violations(store, obs)
    assert spark.read.parquet(f"{store.root}/quarantined_weather_observations").count() == quarantined.count() > 0

    validation = rewrite.quarantine_invalid_requests(store, read_table(spark, folder, "requests"),
                                                     read_table(spark, folder, "cities"))
    rejected_requests = spark.read.parquet(f"{store.root}/rejected_requests")
    assert rejected_requests.count() == validation.filter(~F.col("valid")).count() > 0


def test_raw_dedup_rewrites_one_copy_per_event(spark, workdir):
    folder = sf("odd")
    store = Store(spark, f"{workdir}/store", seed=folder)
    report = rewrite.raw_event_dedup(store)
    raw = store.read("raw_weather_events")
    assert raw.count() == raw.select("raw_event_id").distinct().count() == report.count()
    assert report.filter(F.col("copies") > 1).count() > 0
    # Running it again finds nothing left to collapse.
    assert rewrite.raw_event_dedup(store).filter(F.col("copies") > 1).count() == 0
