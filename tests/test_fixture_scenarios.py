"""End-to-end scenarios of single loads and backfills through the live-fetch path.

The transport is a fake: it answers from a dict of made-up forecast bodies keyed by the
requested day, so no network is used. Each test starts from an empty store.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse

import pytest
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators.views import monthly_weather_summary
from stratus.plans.live import backfill_live, load_live_requests
from stratus.sources.tables import Store

CITY = "Dallas"
DAY = "2026-06-10"


def body(time=DAY, hi=93.1, lo=77.0, pr=0.142, code=81, drop=(), extra=None, days=1):
    """A made-up forecast response for one or more days."""
    daily = {"time": [time] + [f"2026-06-{11 + i}" for i in range(days - 1)],
             "temperature_2m_max": [hi] * days, "temperature_2m_min": [lo] * days,
             "precipitation_sum": [pr] * days, "weather_code": [code] * days}
    for k in drop:
        daily.pop(k)
    obj = {"latitude": 32.78, "longitude": -96.8, "daily": daily}
    obj.update(extra or {})
    return json.dumps(obj)


def fake_transport(answers):
    def fetch(url):
        day = urllib.parse.parse_qs(urllib.parse.urlparse(url).query)["start_date"][0]
        answer = answers.get(day)
        if answer is None:
            return None, None, "timed out"
        return answer if isinstance(answer, tuple) else (200, answer, None)
    return fetch


@pytest.fixture()
def env(spark, workdir):
    cities = spark.createDataFrame([(CITY, 32.7767, -96.797, "America/Chicago")], schemas.CITIES)
    store = Store(spark, f"{workdir}/store")
    seq = iter(range(1, 1000))

    def load(answers, city=CITY, day=DAY, run_type="daily"):
        req = spark.createDataFrame(
            [(next(seq), None, run_type, city, day, dt.datetime(2026, 6, 10, 12, 0, 0))], schemas.REQUESTS)
        return load_live_requests(store, req, cities, fake_transport(answers), partitions=2).first()

    return spark, store, cities, load


def obs(store):
    return store.read("weather_observations").collect()


def test_same_daily_run_twice(env):
    spark, store, _, load = env
    first = load({DAY: body()})
    second = load({DAY: body()})
    assert (first.status, first.rows_loaded) == ("SUCCESS", 1)
    assert (second.status, second.rows_loaded, second.error_message) == ("SKIPPED", 0, None)
    rows = obs(store)
    assert len(rows) == 1
    r = rows[0]
    assert (r.city, r.source, r.observation_date, r.high_temperature_f, r.low_temperature_f,
            r.precipitation_inches, r.weather_condition, r.weather_code) == (
        CITY, "Open-Meteo", dt.date(2026, 6, 10), 93.1, 77.0, 0.142, "Moderate rain showers", 81)
    assert store.read("raw_weather_events").count() == 2
    checks = store.read("data_quality_results").collect()
    assert len(checks) == 5 and all(c.status == "PASS" and c.details == "OK" for c in checks)
    runs = store.read("pipeline_runs").collect()
    assert len(runs) == 2 and len({r.batch_id for r in runs}) == 2
    # The midpoint 85.05 is a rounding tie: half away from zero gives 85.1.
    assert monthly_weather_summary(store.read("weather_observations")).first().avg_temperature_f == 85.1


def test_same_backfill_type_run_twice(env):
    _, store, _, load = env
    assert load({DAY: body()}, run_type="backfill").status == "SUCCESS"
    assert load({DAY: body()}, run_type="backfill").status == "SKIPPED"
    assert len(obs(store)) == 1


def test_later_values_never_overwrite(env):
    _, store, _, load = env
    load({DAY: body()})
    assert load({DAY: body(hi=99.0)}).status == "SKIPPED"
    assert obs(store)[0].high_temperature_f == 93.1


def test_null_temperature_is_skipped_then_loads(env):
    _, store, _, load = env
    r = load({DAY: body(hi=None)})
    assert (r.status, r.rows_loaded) == ("SKIPPED", 0)
    assert store.read("raw_weather_events").count() == 1
    assert store.read("data_quality_results").count() == 0
    assert load({DAY: body()}).status == "SUCCESS"


def test_null_precipitation_loads_and_sums_to_null(env):
    _, store, _, load = env
    assert load({DAY: body(pr=None)}).status == "SUCCESS"
    assert monthly_weather_summary(store.read("weather_observations")).first().total_precipitation_inches is None


@pytest.mark.parametrize("code,label", [(56, "Unknown weather code: 56"), (None, "Unknown weather code: None")])
def test_unknown_and_null_codes(env, code, label):
    _, store, _, load = env
    assert load({DAY: body(code=code)}).status == "SUCCESS"
    assert obs(store)[0].weather_condition == label


def test_equal_temperatures_fail_after_loading_and_stay_sticky(env):
    _, store, _, load = env
    r = load({DAY: body(hi=77.0, lo=77.0)})
    assert (r.status, r.rows_loaded, r.error_message) == (
        "FAILED", 1, "Quality checks failed: low_temp_below_high_temp")
    assert len(obs(store)) == 1
    clean = load({"2026-06-11": body(time="2026-06-11")}, day="2026-06-11")
    assert (clean.status, clean.rows_loaded) == ("FAILED", 1)
    counts = {c.check_name: c.failed_count for c in store.read("data_quality_results").collect()
              if c.failed_count > 0}
    assert counts == {"low_temp_below_high_temp": 1}
    assert load({DAY: body()}).status == "SKIPPED"


def test_two_rules_fail_in_rule_order(env):
    _, _, _, load = env
    r = load({DAY: body(lo=95.0, pr=-0.1)})
    assert r.error_message == "Quality checks failed: low_temp_below_high_temp, precipitation_not_negative"


@pytest.mark.parametrize("payload", [body(drop=("time", "temperature_2m_max", "temperature_2m_min",
                                                "precipitation_sum", "weather_code")),
                                     json.dumps({"error": True, "reason": "made up"}),
                                     json.dumps({"daily": {"time": [], "temperature_2m_max": [1.0],
                                                           "temperature_2m_min": [0.0]}})])
def test_early_faults_fail_but_keep_raw(env, payload):
    _, store, _, load = env
    r = load({DAY: payload})
    assert (r.status, r.rows_loaded) == ("FAILED", 0)
    assert store.read("raw_weather_events").count() == 1
    assert obs(store) == []


def test_missing_precipitation_fails_new_key_but_skips_stored_key(env):
    _, _, _, load = env
    assert load({DAY: body(drop=("precipitation_sum",))}).status == "FAILED"
    assert load({DAY: body()}).status == "SUCCESS"
    assert load({DAY: body(drop=("precipitation_sum",))}).status == "SKIPPED"


@pytest.mark.parametrize("case", ["unknown_city", "timeout", "html"])
def test_fetch_failures_leave_no_raw_row(env, case):
    _, store, _, load = env
    if case == "unknown_city":
        r = load({DAY: body()}, city="Nowhere")
    elif case == "timeout":
        r = load({})
    else:
        r = load({DAY: (502, "<html><body>Bad gateway (made up)</body></html>", None)})
    assert (r.status, r.rows_loaded) == ("FAILED", 0)
    assert r.error_message
    assert store.read("raw_weather_events").count() == 0


def test_two_days_and_shifted_date_and_extra_fields(env):
    _, store, _, load = env
    assert load({DAY: body(days=2)}).status == "SUCCESS"
    assert [r.observation_date for r in obs(store)] == [dt.date(2026, 6, 10)]
    assert load({"2026-06-20": body(time="2026-06-21", extra={"made_up_field": [1, 2]})},
                day="2026-06-20").status == "SUCCESS"
    assert dt.date(2026, 6, 21) in {r.observation_date for r in obs(store)}
    payloads = [json.loads(r.raw_payload)["payload"] for r in store.read("raw_weather_events").collect()]
    assert any("made_up_field" in p for p in payloads)


def test_backfill_range_and_reversed_range(env, spark):
    _, store, cities, _ = env
    days = [dt.date(2026, 5, 10) + dt.timedelta(days=i) for i in range(35)]
    answers = {d.isoformat(): body(time=d.isoformat()) for d in days}
    ranges = spark.createDataFrame([(1, CITY, "2026-05-10", "2026-06-13", dt.datetime(2026, 6, 14)),
                                    (2, CITY, "2026-06-13", "2026-05-10", dt.datetime(2026, 6, 14))],
                                   schemas.RANGES)
    out = backfill_live(store, ranges, cities, fake_transport(answers), partitions=2)
    assert out.filter(F.col("range_id") == 1).count() == 35
    assert out.filter(F.col("range_id") == 2).count() == 0
    assert store.read("weather_observations").count() == 35


def test_backfill_stops_at_first_hard_failure(env, spark):
    _, store, cities, _ = env
    answers = {"2026-06-01": body(time="2026-06-01"), "2026-06-03": body(time="2026-06-03")}
    ranges = spark.createDataFrame([(1, CITY, "2026-06-01", "2026-06-03", dt.datetime(2026, 6, 14))],
                                   schemas.RANGES)
    out = {r.requested_date: r.status
           for r in backfill_live(store, ranges, cities, fake_transport(answers), partitions=2).collect()}
    assert out == {"2026-06-01": "SUCCESS", "2026-06-02": "FAILED"}
    assert store.read("pipeline_runs").count() == 2
    assert [r.observation_date for r in obs(store)] == [dt.date(2026, 6, 1)]


def test_batch_scope_checks_do_not_stick(env, spark, workdir):
    _, _, cities, _ = env
    store = Store(spark, f"{workdir}/batch-scope")
    reqs = spark.createDataFrame(
        [(1, None, "daily", CITY, "2026-06-01", dt.datetime(2026, 6, 2)),
         (2, None, "daily", CITY, "2026-06-02", dt.datetime(2026, 6, 3))], schemas.REQUESTS)
    answers = {"2026-06-01": body(time="2026-06-01", hi=70.0, lo=70.0), "2026-06-02": body(time="2026-06-02")}
    from stratus.plans.load import load_daily_requests

    responses = spark.createDataFrame(
        [(i + 1, i + 1, None, d, dt.datetime(2026, 6, 3), 200, answers[d], None)
         for i, d in enumerate(["2026-06-01", "2026-06-02"])], schemas.RESPONSES)
    out = {r.request_seq: r.status for r in load_daily_requests(store, reqs, responses, cities,
                                                                quality_scope="batch").collect()}
    assert out == {1: "FAILED", 2: "SUCCESS"}


def test_backfill_can_continue_after_errors(env, spark):
    from stratus.plans.backfill import run_backfill

    _, store, cities, _ = env
    ranges = spark.createDataFrame([(1, CITY, "2026-06-01", "2026-06-03", dt.datetime(2026, 6, 14))],
                                   schemas.RANGES)
    responses = spark.createDataFrame(
        [(1, None, 1, "2026-06-01", dt.datetime(2026, 6, 14), 200, body(time="2026-06-01"), None),
         (2, None, 1, "2026-06-03", dt.datetime(2026, 6, 14), 200, body(time="2026-06-03"), None)],
        schemas.RESPONSES)
    out = {r.requested_date: r.status for r in run_backfill(store, ranges, responses, cities,
                                                            on_error="continue").collect()}
    assert out == {"2026-06-01": "SUCCESS", "2026-06-02": "FAILED", "2026-06-03": "SUCCESS"}
