"""Parsing, URL building, landing, merges and rebuilds against brute-force Python versions."""

from __future__ import annotations

import json
import urllib.parse

import pyarrow.parquet as pq
import pytest

from stratus.operators.responses import with_usable
from stratus import queries
from stratus.functions.codes import WEATHER_CODE_LABELS
from tests import sequential_model as model
from tests.conftest import sf


def rows(folder, name):
    return pq.read_table(f"{sf(folder)}/{name}.parquet").to_pylist()


def label(code):
    return WEATHER_CODE_LABELS.get(code, f"Unknown weather code: {code}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_daily_payload_matches_model(spark, folder):
    got = {r.response_id: (r.fault, r.observation_date, r.high_temperature_f, r.low_temperature_f,
                           r.precipitation_inches, r.weather_code)
           for r in queries.parse_daily_payload(spark, sf(folder)).collect()}
    expected = {}
    for r in rows(folder, "responses"):
        fault, day, high, low, precip, code = model.parse_body(r["status_code"], r["body"])
        if fault == "transport":
            expected[r["response_id"]] = (fault, None, None, None, None, None)
        else:
            expected[r["response_id"]] = (fault, day, high, low, precip, code)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_urls_match_python_urlencode(spark, folder):
    cities = {c["city"]: c for c in rows(folder, "cities")}
    got = {r.request_seq: r.request_url for r in queries.build_request_urls(spark, sf(folder)).collect()}
    resolved = {r.request_seq: r.requested_date for r in queries.resolve_requested_dates(spark, sf(folder)).collect()}
    expected = {}
    for req in rows(folder, "requests"):
        c = cities.get(req["city"])
        if c is None:
            continue
        day = resolved[req["request_seq"]]
        query = {
            "latitude": c["latitude"], "longitude": c["longitude"],
            "daily": "temperature_2m_max,temperature_2m_min,precipitation_sum,weather_code",
            "temperature_unit": "fahrenheit", "wind_speed_unit": "mph", "precipitation_unit": "inch",
            "timezone": c["timezone"], "start_date": day, "end_date": day,
        }
        expected[req["request_seq"]] = "https://api.open-meteo.com/v1/forecast?" + urllib.parse.urlencode(query)
    assert got == expected


def test_url_encoding_of_odd_text(spark):
    from pyspark.sql import functions as F

    from stratus.functions.urls import form_encode

    # Made-up values covering every character class the encoder treats differently.
    samples = ["São Paulo", "a b*c~d_e.f-g", "x/y,z", "100%", "tab\there", "日本"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(form_encode(F.col("s"))).collect()]
    assert got == [urllib.parse.quote_plus(s) for s in samples]


def _candidates(folder):
    cities = {c["city"] for c in rows(folder, "cities")}
    chosen = model.latest(rows(folder, "responses"), lambda r: r["request_seq"])
    out = []
    for req in rows(folder, "requests"):
        resp = chosen.get(req["request_seq"])
        if req["city"] not in cities or resp is None:
            continue
        fault, day, high, low, precip, code = model.parse_body(resp["status_code"], resp["body"])
        if fault is None and high is not None and low is not None:
            out.append((req["request_seq"], req["city"], day, high, low, precip, code))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_insert_new_observations_first_valid_wins(spark, folder):
    stored = {(o["city"], o["source"], o["observation_date"]) for o in rows(folder, "weather_observations")}
    expected = {}
    for seq, city, day, high, low, precip, code in sorted(_candidates(folder)):
        key = (city, "Open-Meteo", day)
        if key not in stored and key not in expected:
            expected[key] = (high, low, precip, label(code), code, seq)
    got = {(r.city, r.source, r.observation_date): (r.high_temperature_f, r.low_temperature_f,
                                                    r.precipitation_inches, r.weather_condition, r.weather_code,
                                                    r.request_seq)
           for r in queries.insert_new_observations(spark, sf(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_replaces_keys_with_latest_request(spark, folder):
    latest = {}
    for seq, city, day, high, low, precip, code in sorted(_candidates(folder)):
        latest[(city, "Open-Meteo", day)] = (high, low, precip, label(code), code)
    kept = [o for o in rows(folder, "weather_observations")
            if (o["city"], o["source"], o["observation_date"]) not in latest]
    got = queries.upsert_observations(spark, sf(folder)).collect()
    assert len(got) == len(kept) + len(latest)
    merged = {}
    for r in got:
        key = (r.city, r.source, r.observation_date)
        if key in latest:
            assert key not in merged, "an upserted key must have exactly one row"
            merged[key] = (r.high_temperature_f, r.low_temperature_f, r.precipitation_inches, r.weather_condition,
                           r.weather_code)
    assert merged == latest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuild_from_raw_keeps_lowest_raw_event(spark, folder):
    expected = {}
    for r in sorted(rows(folder, "raw_weather_events"), key=lambda r: r["raw_event_id"]):
        envelope = json.loads(r["raw_payload"])
        payload = envelope.get("payload") if isinstance(envelope, dict) else None
        body = json.dumps(payload) if isinstance(payload, dict) else None
        fault, day, high, low, precip, code = model.parse_body(200 if body else None, body)
        if fault is not None or high is None or low is None:
            continue
        key = (r["city"], r["source"], day)
        if key not in expected:
            expected[key] = (high, low, precip, code, label(code), r["batch_id"], r["raw_event_id"])
    got = {(r.city, r.source, r.observation_date): (r.high_temperature_f, r.low_temperature_f,
                                                    r.precipitation_inches, r.weather_code, r.weather_condition,
                                                    r.batch_id, r.raw_event_id)
           for r in queries.rebuild_observations_from_raw(spark, sf(folder)).collect()}
    assert got == expected


def test_raw_event_landing_envelopes(spark):
    folder = "sf0.01"
    got = queries.raw_event_landing(spark, sf(folder)).collect()
    urls = {r.request_seq: r.request_url for r in queries.build_request_urls(spark, sf(folder)).collect()}
    chosen = model.latest(rows(folder, "responses"), lambda r: r["request_seq"])
    assert len({r.batch_id for r in got}) == len(got)
    for r in got:
        env = json.loads(r.raw_payload)
        assert set(env) == {"payload", "request_url"}
        assert env["request_url"] == urls[r.request_seq]
        assert env["payload"] == json.loads(chosen[r.request_seq]["body"])
    usable = [s for s, resp in chosen.items() if resp["status_code"] == 200 and s in urls
              and model.parse_body(200, resp["body"])[0] != "transport"]
    assert sorted(r.request_seq for r in got) == sorted(usable)


def test_csv_export_round_trip(spark):
    import csv
    import glob
    import os

    folder = sf("odd")
    out = {r.relation: r.row_count for r in queries.curated_csv_export(spark, folder).collect()}
    obs_rows = len(rows("odd", "weather_observations"))
    assert out["weather_observations"] == obs_rows
    monthly = queries.monthly_weather_summary(spark, folder).count()
    assert out["monthly_weather_summary"] == monthly
    assert out["city_weather_dimension"] == queries.city_weather_dimension(spark, folder).count()
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext._jsc.sc().getCheckpointDir().get()
    base = base.replace("file:", "")
    exports = sorted(glob.glob(f"{base}/csv-export-*/weather_observations"), key=os.path.getmtime)
    parts = sorted(glob.glob(f"{exports[-1]}/part-*.csv"))
    data = []
    for p in parts:
        raw = open(p, "rb").read()
        assert b"\n" not in raw.replace(b"\r\n", b"")
        with open(p, newline="", encoding="utf-8") as fh:
            reader = list(csv.reader(fh))
        assert reader[0][:3] == ["city", "source", "observation_date"]
        data.extend(reader[1:])
    assert len(data) == obs_rows


def test_only_a_body_that_is_one_object_is_usable(spark):
    # Bodies made up for the test.
    bodies = {'{"a": 1}': True, ' {"a": 1} ': True, '{"a": 1} trailing': False, '{"a": 1},7': False, '{"a": 1},7]': False, '{"a": 1}]': False, '{"a": 1},{"b": 2}': False, '[{"a": 1}]': False,
              '{"a": 1, "a": 2}': True, '{"a": 1': False, '': False, '7': False}
    rows = spark.createDataFrame([(b, 200) for b in bodies], "body string, status_code int")
    assert {r.body: r.usable for r in with_usable(rows).select("body", "usable").collect()} == bodies
