"""CSV dialect against Python's csv module; raw-payload audits against brute-force Python."""

from __future__ import annotations

import csv
import glob
import io
import json

import pyarrow.parquet as pq
import pytest

from stratus import queries
from stratus.sources.csv import write_csv
from tests import sequential_model as model
from tests.conftest import sf


def test_csv_dialect_matches_python_csv(spark, workdir):
    # Made-up values exercising quoting, blanks, empty strings and nulls.
    data = [("plain", 1.5, "2026-06-10"), ("has,comma", None, "2026-06-11"), ('say "hi"', -0.25, None),
            ("  padded  ", 0.0, "2026-06-12"), ("", 2.0, "2026-06-13"), (None, 3.0, "2026-06-14"),
            ("line\nbreak", 4.0, "2026-06-15")]
    df = spark.createDataFrame(data, "name string, value double, day string").selectExpr(
        "name", "value", "to_date(day) AS day").coalesce(1)
    write_csv(df, f"{workdir}/out")
    got = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{workdir}/out/part-*.csv")))
    buf = io.StringIO(newline="")
    writer = csv.writer(buf)
    writer.writerow(["name", "value", "day"])
    for name, value, day in data:
        writer.writerow(["" if name is None else name, "" if value is None else repr(value),
                         "" if day is None else day])
    assert got.decode("utf-8") == buf.getvalue()


def test_csv_export_counts_rows_and_writes_a_header_without_any(spark, workdir):
    # A made-up value of two lines, in rows over several part files.
    df = spark.range(10).selectExpr("id", "'two\\nlines' AS text").repartition(3)
    assert write_csv(df, f"{workdir}/rows") == 10
    parts = [open(p, newline="").read() for p in glob.glob(f"{workdir}/rows/part-*.csv")]
    read = [list(csv.reader(io.StringIO(p, newline=""))) for p in parts]
    assert all(r[0] == ["id", "text"] for r in read)
    assert sorted(int(row[0]) for r in read for row in r[1:]) == list(range(10))
    assert {row[1] for r in read for row in r[1:]} == {"two\nlines"}
    assert write_csv(df.filter("id < 0"), f"{workdir}/none") == 0
    assert "".join(open(p, newline="").read() for p in glob.glob(f"{workdir}/none/part-*.csv")) == "id,text\r\n"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_key_drift_matches_python(spark, folder):
    raw = pq.read_table(f"{sf(folder)}/raw_weather_events.parquet").to_pylist()
    seen: dict[tuple, dict] = {}
    for r in raw:
        env = json.loads(r["raw_payload"])
        payload = env.get("payload") if isinstance(env, dict) else None
        members = []
        if isinstance(payload, dict):
            members += [("payload", k) for k in payload]
            if isinstance(payload.get("daily"), dict):
                members += [("daily", k) for k in payload["daily"]]
        for m in members:
            s = seen.setdefault(m, {"ids": set(), "ts": []})
            s["ids"].add(r["raw_event_id"])
            s["ts"].append(r["ingestion_timestamp"])
    expected = {m: (len(s["ids"]), min(s["ts"]), max(s["ts"])) for m, s in seen.items()}
    got = {(r.level, r.member): (r.raw_events, r.first_seen, r.last_seen)
           for r in queries.payload_key_drift(spark, sf(folder)).collect()}
    assert set(got) == set(expected)
    for k, (n, lo, hi) in expected.items():
        assert got[k][0] == n
        assert got[k][1].timestamp() == lo.timestamp() and got[k][2].timestamp() == hi.timestamp()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_curated_reconciliation_matches_python(spark, folder):
    raw = pq.read_table(f"{sf(folder)}/raw_weather_events.parquet").to_pylist()
    first = {}
    for r in raw:
        if r["batch_id"] not in first or r["raw_event_id"] < first[r["batch_id"]]["raw_event_id"]:
            first[r["batch_id"]] = r
    obs = pq.read_table(f"{sf(folder)}/weather_observations.parquet").to_pylist()
    cols = ["city", "source", "observation_date", "high_temperature_f", "low_temperature_f", "precipitation_inches",
            "weather_condition", "weather_code", "batch_id"]
    distinct = {tuple(o[c] for c in cols) for o in obs}
    expected = []
    for row in distinct:
        o = dict(zip(cols, row))
        r = first.get(o["batch_id"])
        if r is None:
            continue
        env = json.loads(r["raw_payload"])
        payload = env.get("payload") if isinstance(env, dict) else None
        body = json.dumps(payload) if payload is not None else None
        fault, day, high, low, precip, code = model.parse_body(200 if body else None, body)
        matches = (fault is None and day == o["observation_date"] and high == o["high_temperature_f"]
                   and low == o["low_temperature_f"] and precip == o["precipitation_inches"]
                   and code == o["weather_code"])
        expected.append((o["city"], o["source"], o["observation_date"], o["batch_id"], o["high_temperature_f"],
                         o["low_temperature_f"], o["precipitation_inches"], o["weather_code"], r["raw_event_id"],
                         matches))
    got = [tuple(r) for r in queries.raw_curated_reconciliation(spark, sf(folder)).collect()]

    def key(t):
        return tuple((x is None, str(x)) for x in t)

    assert sorted(got, key=key) == sorted(expected, key=key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payload_defect_profile_matches_python(spark, folder):
    raw = pq.read_table(f"{sf(folder)}/raw_weather_events.parquet").to_pylist()
    seen: dict[tuple, dict] = {}
    for r in raw:
        env = json.loads(r["raw_payload"])
        payload = env.get("payload") if isinstance(env, dict) else None
        daily = payload.get("daily") if isinstance(payload, dict) else None
        for m in ["time", "temperature_2m_max", "temperature_2m_min", "precipitation_sum", "weather_code"]:
            arr = daily.get(m) if isinstance(daily, dict) else None
            if not isinstance(arr, list):
                defect = "missing"
            elif not arr:
                defect = "empty"
            elif arr[0] is None:
                defect = "null_first"
            elif m == "time":
                defect = "ok" if isinstance(arr[0], str) and model.valid_date(arr[0]) else "not_numeric"
            else:
                defect = "ok" if model.is_number(arr[0]) else "not_numeric"
            s = seen.setdefault((m, defect), {"ids": set(), "ts": []})
            s["ids"].add(r["raw_event_id"])
            s["ts"].append(r["ingestion_timestamp"])
    expected = {k: (len(v["ids"]), min(v["ts"]).timestamp(), max(v["ts"]).timestamp()) for k, v in seen.items()}
    got = {(r.member, r.defect): (r.raw_events, r.first_seen.timestamp(), r.last_seen.timestamp())
           for r in queries.payload_defect_profile(spark, sf(folder)).collect()}
    assert got == expected
