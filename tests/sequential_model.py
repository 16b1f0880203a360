"""A plain-Python, one-request-at-a-time model of the loader, used to check the set-based jobs."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

QUALITY_NAMES = ["high_temperature_not_null", "low_temperature_not_null", "low_temp_below_high_temp",
                 "precipitation_not_negative", "no_duplicate_observations"]
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def valid_date(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool) and not (isinstance(x, float) and math.isnan(x))


def parse_body(status_code, body):
    """(fault, date, high, low, precip, code) following the loader's classification."""
    if status_code != 200 or body is None:
        return ("transport",) + (None,) * 5
    try:
        obj = json.loads(body)
    except ValueError:
        return ("transport",) + (None,) * 5
    if not isinstance(obj, dict):
        return ("transport",) + (None,) * 5
    daily = obj.get("daily")

    def first(name):
        if not isinstance(daily, dict):
            return False, None
        arr = daily.get(name)
        if not isinstance(arr, list) or not arr:
            return False, None
        return True, arr[0]

    t_ok, t0 = first("time")
    h_ok, h0 = first("temperature_2m_max")
    l_ok, l0 = first("temperature_2m_min")
    p_ok, p0 = first("precipitation_sum")
    c_ok, c0 = first("weather_code")

    def num(v):
        return v is None or is_number(v)

    high = float(h0) if h_ok and is_number(h0) else None
    low = float(l0) if l_ok and is_number(l0) else None
    precip = float(p0) if p_ok and is_number(p0) else None
    code_f = float(c0) if c_ok and is_number(c0) else None
    whole = code_f is None or (code_f.is_integer() and -2**31 <= code_f <= 2**31 - 1)
    code = int(code_f) if code_f is not None and whole else None
    time_text = t0 if isinstance(t0, str) else (json.dumps(t0) if t0 is not None else None)
    day = valid_date(time_text)
    if not (t_ok and h_ok and l_ok and num(h0) and num(l0)):
        return ("early", day, high, low, precip, code)
    if not (p_ok and c_ok and num(p0) and num(c0) and whole) or day is None:
        return ("late", day, high, low, precip, code)
    return (None, day, high, low, precip, code)


def latest(responses, key):
    best = {}
    for r in responses:
        k = key(r)
        if k is None:
            continue
        order = (r["fetched_at"], r["response_id"])
        if k not in best or order > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    return best


def stored_state(folder, source="Open-Meteo"):
    obs = read(folder, "weather_observations")
    keys = {(o["city"], o["observation_date"]) for o in obs if o["source"] == source}
    counts = [0] * 5
    per_key = {}
    for o in obs:
        h, lo, p = o["high_temperature_f"], o["low_temperature_f"], o["precipitation_inches"]
        counts[0] += h is None
        counts[1] += lo is None
        counts[2] += h is not None and lo is not None and lo >= h
        counts[3] += p is not None and p < 0
        k = (o["city"], o["source"], o["observation_date"])
        per_key[k] = per_key.get(k, 0) + 1
    counts[4] = sum(1 for v in per_key.values() if v > 1)
    return keys, counts


class SequentialLoader:
    def __init__(self, folder):
        self.cities = {c["city"] for c in read(folder, "cities")}
        self.keys, self.counts = stored_state(folder)

    def run(self, city, resp):
        """(status, rows_loaded, quality message or None)."""
        if city not in self.cities or resp is None:
            return "FAILED", 0, None, "hard"
        fault, day, high, low, precip, code = parse_body(resp["status_code"], resp["body"])
        if fault in ("transport", "early"):
            return "FAILED", 0, None, "hard"
        if high is None or low is None:
            return "SKIPPED", 0, None, None
        if day is not None and (city, day) in self.keys:
            return "SKIPPED", 0, None, None
        if fault == "late":
            return "FAILED", 0, None, "hard"
        self.keys.add((city, day))
        self.counts[2] += low >= high
        self.counts[3] += precip is not None and precip < 0
        failing = [n for n, c in zip(QUALITY_NAMES, self.counts) if c > 0]
        if failing:
            return "FAILED", 1, "Quality checks failed: " + ", ".join(failing), None
        return "SUCCESS", 1, None, None


def daily_outcomes(folder):
    """request_seq -> (status, rows_loaded, quality message)."""
    model = SequentialLoader(folder)
    chosen = latest(read(folder, "responses"), lambda r: r["request_seq"])
    out = {}
    for req in sorted(read(folder, "requests"), key=lambda r: r["request_seq"]):
        status, loaded, msg, _ = model.run(req["city"], chosen.get(req["request_seq"]))
        out[req["request_seq"]] = (status, loaded, msg)
    return out


def backfill_outcomes(folder):
    """(range_id, requested_date text) -> (status, rows_loaded, quality message), with per-range stops."""
    model = SequentialLoader(folder)
    chosen = latest(read(folder, "responses"),
                    lambda r: (r["range_id"], r["requested_date"]) if r["range_id"] is not None else None)
    out = {}
    for rng in sorted(read(folder, "ranges"), key=lambda r: r["range_id"]):
        s, e = valid_date(rng["start_date"]), valid_date(rng["end_date"])
        if s is None or e is None:
            continue
        d = s
        while d <= e:
            text = d.isoformat()
            status, loaded, msg, hard = model.run(rng["city"], chosen.get((rng["range_id"], text)))
            out[(rng["range_id"], text)] = (status, loaded, msg)
            if hard:
                break
            d += dt.timedelta(days=1)
    return out
