"""Generated inboxes with odd rows: the set-based load equals the one-at-a-time model on each."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stratus import schemas
from stratus.plans.load import load_daily_requests
from stratus.sources.tables import Store, read_table
from tests import sequential_model as model

DAYS = ["2026-06-01", "2026-06-02", "2026-06-03"]
CITIES = ["Ashford", "Brightwell"]


def made_up_body(kind, day, hi, lo, pr):
    """A made-up forecast body of the given kind."""
    daily = {"time": [day], "temperature_2m_max": [hi], "temperature_2m_min": [lo],
             "precipitation_sum": [pr], "weather_code": [3]}
    if kind == "null_temp":
        daily["temperature_2m_max"] = [None]
    elif kind == "late":
        daily.pop("precipitation_sum")
    elif kind == "early":
        return json.dumps({"error": True})
    elif kind == "html":
        return "<html>made up outage page</html>"
    return json.dumps({"daily": daily})


request_rows = st.lists(st.tuples(
    st.sampled_from(CITIES + ["ashford", "Nowhere"]),
    st.sampled_from(DAYS),
    st.sampled_from(["ok", "ok", "ok", "null_temp", "late", "early", "html", "none"]),
    st.sampled_from([70.0, 80.0, 90.0]), st.sampled_from([60.0, 80.0, 95.0]), st.sampled_from([0.0, 0.2, -0.1]),
), min_size=1, max_size=14)
stored_rows = st.lists(st.tuples(st.sampled_from(CITIES), st.sampled_from(DAYS),
                                 st.sampled_from([None, 50.0, 85.0]), st.sampled_from([60.0, 85.0])), max_size=4)


def write_tables(folder, reqs, stored):
    ts = dt.datetime(2026, 6, 10, tzinfo=dt.timezone.utc)
    tables = {
        "cities": [{"city": c, "latitude": 10.0 + i, "longitude": 20.0, "timezone": "UTC"}
                   for i, c in enumerate(CITIES)],
        "requests": [{"request_seq": i + 1, "batch_id": None, "run_type": "daily", "city": c, "requested_date": d,
                      "submitted_at": ts} for i, (c, d, *_rest) in enumerate(reqs)],
        "responses": [{"response_id": i + 1, "request_seq": i + 1, "range_id": None, "requested_date": d,
                       "fetched_at": ts, "status_code": 502 if kind == "html" else 200,
                       "body": made_up_body(kind, d, hi, lo, pr), "error": None}
                      for i, (c, d, kind, hi, lo, pr) in enumerate(reqs) if kind != "none"],
        "weather_observations": [{"city": c, "source": "Open-Meteo", "observation_date": dt.date.fromisoformat(d),
                                  "high_temperature_f": hi, "low_temperature_f": lo, "precipitation_inches": 0.0,
                                  "weather_condition": "Overcast", "weather_code": 3, "batch_id": f"old-{i}",
                                  "updated_at": ts} for i, (c, d, hi, lo) in enumerate(stored)],
    }
    for name, rows in tables.items():
        schema = pa.schema([(f.name, {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64(),
                                      "int": pa.int32(), "date": pa.date32(),
                                      "timestamp": pa.timestamp("us", tz="UTC")}[f.dataType.simpleString()])
                            for f in schemas.TABLES[name].fields])
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, f"{name}.parquet"))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(reqs=request_rows, stored=stored_rows)
def test_generated_inboxes_match_the_sequential_model(spark, reqs, stored):
    folder = tempfile.mkdtemp(prefix="stratus-prop-")
    write_tables(folder, reqs, stored)
    store = Store(spark, folder + "/store", seed=folder)
    out = load_daily_requests(store, *[read_table(spark, folder, n) for n in ("requests", "responses", "cities")])
    got = {r.request_seq: (r.status, r.rows_loaded, r.error_message) for r in out.collect()}
    expected = model.daily_outcomes(folder)
    assert set(got) == set(expected)
    for seq, (status, loaded, msg) in expected.items():
        assert got[seq][:2] == (status, loaded), (seq, got[seq], expected[seq], reqs, stored)
        if msg is not None or status == "SKIPPED":
            assert got[seq][2] == msg, (seq, got[seq], expected[seq])
