"""Column functions: exact half-away-from-zero rounding, date validity, code labels."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratus.functions.codes import describe_weather_code
from stratus.functions.dates import resolve_today, utc_date, valid_iso_date
from stratus.functions.rounding import dec6, mean_midpoint, round_dec


def _expected_mean(pairs):
    total = sum(Decimal(str(h)).quantize(Decimal("0.000001")) + Decimal(str(lo)).quantize(Decimal("0.000001"))
                for h, lo in pairs)
    return float((total / (2 * len(pairs))).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


temps = st.floats(min_value=-80, max_value=130, allow_nan=False).map(lambda x: round(x, 2))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(temps, temps), min_size=1, max_size=40))
def test_mean_midpoint_rounds_exactly(spark, pairs):
    df = spark.createDataFrame(pairs, "h double, l double")
    got = df.agg(mean_midpoint(F.sum(dec6(F.col("h")) + dec6(F.col("l"))), F.count("*"))).first()[0]
    assert got == _expected_mean(pairs)


def test_rounding_ties_go_away_from_zero(spark):
    df = spark.createDataFrame([(85.05,), (-85.05,), (0.25,), (-0.25,), (1.0005,)], "x double")
    got = [r[0] for r in df.select(round_dec(dec6(F.col("x")), 1)).collect()]
    assert got[:4] == [85.1, -85.1, 0.3, -0.3]
    assert df.select(round_dec(dec6(F.col("x")), 3)).collect()[4][0] == 1.001


def test_valid_iso_dates(spark):
    texts = ["2024-02-29", "2023-02-29", "2026-9-3", " 2026-01-01", "2026/08/14", "", "today", "2026-13-01",
             "2026-06-10", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(valid_iso_date(F.col("t"))).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None, None, dt.date(2026, 6, 10), None]


def test_today_resolves_to_utc_day_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("today", dt.datetime(2026, 7, 1, 2, 30, tzinfo=dt.timezone.utc)),
                                    ("Today", dt.datetime(2026, 7, 1, 2, 30, tzinfo=dt.timezone.utc))],
                                   "d string, ts timestamp")
        got = [r[0] for r in df.select(resolve_today(F.col("d"), F.col("ts"))).collect()]
        assert got == ["2026-07-01", "Today"]
        assert df.select(utc_date(F.col("ts"))).first()[0] == dt.date(2026, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_weather_code_labels(spark):
    df = spark.createDataFrame([(0,), (81,), (99,), (56,), (None,), (-1,)], "c int")
    got = [r[0] for r in df.select(describe_weather_code(F.col("c"))).collect()]
    assert got == ["Clear sky", "Moderate rain showers", "Thunderstorm with heavy hail",
                   "Unknown weather code: 56", "Unknown weather code: None", "Unknown weather code: -1"]
