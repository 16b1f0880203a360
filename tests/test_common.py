"""Distributed running sums equal a plain cumulative sum, whatever the number of ranges."""

from __future__ import annotations

import random

import pytest

from stratus.operators.common import key_range, range_starts, running_sums, stable_uuid


@pytest.mark.parametrize("ranges", [1, 3, 64, 4096])
def test_running_sums_match_cumulative_sum(spark, ranges):
    rng = random.Random(7)
    keys = rng.sample(range(-5000, 100000), 2000)
    rows = [(k, rng.choice([0, 1, 2]), rng.choice([0, 1])) for k in keys]
    df = spark.createDataFrame(rows, "k long, a long, b long").repartition(7)
    got = {r.k: (r.cum_a, r.cum_b) for r in running_sums(df, "k", ["a", "b"], ranges=ranges).collect()}
    acc_a = acc_b = 0
    for k, a, b in sorted(rows):
        acc_a += a
        acc_b += b
        assert got[k] == (acc_a, acc_b)


def test_far_off_keys_leave_the_key_ranges_even(spark):
    df = spark.range(20000).selectExpr("id as k").union(spark.sql("select bigint(1) << 60 union all select -(bigint(1) << 60)"))
    starts = df.agg(range_starts("k", 16)).first()[0]
    sizes = [r["count"] for r in df.groupBy(key_range("k", starts)).count().collect()]
    assert len(sizes) == 16 and max(sizes) < 1.2 * 20000 / 16


def test_running_sums_of_empty_input(spark):
    df = spark.createDataFrame([], "k long, a long")
    assert running_sums(df, "k", ["a"]).count() == 0


def test_stable_uuid_is_repeatable_and_distinct(spark):
    from pyspark.sql import functions as F

    df = spark.range(1000).select(stable_uuid(F.lit("request"), F.col("id")).alias("u"))
    first = [r.u for r in df.collect()]
    again = [r.u for r in df.collect()]
    assert first == again and len(set(first)) == 1000
    assert all(len(u) == 36 and u.count("-") == 4 for u in first)
