"""Every query with reference SQL returns exactly what the SQL returns, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from stratus import queries
from stratus.oracle import ORACLE_SQL
from tests.conftest import assert_same_rows, duckdb_rows, sf, spark_rows

ORDERED = {"daily_weather_summary", "monthly_weather_summary", "latest_runs", "latest_quality_results",
           "latest_raw_events", "latest_observations", "retry_failed_requests"}
# Ordered only on a prefix of columns: compare as sets.
PARTLY_ORDERED = {"daily_weather_summary"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, name, folder):
    path = sf(folder)
    actual = spark_rows(getattr(queries, name)(spark, path))
    expected = duckdb_rows(path, ORACLE_SQL[name])
    ordered = name in ORDERED and name not in PARTLY_ORDERED
    assert_same_rows(actual, expected, ordered=ordered)
