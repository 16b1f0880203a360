"""Plan checks: read-only queries keep all work in the JVM and never funnel rows into one partition."""

from __future__ import annotations

import pytest

from stratus import queries
from tests.conftest import sf

READ_ONLY = [
    "resolve_requested_dates", "attach_city_coordinates", "build_request_urls", "backfill_date_spine",
    "duplicate_request_report", "skip_known_keys_before_fetch", "match_recorded_responses", "parse_daily_payload",
    "decode_weather_codes", "batch_scope_quality_checks", "quality_failure_summary", "sticky_failure_onset",
    "run_quality_consistency", "daily_weather_summary", "monthly_weather_summary", "city_weather_dimension",
    "run_status_report", "run_error_breakdown", "city_run_summary", "batch_link_audit", "late_arrival_profile",
    "observation_lineage_trace", "raw_curated_reconciliation", "payload_key_drift", "repeated_observation_keys",
    "interrupted_run_recovery", "source_priority_merge", "rolling_7day_temperature", "daily_temperature_anomaly",
    "missing_observation_days", "missing_day_interpolation", "month_completeness", "record_day_per_city",
    "weather_condition_frequency", "year_over_year_monthly", "approx_distinct_cities_per_day",
    "high_temperature_quantiles", "run_duration_percentiles", "wasted_fetch_report", "payload_defect_profile",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_and_no_cross_join(spark, name):
    plan = getattr(queries, name)(spark, sf("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]
    # A window over a single partition would put every row in one task.
    for line in plan.splitlines():
        if "Exchange SinglePartition" in line:
            assert "Window" not in plan, plan


def test_pairs_of_nearby_cities_are_added_up_before_any_shuffle(spark):
    plan = queries.nearby_city_temperatures(spark, sf("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("ASIN")]
