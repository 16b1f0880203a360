"""Registry of reference SQL: query name -> DuckDB SQL stating what that query returns.

Each statement reads the tables registered as views under their own names. Queries whose
result is approximate, learned, or written (loads, exports) are tested in other ways.
"""

from stratus.operators import audit, climate, curate, intake, planning, plausibility, quality, responses, views

ORACLE_SQL: dict[str, str] = {
    "resolve_requested_dates": intake.RESOLVE_REQUESTED_DATES_SQL,
    "attach_city_coordinates": intake.ATTACH_CITY_COORDINATES_SQL,
    "request_intake_validation": intake.REQUEST_INTAKE_VALIDATION_SQL,
    "backfill_date_spine": intake.BACKFILL_DATE_SPINE_SQL,
    "plan_backfill_fetches": planning.PLAN_BACKFILL_FETCHES_SQL,
    "nearby_city_temperatures": plausibility.NEARBY_CITY_TEMPERATURES_SQL,
    "duplicate_request_report": intake.DUPLICATE_REQUEST_REPORT_SQL,
    "skip_known_keys_before_fetch": intake.SKIP_KNOWN_KEYS_BEFORE_FETCH_SQL,
    "match_recorded_responses": responses.MATCH_RECORDED_RESPONSES_SQL,
    "decode_weather_codes": curate.DECODE_WEATHER_CODES_SQL,
    "source_priority_merge": curate.SOURCE_PRIORITY_MERGE_SQL,
    "enforce_observation_constraints": curate.ENFORCE_OBSERVATION_CONSTRAINTS_SQL,
    "store_quality_checks": quality.STORE_QUALITY_CHECKS_SQL,
    "high_temperature_not_null": quality.HIGH_TEMPERATURE_NOT_NULL_SQL,
    "low_temperature_not_null": quality.LOW_TEMPERATURE_NOT_NULL_SQL,
    "low_temp_below_high_temp": quality.LOW_TEMP_BELOW_HIGH_TEMP_SQL,
    "precipitation_not_negative": quality.PRECIPITATION_NOT_NEGATIVE_SQL,
    "no_duplicate_observations": quality.NO_DUPLICATE_OBSERVATIONS_SQL,
    "batch_scope_quality_checks": quality.BATCH_SCOPE_QUALITY_CHECKS_SQL,
    "quality_failure_summary": quality.QUALITY_FAILURE_SUMMARY_SQL,
    "sticky_failure_onset": quality.STICKY_FAILURE_ONSET_SQL,
    "run_quality_consistency": quality.RUN_QUALITY_CONSISTENCY_SQL,
    "quality_violation_rows": quality.QUALITY_VIOLATION_ROWS_SQL,
    "daily_weather_summary": views.DAILY_WEATHER_SUMMARY_SQL,
    "monthly_weather_summary": views.MONTHLY_WEATHER_SUMMARY_SQL,
    "city_weather_dimension": views.CITY_WEATHER_DIMENSION_SQL,
    "latest_runs": views.LATEST_RUNS_SQL,
    "latest_observations": views.LATEST_OBSERVATIONS_SQL,
    "latest_quality_results": views.LATEST_QUALITY_RESULTS_SQL,
    "latest_raw_events": views.LATEST_RAW_EVENTS_SQL,
    "run_status_report": audit.RUN_STATUS_REPORT_SQL,
    "run_error_breakdown": audit.RUN_ERROR_BREAKDOWN_SQL,
    "city_run_summary": audit.CITY_RUN_SUMMARY_SQL,
    "retry_failed_requests": audit.RETRY_FAILED_REQUESTS_SQL,
    "batch_link_audit": audit.BATCH_LINK_AUDIT_SQL,
    "late_arrival_profile": audit.LATE_ARRIVAL_PROFILE_SQL,
    "observation_lineage_trace": audit.OBSERVATION_LINEAGE_TRACE_SQL,
    "repeated_observation_keys": audit.REPEATED_OBSERVATION_KEYS_SQL,
    "raw_event_dedup": audit.RAW_EVENT_DEDUP_SQL,
    "interrupted_run_recovery": audit.INTERRUPTED_RUN_RECOVERY_SQL,
    "wasted_fetch_report": audit.WASTED_FETCH_REPORT_SQL,
    "city_coverage_calendar": audit.CITY_COVERAGE_CALENDAR_SQL,
    "load_throughput_report": audit.LOAD_THROUGHPUT_REPORT_SQL,
    "fetch_attempt_profile": audit.FETCH_ATTEMPT_PROFILE_SQL,
    "rolling_7day_temperature": climate.ROLLING_7DAY_TEMPERATURE_SQL,
    "daily_temperature_anomaly": climate.DAILY_TEMPERATURE_ANOMALY_SQL,
    "missing_observation_days": climate.MISSING_OBSERVATION_DAYS_SQL,
    "missing_day_interpolation": climate.MISSING_DAY_INTERPOLATION_SQL,
    "month_completeness": climate.MONTH_COMPLETENESS_SQL,
    "record_day_per_city": climate.RECORD_DAY_PER_CITY_SQL,
    "weather_condition_frequency": climate.WEATHER_CONDITION_FREQUENCY_SQL,
    "year_over_year_monthly": climate.YEAR_OVER_YEAR_MONTHLY_SQL,
}
