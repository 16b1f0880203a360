"""Named jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input and stored tables as ``<name>.parquet``. Jobs that write (loads,
backfills, exports, rewrites) never touch that folder: they write into a fresh run folder
under the session's shared work folder (``spark.checkpoint.dir``), reading the tables in
``folder`` as the store's earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import audit, climate, intake, planning, plausibility, quality, responses, sketches, views
from stratus.plans import backfill as backfill_plan
from stratus.plans import corrections
from stratus.plans import load as load_plan
from stratus.plans import rewrite
from stratus.session import new_run_dir
from stratus.sources.tables import Store, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _store(spark: SparkSession, folder: str, label: str) -> Store:
    return Store(spark, new_run_dir(spark, label) + "/store", seed=folder)


# -- intake ------------------------------------------------------------------------------
def resolve_requested_dates(spark, folder):
    return intake.resolve_requested_dates(_t(spark, folder, "requests")).select("request_seq", "requested_date")


def request_intake_validation(spark, folder):
    return rewrite.quarantine_invalid_requests(
        _store(spark, folder, "intake"), _t(spark, folder, "requests"), _t(spark, folder, "cities"))


def attach_city_coordinates(spark, folder):
    out = intake.attach_city_coordinates(_t(spark, folder, "requests"), _t(spark, folder, "cities"))
    return out.select("request_seq", "city", "latitude", "longitude", "timezone", "known")


def build_request_urls(spark, folder):
    return intake.build_request_urls(_t(spark, folder, "requests"), _t(spark, folder, "cities"))


def backfill_date_spine(spark, folder):
    return intake.backfill_date_spine(_t(spark, folder, "ranges"))


def duplicate_request_report(spark, folder):
    return intake.duplicate_request_report(_t(spark, folder, "requests"))


def skip_known_keys_before_fetch(spark, folder):
    return intake.skip_known_keys_before_fetch(_t(spark, folder, "requests"), _t(spark, folder, "weather_observations"))


def plan_backfill_fetches(spark, folder):
    return planning.plan_backfill_fetches(*[_t(spark, folder, n) for n in ("ranges", "cities", "weather_observations")])


# -- responses ---------------------------------------------------------------------------
def match_recorded_responses(spark, folder):
    return responses.match_recorded_responses(_t(spark, folder, "requests"), _t(spark, folder, "responses"))


def parse_daily_payload(spark, folder):
    return responses.parse_daily_payload(_t(spark, folder, "responses"))


def decode_weather_codes(spark, folder):
    return rewrite.decode_weather_codes(_t(spark, folder, "weather_observations"))


# -- loads -------------------------------------------------------------------------------
def daily_weather_load(spark, folder):
    return load_plan.load_daily_requests(
        _store(spark, folder, "daily-load"), _t(spark, folder, "requests"), _t(spark, folder, "responses"),
        _t(spark, folder, "cities"))


def load_and_publish(spark, folder):
    from stratus.plans.publish import load_and_publish

    return load_and_publish(
        _store(spark, folder, "publish"), _t(spark, folder, "requests"), _t(spark, folder, "responses"),
        _t(spark, folder, "cities"))


def publish_with_pending_days(spark, folder):
    from stratus.plans.publish import publish_with_pending_days

    return publish_with_pending_days(
        _store(spark, folder, "pending-days"), _t(spark, folder, "requests"), _t(spark, folder, "responses"),
        _t(spark, folder, "cities"))


def compact_stored_tables(spark, folder):
    from stratus.plans.compact import compact_stored_tables

    return compact_stored_tables(_store(spark, folder, "compaction"))


def weather_backfill(spark, folder):
    return backfill_plan.run_backfill(
        _store(spark, folder, "backfill"), _t(spark, folder, "ranges"), _t(spark, folder, "responses"),
        _t(spark, folder, "cities"))


def raw_event_landing(spark, folder):
    return rewrite.land_raw_events(
        _store(spark, folder, "raw-landing"), _t(spark, folder, "requests"), _t(spark, folder, "responses"),
        _t(spark, folder, "cities"))


def insert_new_observations(spark, folder):
    return rewrite.insert_new_observations(
        _store(spark, folder, "insert"), _t(spark, folder, "requests"), _t(spark, folder, "responses"),
        _t(spark, folder, "cities"))


def upsert_observations(spark, folder):
    return rewrite.upsert_observations(
        _store(spark, folder, "upsert"), _t(spark, folder, "requests"), _t(spark, folder, "responses"),
        _t(spark, folder, "cities"))


def rebuild_observations_from_raw(spark, folder):
    return rewrite.rebuild_observations_from_raw(
        _store(spark, folder, "rebuild"), _t(spark, folder, "raw_weather_events"))


def enforce_observation_constraints(spark, folder):
    return rewrite.enforce_observation_constraints(
        _store(spark, folder, "constraints"), _t(spark, folder, "weather_observations"))


def enforce_log_constraints(spark, folder):
    return rewrite.enforce_log_constraints(_store(spark, folder, "log-constraints"))


def repair_curated_table(spark, folder):
    return rewrite.repair_curated_table(_store(spark, folder, "repair"))


def undo_bad_load(spark, folder):
    return corrections.undo_load(_store(spark, folder, "undo"), _t(spark, folder, "load_runs"))


def monthly_summary_corrections(spark, folder):
    return corrections.correct_monthly_summary(_store(spark, folder, "corrections"))


def observation_version_history(spark, folder):
    return corrections.keep_version_history(_store(spark, folder, "versions"))


def raw_event_dedup(spark, folder):
    return rewrite.raw_event_dedup(_store(spark, folder, "raw-dedup"))


def curated_csv_export(spark, folder):
    from stratus.sources.csv import export_curated

    out_dir = new_run_dir(spark, "csv-export")
    return export_curated(spark, _t(spark, folder, "weather_observations"), out_dir)


def retry_failed_requests(spark, folder):
    return rewrite.retry_failed_requests(
        _store(spark, folder, "retry"), _t(spark, folder, "pipeline_runs"), _t(spark, folder, "weather_observations"),
        _t(spark, folder, "requests"))


# -- quality -----------------------------------------------------------------------------
def store_quality_checks(spark, folder):
    return quality.store_quality_checks(_t(spark, folder, "weather_observations"))


def high_temperature_not_null(spark, folder):
    return quality.single_rule(_t(spark, folder, "weather_observations"), quality.R_HIGH)


def low_temperature_not_null(spark, folder):
    return quality.single_rule(_t(spark, folder, "weather_observations"), quality.R_LOW)


def low_temp_below_high_temp(spark, folder):
    return quality.single_rule(_t(spark, folder, "weather_observations"), quality.R_ORDER)


def precipitation_not_negative(spark, folder):
    return quality.single_rule(_t(spark, folder, "weather_observations"), quality.R_PRECIP)


def no_duplicate_observations(spark, folder):
    return quality.single_rule(_t(spark, folder, "weather_observations"), quality.R_DUP)


def batch_scope_quality_checks(spark, folder):
    return quality.batch_scope_quality_checks(_t(spark, folder, "weather_observations"))


def quality_violation_rows(spark, folder):
    return rewrite.quarantine_violations(_store(spark, folder, "quarantine"), _t(spark, folder, "weather_observations"))


def quality_failure_summary(spark, folder):
    return quality.quality_failure_summary(_t(spark, folder, "data_quality_results"))


def sticky_failure_onset(spark, folder):
    return quality.sticky_failure_onset(_t(spark, folder, "data_quality_results"))


def run_quality_consistency(spark, folder):
    return quality.run_quality_consistency(_t(spark, folder, "pipeline_runs"), _t(spark, folder, "data_quality_results"))


# -- views and inspection ----------------------------------------------------------------
def daily_weather_summary(spark, folder):
    return views.daily_weather_summary(_t(spark, folder, "weather_observations"))


def monthly_weather_summary(spark, folder):
    return views.monthly_weather_summary(_t(spark, folder, "weather_observations"))


def city_weather_dimension(spark, folder):
    return views.city_weather_dimension(_t(spark, folder, "weather_observations"))


def latest_runs(spark, folder):
    return views.latest_runs(_t(spark, folder, "pipeline_runs"))


def latest_observations(spark, folder):
    return views.latest_observations(_t(spark, folder, "weather_observations"))


def latest_quality_results(spark, folder):
    return views.latest_quality_results(_t(spark, folder, "data_quality_results"))


def latest_raw_events(spark, folder):
    return views.latest_raw_events(_t(spark, folder, "raw_weather_events"))


# -- audits ------------------------------------------------------------------------------
def run_status_report(spark, folder):
    return audit.run_status_report(_t(spark, folder, "pipeline_runs"))


def run_error_breakdown(spark, folder):
    return audit.run_error_breakdown(_t(spark, folder, "pipeline_runs"))


def city_run_summary(spark, folder):
    return audit.city_run_summary(_t(spark, folder, "pipeline_runs"))


def batch_link_audit(spark, folder):
    return audit.batch_link_audit(*[_t(spark, folder, n) for n in (
        "pipeline_runs", "raw_weather_events", "weather_observations", "data_quality_results")])


def late_arrival_profile(spark, folder):
    return audit.late_arrival_profile(_t(spark, folder, "raw_weather_events"))


def observation_lineage_trace(spark, folder):
    return audit.observation_lineage_trace(*[_t(spark, folder, n) for n in (
        "weather_observations", "pipeline_runs", "raw_weather_events", "data_quality_results")])


def raw_curated_reconciliation(spark, folder):
    return audit.raw_curated_reconciliation(_t(spark, folder, "weather_observations"),
                                            _t(spark, folder, "raw_weather_events"))


def payload_key_drift(spark, folder):
    return audit.payload_key_drift(_t(spark, folder, "raw_weather_events"))


def repeated_observation_keys(spark, folder):
    return audit.repeated_observation_keys(_t(spark, folder, "weather_observations"))


def interrupted_run_recovery(spark, folder):
    return audit.interrupted_run_recovery(*[_t(spark, folder, n) for n in (
        "pipeline_runs", "raw_weather_events", "weather_observations", "data_quality_results")])


def wasted_fetch_report(spark, folder):
    return audit.wasted_fetch_report(_t(spark, folder, "requests"), _t(spark, folder, "weather_observations"))


def payload_defect_profile(spark, folder):
    return audit.payload_defect_profile(_t(spark, folder, "raw_weather_events"))


def source_priority_merge(spark, folder):
    return rewrite.source_priority_merge(_t(spark, folder, "weather_observations"))


def city_coverage_calendar(spark, folder):
    return audit.city_coverage_calendar(*[_t(spark, folder, n) for n in ("ranges", "weather_observations", "pipeline_runs")])


def temperature_revisions_by_age(spark, folder):
    return audit.temperature_revisions_by_age(_t(spark, folder, "raw_weather_events"))


def load_throughput_report(spark, folder):
    return audit.load_throughput_report(_t(spark, folder, "load_runs"), _t(spark, folder, "pipeline_runs"))


def fetch_attempt_profile(spark, folder):
    return audit.fetch_attempt_profile(_t(spark, folder, "responses"), _t(spark, folder, "fetch_timings"))


# -- climate analytics -------------------------------------------------------------------
def rolling_7day_temperature(spark, folder):
    return climate.rolling_7day_temperature(_t(spark, folder, "weather_observations"))


def daily_temperature_anomaly(spark, folder):
    return climate.daily_temperature_anomaly(_t(spark, folder, "weather_observations"))


def missing_observation_days(spark, folder):
    return climate.missing_observation_days(_t(spark, folder, "weather_observations"))


def missing_day_interpolation(spark, folder):
    return climate.missing_day_interpolation(_t(spark, folder, "weather_observations"))


def month_completeness(spark, folder):
    return climate.month_completeness(_t(spark, folder, "weather_observations"))


def record_day_per_city(spark, folder):
    return climate.record_day_per_city(_t(spark, folder, "weather_observations"))


def weather_condition_frequency(spark, folder):
    return climate.weather_condition_frequency(_t(spark, folder, "weather_observations"))


def year_over_year_monthly(spark, folder):
    return climate.year_over_year_monthly(_t(spark, folder, "weather_observations"))


def nearby_city_temperatures(spark, folder):
    return plausibility.nearby_city_temperatures(_t(spark, folder, "cities"), _t(spark, folder, "weather_observations"))


def city_temperature_shifts(spark, folder):
    return plausibility.city_temperature_shifts(_t(spark, folder, "weather_observations"))


# -- sketches ----------------------------------------------------------------------------
def approx_distinct_cities_per_day(spark, folder):
    return sketches.approx_distinct_cities_per_day(_t(spark, folder, "requests"))


def high_temperature_quantiles(spark, folder):
    return sketches.high_temperature_quantiles(_t(spark, folder, "weather_observations"))


def request_city_heavy_hitters(spark, folder):
    return sketches.request_city_heavy_hitters(_t(spark, folder, "requests"))


def run_duration_percentiles(spark, folder):
    return sketches.run_duration_percentiles(_t(spark, folder, "pipeline_runs"))


# -- streaming ---------------------------------------------------------------------------
def incremental_request_load(spark, folder):
    from stratus.streaming import jobs
    from stratus.streaming.sources import table_stream

    run = new_run_dir(spark, "incremental-load")
    store = Store(spark, run + "/store", seed=folder)
    jobs.incremental_request_load(store, table_stream(spark, folder, "requests"),
                                  _t(spark, folder, "responses"), _t(spark, folder, "cities"), run + "/checkpoint")
    return jobs.load_outcomes(store)


def streaming_raw_landing(spark, folder):
    from stratus.streaming import jobs
    from stratus.streaming.sources import table_stream

    run = new_run_dir(spark, "raw-landing-stream")
    store = Store(spark, run + "/store", seed=folder)
    jobs.streaming_raw_landing(store, table_stream(spark, folder, "responses"),
                               _t(spark, folder, "requests"), _t(spark, folder, "cities"), run + "/checkpoint")
    return jobs.landed_raw_events(store)


def streaming_monthly_summary(spark, folder):
    from stratus.streaming import jobs
    from stratus.streaming.sources import table_stream

    run = new_run_dir(spark, "monthly-stream")
    jobs.streaming_monthly_summary(table_stream(spark, folder, "weather_observations"),
                                   run + "/checkpoint", run + "/sink")
    return jobs.monthly_summary_view(spark, run + "/sink")


def streaming_run_monitor(spark, folder):
    from stratus.streaming import jobs
    from stratus.streaming.sources import table_stream

    run = new_run_dir(spark, "run-monitor-stream")
    jobs.streaming_run_monitor(table_stream(spark, folder, "pipeline_runs"),
                               run + "/checkpoint", run + "/sink")
    return jobs.run_monitor_view(spark, run + "/sink")


# -- learning ----------------------------------------------------------------------------
def next_day_high_forecast(spark, folder):
    from stratus.operators import learning

    return learning.next_day_high_forecast(_t(spark, folder, "weather_observations"))


def null_response_risk(spark, folder):
    from stratus.operators import learning

    return learning.null_response_risk(_t(spark, folder, "requests"), _t(spark, folder, "responses"),
                                       _t(spark, folder, "cities"))


def city_climate_clusters(spark, folder):
    from stratus.operators import learning

    return learning.city_climate_clusters(_t(spark, folder, "weather_observations"))
