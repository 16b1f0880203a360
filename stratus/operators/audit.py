"""Audits of the stored tables: run reports, batch links, lineage, raw-data profiles, recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import sql_snippets as _s
from stratus.functions.dates import utc_date, valid_iso_date
from stratus.operators.common import lookup_join, spread
from stratus.operators.responses import raw_payload_fields, with_usable


def run_status_report(runs: DataFrame) -> DataFrame:
    """Runs per UTC start day, run type and status, with rows loaded (null as 0)."""
    return runs.groupBy(utc_date(F.col("started_at")).alias("run_date"), "run_type", "status").agg(
        F.count("*").alias("runs"), F.sum(F.coalesce(F.col("rows_loaded"), F.lit(0))).cast("long").alias("rows_loaded")
    )


def run_error_breakdown(runs: DataFrame) -> DataFrame:
    """Failed runs grouped by exact error message: how many, how widely, first and last seen."""
    failed = runs.filter((F.col("status") == schemas.FAILED) & F.col("error_message").isNotNull())
    return failed.groupBy("error_message").agg(
        F.count("*").alias("runs"),
        F.count_distinct("city").alias("cities"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    ).withColumn("quality", F.col("error_message").startswith(schemas.QUALITY_PREFIX))


def city_run_summary(runs: DataFrame) -> DataFrame:
    """Per city: runs, loaded, and counts per final status, with the latest start."""
    st = F.col("status")
    return runs.groupBy("city").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("rows_loaded") == 1).alias("loaded"),
        F.count_if(st == schemas.SUCCESS).alias("succeeded"),
        F.count_if(st == schemas.SKIPPED).alias("skipped"),
        F.count_if(st == schemas.FAILED).alias("failed"),
        F.count_if(st == schemas.RUNNING).alias("running"),
        F.max("started_at").alias("last_started_at"),
    )


def retry_failed_requests(runs: DataFrame, obs: DataFrame, source: str = schemas.SOURCE,
                          ordered: bool = True) -> DataFrame:
    """City-days whose runs failed hard (not a quality failure) and that are still not stored."""
    hard = runs.filter(
        (F.col("status") == schemas.FAILED)
        & ~F.coalesce(F.col("error_message").startswith(schemas.QUALITY_PREFIX), F.lit(False))
    ).withColumn("day", valid_iso_date(F.col("requested_date"))).filter(F.col("day").isNotNull())
    stored = obs.filter(F.col("source") == source).select("city", F.col("observation_date").alias("day")).distinct()
    pending = hard.join(stored, ["city", "day"], "left_anti")
    out = pending.groupBy("city", F.col("day").alias("requested_date")).agg(
        F.count("*").alias("failed_runs"),
        F.max("started_at").alias("last_failed_at"),
        F.max_by("error_message", F.struct("started_at", "batch_id")).alias("last_error"),
    )
    return out.orderBy(F.col("last_failed_at").desc(), "city", "requested_date") if ordered else out


def retries_as_requests(retries: DataFrame, first_seq: int, submitted_at=None) -> DataFrame:
    """The re-run list as new inbox requests (run_type ``retry``), newest failure first.

    ``request_seq`` values start at ``first_seq`` and increase in list order (with gaps): the
    sort is range-partitioned and ids grow with partition and position, so no single task
    numbers the whole list. Materialise the result once, since ids follow the partitioning.
    """
    ts = submitted_at if submitted_at is not None else F.date_trunc("second", F.current_timestamp())
    ordered = retries.orderBy(F.col("last_failed_at").desc(), "city", "requested_date")
    return ordered.select(
        (F.lit(first_seq).cast("long") + F.monotonically_increasing_id()).alias("request_seq"),
        F.lit(None).cast("string").alias("batch_id"),
        F.lit("retry").alias("run_type"),
        "city",
        F.date_format("requested_date", "yyyy-MM-dd").alias("requested_date"),
        ts.cast("timestamp").alias("submitted_at"),
    )


def batch_link_audit(runs: DataFrame, raw: DataFrame, obs: DataFrame, results: DataFrame) -> DataFrame:
    """Every batch id in any stored table, where it appears, and whether its links are broken."""
    f, t = F.lit(False), F.lit(True)
    r = runs.select("batch_id", t.alias("in_runs"), f.alias("in_raw"), f.alias("in_observations"),
                    f.alias("in_quality"), "status", "rows_loaded")
    def present(df: DataFrame, flag: str) -> DataFrame:
        return df.select(
            "batch_id", *[(t if c == flag else f).alias(c) for c in ["in_runs", "in_raw", "in_observations",
                                                                      "in_quality"]],
            F.lit(None).cast("string").alias("status"), F.lit(None).cast("long").alias("rows_loaded"))
    union = r.unionByName(present(raw, "in_raw")).unionByName(present(obs, "in_observations")).unionByName(
        present(results, "in_quality"))
    out = union.groupBy("batch_id").agg(
        *[F.max(c).alias(c) for c in ["in_runs", "in_raw", "in_observations", "in_quality"]],
        F.max("status").alias("status"), F.max("rows_loaded").alias("rows_loaded"),
    )
    loaded = F.coalesce(F.col("rows_loaded") == 1, F.lit(False))
    broken = (~F.col("in_runs")) | (loaded & (~F.col("in_observations") | ~F.col("in_quality"))) | (
        F.col("in_observations") & ~loaded)
    return out.withColumn("broken", broken)


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Raw events by days between the requested day and the UTC day of ingestion."""
    # Distinct counts make stored copies of a raw event count once without a de-duplication pass.
    distinct = raw
    day = valid_iso_date(F.col("requested_date"))
    lag = F.datediff(utc_date(F.col("ingestion_timestamp")), day)
    return distinct.filter(day.isNotNull()).groupBy(lag.cast("int").alias("lag_days")).agg(
        F.count_distinct("raw_event_id").alias("raw_events"), F.count_distinct("city").alias("cities")
    )


def observation_lineage_trace(obs: DataFrame, runs: DataFrame, raw: DataFrame, results: DataFrame) -> DataFrame:
    """Each curated (key, batch) traced to its run, its raw events and its failed checks."""
    rows = obs.select("city", "source", "observation_date", "batch_id").distinct()
    run = runs.select("batch_id", F.col("status").alias("run_status"), F.col("started_at").alias("run_started_at"))
    raw_n = raw.groupBy("batch_id").agg(F.count_distinct("raw_event_id").alias("raw_events"))
    failed = results.filter(F.col("status") == schemas.FAIL).groupBy("batch_id").agg(
        F.count_distinct("check_name").alias("failed_checks"))
    out = rows.join(run, "batch_id", "left").join(raw_n, "batch_id", "left").join(failed, "batch_id", "left")
    return out.select(
        "city", "source", "observation_date", "batch_id", "run_status", "run_started_at",
        F.coalesce("raw_events", F.lit(0)).alias("raw_events"),
        F.coalesce("failed_checks", F.lit(0)).alias("failed_checks"),
    )


def raw_curated_reconciliation(obs: DataFrame, raw: DataFrame) -> DataFrame:
    """Does each curated row still agree with the first raw payload of the batch that loaded it?"""
    cols = ["city", "source", "observation_date", "high_temperature_f", "low_temperature_f",
            "precipitation_inches", "weather_condition", "weather_code", "batch_id"]
    rows = obs.select(*cols).distinct()
    # Parse first: what is shuffled to find the first event of a batch holds no payload.
    fields = ["raw_event_id", "fault", "observation_date", "high_temperature_f", "low_temperature_f",
              "precipitation_inches", "weather_code"]
    first_raw = raw_payload_fields(spread(raw.select("batch_id", "raw_event_id", "raw_payload"))).groupBy("batch_id").agg(
        F.min_by(F.struct(*fields), "raw_event_id").alias("r")).select("batch_id", "r.*")
    parsed = first_raw.select(
        "batch_id", "raw_event_id", "fault",
        F.col("observation_date").alias("p_date"), F.col("high_temperature_f").alias("p_high"),
        F.col("low_temperature_f").alias("p_low"), F.col("precipitation_inches").alias("p_precip"),
        F.col("weather_code").alias("p_code"),
    )
    out = rows.join(parsed, "batch_id", "inner")
    same = (
        F.col("fault").isNull()
        & F.col("p_date").eqNullSafe(F.col("observation_date"))
        & F.col("p_high").eqNullSafe(F.col("high_temperature_f"))
        & F.col("p_low").eqNullSafe(F.col("low_temperature_f"))
        & F.col("p_precip").eqNullSafe(F.col("precipitation_inches"))
        & F.col("p_code").eqNullSafe(F.col("weather_code"))
    )
    return out.select(
        "city", "source", "observation_date", "batch_id", "high_temperature_f", "low_temperature_f",
        "precipitation_inches", "weather_code", "raw_event_id", same.alias("matches"),
    )


def _count_events(events: DataFrame, keys: list[str]) -> DataFrame:
    """Raw events by the entries of their array ``found``; stored copies of an event count once.

    One narrow row per event is shuffled, and counting its entries needs only partial sums after that.
    """
    once = events.groupBy("raw_event_id").agg(
        F.any_value("found").alias("found"), F.any_value("ingestion_timestamp").alias("seen_at"))
    return once.select("seen_at", F.inline("found")).groupBy(*keys).agg(
        F.count("*").alias("raw_events"), F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))


def payload_key_drift(raw: DataFrame) -> DataFrame:
    """Member names of raw payloads (and of payload.daily) with counts and first/last sighting."""
    envelope = spread(raw.select("raw_event_id", "ingestion_timestamp", "raw_payload")).select(
        "raw_event_id", "ingestion_timestamp", F.try_parse_json(F.col("raw_payload")).alias("v"))

    def members(level: str, path: str):
        # Casting to a map succeeds only for JSON objects, so non-objects contribute no members.
        names = F.map_keys(F.try_variant_get(F.col("v"), path, "map<string,variant>"))
        return F.transform(F.coalesce(names, F.array().cast("array<string>")),
                           lambda name: F.struct(F.lit(level).alias("level"), name.alias("member")))

    found = F.concat(members("payload", "$.payload"), members("daily", "$.payload.daily"))
    return _count_events(envelope.select("raw_event_id", "ingestion_timestamp", found.alias("found")), ["level", "member"])


def repeated_observation_keys(obs: DataFrame) -> DataFrame:
    """Curated keys stored more than once, with rows, distinct versions and batch ids."""
    all_cols = [f.name for f in schemas.WEATHER_OBSERVATIONS.fields]
    versions = obs.groupBy(*all_cols).agg(F.count("*").alias("copies"))
    per_key = versions.groupBy(*schemas.OBS_KEY).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("versions"), F.count_distinct("batch_id").alias("batch_ids")
    )
    return per_key.filter(F.col("rows") > 1)


def raw_event_dedup(raw: DataFrame) -> DataFrame:
    """One row per raw event id, with the number of stored copies."""
    return raw.groupBy("raw_event_id").agg(
        F.any_value("batch_id").alias("batch_id"), F.any_value("city").alias("city"),
        F.any_value("requested_date").alias("requested_date"),
        F.any_value("ingestion_timestamp").alias("ingestion_timestamp"),
        F.count("*").alias("copies"),
    )


def dedup_raw_events(raw: DataFrame, repeated: DataFrame) -> DataFrame:
    """The raw table with each raw event once (copies share one raw_event_id and are identical).

    ``repeated`` holds the ids stored more than once. Only their rows are compared; all others pass through.
    """
    copies = lookup_join(raw, repeated, "raw_event_id", "left_semi").dropDuplicates(["raw_event_id"])
    return lookup_join(raw, repeated, "raw_event_id", "left_anti").unionByName(copies)


def interrupted_run_recovery(runs: DataFrame, raw: DataFrame, obs: DataFrame, results: DataFrame) -> DataFrame:
    """Runs left RUNNING, what each already stored, and whether to finish it or re-issue it."""
    running = runs.filter(F.col("status") == schemas.RUNNING).select(
        "batch_id", "run_type", "city", "requested_date", "started_at")
    has_raw = raw.select("batch_id").distinct().withColumn("has_raw", F.lit(True))
    has_obs = obs.select("batch_id").distinct().withColumn("has_observation", F.lit(True))
    q = results.groupBy("batch_id").agg(F.count_distinct("check_id").alias("quality_rows"))
    out = running.join(has_raw, "batch_id", "left").join(has_obs, "batch_id", "left").join(q, "batch_id", "left")
    has_o = F.coalesce("has_observation", F.lit(False))
    return out.select(
        "batch_id", "run_type", "city", "requested_date", "started_at",
        F.coalesce("has_raw", F.lit(False)).alias("has_raw"), has_o.alias("has_observation"),
        F.coalesce("quality_rows", F.lit(0)).alias("quality_rows"),
        F.when(has_o, F.lit("finish_loaded")).otherwise(F.lit("reissue")).alias("action"),
    )


def wasted_fetch_report(requests: DataFrame, obs: DataFrame, source: str = schemas.SOURCE) -> DataFrame:
    """Per city: requests whose day was already stored when they arrived, so their fetch was wasted.

    A request counts when its resolved date is a valid day and a stored ``source`` row for the
    same city and day has ``updated_at`` at or before the request's ``submitted_at``.
    """
    from stratus.operators.intake import resolve_requested_dates

    first_stored = obs.filter(F.col("source") == source).groupBy("city", "observation_date").agg(
        F.min("updated_at").alias("first_stored_at"))
    reqs = resolve_requested_dates(requests).withColumn("observation_date", valid_iso_date(F.col("requested_date")))
    joined = reqs.join(first_stored, ["city", "observation_date"], "left")
    wasted = F.coalesce(F.col("first_stored_at") <= F.col("submitted_at"), F.lit(False))
    return joined.groupBy("city").agg(
        F.count("*").alias("requests"),
        F.count_if(wasted).alias("wasted_fetches"),
    ).withColumn("wasted_share", F.col("wasted_fetches") / F.col("requests"))


def payload_defect_profile(raw: DataFrame) -> DataFrame:
    """Per daily array and defect class, how many raw events show it and when it was first and last seen.

    Classes: ``missing`` (absent or not an array), ``empty``, ``null_first`` (element 0 is JSON
    null), ``not_numeric`` (element 0 is not a number; for ``time``, not a valid day), ``ok``.
    Stored copies of a raw event count once.
    """
    from stratus.functions.payload import DAILY_ARRAYS

    payload = F.try_variant_get(F.try_parse_json(F.col("raw_payload")), "$.payload", "variant")
    staged = spread(raw.select("raw_event_id", "ingestion_timestamp", "raw_payload")).select(
        "raw_event_id", "ingestion_timestamp", payload.alias("payload"))
    arrays = staged.select("raw_event_id", "ingestion_timestamp", *[
        F.try_variant_get(F.col("payload"), f"$.daily.{m}", "array<variant>").alias(m) for m in DAILY_ARRAYS])

    def defect(member: str):
        first = F.get(F.col(member), 0)
        kind = F.schema_of_variant(first)
        if member == "time":
            good = (kind == "STRING") & valid_iso_date(F.try_variant_get(first, "$", "string")).isNotNull()
        else:
            good = kind.rlike(r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)")
        return (F.when(F.col(member).isNull(), "missing").when(F.size(member) == 0, "empty")
                .when(kind == "VOID", "null_first").when(good, "ok").otherwise("not_numeric"))

    found = F.array(*[F.struct(F.lit(m).alias("member"), defect(m).alias("defect")) for m in DAILY_ARRAYS])
    return _count_events(arrays.select("raw_event_id", "ingestion_timestamp", found.alias("found")), ["member", "defect"])


def city_coverage_calendar(ranges: DataFrame, obs: DataFrame, runs: DataFrame, source: str = schemas.SOURCE) -> DataFrame:
    """Each city and day that a backfill range asks for: ``stored``, else ``failed`` if a run failed, else ``pending``."""
    from stratus.operators.intake import backfill_date_spine

    def days(df: DataFrame, day, asked: bool, state: int) -> DataFrame:
        return df.select("city", day.alias("day"), F.lit(asked).alias("asked"), F.lit(state).alias("state"))

    asked = days(backfill_date_spine(ranges), F.col("requested_date"), True, 0)
    failed = days(runs.filter((F.col("status") == schemas.FAILED) & F.col("city").isNotNull()), valid_iso_date(F.col("requested_date")), False, 1)
    stored = days(obs.filter((F.col("source") == source) & F.col("city").isNotNull()), F.col("observation_date"), False, 2)
    found = asked.union(failed).union(stored).groupBy("city", "day").agg(F.max("asked").alias("asked"), F.max("state").alias("state"))
    coverage = F.when(F.col("state") == 2, "stored").when(F.col("state") == 1, "failed").otherwise("pending")
    return found.filter("asked").select("city", "day", coverage.alias("coverage"))


def temperature_revisions_by_age(raw: DataFrame) -> DataFrame:
    """How much fetched temperatures still differ from a day's last fetch, by the day's age when fetched."""
    key = ["city", "source", "observation_date"]
    fields = [*key, "raw_event_id", "ingestion_timestamp", "high_temperature_f", "low_temperature_f"]
    parsed = raw_payload_fields(spread(raw.select("city", "source", "raw_event_id", "ingestion_timestamp", "raw_payload")))
    fetches = parsed.select(*fields, "fault").dropDuplicates(["raw_event_id"]).filter(
        "fault IS NULL AND high_temperature_f IS NOT NULL AND low_temperature_f IS NOT NULL")
    last = fetches.groupBy(*key).agg(F.max(F.struct(
        "ingestion_timestamp", "raw_event_id", "high_temperature_f", "low_temperature_f")).alias("last"))
    earlier = fetches.join(last, key).filter("raw_event_id != last.raw_event_id")
    high = F.abs(F.col("high_temperature_f") - F.col("last.high_temperature_f"))
    low = F.abs(F.col("low_temperature_f") - F.col("last.low_temperature_f"))
    age = F.datediff(utc_date(F.col("ingestion_timestamp")), "observation_date")
    return earlier.groupBy(age.alias("age_days")).agg(
        F.count("*").alias("fetches"), F.count_if((high > 0) | (low > 0)).alias("changed"),
        F.avg(high).alias("mean_high_change"), F.avg(low).alias("mean_low_change"))


def load_throughput_report(load_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per load: its requests, the rows they loaded, the time from first start to last finish, and the sum of run times."""
    def seconds(start, end):
        return (F.unix_micros(end) - F.unix_micros(start)) / 1e6

    return runs.join(load_runs, "batch_id").groupBy("load_id").agg(
        F.min("started_at").alias("started_at"), F.count("*").alias("requests"),
        F.sum(F.coalesce("rows_loaded", F.lit(0))).alias("rows_loaded"),
        seconds(F.min("started_at"), F.max("finished_at")).alias("wall_seconds"),
        F.coalesce(F.sum(seconds(F.col("started_at"), F.col("finished_at"))), F.lit(0.0)).alias("run_seconds"),
    ).orderBy("started_at", "load_id")


def fetch_attempt_profile(responses: DataFrame, timings: DataFrame) -> DataFrame:
    """Per attempt number and outcome: fetches, those that a later attempt made good, and how long they took.

    Attempts belong together when they share a request, or a backfill range and day.
    """
    by_range, alone = F.col("request_seq").isNull(), F.col("request_seq").isNull() & F.col("range_id").isNull()
    request = F.struct("request_seq", F.when(by_range, F.struct("range_id", "requested_date")).alias("day"),
                       F.when(alone, F.col("response_id")).alias("response"))
    timed_out = F.lower("error").contains("timed out")
    outcome = F.when(F.col("usable"), "usable").when(timed_out, "timeout").otherwise("failed")
    fetches = with_usable(spread(responses)).select(
        "response_id", "fetched_at", request.alias("request"), outcome.alias("outcome")).dropDuplicates(["response_id"])
    attempts = fetches.withColumn("attempt", F.row_number().over(
        Window.partitionBy("request").orderBy("fetched_at", "response_id")))
    last_usable = F.max(F.when(F.col("outcome") == "usable", F.col("attempt"))).over(Window.partitionBy("request"))
    recovered = (F.col("outcome") != "usable") & (F.col("attempt") < F.col("last_usable"))

    def at_rank(share: float):
        return F.expr(f"CAST(percentile_disc({share}) WITHIN GROUP (ORDER BY duration_ms) AS BIGINT)")

    return attempts.withColumn("last_usable", last_usable).join(timings, "response_id", "left").groupBy("attempt", "outcome").agg(
        F.count("*").alias("fetches"), F.count_if(recovered).alias("recovered"), at_rank(0.5).alias("p50_ms"),
        at_rank(0.95).alias("p95_ms"), F.max("duration_ms").alias("max_ms"))


# Reference SQL (DuckDB) for the audits above.
CITY_COVERAGE_CALENDAR_SQL = f"""
WITH r AS (SELECT city, {_s.valid_date('start_date')} AS a, {_s.valid_date('end_date')} AS b FROM ranges),
d AS (SELECT DISTINCT city, CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
      FROM r WHERE a <= b)
SELECT city, day, CASE
    WHEN EXISTS (SELECT 1 FROM weather_observations o
                 WHERE o.source = 'Open-Meteo' AND o.city = d.city AND o.observation_date = d.day) THEN 'stored'
    WHEN EXISTS (SELECT 1 FROM pipeline_runs p WHERE p.status = 'FAILED' AND p.city = d.city
                 AND p.requested_date = strftime(d.day, '%Y-%m-%d')) THEN 'failed'
    ELSE 'pending' END AS coverage
FROM d
"""

LOAD_THROUGHPUT_REPORT_SQL = """
SELECT load_id, min(started_at) AS started_at, CAST(count(*) AS BIGINT) AS requests,
       CAST(sum(COALESCE(rows_loaded, 0)) AS BIGINT) AS rows_loaded,
       epoch(max(finished_at)) - epoch(min(started_at)) AS wall_seconds,
       COALESCE(sum(epoch(finished_at) - epoch(started_at)), 0) AS run_seconds
FROM pipeline_runs JOIN load_runs USING (batch_id) GROUP BY load_id ORDER BY started_at, load_id
"""

FETCH_ATTEMPT_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM responses),
k AS (SELECT response_id, fetched_at, error,
             CASE WHEN request_seq IS NOT NULL THEN 'request ' || request_seq
                  WHEN range_id IS NOT NULL THEN 'range ' || range_id || COALESCE(' ' || requested_date, '')
                  ELSE 'response ' || response_id END AS request,
             COALESCE(status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END,
                      false) AS usable FROM d),
a AS (SELECT *, row_number() OVER (PARTITION BY request ORDER BY fetched_at, response_id) AS attempt FROM k),
l AS (SELECT *, max(CASE WHEN usable THEN attempt END) OVER (PARTITION BY request) AS last_usable FROM a)
SELECT CAST(attempt AS INTEGER) AS attempt,
       CASE WHEN usable THEN 'usable' WHEN contains(lower(error), 'timed out') THEN 'timeout' ELSE 'failed' END AS outcome,
       CAST(count(*) AS BIGINT) AS fetches,
       CAST(count(*) FILTER (WHERE NOT usable AND attempt < last_usable) AS BIGINT) AS recovered,
       quantile_disc(duration_ms, 0.5) AS p50_ms, quantile_disc(duration_ms, 0.95) AS p95_ms, max(duration_ms) AS max_ms
FROM l LEFT JOIN fetch_timings USING (response_id) GROUP BY 1, 2
"""

RUN_STATUS_REPORT_SQL = f"""
SELECT {_s.utc_date('started_at')} AS run_date, run_type, status, CAST(count(*) AS BIGINT) AS runs,
       CAST(sum(COALESCE(rows_loaded, 0)) AS BIGINT) AS rows_loaded
FROM pipeline_runs GROUP BY 1, 2, 3
"""

RUN_ERROR_BREAKDOWN_SQL = """
SELECT error_message, CAST(count(*) AS BIGINT) AS runs, CAST(count(DISTINCT city) AS BIGINT) AS cities,
       min(started_at) AS first_seen, max(started_at) AS last_seen,
       starts_with(error_message, 'Quality checks failed: ') AS quality
FROM pipeline_runs WHERE status = 'FAILED' AND error_message IS NOT NULL GROUP BY error_message
"""

CITY_RUN_SUMMARY_SQL = """
SELECT city, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE rows_loaded = 1) AS BIGINT) AS loaded,
       CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE status = 'SKIPPED') AS BIGINT) AS skipped,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'RUNNING') AS BIGINT) AS running,
       max(started_at) AS last_started_at
FROM pipeline_runs GROUP BY city
"""

RETRY_FAILED_REQUESTS_SQL = f"""
WITH f AS (SELECT *, {_s.valid_date('requested_date')} AS d FROM pipeline_runs
           WHERE status = 'FAILED' AND NOT COALESCE(starts_with(error_message, 'Quality checks failed: '), false)),
p AS (SELECT f.* FROM f WHERE d IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM weather_observations o
        WHERE o.source = 'Open-Meteo' AND o.city = f.city AND o.observation_date = f.d)),
g AS (SELECT city, d, CAST(count(*) AS BIGINT) AS failed_runs, max(started_at) AS last_failed_at FROM p GROUP BY 1, 2),
l AS (SELECT city, d, error_message AS last_error FROM (
        SELECT *, row_number() OVER (PARTITION BY city, d ORDER BY started_at DESC, batch_id DESC) AS rn FROM p)
      WHERE rn = 1)
SELECT g.city, g.d AS requested_date, g.failed_runs, g.last_failed_at, l.last_error
FROM g JOIN l USING (city, d)
ORDER BY g.last_failed_at DESC, g.city, g.d
"""

BATCH_LINK_AUDIT_SQL = """
WITH ids AS (SELECT batch_id FROM pipeline_runs UNION SELECT batch_id FROM raw_weather_events
             UNION SELECT batch_id FROM weather_observations UNION SELECT batch_id FROM data_quality_results),
x AS (
  SELECT i.batch_id, r.batch_id IS NOT NULL AS in_runs,
         i.batch_id IN (SELECT batch_id FROM raw_weather_events) AS in_raw,
         i.batch_id IN (SELECT batch_id FROM weather_observations) AS in_observations,
         i.batch_id IN (SELECT batch_id FROM data_quality_results) AS in_quality,
         r.status, r.rows_loaded
  FROM ids i LEFT JOIN pipeline_runs r USING (batch_id))
SELECT *, (NOT in_runs) OR (COALESCE(rows_loaded = 1, false) AND (NOT in_observations OR NOT in_quality))
          OR (in_observations AND NOT COALESCE(rows_loaded = 1, false)) AS broken
FROM x
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH d AS (SELECT DISTINCT raw_event_id, city, requested_date, ingestion_timestamp FROM raw_weather_events),
v AS (SELECT *, {_s.valid_date('requested_date')} AS day FROM d)
SELECT CAST(datediff('day', day, {_s.utc_date('ingestion_timestamp')}) AS INTEGER) AS lag_days,
       CAST(count(DISTINCT raw_event_id) AS BIGINT) AS raw_events, CAST(count(DISTINCT city) AS BIGINT) AS cities
FROM v WHERE day IS NOT NULL GROUP BY 1
"""

OBSERVATION_LINEAGE_TRACE_SQL = """
WITH o AS (SELECT DISTINCT city, source, observation_date, batch_id FROM weather_observations),
rw AS (SELECT batch_id, count(DISTINCT raw_event_id) AS n FROM raw_weather_events GROUP BY batch_id),
q AS (SELECT batch_id, count(DISTINCT check_name) AS n FROM data_quality_results WHERE status = 'FAIL'
      GROUP BY batch_id)
SELECT o.city, o.source, o.observation_date, o.batch_id, r.status AS run_status, r.started_at AS run_started_at,
       CAST(COALESCE(rw.n, 0) AS BIGINT) AS raw_events, CAST(COALESCE(q.n, 0) AS BIGINT) AS failed_checks
FROM o LEFT JOIN pipeline_runs r USING (batch_id) LEFT JOIN rw USING (batch_id) LEFT JOIN q USING (batch_id)
"""

REPEATED_OBSERVATION_KEYS_SQL = """
WITH v AS (SELECT city, source, observation_date, high_temperature_f, low_temperature_f, precipitation_inches,
                  weather_condition, weather_code, batch_id, updated_at, count(*) AS copies
           FROM weather_observations GROUP BY ALL)
SELECT city, source, observation_date, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT batch_id) AS BIGINT) AS batch_ids
FROM v GROUP BY city, source, observation_date HAVING sum(copies) > 1
"""

RAW_EVENT_DEDUP_SQL = """
SELECT raw_event_id, any_value(batch_id) AS batch_id, any_value(city) AS city,
       any_value(requested_date) AS requested_date, any_value(ingestion_timestamp) AS ingestion_timestamp,
       CAST(count(*) AS BIGINT) AS copies
FROM raw_weather_events GROUP BY raw_event_id
"""

INTERRUPTED_RUN_RECOVERY_SQL = """
WITH q AS (SELECT batch_id, count(DISTINCT check_id) AS n FROM data_quality_results GROUP BY batch_id)
SELECT r.batch_id, r.run_type, r.city, r.requested_date, r.started_at,
       r.batch_id IN (SELECT batch_id FROM raw_weather_events) AS has_raw,
       r.batch_id IN (SELECT batch_id FROM weather_observations) AS has_observation,
       CAST(COALESCE(q.n, 0) AS BIGINT) AS quality_rows,
       CASE WHEN r.batch_id IN (SELECT batch_id FROM weather_observations) THEN 'finish_loaded' ELSE 'reissue' END
           AS action
FROM pipeline_runs r LEFT JOIN q USING (batch_id) WHERE r.status = 'RUNNING'
"""

WASTED_FETCH_REPORT_SQL = f"""
WITH s AS (SELECT city, observation_date, min(updated_at) AS first_stored_at FROM weather_observations
           WHERE source = 'Open-Meteo' GROUP BY 1, 2),
r AS (SELECT city, submitted_at, {_s.valid_date(_s.resolved())} AS d FROM requests)
SELECT r.city, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE s.first_stored_at <= r.submitted_at) AS BIGINT) AS wasted_fetches,
       count(*) FILTER (WHERE s.first_stored_at <= r.submitted_at) / count(*) AS wasted_share
FROM r LEFT JOIN s ON s.city = r.city AND s.observation_date = r.d
GROUP BY r.city
"""
