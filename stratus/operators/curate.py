"""Curated-table merges: candidate rows, insert-if-absent, upsert, rebuild, constraints, source priority.

Every "pick one row per key" here is a grouped ``min``/``max`` over a struct whose field order
is the preference order. It aggregates map-side, so a key holding a third of all rows is
reduced in every task before its single row crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import sql_snippets as _s
from stratus.functions.codes import describe_weather_code
from stratus.functions.dates import valid_iso_date
from stratus.operators.intake import request_batch_ids, resolve_requested_dates
from stratus.operators.responses import latest_parsed_response, raw_payload_fields
from stratus.operators.common import spread
from stratus.operators.intake import attach_city_coordinates

MEASURES = ["high_temperature_f", "low_temperature_f", "precipitation_inches", "weather_code"]


def decode_weather_codes(obs: DataFrame) -> DataFrame:
    """Each distinct stored weather code (null included) with its label and row count."""
    return obs.groupBy("weather_code").agg(F.count("*").alias("rows")).select(
        "weather_code", describe_weather_code(F.col("weather_code")).alias("weather_condition"), "rows")


def load_candidates(requests: DataFrame, responses: DataFrame, cities: DataFrame,
                    source: str = schemas.SOURCE) -> DataFrame:
    """Requests with parsed first-day values and ``ok``: known city, usable response, no fault,
    both temperatures. Callers fold ``ok`` into their aggregate instead of filtering first, so
    the optimizer has no predicate to push below the parse (which would parse twice)."""
    reqs = request_batch_ids(resolve_requested_dates(requests)).select(
        "request_seq", "batch_id", "city", "requested_date")
    chosen = latest_parsed_response(responses.filter(F.col("request_seq").isNotNull()), ["request_seq"])
    parsed = attach_city_coordinates(reqs.join(chosen, "request_seq", "left"), cities)
    ok = (F.col("known") & F.col("fault").isNull() & F.col("high_temperature_f").isNotNull()
          & F.col("low_temperature_f").isNotNull())
    return parsed.select(
        "request_seq", "batch_id", "city", F.lit(source).alias("source"), "observation_date", *MEASURES,
        describe_weather_code(F.col("weather_code")).alias("weather_condition"), ok.alias("ok"))


def _pick(df: DataFrame, keys: list[str], order_col: str, fields: list[str], highest: bool,
          valid: str | None = None) -> DataFrame:
    """Per key, the row with the lowest (or highest) ``order_col`` among rows where ``valid`` holds."""
    agg = F.max if highest else F.min
    row = F.struct(F.col(order_col), *[F.col(c) for c in fields])
    if valid:
        row = F.when(F.col(valid), row)
    picked = df.groupBy(*keys).agg(agg(row).alias("p")).filter(F.col("p").isNotNull())
    return picked.select(*keys, F.col("p." + order_col).alias(order_col), *[F.col("p." + c).alias(c) for c in fields])


def new_observations(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Insert-if-absent: per key absent from ``existing``, the candidate with the lowest request_seq."""
    fields = ["batch_id", "high_temperature_f", "low_temperature_f", "precipitation_inches", "weather_condition",
              "weather_code"]
    winners = _pick(candidates, schemas.OBS_KEY, "request_seq", fields, highest=False, valid="ok")
    stored = existing.select(*schemas.OBS_KEY).distinct()
    return winners.join(stored, schemas.OBS_KEY, "left_anti")


def upserted_table(candidates: DataFrame, existing: DataFrame, updated_at) -> DataFrame:
    """The curated table after an upsert: the latest candidate replaces every stored row of its key.

    Rows that stay keep all their columns.
    """
    fields = ["batch_id", "high_temperature_f", "low_temperature_f", "precipitation_inches", "weather_condition",
              "weather_code"]
    latest = _pick(candidates, schemas.OBS_KEY, "request_seq", fields, highest=True, valid="ok")
    cols = [f.name for f in schemas.WEATHER_OBSERVATIONS.fields]
    kept = existing.join(latest.select(*schemas.OBS_KEY), schemas.OBS_KEY, "left_anti").select(*existing.columns)
    replaced = latest.withColumn("updated_at", updated_at).select(*cols)
    return kept.unionByName(replaced, allowMissingColumns=True)


def rebuilt_observations(raw: DataFrame) -> DataFrame:
    """A curated table rebuilt from raw payloads: per key, the valid payload with the lowest raw_event_id."""
    # Copies of a raw event are identical, so the lowest-id pick needs no de-duplication first.
    parsed = raw_payload_fields(spread(raw)).withColumn(
        "ok", F.col("fault").isNull() & F.col("high_temperature_f").isNotNull()
        & F.col("low_temperature_f").isNotNull())
    fields = [*MEASURES, "batch_id"]
    winners = _pick(parsed, schemas.OBS_KEY, "raw_event_id", fields, highest=False, valid="ok")
    return winners.select(
        "city", "source", "observation_date", "high_temperature_f", "low_temperature_f", "precipitation_inches",
        "weather_code", describe_weather_code(F.col("weather_code")).alias("weather_condition"), "batch_id",
        "raw_event_id")


def constraint_check(obs_with_ids: DataFrame) -> DataFrame:
    """Each stored row with ``rejected_reason``: null_required, duplicate_key, or null for the one kept row.

    ``obs_with_ids`` must carry a materialised unique ``_rid`` (it breaks ties among identical rows).
    Per key the kept row is the earliest updated_at, then the lowest batch_id, then the lowest ``_rid``.
    """
    required = schemas.REQUIRED["weather_observations"]
    missing = F.greatest(*[F.col(c).isNull() for c in required])
    complete = obs_with_ids.filter(~missing)
    keepers = complete.groupBy(*schemas.OBS_KEY).agg(
        F.min(F.struct(F.col("updated_at").isNull(), F.col("updated_at"), F.col("batch_id"), F.col("_rid"))
              )["_rid"].alias("_keep"))
    joined = obs_with_ids.join(keepers, schemas.OBS_KEY, "left")
    reason = F.when(missing, F.lit("null_required")).when(F.col("_rid") != F.col("_keep"), F.lit("duplicate_key"))
    cols = [f.name for f in schemas.WEATHER_OBSERVATIONS.fields]
    return joined.select(*cols, reason.alias("rejected_reason"))


def source_priority_merge(obs: DataFrame, preferred: str = schemas.SOURCE) -> DataFrame:
    """One row per city and day: the preferred source if it reported, else the first source by name."""
    order = F.struct(
        (F.col("source") != F.lit(preferred)).alias("not_preferred"), F.col("source"),
        F.col("updated_at").isNull().alias("u_null"), F.col("updated_at"), F.col("batch_id"),
        *[F.col(c) for c in MEASURES])
    picked = obs.groupBy("city", "observation_date").agg(F.min(order).alias("p"))
    return picked.select("city", "observation_date", F.col("p.source").alias("source"),
                         *[F.col("p." + c).alias(c) for c in MEASURES])


def published_days(candidates: DataFrame, requests: DataFrame, cities: DataFrame, obs: DataFrame,
                   preferred: str = schemas.SOURCE) -> DataFrame:
    """One row for each day of a city that is requested, fetched or stored, with the best measures there are.

    ``LOADED``: a stored row of the preferred source or, without one, the day's first candidate of load_candidates.
    ``FALLBACK``: a stored row of the first other source by name. ``PENDING``: neither, so source and measures are
    null. Stored rows without both temperatures give no measures. Among rows of one source the earliest counts.
    """
    none = F.lit(None)
    measured = F.col("high_temperature_f").isNotNull() & F.col("low_temperature_f").isNotNull()

    def offer(status, seq, updated_at, batch_id, condition):
        # A null sorts last: each value is preceded by whether it is null.
        order = {"updated_at": updated_at.cast("timestamp"), "batch_id": batch_id.cast("string"),
                 **{c: F.col(c) for c in MEASURES}, "weather_condition": condition.cast("string")}
        return F.struct(status.alias("turn"), F.col("source"), seq.cast("long").alias("seq"),
                        *[c for name, value in order.items() for c in (value.isNull().alias(f"no_{name}"), value.alias(name))])

    turn = F.when(F.col("source") == F.lit(preferred), 0).otherwise(2)
    stored = obs.select("city", "observation_date", F.lit(True).alias("counts"), F.when(measured, offer(
        turn, none, F.col("updated_at"), F.col("batch_id"), F.col("weather_condition"))).alias("offer"))
    fetched = candidates.select("city", "observation_date", F.col("ok").alias("counts"), F.when(
        F.col("ok"), offer(F.lit(1), F.col("request_seq"), none, none, none)).alias("offer"))
    asked = resolve_requested_dates(requests).select("city", valid_iso_date(F.col("requested_date")).alias("observation_date")).filter(
        "observation_date IS NOT NULL").join(cities.select("city").distinct(), "city", "left_semi")
    every = stored.unionByName(fetched).unionByName(asked.withColumn("counts", F.lit(True)), allowMissingColumns=True)
    best = every.groupBy("city", "observation_date").agg(F.max("counts").alias("counts"), F.min("offer").alias("offer")).filter("counts")
    status = F.when(F.col("offer").isNull(), "PENDING").when(F.col("offer.turn") == 2, "FALLBACK").otherwise("LOADED")
    return best.select("city", "observation_date", status.alias("status"), "offer.source", *[f"offer.{c}" for c in MEASURES])


def repaired_observations(obs: DataFrame, raw: DataFrame, now) -> DataFrame:
    """One row per stored key with its ``outcome``.

    ``kept``: the earliest stored row that breaks no quality rule. ``restored``: there is none, so the values come
    from the first raw event that has good ones for the key. ``removed``: there is no such event either.
    Kept rows keep their load_seq, if obs has that column.
    """
    good = (F.col("high_temperature_f").isNotNull() & (F.col("low_temperature_f") < F.col("high_temperature_f"))
            & F.coalesce(F.col("precipitation_inches") >= 0, F.lit(True)))
    loads = [c for c in ("load_seq",) if c in obs.columns]
    values = [*MEASURES, "weather_condition", "batch_id", "updated_at", *loads]
    # A null sorts last: each value is preceded by whether it is null.
    order = [c for name in ["updated_at", "batch_id", *MEASURES, "weather_condition", *loads]
             for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    stored = obs.groupBy(*schemas.OBS_KEY).agg(F.min(F.when(good, F.struct(*order))).alias("kept"))

    events = raw_payload_fields(spread(raw.select("raw_event_id", "batch_id", "city", "source", "raw_payload")))
    restored = events.groupBy(*schemas.OBS_KEY).agg(F.min(F.when(
        F.col("fault").isNull() & good, F.struct("raw_event_id", *MEASURES, "batch_id"))).alias("event"))
    found = stored.join(restored, schemas.OBS_KEY, "left")

    event = {name: F.col(f"event.{name}") for name in [*MEASURES, "batch_id"]}
    event["weather_condition"] = F.when(F.col("event").isNotNull(), describe_weather_code(F.col("event.weather_code")))
    event["updated_at"] = F.when(F.col("event").isNotNull(), now)
    event |= {c: F.lit(None).cast("long") for c in loads}
    chosen = {name: F.when(F.col("kept").isNotNull(), F.col(f"kept.{name}")).otherwise(event[name]) for name in values}
    outcome = F.when(F.col("kept").isNotNull(), "kept").when(F.col("event").isNotNull(), "restored").otherwise("removed")
    columns = [f.name for f in schemas.WEATHER_OBSERVATIONS.fields if f.name not in schemas.OBS_KEY] + loads
    return found.select(*schemas.OBS_KEY, *[chosen[c].alias(c) for c in columns], outcome.alias("outcome"))


# Reference SQL (DuckDB) for the merges above that read only stored tables.
DECODE_WEATHER_CODES_SQL = f"""
SELECT weather_code, {_s.code_label()} AS weather_condition, CAST(count(*) AS BIGINT) AS rows
FROM weather_observations GROUP BY weather_code
"""

SOURCE_PRIORITY_MERGE_SQL = """
SELECT city, observation_date, source, high_temperature_f, low_temperature_f, precipitation_inches, weather_code
FROM (SELECT *, row_number() OVER (
        PARTITION BY city, observation_date
        ORDER BY source <> 'Open-Meteo', source, updated_at NULLS LAST, batch_id,
                 high_temperature_f NULLS FIRST, low_temperature_f NULLS FIRST,
                 precipitation_inches NULLS FIRST, weather_code NULLS FIRST) AS rn
      FROM weather_observations)
WHERE rn = 1
"""

ENFORCE_OBSERVATION_CONSTRAINTS_SQL = """
WITH t AS (SELECT *, city IS NULL OR source IS NULL OR observation_date IS NULL OR batch_id IS NULL AS missing
           FROM weather_observations),
n AS (SELECT *, row_number() OVER (PARTITION BY city, source, observation_date
                                   ORDER BY updated_at NULLS LAST, batch_id) AS rn
      FROM t WHERE NOT missing)
SELECT city, source, observation_date, high_temperature_f, low_temperature_f, precipitation_inches,
       weather_condition, weather_code, batch_id, updated_at,
       CASE WHEN rn = 1 THEN NULL ELSE 'duplicate_key' END AS rejected_reason FROM n
UNION ALL
SELECT city, source, observation_date, high_temperature_f, low_temperature_f, precipitation_inches,
       weather_condition, weather_code, batch_id, updated_at, 'null_required' FROM t WHERE missing
"""


# Primary keys and column defaults of the stored tables.
TABLE_KEYS = {
    "raw_weather_events": ["raw_event_id"],
    "weather_observations": schemas.OBS_KEY,
    "pipeline_runs": ["batch_id"],
    "data_quality_results": ["check_id"],
}
TABLE_DEFAULTS = {
    "raw_weather_events": {"created_at": "now"},
    "weather_observations": {"updated_at": "now"},
    "pipeline_runs": {"rows_loaded": 0},
    "data_quality_results": {"failed_count": 0, "checked_at": "now"},
}


def enforce_constraints(df: DataFrame, table: str, now) -> DataFrame:
    """Rows of ``table`` with defaults filled and ``rejected_reason`` for rule breakers.

    Absent columns are added, null defaulted columns are filled, and a row is rejected as
    ``null_required`` when a NOT NULL column is null, or as ``duplicate_key`` when an earlier
    row (the lowest ``_rid``, a materialised unique row id) holds the same primary key.
    ``df`` must carry ``_rid``.
    """
    schema = schemas.TABLES[table]
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType)
        default = TABLE_DEFAULTS[table].get(f.name)
        if default is not None:
            c = F.coalesce(c, now if default == "now" else F.lit(default).cast(f.dataType))
        cols.append(c.cast(f.dataType).alias(f.name))
    filled = df.select(*cols, "_rid")
    missing = F.greatest(*[F.col(c).isNull() for c in schemas.REQUIRED[table]])
    keys = TABLE_KEYS[table]
    keepers = filled.filter(~missing).groupBy(*keys).agg(F.min("_rid").alias("_keep"))
    joined = filled.join(keepers, keys, "left")
    reason = F.when(missing, F.lit("null_required")).when(F.col("_rid") != F.col("_keep"), F.lit("duplicate_key"))
    return joined.select(*[f.name for f in schema.fields], reason.alias("rejected_reason"))
