"""Set-based loading of weather requests into the stored tables.

A load takes any number of single-day requests at once and gives each the outcome it would
get if the requests ran one after another in ``load_seq`` order, after all stored rows:

1. unknown city or no usable response            -> FAILED
2. date or temperature array missing / non-number -> FAILED (early fault)
3. high or low is null                           -> SKIPPED
4. key (city, source, day) stored or loaded earlier -> SKIPPED
5. precipitation / code / date defect            -> FAILED (late fault)
6. otherwise the row loads: SUCCESS, or FAILED when any quality rule counts a violation
   over the stored rows plus the rows loaded up to and including this request.

The serial order is recovered with set operations: the winner of a key is the lowest
``load_seq`` among requests reaching step 4 without a late fault (a stored key wins over all
of them), and quality counts are distributed running sums over the loaded rows.

Write protocol (Parquet has no transactions): each step appends only rows of requests that an
earlier attempt did not finish or write there, so re-running a load after a crash finishes it without
duplicates, whatever has been rewritten since; outcomes are staged once before any dependent append,
so appends never change what a later step reads.

A load reads the stored tables as little as it can: of the run log only rows of its own request
numbers, of the curated table only keys of its own days. The highest ids and the rule counts of the
whole table are noted after each load, and read again only if something else has changed the table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.payload import EARLY, LATE, TRANSPORT
from stratus.functions.urls import forecast_url
from stratus.operators.common import range_starts, running_sums
from stratus.operators.intake import attach_city_coordinates
from stratus.operators.quality import R_ORDER, R_PRECIP, rule_counts
from stratus.operators.responses import envelope_column, with_parsed_payload, with_usable
from stratus.functions.codes import describe_weather_code
from stratus.sources.tables import Store

LONG_MIN = -(2**63)
LOADED = "LOADED"

# Stable error texts of hard failures (quality failures use the rule names instead).
ERR_UNKNOWN_CITY = "Unknown city: "
ERR_NO_RESPONSE = "No recorded response"
ERR_FETCH = "Fetch failed: "
ERR_NOT_OBJECT = "Response body is not a JSON object"
ERR_EARLY = "Payload lacks a usable date or temperature array"
ERR_LATE = "Payload lacks usable precipitation, weather code or date"

REQUEST_COLUMNS = ["load_seq", "batch_id", "run_type", "city", "requested_date"]
# A request of a load. Callers may give several requests, or several loads, one batch id.
IDENTITY = ["batch_id", "load_seq"]
RESPONSE_COLUMNS = ["response_id", "fetched_at", "status_code", "body", "error"]


def now_literal(now: dt.datetime | None = None) -> Column:
    """The load time as a literal, fixed once on the driver so every recomputation agrees."""
    ts = now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return F.lit(ts).cast("timestamp")


def parse_requests(req_resp: DataFrame, cities: DataFrame, base_url: str = schemas.FORECAST_URL) -> DataFrame:
    """Requests joined to their chosen responses -> city lookup, URL, usability, parsed payload, gate.

    ``gate`` is ``fetch`` or ``early`` (hard failure before the key check), ``null`` (skipped for
    null temperatures), or null when the request reaches the key check.
    """
    known = attach_city_coordinates(req_resp, cities)
    with_url = known.withColumn(
        "request_url",
        F.when(F.col("known"), forecast_url(base_url, F.col("latitude"), F.col("longitude"), F.col("timezone"),
                                            F.col("requested_date"))),
    )
    parsed = with_parsed_payload(with_usable(with_url)).drop("payload", "latitude", "longitude", "timezone")
    fetch_error = (
        F.when(~F.col("known"), F.concat(F.lit(ERR_UNKNOWN_CITY), F.col("city")))
        .when(F.col("response_id").isNull(), F.lit(ERR_NO_RESPONSE))
        .when(F.col("error").isNotNull() | F.coalesce(F.col("status_code") != 200, F.lit(True)),
              F.concat(F.lit(ERR_FETCH), F.coalesce(F.col("error"), F.concat(F.lit("HTTP "),
                                                                              F.col("status_code").cast("string")),
                                                     F.lit("no status"))))
        .otherwise(F.lit(ERR_NOT_OBJECT))
    )
    hard_fetch = ~F.col("known") | (F.col("fault") == TRANSPORT)
    gate = (
        F.when(hard_fetch, F.lit("fetch"))
        .when(F.col("fault") == EARLY, F.lit("early"))
        .when(F.col("high_temperature_f").isNull() | F.col("low_temperature_f").isNull(), F.lit("null"))
    )
    return parsed.withColumn("gate", gate).withColumn(
        "gate_error",
        F.when(F.col("gate") == "fetch", fetch_error).when(F.col("gate") == "early", F.lit(ERR_EARLY)),
    )


def prior_key_winners(prior_obs: DataFrame, source: str) -> DataFrame:
    """Stored keys of ``source``, each won before any request (winner ``LONG_MIN``)."""
    return prior_obs.filter(F.col("source") == source).select(
        "city", "observation_date", F.lit(LONG_MIN).cast("long").alias("w"))


def decide(parsed: DataFrame, prior_obs: DataFrame, source: str = schemas.SOURCE,
           date_range: tuple | None = None) -> DataFrame:
    """Outcome of every request before quality checks: ``decision`` is FAILED, SKIPPED or LOADED.

    ``date_range`` (least and greatest parsed date) limits the stored keys read to those days;
    the filter reaches the Parquet scan, so row groups outside the range are skipped.
    """
    reach = F.col("gate").isNull()
    contenders = parsed.filter(reach & F.col("fault").isNull()).select(
        "city", "observation_date", F.col("load_seq").alias("w"))
    if date_range is not None:
        lo, hi = date_range
        prior_obs = prior_obs.filter(F.col("observation_date").between(F.lit(lo), F.lit(hi)))
    winners = contenders.unionByName(prior_key_winners(prior_obs, source)).groupBy(
        "city", "observation_date").agg(F.min("w").alias("w"))
    joined = parsed.join(winners, ["city", "observation_date"], "left")
    key_taken = F.col("w").isNotNull() & (F.col("load_seq") > F.col("w"))
    decision = (
        F.when(F.col("gate").isin("fetch", "early"), F.lit(schemas.FAILED))
        .when(F.col("gate") == "null", F.lit(schemas.SKIPPED))
        .when(key_taken, F.lit(schemas.SKIPPED))
        .when(F.col("fault") == LATE, F.lit(schemas.FAILED))
        .otherwise(F.lit(LOADED))
    )
    decided = joined.withColumn("decision", decision).drop("w")
    # A failure is either a gate failure (its own message) or a late fault.
    error = F.when(F.col("decision") == schemas.FAILED, F.coalesce(F.col("gate_error"), F.lit(ERR_LATE)))
    return decided.withColumn("error_message", error)


def prior_rule_counts(prior_obs: DataFrame) -> dict[str, int]:
    """Violation counts of the five rules over the stored rows (one small row to the driver)."""
    row = rule_counts(prior_obs).first()
    return {name: int(row[name]) for name in schemas.RULE_NAMES}


def with_quality(decided: DataFrame, prior_counts: dict[str, int], scope: str = "table",
                 seq_starts: list[int] | None = None) -> DataFrame:
    """Final status, rows_loaded, error and the five failed counts of every request.

    With ``scope="table"`` (the default) the rules count over the whole curated table as it
    stands after each load: loaded rows never have null temperatures and only add absent keys,
    so rules 1, 2 and 5 keep their stored counts, and rules 3 and 4 add running sums of the
    loaded rows' violations. With ``scope="batch"`` each run is checked on its own row only,
    so one old bad row no longer fails every later run.
    """
    # Rows that don't load add nothing to the sums, so one pass serves all requests.
    loads = F.col("decision") == LOADED
    marked = decided.withColumn(
        "v_order", F.coalesce(loads & (F.col("low_temperature_f") >= F.col("high_temperature_f")), F.lit(False)).cast("long")
    ).withColumn("v_precip", F.coalesce(loads & (F.col("precipitation_inches") < 0), F.lit(False)).cast("long"))
    if scope == "batch":
        cum = marked.withColumn("cum_v_order", F.col("v_order")).withColumn("cum_v_precip", F.col("v_precip"))
        prior_counts = {name: 0 for name in schemas.RULE_NAMES}
    else:
        cum = running_sums(marked, "load_seq", ["v_order", "v_precip"], starts=seq_starts)
    counts = {name: F.lit(prior_counts[name]).cast("long") for name in schemas.RULE_NAMES}
    counts[R_ORDER] = counts[R_ORDER] + F.col("cum_v_order")
    counts[R_PRECIP] = counts[R_PRECIP] + F.col("cum_v_precip")
    failing = [F.when(c > 0, F.lit(name)) for name, c in counts.items()]
    any_fail = F.greatest(*[c > 0 for c in counts.values()])
    return cum.select(
        *[c for c in decided.columns if c not in ("decision", "error_message")],
        F.when(~loads, F.col("decision")).when(any_fail, F.lit(schemas.FAILED)).otherwise(F.lit(schemas.SUCCESS)).alias("status"),
        loads.cast("long").alias("rows_loaded"),
        F.when(~loads, F.col("error_message")).when(
            any_fail, F.concat(F.lit(schemas.QUALITY_PREFIX), F.concat_ws(", ", *failing))).alias("error_message"),
        *[F.when(loads, c).alias("fc_" + name) for name, c in counts.items()],
    )


@dataclass
class LoadResult:
    """Staged outcomes of a load: one row per processed request."""

    outcomes: DataFrame

    def runs(self) -> DataFrame:
        return self.outcomes.select(*REQUEST_COLUMNS, "status", "rows_loaded", "error_message")


class Loader:
    """Runs loads against a :class:`Store` with the idempotent write protocol."""

    def __init__(self, store: Store, cities: DataFrame, source: str = schemas.SOURCE,
                 base_url: str = schemas.FORECAST_URL, now: dt.datetime | None = None,
                 quality_scope: str = "table"):
        self.store = store
        self.quality_scope = quality_scope
        self.cities = cities
        self.source = source
        self.base_url = base_url
        self.now = now_literal(now)
        # True once a run record of this load's batches is found: a retry, so every append
        # must skip rows an earlier attempt wrote. A first attempt skips those anti-joins.
        self.resuming = True
        # The least and greatest load_seq of the load, once known.
        self.numbers: tuple[int, int] | None = None

    def own_rows(self, name: str) -> DataFrame:
        """Identities of stored rows that can belong to this load; the range of numbers reaches the scan."""
        rows = self.store.read_log(name)
        return rows.filter(F.col("load_seq").between(*self.numbers)) if self.numbers else rows

    def unwritten(self, rows: DataFrame, name: str) -> DataFrame:
        """Without rows that an earlier attempt wrote to the table, and those of requests it has finished."""
        if not self.resuming:
            return rows
        written = self.own_rows("pipeline_runs").filter(F.col("finished_at").isNotNull()).select(*IDENTITY)
        if name != "pipeline_runs":
            written = written.union(self.own_rows(name).select(*IDENTITY))
        return rows.join(written, IDENTITY, "left_anti")

    # -- write steps --------------------------------------------------------------------
    def open_runs(self, reqs: DataFrame) -> None:
        """RUNNING rows for requests that have no run record yet."""
        have = self.own_rows("pipeline_runs").select(*IDENTITY)
        self.resuming = reqs.join(have, IDENTITY, "left_semi").limit(1).count() > 0
        new = reqs.join(have, IDENTITY, "left_anti") if self.resuming else reqs
        self.store.append("pipeline_runs", new.select(
            "load_seq", "batch_id", "run_type", "city", "requested_date", F.lit(schemas.RUNNING).alias("status"),
            self.now.alias("started_at"), F.lit(None).cast("timestamp").alias("finished_at"),
            F.lit(0).cast("long").alias("rows_loaded"), F.lit(None).cast("string").alias("error_message")))

    def land_raw(self, parsed: DataFrame, min_seq: int) -> None:
        """One envelope per usable response of a known city, before any parsing decision."""
        base = self.store.last_id("raw_weather_events", "raw_event_id")
        landed = self.unwritten(parsed.filter(F.col("known") & F.col("usable")), "raw_weather_events")
        self.store.append("raw_weather_events", landed.select(
            (F.lit(base) + F.col("load_seq") - F.lit(min_seq) + F.lit(1)).alias("raw_event_id"),
            "load_seq", "batch_id", F.lit(self.source).alias("source"), "city", "requested_date",
            self.now.alias("ingestion_timestamp"), envelope_column().alias("raw_payload"),
            self.now.alias("created_at")))
        if self.numbers:
            self.store.note_totals("raw_weather_events", {"raw_event_id": base + self.numbers[1] - min_seq + 1})

    def append_observations(self, outcomes: DataFrame) -> None:
        loaded = self.unwritten(outcomes.filter(F.col("rows_loaded") == 1), "weather_observations").select(
            "load_seq", "city", F.lit(self.source).alias("source"), "observation_date", "high_temperature_f",
            "low_temperature_f", "precipitation_inches", describe_weather_code(F.col("weather_code")).alias(
                "weather_condition"), "weather_code", "batch_id", self.now.alias("updated_at"))
        if self.resuming:
            have = self.store.read("weather_observations").select(*schemas.OBS_KEY).distinct()
            loaded = loaded.join(have, schemas.OBS_KEY, "left_anti")
        self.store.append("weather_observations", loaded)

    def append_quality(self, outcomes: DataFrame, min_seq: int) -> None:
        base = self.store.last_id("data_quality_results", "check_id")
        loaded = self.unwritten(outcomes.filter(F.col("rows_loaded") == 1), "data_quality_results")
        rows = loaded.select("load_seq", "batch_id", F.inline(F.array(*[
            F.struct(F.lit(i + 1).alias("ordinal"), F.lit(name).alias("check_name"),
                     F.col("fc_" + name).alias("failed_count"), F.lit(msg).alias("message"))
            for i, (name, msg) in enumerate(schemas.QUALITY_RULES)])))
        failed = F.col("failed_count") > 0
        self.store.append("data_quality_results", rows.select(
            (F.lit(base) + (F.col("load_seq") - F.lit(min_seq)) * F.lit(len(schemas.QUALITY_RULES))
             + F.col("ordinal")).alias("check_id"),
            "load_seq", "batch_id", "check_name",
            F.when(failed, F.lit(schemas.FAIL)).otherwise(F.lit(schemas.PASS)).alias("status"),
            "failed_count", F.when(failed, F.col("message")).otherwise(F.lit("OK")).alias("details"),
            self.now.alias("checked_at")))
        if self.numbers:
            highest = base + (self.numbers[1] - min_seq + 1) * len(schemas.QUALITY_RULES)
            self.store.note_totals("data_quality_results", {"check_id": highest})

    def close_runs(self, outcomes: DataFrame) -> None:
        todo = self.unwritten(outcomes, "pipeline_runs")
        self.store.append("pipeline_runs", todo.select(
            "load_seq", "batch_id", "run_type", "city", "requested_date", "status", self.now.alias("started_at"),
            self.now.alias("finished_at"), "rows_loaded", "error_message"))

    # -- the job ------------------------------------------------------------------------
    def prior_observations(self, reqs: DataFrame) -> DataFrame:
        """Stored rows, except those written by an earlier attempt of this same load."""
        if not self.resuming:
            return self.store.read("weather_observations")
        return self.store.read_log("weather_observations").join(reqs.select(*IDENTITY), IDENTITY, "left_anti")

    def stage_parsed(self, req_resp: DataFrame) -> DataFrame:
        return self.store.stage(parse_requests(req_resp, self.cities, self.base_url), "parsed")

    def finish(self, reqs: DataFrame, parsed: DataFrame, open_first: bool) -> LoadResult:
        """Land raw, decide, stage outcomes, then append observations, quality rows and closings."""
        bounds = parsed.agg(F.min("load_seq"), F.min("observation_date"), F.max("observation_date"),
                            range_starts("load_seq"), F.max("load_seq")).first()
        min_seq = int(bounds[0]) if bounds[0] is not None else 0
        self.numbers = (min_seq, int(bounds[4])) if bounds[0] is not None else None
        if not open_first:
            self.open_runs(reqs)
        self.land_raw(parsed, min_seq)
        # The bodies are landed; deciding needs only their values.
        parsed = parsed.drop("body", "request_url")
        prior = self.prior_observations(reqs)
        # On a retry prior lacks some stored rows, so the noted counts don't hold for it.
        noted = None if self.resuming else self.store.totals("weather_observations")
        counts = (noted or prior_rule_counts(prior)) if self.quality_scope == "table" else {}
        date_range = (bounds[1], bounds[2]) if bounds[1] is not None else None
        outcomes = self.store.stage(
            with_quality(decide(parsed, prior, self.source, date_range), counts, self.quality_scope, bounds[3]),
            "outcomes")
        self.append_observations(outcomes)
        if counts and not self.resuming:
            # The counts only grow from request to request, so the greatest are those after the load.
            after = outcomes.agg(*[F.max("fc_" + name).alias(name) for name in counts]).first()
            self.store.note_totals("weather_observations", {
                name: n if after[name] is None else int(after[name]) for name, n in counts.items()})
        self.append_quality(outcomes, min_seq)
        self.close_runs(outcomes)
        # The staged parse (bodies included) is no longer read by anything: free the space.
        self.store.release("parsed", "stops")
        return LoadResult(outcomes)

    def load(self, req_resp: DataFrame, numbers: tuple[int, int] | None = None) -> LoadResult:
        """Process requests (``load_seq``, batch_id, run_type, city, requested_date + response columns).

        numbers, if known, are the least and greatest load_seq.
        """
        self.numbers = numbers
        reqs = req_resp.select(*REQUEST_COLUMNS)
        self.open_runs(reqs)
        parsed = self.stage_parsed(req_resp)
        return self.finish(reqs, parsed, open_first=True)


def request_numbers(requests: DataFrame) -> tuple[int, int] | None:
    """The least and greatest request_seq; None without requests."""
    found = requests.agg(F.min("request_seq"), F.max("request_seq")).first()
    return None if found[0] is None else (int(found[0]), int(found[1]))


def daily_requests_with_responses(requests: DataFrame, responses: DataFrame,
                                  numbers: tuple[int, int] | None = None) -> DataFrame:
    """Inbox requests (date resolved, batch id fixed) joined to their chosen recorded response."""
    from stratus.operators.intake import request_batch_ids, resolve_requested_dates
    from stratus.operators.responses import latest_response

    reqs = request_batch_ids(resolve_requested_dates(requests)).select(
        "request_seq", F.col("request_seq").alias("load_seq"), "batch_id", "run_type", "city", "requested_date")
    # Only responses within the requests' request_seq range can match. The range filter reaches
    # the Parquet scan, so a small batch of new requests (a streaming micro-batch) does not
    # aggregate every recorded response.
    numbers = numbers or request_numbers(requests)
    relevant = responses.filter(F.col("request_seq").isNotNull())
    if numbers:
        relevant = relevant.filter(F.col("request_seq").between(*numbers))
    chosen = latest_response(relevant, ["request_seq"])
    # A sort-merge join keeps the bodies partitioned by request_seq as the aggregate left them
    # (never broadcast), and the parse that follows runs in every shuffle partition.
    return reqs.join(chosen.hint("merge"), "request_seq", "left")


def load_daily_requests(store: Store, requests: DataFrame, responses: DataFrame, cities: DataFrame,
                        now: dt.datetime | None = None, source: str = schemas.SOURCE,
                        base_url: str = schemas.FORECAST_URL, quality_scope: str = "table") -> DataFrame:
    """Process every inbox request end to end and return one outcome row per request."""
    loader = Loader(store, cities, source=source, base_url=base_url, now=now, quality_scope=quality_scope)
    numbers = request_numbers(requests)
    result = loader.load(daily_requests_with_responses(requests, responses, numbers), numbers)
    return result.outcomes.select(
        "request_seq", "batch_id", "run_type", "city", "requested_date", "status", "rows_loaded", "error_message")
