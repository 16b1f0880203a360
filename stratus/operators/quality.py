"""The five data-quality rules over the curated table, and reports on stored check results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import sql_snippets as _s
from stratus import schemas

R_HIGH, R_LOW, R_ORDER, R_PRECIP, R_DUP = schemas.RULE_NAMES


def row_violations(high: Column, low: Column, precip: Column) -> dict[str, Column]:
    """Per-row violation flags of the four row-level rules."""
    return {
        R_HIGH: high.isNull(),
        R_LOW: low.isNull(),
        R_ORDER: F.coalesce(low >= high, F.lit(False)),
        R_PRECIP: F.coalesce(precip < 0, F.lit(False)),
    }


def rule_counts(obs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Violation counts of all five rules, over the whole table or per ``by`` group.

    Rules 1-4 are one fused aggregate; rule 5 counts keys with two or more rows (within the
    group when ``by`` is given). Both sides aggregate map-side before any shuffle.
    """
    by = by or []
    flags = row_violations(F.col("high_temperature_f"), F.col("low_temperature_f"), F.col("precipitation_inches"))
    simple = obs.groupBy(*by).agg(*[F.count_if(c).alias(n) for n, c in flags.items()])
    dups = (
        obs.groupBy(*by, *schemas.OBS_KEY).agg(F.count("*").alias("n"))
        .groupBy(*by).agg(F.count_if(F.col("n") > 1).alias(R_DUP))
    )
    if not by:
        # Two one-row aggregates combined with a union and a final sum (an empty table gives 0s).
        both = simple.unionByName(dups, allowMissingColumns=True)
        return both.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in schemas.RULE_NAMES])
    return simple.join(dups, by, "full").select(
        *by, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in schemas.RULE_NAMES]
    )


def rules_as_rows(counts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Turn the counts in a row into a row for each rule: ordinal, check_name, failed_count, status, details."""
    keep = keep or []
    structs = [
        F.struct(
            F.lit(i + 1).alias("ordinal"), F.lit(name).alias("check_name"),
            F.col(name).cast("long").alias("failed_count"), F.lit(msg).alias("message"),
        )
        for i, (name, msg) in enumerate(schemas.QUALITY_RULES) if name in counts.columns
    ]
    rows = counts.select(*keep, F.inline(F.array(*structs)))
    failed = F.col("failed_count") > 0
    return rows.select(
        *keep, "ordinal", "check_name", "failed_count",
        F.when(failed, F.lit(schemas.FAIL)).otherwise(F.lit(schemas.PASS)).alias("status"),
        F.when(failed, F.col("message")).otherwise(F.lit("OK")).alias("details"),
    )


def store_quality_checks(obs: DataFrame) -> DataFrame:
    """The five rules over the whole curated table: one row per rule with count and status."""
    return rules_as_rows(rule_counts(obs)).select("ordinal", "check_name", "failed_count", "status", "details")


def single_rule(obs: DataFrame, rule: str) -> DataFrame:
    """One rule's row: check_name, failed_count, status, details. Only that rule's columns are read."""
    if rule == R_DUP:
        count = key_row_counts(obs).agg(F.count_if(F.col("key_rows") > 1).alias(rule))
    else:
        flags = row_violations(F.col("high_temperature_f"), F.col("low_temperature_f"), F.col("precipitation_inches"))
        count = obs.agg(F.count_if(flags[rule]).alias(rule))
    return rules_as_rows(count).select("check_name", "failed_count", "status", "details")


def batch_scope_quality_checks(obs: DataFrame) -> DataFrame:
    """The five rules over each batch's own stored rows: five rows per batch_id."""
    counts = rule_counts(obs, by=["batch_id"])
    return rules_as_rows(counts, keep=["batch_id"]).select("batch_id", "check_name", "failed_count", "status")


def key_row_counts(obs: DataFrame) -> DataFrame:
    """Rows per curated key (aggregated map-side, so a hot key costs one small partial per task)."""
    return obs.groupBy(*schemas.OBS_KEY).agg(F.count("*").alias("key_rows"))


def quality_violation_rows(obs: DataFrame) -> DataFrame:
    """Every stored row breaking at least one rule, with the broken rule names in rule order."""
    with_counts = obs.join(key_row_counts(obs), schemas.OBS_KEY, "left")
    flags = row_violations(F.col("high_temperature_f"), F.col("low_temperature_f"), F.col("precipitation_inches"))
    flags[R_DUP] = F.col("key_rows") > 1
    names = F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()])
    out = with_counts.withColumn("violations", F.filter(names, lambda x: x.isNotNull()))
    return out.filter(F.size("violations") > 0).select(
        *[f.name for f in schemas.WEATHER_OBSERVATIONS.fields], "violations"
    )


def rule_order(name: Column) -> Column:
    """Sort key of a rule name: its ordinal for the five rules, after them for any other name."""
    return F.coalesce(
        F.array_position(F.array(*[F.lit(n) for n in schemas.RULE_NAMES]), name), F.lit(len(schemas.RULE_NAMES) + 1)
    ).cast("int")


def quality_failure_summary(results: DataFrame) -> DataFrame:
    """Per batch: the number of failed rules and the run's failure message, rules in rule order."""
    distinct = results.dropDuplicates(["check_id"])
    failed = F.when(F.col("status") == schemas.FAIL, F.struct(rule_order(F.col("check_name")).alias("o"),
                                                               F.col("check_name").alias("n")))
    per_batch = distinct.groupBy("batch_id").agg(F.array_sort(F.collect_set(failed)).alias("f"))
    names = F.transform(F.col("f"), lambda s: s["n"])
    return per_batch.select(
        "batch_id",
        F.size("f").cast("int").alias("failed_rules"),
        F.when(F.size("f") > 0, F.concat(F.lit(schemas.QUALITY_PREFIX), F.array_join(names, ", "))).alias("message"),
    )


def sticky_failure_onset(results: DataFrame) -> DataFrame:
    """Per rule: when it first failed (and in which batch), and how many results failed."""
    distinct = results.dropDuplicates(["check_id"])
    is_fail = F.col("status") == schemas.FAIL
    return distinct.groupBy("check_name").agg(
        F.min(F.when(is_fail, F.col("checked_at"))).alias("first_fail_at"),
        F.min_by(F.when(is_fail, F.col("batch_id")),
                 F.when(is_fail, F.struct(F.col("checked_at").isNull(), "checked_at", "check_id"))
                 ).alias("first_fail_batch"),
        F.count_if(is_fail).alias("fail_results"),
        F.count("*").alias("results"),
    )


def run_quality_consistency(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Loading runs audited against their quality rows: five each, FAILED exactly when one failed."""
    distinct = results.dropDuplicates(["check_id"])
    per_batch = distinct.groupBy("batch_id").agg(
        F.count("*").alias("quality_rows"),
        F.count_distinct(F.when(F.col("status") == schemas.FAIL, F.col("check_name"))).alias("failed_rules"),
    )
    loading = runs.filter(F.col("rows_loaded") == 1).select("batch_id", "status")
    out = loading.join(per_batch, "batch_id", "left").select(
        "batch_id", "status",
        F.coalesce("quality_rows", F.lit(0)).alias("quality_rows"),
        F.coalesce("failed_rules", F.lit(0)).alias("failed_rules"),
    )
    expected = F.when(F.col("failed_rules") > 0, F.lit(schemas.FAILED)).otherwise(F.lit(schemas.SUCCESS))
    return out.withColumn(
        "consistent", F.coalesce((F.col("quality_rows") == 5) & (F.col("status") == expected), F.lit(False))
    )


# Reference SQL (DuckDB) for the rule reports above.

_RULE_COUNTS_SQL = ", ".join(
    f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS c{i + 1}"
    for i, cond in enumerate(_s.RULE_FILTERS.values()))

STORE_QUALITY_CHECKS_SQL = f"""
WITH c AS (SELECT {_RULE_COUNTS_SQL} FROM weather_observations),
d AS (SELECT CAST(count(*) AS BIGINT) AS c5 FROM (
        SELECT 1 FROM weather_observations GROUP BY city, source, observation_date HAVING count(*) > 1)),
r AS (
  {" UNION ALL ".join(
      f"SELECT {i + 1} AS ordinal, '{name}' AS check_name, c{i + 1} AS failed_count, '{msg}' AS message FROM c, d"
      for i, (name, msg) in enumerate(schemas.QUALITY_RULES))}
)
SELECT CAST(ordinal AS INTEGER) AS ordinal, check_name, failed_count,
       CASE WHEN failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CASE WHEN failed_count = 0 THEN 'OK' ELSE message END AS details
FROM r
"""


def single_rule_sql(rule: str) -> str:
    """Reference SQL for one rule's row."""
    return (f"SELECT check_name, failed_count, status, details FROM ({STORE_QUALITY_CHECKS_SQL}) "
            f"WHERE check_name = '{rule}'")


HIGH_TEMPERATURE_NOT_NULL_SQL = single_rule_sql(R_HIGH)
LOW_TEMPERATURE_NOT_NULL_SQL = single_rule_sql(R_LOW)
LOW_TEMP_BELOW_HIGH_TEMP_SQL = single_rule_sql(R_ORDER)
PRECIPITATION_NOT_NEGATIVE_SQL = single_rule_sql(R_PRECIP)
NO_DUPLICATE_OBSERVATIONS_SQL = single_rule_sql(R_DUP)

BATCH_SCOPE_QUALITY_CHECKS_SQL = f"""
WITH b AS (SELECT batch_id, {_RULE_COUNTS_SQL} FROM weather_observations GROUP BY batch_id),
d AS (SELECT batch_id, CAST(count(*) AS BIGINT) AS c5 FROM (
        SELECT batch_id FROM weather_observations GROUP BY batch_id, city, source, observation_date
        HAVING count(*) > 1) GROUP BY batch_id),
j AS (SELECT b.*, COALESCE(d.c5, 0) AS c5 FROM b LEFT JOIN d USING (batch_id))
{" UNION ALL ".join(
    f"SELECT batch_id, '{name}' AS check_name, c{i + 1} AS failed_count, "
    f"CASE WHEN c{i + 1} = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM j"
    for i, (name, _) in enumerate(schemas.QUALITY_RULES))}
"""

_RULE_ORDER_SQL = "CASE check_name " + " ".join(
    f"WHEN '{n}' THEN {i + 1}" for i, n in enumerate(schemas.RULE_NAMES)) + " ELSE 6 END"

QUALITY_FAILURE_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM data_quality_results),
f AS (SELECT DISTINCT batch_id, check_name FROM d WHERE status = 'FAIL'),
o AS (SELECT batch_id, check_name, {_RULE_ORDER_SQL} AS ord FROM f)
SELECT b.batch_id, CAST(count(o.check_name) AS INTEGER) AS failed_rules,
       CASE WHEN count(o.check_name) > 0
            THEN 'Quality checks failed: ' || string_agg(o.check_name, ', ' ORDER BY o.ord, o.check_name) END AS message
FROM (SELECT DISTINCT batch_id FROM d) b LEFT JOIN o USING (batch_id)
GROUP BY b.batch_id
"""

STICKY_FAILURE_ONSET_SQL = """
WITH d AS (SELECT DISTINCT * FROM data_quality_results),
first_fail AS (
  SELECT check_name, checked_at AS first_fail_at, batch_id AS first_fail_batch FROM (
    SELECT *, row_number() OVER (PARTITION BY check_name ORDER BY checked_at, check_id) AS rn
    FROM d WHERE status = 'FAIL') WHERE rn = 1),
n AS (SELECT check_name, CAST(count(DISTINCT check_id) FILTER (WHERE status = 'FAIL') AS BIGINT) AS fail_results,
             CAST(count(DISTINCT check_id) AS BIGINT) AS results FROM d GROUP BY check_name)
SELECT n.check_name, f.first_fail_at, f.first_fail_batch, n.fail_results, n.results
FROM n LEFT JOIN first_fail f USING (check_name)
"""

RUN_QUALITY_CONSISTENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM data_quality_results),
q AS (SELECT batch_id, count(DISTINCT check_id) AS quality_rows,
             count(DISTINCT check_name) FILTER (WHERE status = 'FAIL') AS failed_rules
      FROM d GROUP BY batch_id)
SELECT r.batch_id, r.status, CAST(COALESCE(q.quality_rows, 0) AS BIGINT) AS quality_rows,
       CAST(COALESCE(q.failed_rules, 0) AS BIGINT) AS failed_rules,
       COALESCE(COALESCE(q.quality_rows, 0) = 5 AND r.status =
           CASE WHEN COALESCE(q.failed_rules, 0) > 0 THEN 'FAILED' ELSE 'SUCCESS' END, false) AS consistent
FROM pipeline_runs r LEFT JOIN q USING (batch_id)
WHERE r.rows_loaded = 1
"""

QUALITY_VIOLATION_ROWS_SQL = """
WITH k AS (SELECT city, source, observation_date, count(*) AS n FROM weather_observations GROUP BY ALL),
v AS (
  SELECT w.*, list_filter([
      CASE WHEN w.high_temperature_f IS NULL THEN 'high_temperature_not_null' END,
      CASE WHEN w.low_temperature_f IS NULL THEN 'low_temperature_not_null' END,
      CASE WHEN w.low_temperature_f >= w.high_temperature_f THEN 'low_temp_below_high_temp' END,
      CASE WHEN w.precipitation_inches < 0 THEN 'precipitation_not_negative' END,
      CASE WHEN k.n > 1 THEN 'no_duplicate_observations' END], lambda x: x IS NOT NULL) AS violations
  FROM weather_observations w JOIN k USING (city, source, observation_date))
SELECT city, source, observation_date, high_temperature_f, low_temperature_f, precipitation_inches,
       weather_condition, weather_code, batch_id, updated_at, violations
FROM v WHERE len(violations) > 0
"""
