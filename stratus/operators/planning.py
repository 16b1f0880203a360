"""Plan backfills: the fewest date spans that fetch every requested day once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.dates import valid_iso_date
from stratus.operators.intake import stored_source_keys


def plan_backfill_fetches(ranges: DataFrame, cities: DataFrame, obs: DataFrame, source: str = schemas.SOURCE) -> DataFrame:
    """One row per unbroken run of days that valid ranges of a known city ask for and the source has not stored.

    ``ranges`` counts the ranges that ask for at least one of the days. Ranges are first reduced to one row per
    city and start or end day, so every window runs over a calendar's days at most, however many ranges a city has.
    """
    start, end = valid_iso_date(F.col("start_date")), valid_iso_date(F.col("end_date"))
    valid = ranges.select("city", start.alias("start"), end.alias("end")).filter("start <= end").join(
        cities.select("city").distinct(), "city", "left_semi")

    # Overlapping and touching ranges are one island: a new one starts more than a day after all earlier ends.
    by_start = Window.partitionBy("city").orderBy("start")
    longest = valid.groupBy("city", "start").agg(F.max("end").alias("end"), F.count("*").alias("opened"))
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    islands = longest.withColumn("new", F.coalesce(F.datediff("start", before) > 1, F.lit(True)).cast("int")).withColumn(
        "island", F.sum("new").over(by_start)).groupBy("city", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    days = islands.select("city", F.explode(F.sequence("start", "end")).alias("observation_date")).join(
        stored_source_keys(obs, source), ["city", "observation_date"], "left_anti")
    # Days of one run have the same distance to their place among the city's days.
    place = F.row_number().over(Window.partitionBy("city").orderBy("observation_date"))
    spans = days.withColumn("run", F.date_sub("observation_date", place)).groupBy("city", "run").agg(
        F.min("observation_date").alias("start_date"), F.max("observation_date").alias("end_date"), F.count("*").alias("days"))

    # A range asks for a day of a span unless it starts after the span or ends before it.
    def at(rows: DataFrame, day: str, turn: int, opened, closed, run) -> DataFrame:
        return rows.select("city", F.col(day).alias("day"), F.lit(turn).alias("turn"), opened.alias("opened"), closed.alias("closed"), run.alias("run"))

    none, no_run = F.lit(0).cast("long"), F.lit(None).cast("date")
    closing = valid.groupBy("city", "end").agg(F.count("*").alias("closed"))
    timeline = (at(longest, "start", 0, F.col("opened"), none, no_run).union(at(closing, "end", 2, none, F.col("closed"), no_run))
                .union(at(spans, "start_date", 1, none, none, F.col("run"))).union(at(spans, "end_date", 1, none, none, F.col("run"))))
    so_far = Window.partitionBy("city").orderBy("day", "turn").rowsBetween(Window.unboundedPreceding, 0)
    counted = timeline.select("city", "run", F.sum("opened").over(so_far).alias("opened"), F.sum("closed").over(so_far).alias("closed")).filter(
        "run IS NOT NULL").groupBy("city", "run").agg((F.max("opened") - F.min("closed")).alias("ranges"))
    return spans.join(counted, ["city", "run"]).select("city", "start_date", "end_date", "days", "ranges")


# Reference SQL (DuckDB) for the plan above.
PLAN_BACKFILL_FETCHES_SQL = r"""
WITH v AS (SELECT range_id, city, TRY_CAST(start_date AS DATE) AS s, TRY_CAST(end_date AS DATE) AS e FROM ranges
           WHERE regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND city IN (SELECT city FROM cities)),
asked AS (SELECT range_id, city, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM v WHERE s <= e),
open AS (SELECT * FROM asked a WHERE NOT EXISTS (
           SELECT 1 FROM weather_observations o WHERE o.city = a.city AND o.observation_date = a.day AND o.source = 'Open-Meteo')),
days AS (SELECT DISTINCT city, day FROM open),
runs AS (SELECT city, day, day - CAST(row_number() OVER (PARTITION BY city ORDER BY day) AS INTEGER) AS run FROM days)
SELECT r.city, min(r.day) AS start_date, max(r.day) AS end_date, count(DISTINCT r.day) AS days, count(DISTINCT o.range_id) AS ranges
FROM runs r JOIN open o ON o.city = r.city AND o.day = r.day GROUP BY r.city, r.run
"""
