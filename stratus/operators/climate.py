"""Climate analytics over the curated table: rolling means, anomalies, gaps, records, trends.

Most of these first reduce the curated rows to one midpoint per city-day. A city has at most
one row per calendar day after that step, so per-city work is bounded by the date span, not
by how many rows a hot city stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import sql_snippets as _s
from stratus.functions.dates import year_month
from stratus.functions.rounding import dec6, round_dec
from stratus.operators.views import monthly_weather_summary


def city_day_midpoints(obs: DataFrame) -> DataFrame:
    """One row per city-day with a midpoint: mean of (high + low) / 2 over rows with both values."""
    both = obs.filter(F.col("high_temperature_f").isNotNull() & F.col("low_temperature_f").isNotNull())
    return both.groupBy("city", "observation_date").agg(
        F.avg((F.col("high_temperature_f") + F.col("low_temperature_f")) / 2).alias("midpoint_f")
    )


def rolling_7day_temperature(obs: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of daily midpoints per city (gaps skipped, not zero).

    The window runs over one row per city and calendar day, however many rows a city stores.
    """
    last_days = Window.partitionBy("city").orderBy(F.unix_date("observation_date")).rangeBetween(1 - days, 0)
    return city_day_midpoints(obs).select(
        "city", "observation_date", "midpoint_f", F.avg("midpoint_f").over(last_days).alias("rolling_avg_f"),
        F.count("*").over(last_days).cast("int").alias("days_used"))


def daily_temperature_anomaly(obs: DataFrame) -> DataFrame:
    """Each city-day's midpoint against the city's mean for that calendar day over all years."""
    mids = city_day_midpoints(obs).withColumn("m", F.month("observation_date")).withColumn(
        "d", F.dayofmonth("observation_date"))
    normals = mids.groupBy("city", "m", "d").agg(F.avg("midpoint_f").alias("normal_f"), F.count("*").alias("years"))
    out = mids.join(normals, ["city", "m", "d"], "inner")
    return out.select("city", "observation_date", "midpoint_f", "normal_f",
                      (F.col("midpoint_f") - F.col("normal_f")).alias("anomaly_f"), "years")


def _next_day(days: DataFrame, value: str | None = None) -> DataFrame:
    w = Window.partitionBy("city").orderBy("observation_date")
    out = days.withColumn("next_date", F.lead("observation_date").over(w))
    if value:
        out = out.withColumn("next_value", F.lead(value).over(w))
    return out.filter(F.datediff("next_date", "observation_date") > 1)


def missing_observation_days(obs: DataFrame) -> DataFrame:
    """Calendar days strictly inside each city's stored span that have no stored row."""
    days = obs.select("city", "observation_date").distinct()
    gaps = _next_day(days)
    return gaps.select(
        "city",
        F.explode(F.sequence(F.date_add("observation_date", 1), F.date_sub("next_date", 1))).alias("missing_date"),
    )


def missing_day_interpolation(obs: DataFrame) -> DataFrame:
    """Linear interpolation of the midpoint for each day without one, between its nearest neighbours."""
    gaps = _next_day(city_day_midpoints(obs), "midpoint_f")
    span = F.datediff("next_date", "observation_date")
    exploded = gaps.select(
        "city", "observation_date", "next_date", "midpoint_f", "next_value", span.alias("span"),
        F.explode(F.sequence(F.lit(1), span - 1)).alias("k"),
    )
    return exploded.select(
        "city",
        F.date_add("observation_date", F.col("k")).alias("missing_date"),
        (F.col("midpoint_f") + (F.col("next_value") - F.col("midpoint_f")) * F.col("k") / F.col("span")).alias(
            "estimate_f"),
        (F.col("span") - 1).cast("int").alias("gap_days"),
    )


def month_completeness(obs: DataFrame) -> DataFrame:
    """Per city and month: days with a stored row, days in the month, and missing days."""
    grouped = obs.groupBy("city", year_month(F.col("observation_date")).alias("year_month")).agg(
        F.count_distinct("observation_date").alias("days_observed"),
        F.dayofmonth(F.last_day(F.min("observation_date"))).alias("days_in_month"),
    )
    return grouped.select("city", "year_month", "days_observed", F.col("days_in_month").cast("int"),
                          (F.col("days_in_month") - F.col("days_observed")).cast("long").alias("missing_days"))


def record_day_per_city(obs: DataFrame) -> DataFrame:
    """Per city: record high and low and the first day each was reached."""
    hi = F.when(F.col("high_temperature_f").isNotNull(),
                F.struct((-F.col("high_temperature_f")).alias("v"), F.col("observation_date").alias("d")))
    lo = F.when(F.col("low_temperature_f").isNotNull(),
                F.struct(F.col("low_temperature_f").alias("v"), F.col("observation_date").alias("d")))
    g = obs.groupBy("city").agg(F.min(hi).alias("h"), F.min(lo).alias("l"))
    return g.select("city", (-F.col("h.v")).alias("record_high_f"), F.col("h.d").alias("record_high_date"),
                    F.col("l.v").alias("record_low_f"), F.col("l.d").alias("record_low_date"))


def weather_condition_frequency(obs: DataFrame) -> DataFrame:
    """Rows per city, month and condition label, with the label's share of the city-month."""
    counts = obs.groupBy("city", year_month(F.col("observation_date")).alias("year_month"), "weather_condition").agg(
        F.count("*").alias("rows"))
    # After the grouping a city-month holds one row per distinct label, so this window is small.
    total = F.sum("rows").over(Window.partitionBy("city", "year_month"))
    return counts.withColumn("share", F.col("rows") / total)


def year_over_year_monthly(obs: DataFrame) -> DataFrame:
    """Each city-month's rounded average and rainfall against the same month a year before."""
    monthly = monthly_weather_summary(obs, ordered=False).select(
        "city", "year_month", "avg_temperature_f", "total_precipitation_inches")
    prior = monthly.select(
        "city",
        F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), 12), "yyyy-MM").alias(
            "year_month"),
        F.col("avg_temperature_f").alias("prior_avg_temperature_f"),
        F.col("total_precipitation_inches").alias("prior_total_precipitation_inches"),
    )
    out = monthly.join(prior, ["city", "year_month"], "inner")
    return out.select(
        "city", "year_month", "avg_temperature_f", "prior_avg_temperature_f",
        round_dec(dec6(F.col("avg_temperature_f")) - dec6(F.col("prior_avg_temperature_f")), 1).alias("avg_change"),
        "total_precipitation_inches", "prior_total_precipitation_inches",
        round_dec(dec6(F.col("total_precipitation_inches")) - dec6(F.col("prior_total_precipitation_inches")),
                  3).alias("precipitation_change"),
    )


# Reference SQL (DuckDB) for the analytics above.
_MIDPOINTS_SQL = """
SELECT city, observation_date, avg((high_temperature_f + low_temperature_f) / 2) AS midpoint_f
FROM weather_observations WHERE high_temperature_f IS NOT NULL AND low_temperature_f IS NOT NULL
GROUP BY city, observation_date
"""

ROLLING_7DAY_TEMPERATURE_SQL = f"""
WITH m AS ({_MIDPOINTS_SQL})
SELECT a.city, a.observation_date, a.midpoint_f, avg(b.midpoint_f) AS rolling_avg_f,
       CAST(count(*) AS INTEGER) AS days_used
FROM m a JOIN m b ON a.city = b.city AND b.observation_date BETWEEN a.observation_date - 6 AND a.observation_date
GROUP BY a.city, a.observation_date, a.midpoint_f
"""

DAILY_TEMPERATURE_ANOMALY_SQL = f"""
WITH m AS ({_MIDPOINTS_SQL}),
n AS (SELECT city, month(observation_date) AS mo, day(observation_date) AS dd, avg(midpoint_f) AS normal_f,
             count(*) AS years FROM m GROUP BY 1, 2, 3)
SELECT m.city, m.observation_date, m.midpoint_f, n.normal_f, m.midpoint_f - n.normal_f AS anomaly_f,
       CAST(n.years AS BIGINT) AS years
FROM m JOIN n ON m.city = n.city AND month(m.observation_date) = n.mo AND day(m.observation_date) = n.dd
"""

MISSING_OBSERVATION_DAYS_SQL = """
WITH b AS (SELECT city, min(observation_date) AS lo, max(observation_date) AS hi FROM weather_observations GROUP BY city),
s AS (SELECT city, CAST(lo + CAST(unnest(range(1, datediff('day', lo, hi))) AS INTEGER) AS DATE) AS missing_date FROM b)
SELECT s.city, s.missing_date FROM s
WHERE NOT EXISTS (SELECT 1 FROM weather_observations o WHERE o.city = s.city AND o.observation_date = s.missing_date)
"""

MISSING_DAY_INTERPOLATION_SQL = f"""
WITH m AS ({_MIDPOINTS_SQL}),
g AS (SELECT city, observation_date AS a, midpoint_f AS va,
             lead(observation_date) OVER (PARTITION BY city ORDER BY observation_date) AS b,
             lead(midpoint_f) OVER (PARTITION BY city ORDER BY observation_date) AS vb FROM m),
k AS (SELECT *, unnest(range(1, datediff('day', a, b))) AS k FROM g WHERE b IS NOT NULL AND datediff('day', a, b) > 1)
SELECT city, CAST(a + CAST(k AS INTEGER) AS DATE) AS missing_date,
       va + (vb - va) * k / datediff('day', a, b) AS estimate_f,
       CAST(datediff('day', a, b) - 1 AS INTEGER) AS gap_days
FROM k
"""

MONTH_COMPLETENESS_SQL = """
SELECT city, strftime(observation_date, '%Y-%m') AS year_month,
       CAST(count(DISTINCT observation_date) AS BIGINT) AS days_observed,
       CAST(day(last_day(min(observation_date))) AS INTEGER) AS days_in_month,
       CAST(day(last_day(min(observation_date))) - count(DISTINCT observation_date) AS BIGINT) AS missing_days
FROM weather_observations GROUP BY 1, 2
"""

RECORD_DAY_PER_CITY_SQL = """
WITH x AS (SELECT city, max(high_temperature_f) AS hi, min(low_temperature_f) AS lo
           FROM weather_observations GROUP BY city)
SELECT x.city, x.hi AS record_high_f,
       (SELECT min(observation_date) FROM weather_observations w
        WHERE w.city = x.city AND w.high_temperature_f = x.hi) AS record_high_date,
       x.lo AS record_low_f,
       (SELECT min(observation_date) FROM weather_observations w
        WHERE w.city = x.city AND w.low_temperature_f = x.lo) AS record_low_date
FROM x
"""

WEATHER_CONDITION_FREQUENCY_SQL = """
WITH c AS (SELECT city, strftime(observation_date, '%Y-%m') AS year_month, weather_condition, count(*) AS rows
           FROM weather_observations GROUP BY 1, 2, 3)
SELECT city, year_month, weather_condition, CAST(rows AS BIGINT) AS rows,
       rows / sum(rows) OVER (PARTITION BY city, year_month) AS share
FROM c
"""

YEAR_OVER_YEAR_MONTHLY_SQL = f"""
WITH m AS (SELECT city, strftime(observation_date, '%Y-%m') AS year_month, {_s.mean_midpoint()} AS a,
                  {_s.round_dec('sum(' + _s.dec6('precipitation_inches') + ')', 3)} AS p
           FROM weather_observations GROUP BY 1, 2)
SELECT m.city, m.year_month, m.a AS avg_temperature_f, pr.a AS prior_avg_temperature_f,
       {_s.round_dec(_s.dec6('m.a') + ' - ' + _s.dec6('pr.a'), 1)} AS avg_change,
       m.p AS total_precipitation_inches, pr.p AS prior_total_precipitation_inches,
       {_s.round_dec(_s.dec6('m.p') + ' - ' + _s.dec6('pr.p'), 3)} AS precipitation_change
FROM m JOIN m pr ON pr.city = m.city
 AND pr.year_month = strftime(CAST(strptime(m.year_month || '-01', '%Y-%m-%d') AS DATE) - INTERVAL 12 MONTH, '%Y-%m')
"""
