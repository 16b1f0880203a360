"""Temperatures judged by their surroundings: estimates from nearby cities, and lasting shifts within a city."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.climate import city_day_midpoints

EARTH_KM = 6371.0
#: Parts that the days of a month are dealt into, so that a region with many cities is the work of many tasks.
MONTH_PARTS = 4


def city_regions(cities: DataFrame, within_km: float) -> tuple[DataFrame, DataFrame]:
    """The region each city is in, and all regions that hold a city which may be less than ``within_km`` away.

    The first has city, at (its place on the unit sphere), at_rows (how many rows name it there) and region, the
    second neighbour, to, to_rows and region. Regions are cubes twice as wide as the greatest straight distance, so
    this also holds near the poles and the date line. A city named with several places is in one region with all of them.
    """
    reach = 2 * math.sin(within_km / (2 * EARTH_KM)) * (1 + 1e-9)
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}
    places = cities.filter("latitude is not null and longitude is not null").groupBy(
        "city", F.struct(*[p.alias(c) for c, p in point.items()]).alias("at")).agg(F.count("*").alias("at_rows"))
    placed = places.withColumn("cube", F.xxhash64(*[F.floor(F.col(f"at.{c}") / (2 * reach)) for c in point]))
    homes = placed.join(placed.groupBy("city").agg(F.min("cube").alias("region")), "city")
    around = places
    for c in point:
        first, last = (F.floor((F.col(f"at.{c}") + side) / (2 * reach)) for side in (-reach, reach))
        around = around.withColumn(f"cube_{c}", F.explode(F.sequence(first, last)))
    reached = around.withColumn("cube", F.xxhash64(*[f"cube_{c}" for c in point])).join(homes.select("cube", "region").distinct(), "cube")
    return homes.drop("cube"), reached.select(F.col("city").alias("neighbour"), F.col("at").alias("to"), F.col("at_rows").alias("to_rows"), "region").distinct()


def nearby_city_temperatures(cities: DataFrame, obs: DataFrame, within_km: float = 1200.0) -> DataFrame:
    """Each city's midpoint per day beside an estimate from nearby cities, from its first to its last midpoint.

    The estimate is what is normal for the city in that month, plus how far its neighbours were from their own
    normals that day, nearer ones weighing more. Days on which no neighbour has a midpoint have no row.

    Each midpoint is sent to the regions that its city's neighbours may be in, and there it meets them and is added up.
    So what is shuffled grows with the midpoints and the cities, not with the pairs of neighbours.
    """
    mids = city_day_midpoints(obs).join(cities.select("city"), "city", "left_semi").withColumnRenamed("observation_date", "day")
    normals = mids.groupBy("city", F.month("day").alias("month")).agg(F.avg("midpoint_f").alias("normal_f"))
    spans = mids.groupBy("city").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    homes, reached = city_regions(cities, within_km)
    told = mids.withColumn("month", F.month("day")).join(normals, ["city", "month"]).withColumnRenamed("city", "neighbour").join(
        reached, "neighbour").select("region", "month", F.pmod(F.unix_date("day"), F.lit(MONTH_PARTS)).alias("part"), "neighbour", "day",
                                     "midpoint_f", (F.col("midpoint_f") - F.col("normal_f")).alias("departure"), "to", "to_rows")
    asked = homes.join(spans, "city").join(normals, "city").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(MONTH_PARTS - 1))))
    straight = F.sqrt(sum((F.col(f"at.{c}") - F.col(f"to.{c}")) ** 2 for c in "xyz"))
    # Merged, not broadcast: all that concerns a city's day is then in one task. A fixed number of tasks, as what they
    # make is much larger than what they read, by which Spark would put them together.
    keys, tasks = ["region", "month", "part"], int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = told.repartition(tasks, *keys).join(asked.repartition(tasks, *keys).hint("merge"), keys).filter(F.col("day").between(F.col("first"), F.col("last"))).withColumn(
        "km", 2 * EARTH_KM * F.asin(F.least(straight / 2, F.lit(1.0)))).filter((F.col("km") < within_km) | (F.col("city") == F.col("neighbour")))
    other, rows = F.col("city") != F.col("neighbour"), F.col("at_rows") * F.col("to_rows")
    weight = F.when(other, (1 - F.col("km") / within_km) * rows)
    found = near.groupBy(*keys, "city", "day").agg(
        F.max(F.when(~other, F.col("midpoint_f"))).alias("observed_f"), F.first("normal_f").alias("normal_f"),
        F.sum(weight * F.col("departure")).alias("departures"), F.sum(weight).alias("weights"), F.sum(F.when(other, rows)).alias("neighbours"))
    return found.filter("neighbours > 0").select(
        "city", "day", "observed_f", (F.col("normal_f") + F.col("departures") / F.col("weights")).alias("estimate_f"), "neighbours")


def best_cuts(values: np.ndarray, penalty: float) -> list[int]:
    """Where to cut the values into segments so that squared distances to the segments' means, plus the penalty
    per segment, are least. Returns the segments' starts. Of equally good cuts, the fewest and then the earliest.

    A start that is worse than a new segment here stays so for all later ends, so it is dropped.
    """
    sums, squares = np.r_[0, np.cumsum(values)], np.r_[0, np.cumsum(values ** 2)]
    best = np.zeros(len(values) + 1)
    starts: list[tuple[int, ...]] = [()]
    open_starts = np.array([0])
    for end in range(1, len(values) + 1):
        spread = squares[end] - squares[open_starts] - (sums[end] - sums[open_starts]) ** 2 / (end - open_starts)
        cost = best[open_starts] + np.maximum(spread, 0)
        equal = open_starts[cost <= cost.min() + 1e-9 * (1 + abs(cost.min()))]
        best[end] = cost.min() + penalty
        starts.append(min(((*starts[k], int(k)) for k in equal), key=lambda cuts: (len(cuts), cuts)))
        open_starts = np.r_[open_starts[cost <= best[end] + 1e-6], end]
    return list(starts[-1])


def city_temperature_shifts(obs: DataFrame) -> DataFrame:
    """Each city's days in segments of lasting level: a change of level hints at wrong coordinates or another source.

    Midpoints are taken less the city's mean for the month of the year. A further segment must explain more than
    ln(days) times the usual squared difference from day to day. A city's days are at most those of the calendar,
    so each city is one task's work.
    """
    mids = city_day_midpoints(obs).withColumn("month", F.month("observation_date"))
    normals = mids.groupBy("city", "month").agg(F.avg("midpoint_f").alias("normal_f"))
    departures = mids.join(normals, ["city", "month"]).select(
        "city", "observation_date", "midpoint_f", (F.col("midpoint_f") - F.col("normal_f")).alias("departure"))

    def segments(days: pa.Table) -> pa.Table:
        days = days.sort_by("observation_date")
        departure, n = days["departure"].to_numpy(), days.num_rows
        noise = np.mean(np.diff(departure) ** 2) if n > 1 else 0.0
        first = np.array(best_cuts(departure, max(1.0, math.log(n) * noise)))
        last = np.r_[first[1:], n] - 1
        level = np.mean(days["midpoint_f"].to_numpy()) + np.add.reduceat(departure, first) / (last - first + 1)
        dates = days["observation_date"].combine_chunks()
        return pa.table({"city": days["city"].take(pa.array(first)), "segment": pa.array(np.arange(1, len(first) + 1), pa.int32()),
                         "start_date": dates.take(pa.array(first)), "end_date": dates.take(pa.array(last)),
                         "days": pa.array(last - first + 1), "level_f": pa.array(level)})

    return departures.groupBy("city").applyInArrow(
        segments, "city string, segment int, start_date date, end_date date, days long, level_f double")


# Reference SQL (DuckDB) for the estimates above.
NEARBY_CITY_TEMPERATURES_SQL = """
WITH m AS (SELECT city, observation_date AS day, avg((high_temperature_f + low_temperature_f) / 2) AS mid FROM weather_observations
           WHERE high_temperature_f IS NOT NULL AND low_temperature_f IS NOT NULL AND city IN (SELECT city FROM cities) GROUP BY ALL),
n AS (SELECT city, month(day) AS month, avg(mid) AS normal FROM m GROUP BY ALL),
p AS (SELECT a.city, b.city AS neighbour, 1 - 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) / 1200 AS weight
      FROM cities a JOIN cities b ON a.city <> b.city),
e AS (SELECT p.city, m.day, sum(weight * (mid - normal)) / sum(weight) AS departure, count(*) AS neighbours
      FROM p JOIN m ON m.city = p.neighbour JOIN n ON n.city = m.city AND n.month = month(m.day) WHERE weight > 0 GROUP BY ALL),
s AS (SELECT city, min(day) AS a, max(day) AS b FROM m GROUP BY city)
SELECT e.city, e.day, m.mid AS observed_f, n.normal + e.departure AS estimate_f, e.neighbours
FROM e JOIN s ON s.city = e.city AND e.day BETWEEN s.a AND s.b JOIN n ON n.city = e.city AND n.month = month(e.day)
LEFT JOIN m ON m.city = e.city AND m.day = e.day
"""
