"""Learned models and clustering over the stored tables, trained and scored with plain aggregates and columns.

* ``next_day_high_forecast``: a linear model of a city's next high from the high of the day before and
  what is usual for the city and season. Days of a later period are held out to score it.
* ``null_response_risk``: a logistic model of the chance that a usable response carries null
  temperatures, from the request's age at fetch time, the fetch hour and the city's history.
* ``city_climate_clusters``: k-means (Lloyd's algorithm) on 12-month temperature profiles with
  a fixed start and a fixed number of rounds; only the k centres ever reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.dates import utc_date, valid_iso_date
from stratus.operators.intake import attach_city_coordinates, resolve_requested_dates
from stratus.operators.responses import latest_parsed_response
from stratus.session import shared_work_dir

TEST_SHARE = 0.2
#: A forecast model is fitted to at least this many examples.
LEAST_EXAMPLES = 30
#: What the chance of null temperatures is learnt from.
RISK_FEATURES = ["age_days", "log_age", "older_than_35", "fetch_hour", "city_null_rate"]


def _time_cutoff(df: DataFrame, col: str, share: float = TEST_SHARE):
    """The value of ``col`` (a date) splitting off roughly the last ``share`` of rows."""
    q = df.agg(F.percentile_approx(F.unix_date(col), 1.0 - share, 10_000).alias("q")).first()["q"]
    return q


def _season(d) -> list:
    angle = F.dayofyear(d) * F.lit(2 * math.pi / 365.25)
    return [F.sin(angle).alias("season_sin"), F.cos(angle).alias("season_cos")]


def city_day_highs(obs: DataFrame) -> DataFrame:
    """The mean high of each city and day that has one."""
    return obs.filter(F.col("high_temperature_f").isNotNull() & F.col("observation_date").isNotNull()).groupBy(
        "city", F.col("observation_date").alias("day")).agg(F.avg("high_temperature_f").alias("high_f"))


def _materialise(df: DataFrame) -> DataFrame:
    """Cut lineage before iterative fitting: a reliable checkpoint in the shared work folder."""
    shared_work_dir(df.sparkSession)
    return df.checkpoint()


def fit_model(examples: DataFrame, features: list[str], label: str, ridge: float, chance: bool = False) -> Column:
    """What a linear model of label, learnt from the examples, predicts for a row with the features; no value may be null.

    With chance, label is 0 or 1 and the model is logistic. Each Newton step sums the products of the scaled
    features in one aggregate, so the driver gets a few numbers however many examples there are. ridge is the
    penalty on squared weights of the scaled features, per example.
    """
    found = examples.agg(*[f(c) for c in features for f in (F.avg, F.stddev_pop)]).first()
    scaled = [(F.col(c) - F.lit(found[2 * k])) / F.lit(found[2 * k + 1] or 1.0) for k, c in enumerate(features)] + [F.lit(1.0)]
    n = len(scaled)
    penalty = np.diag([ridge] * (n - 1) + [0.0])
    weights = np.zeros(n)

    def predicted() -> Column:
        margin = sum(F.lit(float(w)) * x for w, x in zip(weights, scaled, strict=True))
        return 1 / (1 + F.exp(-margin)) if chance else margin

    for _ in range(25):
        rows = examples.select(F.col(label).alias("y"), predicted().alias("p"), *[x.alias(f"x{k}") for k, x in enumerate(scaled)])
        weight = F.col("p") * (1 - F.col("p")) if chance else F.lit(1.0)
        pairs = [(a, b) for a in range(n) for b in range(a, n)]
        sums = rows.agg(*[F.avg(weight * F.col(f"x{a}") * F.col(f"x{b}")) for a, b in pairs],
                        *[F.avg((F.col("y") - F.col("p")) * F.col(f"x{a}")) for a in range(n)]).first()
        curve = np.zeros((n, n))
        for (a, b), value in zip(pairs, sums, strict=False):
            curve[a, b] = curve[b, a] = value
        step = np.linalg.lstsq(curve + penalty, np.array(sums[len(pairs):]) - penalty @ weights, rcond=None)[0]
        weights += step
        if np.abs(step).max() < 1e-9 or not chance:
            break
    return predicted()


def _predict(rows: DataFrame, examples: DataFrame, features: list[str], output: str, fallback: str) -> DataFrame:
    """rows with a linear model of high_f in column output; with too few examples, fallback stands in for it."""
    if examples.limit(LEAST_EXAMPLES).count() < LEAST_EXAMPLES:
        return rows.withColumn(output, F.col(fallback))
    return rows.withColumn(output, fit_model(examples, features, "high_f", ridge=0.01))


def next_day_high_forecast(obs: DataFrame) -> DataFrame:
    """For the day after each city-day with a high: the forecast, and the actual high where there is one.

    The models learn from the first four fifths of days; later ones are ``held_out``. ``last_high_f`` (the day
    before) and ``usual_high_f`` (the city's mean and the season) are naive forecasts to compare with. A high
    that is learnt from is left out of its own city's mean.
    """
    highs = _materialise(city_day_highs(obs))
    cutoff = F.lit(_time_cutoff(highs, "day")).cast("int")
    learnt = F.coalesce(F.unix_date("day") <= cutoff, F.lit(False)) & F.col("high_f").isNotNull()
    history = highs.filter(learnt).groupBy("city").agg(F.sum("high_f").alias("total"), F.count("*").alias("days"))
    overall = highs.filter(learnt).agg(F.avg("high_f")).first()[0] or 0.0

    def described(rows: DataFrame) -> DataFrame:
        # Five days at the overall mean steady the mean of a city with few days.
        total = F.coalesce("total", F.lit(0.0)) - F.when(learnt, F.col("high_f")).otherwise(0.0) + 5 * overall
        days = F.coalesce("days", F.lit(0)) - learnt.cast("int") + 5
        return rows.join(history, "city", "left").select(*rows.columns, (total / days).alias("city_mean_f"), *_season(F.col("day")))

    next_days = highs.select("city", F.date_add("day", 1).alias("day"), F.col("high_f").alias("last_high_f")).join(
        highs, ["city", "day"], "left")
    usual = _materialise(_predict(described(next_days), described(highs).filter(learnt),
                                  ["city_mean_f", "season_sin", "season_cos"], "usual_high_f", fallback="city_mean_f"))
    found = _predict(usual, usual.filter(learnt), ["usual_high_f", "last_high_f"], "forecast_high_f", fallback="last_high_f")
    return found.select("city", F.col("day").alias("forecast_date"), "forecast_high_f", F.col("high_f").alias("actual_high_f"),
                        "last_high_f", "usual_high_f", (F.unix_date("day") > cutoff).alias("held_out"))


def null_risk_examples(requests: DataFrame, responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Usable responses of known-city requests with a valid date: features and the null label."""
    reqs = resolve_requested_dates(requests).select("request_seq", "city", "requested_date")
    chosen = latest_parsed_response(responses.filter(F.col("request_seq").isNotNull()), ["request_seq"])
    parsed = attach_city_coordinates(reqs.join(chosen, "request_seq"), cities)
    day = valid_iso_date(F.col("requested_date"))
    ok = parsed.filter(F.col("known") & F.col("usable") & ~F.coalesce(F.col("fault") == "early", F.lit(False))
                       & day.isNotNull())
    age = F.datediff(utc_date(F.col("fetched_at")), day)
    return ok.select(
        "request_seq", "city", "requested_date", age.alias("age_days"),
        (F.col("high_temperature_f").isNull() | F.col("low_temperature_f").isNull()).cast("double").alias("label"),
        F.hour("fetched_at").alias("fetch_hour"),
    ).select("*", (F.col("age_days") > 35).cast("double").alias("older_than_35"),
             F.log1p(F.greatest(F.col("age_days"), F.lit(0))).alias("log_age"))


def null_response_risk(requests: DataFrame, responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Per usable request: the learned chance of null temperatures, the outcome, and its split."""
    ex = _materialise(null_risk_examples(requests, responses, cities))
    cut = ex.agg(F.percentile_approx("request_seq", 1.0 - TEST_SHARE, 10_000)).first()[0]
    ex = ex.withColumn("split", F.when(F.col("request_seq") > F.lit(cut), F.lit("test")).otherwise(F.lit("train")))
    train = ex.filter(F.col("split") == "train")
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    # City history as a smoothed training null rate (ten pseudo-observations at the overall rate). A row
    # that is learnt from is left out of its own city's history.
    history = train.groupBy("city").agg(F.sum("label").alias("nulls"), F.count("*").alias("n"))
    own = (F.col("split") == "train").cast("int")
    feats = _materialise(ex.join(history, "city", "left").withColumn("city_null_rate", F.coalesce(
        (F.col("nulls") - own * F.col("label") + 10 * prior) / (F.col("n") - own + 10), F.lit(prior))))
    learnt = feats.filter(F.col("split") == "train")
    risk = fit_model(learnt, RISK_FEATURES, "label", ridge=0.001, chance=True) if learnt.limit(1).count() else F.lit(prior)
    return feats.select(
        "request_seq", "city", "requested_date", "age_days", F.col("label").cast("boolean").alias("null_temperatures"),
        risk.alias("risk"), "split",
    )


def monthly_profiles(obs: DataFrame) -> DataFrame:
    """City -> 12 monthly mean midpoints; cities missing a month are left out."""
    both = obs.filter(F.col("high_temperature_f").isNotNull() & F.col("low_temperature_f").isNotNull())
    monthly = both.groupBy("city", F.month("observation_date").alias("m")).agg(
        F.avg((F.col("high_temperature_f") + F.col("low_temperature_f")) / 2).alias("v"))
    wide = monthly.groupBy("city").pivot("m", list(range(1, 13))).agg(F.first("v"))
    cols = [F.col(str(m)) for m in range(1, 13)]
    return wide.select("city", F.array(*cols).alias("profile")).filter(
        F.forall("profile", lambda x: x.isNotNull()))


def _distances(profile, centers: list[list[float]]):
    return [F.sqrt(F.aggregate(F.zip_with(profile, F.array(*[F.lit(float(x)) for x in c]),
                                          lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
            for c in centers]


def _assign(profiles: DataFrame, centers: list[list[float]]) -> DataFrame:
    pairs = [F.struct(d.alias("d"), F.lit(k).alias("k")) for k, d in enumerate(_distances(F.col("profile"), centers))]
    best = F.array_min(F.array(*pairs))
    return profiles.withColumn("cluster", best["k"]).withColumn("distance", best["d"])


def city_climate_clusters(obs: DataFrame, k: int = 8, rounds: int = 20) -> DataFrame:
    """k-means of monthly profiles: first k cities by name as the start, exactly ``rounds`` rounds."""
    profiles = _materialise(monthly_profiles(obs))
    start = profiles.orderBy("city").limit(k).collect()
    centers = [list(r["profile"]) for r in start]
    if not centers:
        return profiles.select("city", F.lit(None).cast("int").alias("cluster"),
                               F.lit(None).cast("double").alias("distance"))
    assigned = None
    for _ in range(rounds):
        assigned = _assign(profiles, centers)
        means = assigned.groupBy("cluster").agg(
            *[F.avg(F.col("profile")[i]).alias(f"c{i}") for i in range(12)]).collect()
        for row in means:
            centers[row["cluster"]] = [row[f"c{i}"] for i in range(12)]
    final = assigned.drop("distance")
    dist = _distances(F.col("profile"), centers)
    return final.select("city", F.col("cluster").cast("int").alias("cluster"),
                        F.element_at(F.array(*dist), F.col("cluster") + 1).alias("distance"))
