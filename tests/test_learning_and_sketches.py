"""Approximate, learned and clustered results: tolerances, held-out accuracy, brute-force k-means."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from stratus import queries
from stratus.operators import learning
from tests.conftest import sf


def table(folder, name):
    return pq.read_table(f"{sf(folder)}/{name}.parquet").to_pandas()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_cities_within_five_percent(spark, folder):
    req = table(folder, "requests")
    req["day"] = req["submitted_at"].dt.tz_convert("UTC").dt.date
    exact = req.groupby("day")["city"].nunique().to_dict()
    got = {r.submit_date: r.approx_cities for r in queries.approx_distinct_cities_per_day(spark, sf(folder)).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def _rank_ok(values, value, q):
    values = sorted(values)
    n = len(values)
    exact_rank = max(1, math.ceil(q * n))
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - exact_rank) <= tol for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_high_temperature_quantiles_rank_error(spark, folder):
    obs = table(folder, "weather_observations")
    obs["ym"] = obs["observation_date"].astype(str).str[:7]
    groups = {k: g["high_temperature_f"].dropna().tolist() for k, g in obs.groupby(["city", "ym"])}
    got = queries.high_temperature_quantiles(spark, sf(folder)).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.city, r.year_month)]
        assert r.n_values == len(vals)
        if not vals:
            assert r.p50_high_f is None and r.p90_high_f is None
        else:
            assert _rank_ok(vals, r.p50_high_f, 0.5) and _rank_ok(vals, r.p90_high_f, 0.9)


def test_run_duration_percentiles_rank_error(spark):
    runs = table("sf0.01", "pipeline_runs").dropna(subset=["finished_at"])
    runs["d"] = (runs["finished_at"] - runs["started_at"]).dt.total_seconds()
    for r in queries.run_duration_percentiles(spark, sf("sf0.01")).collect():
        vals = runs.loc[runs["run_type"] == r.run_type, "d"].tolist()
        assert r.runs == len(vals)
        assert _rank_ok(vals, r.p50_seconds, 0.5) and _rank_ok(vals, r.p95_seconds, 0.95)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_thresholds(spark, folder):
    req = table(folder, "requests")
    total = len(req)
    counts = req["city"].value_counts().to_dict()
    got = {r.city: r.approx_requests for r in queries.request_city_heavy_hitters(spark, sf(folder)).collect()}
    for city, n in counts.items():
        if n >= 0.05 * total:
            assert city in got
        if n < 0.04 * total:
            assert city not in got
    for city, est in got.items():
        assert abs(est - counts[city]) <= 0.01 * total


def brute_force_kmeans(obs, k=8, rounds=20):
    obs = obs.dropna(subset=["high_temperature_f", "low_temperature_f"]).copy()
    obs["mid"] = (obs["high_temperature_f"] + obs["low_temperature_f"]) / 2
    obs["m"] = obs["observation_date"].map(lambda d: d.month)
    prof = obs.groupby(["city", "m"])["mid"].mean().unstack()
    prof = prof.reindex(columns=range(1, 13)).dropna()
    cities = sorted(prof.index, key=lambda c: c.encode("utf-8"))
    X = np.array([prof.loc[c].to_numpy() for c in cities])
    centers = X[:k].copy()
    for _ in range(rounds):
        d = np.sqrt(((X[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2))
        assign = d.argmin(axis=1)
        for j in range(len(centers)):
            if (assign == j).any():
                centers[j] = X[assign == j].mean(axis=0)
    dist = np.sqrt(((X - centers[assign]) ** 2).sum(axis=1))
    return {c: (int(a), float(x)) for c, a, x in zip(cities, assign, dist)}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_city_climate_clusters_match_brute_force(spark, folder):
    expected = brute_force_kmeans(table(folder, "weather_observations"))
    got = {r.city: (r.cluster, r.distance) for r in queries.city_climate_clusters(spark, sf(folder)).collect()}
    assert set(got) == set(expected)
    for city, (cluster, dist) in expected.items():
        assert got[city][0] == cluster
        assert math.isclose(got[city][1], dist, rel_tol=1e-6, abs_tol=1e-6)


def test_next_day_forecast_beats_naive_forecasts_on_held_out_days(spark):
    rows = queries.next_day_high_forecast(spark, sf("sf0.1")).toPandas()
    highs = table("sf0.1", "weather_observations").dropna(subset=["high_temperature_f"])
    assert len(rows) == len(highs[["city", "observation_date"]].drop_duplicates())
    assert rows["forecast_high_f"].notna().all()
    scored = rows[rows["held_out"] & rows["actual_high_f"].notna()]
    assert len(scored) > 100
    error = {c: (scored[c] - scored["actual_high_f"]).abs().mean() for c in ["forecast_high_f", "last_high_f", "usual_high_f"]}
    assert error["forecast_high_f"] < min(error["last_high_f"], error["usual_high_f"]), error


def test_next_day_forecast_with_little_to_learn_from_repeats_the_last_high(spark):
    # Made-up highs of two days.
    obs = spark.sql("SELECT 'A' AS city, DATE'2026-01-01' AS observation_date, 50D AS high_temperature_f "
                    "UNION ALL SELECT 'A', DATE'2026-01-02', 60D")
    got = {str(r.forecast_date): (r.forecast_high_f, r.actual_high_f) for r in learning.next_day_high_forecast(obs).collect()}
    assert got == {"2026-01-02": (50.0, 60.0), "2026-01-03": (60.0, None)}
    assert learning.next_day_high_forecast(obs.filter("city = 'B'")).count() == 0


def _auc(labels, scores):
    order = np.argsort(scores)
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_null_response_risk_separates_held_out_requests(spark):
    out = queries.null_response_risk(spark, sf("sf0.1")).toPandas()
    test = out[out["split"] == "test"]
    labels = test["null_temperatures"].astype(int).to_numpy()
    assert 0 < labels.sum() < len(labels)
    assert _auc(labels, test["risk"].to_numpy()) > 0.85
    plan = queries.null_response_risk(spark, sf("sf0.001"))._jdf.queryExecution().toString()
    assert "UDF" not in plan


def test_models_are_the_best_for_their_examples(spark):
    draw = np.random.default_rng(4)
    x = draw.normal([5, -2], [3, 0.1], (400, 2))
    y = (draw.random(400) < 1 / (1 + np.exp(-(x[:, 0] - 5) / 2))).astype(float)
    rows = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    scaled = np.c_[(x - x.mean(axis=0)) / x.std(axis=0), np.ones(400)]
    for chance in (True, False):
        p = np.array([r.p for r in rows.select(learning.fit_model(rows, ["a", "b"], "y", 0.01, chance).alias("p")).collect()])
        weights = np.linalg.lstsq(scaled, np.log(p / (1 - p)) if chance else p, rcond=None)[0]
        # At the optimum the slope of the penalised loss is zero.
        slope = scaled.T @ (y - p) / 400 - 0.01 * weights * [1, 1, 0]
        assert np.abs(slope).max() < 1e-8
