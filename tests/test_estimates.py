"""Approximate and fitted queries against exact or brute-force answers on sf0.01."""

import bisect
import math
from collections import defaultdict

import numpy as np
import pytest

from cinelake import jobs
from cinelake.plans.project import Project
from conftest import data

SRC = data("sf0.01")


@pytest.fixture(scope="module")
def loaded(spark):
    p = Project(spark, SRC)
    star = p.star()
    sessions = [r.asDict() for r in star.watch_sessions.collect()]
    catalog = {r["movie_id"]: r.asDict() for r in p.catalog().collect()}
    return sessions, catalog


def test_distinct_viewers_within_five_percent(spark, loaded):
    sessions, _ = loaded
    exact = defaultdict(set)
    for s in sessions:
        if s["movie_id"] is not None:
            exact[s["movie_id"]]
            if s["user_id"] is not None:
                exact[s["movie_id"]].add(s["user_id"])
    got = {r[0]: r[1] for r in jobs.approx_distinct_viewers_per_movie(spark, SRC).collect()}
    assert set(got) == set(exact)
    for m, users in exact.items():
        assert abs(got[m] - len(users)) <= 0.05 * len(users), m


def test_median_rank_within_one_percent(spark, loaded):
    sessions, catalog = loaded
    mins = defaultdict(list)
    for s in sessions:
        if s["movie_id"] in catalog and s["watch_duration_mins"] is not None:
            mins[catalog[s["movie_id"]]["genre"]].append(s["watch_duration_mins"])
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_duration_median_by_genre(spark, SRC).collect()}
    assert set(got) == set(mins)
    for g, values in mins.items():
        values.sort()
        n, m = got[g]
        assert n == len(values)
        lo, hi = bisect.bisect_left(values, m), bisect.bisect_right(values, m)
        assert m in values and lo <= 0.51 * n and hi >= 0.49 * n


def test_approximate_tiers_respect_rank_bounds(spark, loaded):
    _, catalog = loaded
    pops = sorted(c["popularity"] for c in catalog.values() if c["popularity"] is not None)
    n = len(pops)
    rows = jobs.approx_popularity_tiers(spark, SRC).collect()
    assert len(rows) == len(catalog)
    order = {"Low": 0, "Medium": 1, "High": 2}
    by_pop = sorted((r[1], order[r[2]]) for r in rows if r[1] is not None)
    assert all(a[1] <= b[1] for a, b in zip(by_pop, by_pop[1:]))
    for r in rows:
        if r[1] is None:
            assert r[2] == "Low"
            continue
        f = bisect.bisect_right(pops, r[1]) / n
        allowed = {"Low"} if f <= 0.32 else {"Medium"} if 0.34 <= f <= 0.65 else {"High"} if f >= 0.67 else None
        if allowed is None:
            allowed = {"Low", "Medium"} if f < 0.5 else {"Medium", "High"}
        assert r[2] in allowed, (r, f)


def test_heavy_hitters_cover_one_percent(spark, loaded):
    sessions, _ = loaded
    n = len(sessions)
    counts = defaultdict(int)
    for s in sessions:
        if s["movie_id"] is not None:
            counts[s["movie_id"]] += 1
    got = {r[0]: r[1] for r in jobs.approx_top_movies(spark, SRC).collect()}
    for m, c in counts.items():
        if c >= 0.01 * n:
            assert m in got and abs(got[m] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert m not in got


def _newton_logistic(x, y, iters=50):
    b = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ b))
        grad = x.T @ (y - p)
        hess = (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(hess, grad)
        b += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b


def test_completion_model_and_scores_match_newton_fit(spark, loaded):
    sessions, catalog = loaded
    train = [
        (s["session_id"], catalog[s["movie_id"]]["vote_average"], s["watch_duration_mins"], s["completed"])
        for s in sessions
        if s["movie_id"] in catalog and s["completed"] is not None and s["watch_duration_mins"] is not None
        and catalog[s["movie_id"]]["vote_average"] is not None
    ]
    x = np.array([[1.0, t[1], t[2]] for t in train])
    y = np.array([1.0 if t[3] else 0.0 for t in train])
    b = _newton_logistic(x, y)
    got = {r[0]: r[1] for r in jobs.completion_model(spark, SRC).collect()}
    for term, value in zip(["intercept", "vote_average", "watch_duration_mins"], b):
        assert math.isclose(got[term], value, rel_tol=1e-6, abs_tol=1e-9), (term, got[term], value)
    scores = {r[0]: r[1] for r in jobs.completion_propensity_scores(spark, SRC).collect()}
    assert set(scores) == {t[0] for t in train}
    for t in train[:500]:
        p = 1 / (1 + math.exp(-(b[0] + b[1] * t[1] + b[2] * t[2])))
        assert math.isclose(scores[t[0]], p, rel_tol=1e-6)
