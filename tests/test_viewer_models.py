"""Segments, lapse risk, similar movies and released sessions, against plain readings of the same rules."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from cinelake import jobs
from cinelake.plans import segments
from cinelake.plans.lapse import viewer_lapse_risk
from cinelake.plans.project import Project
from cinelake.plans.release import released_tables
from cinelake.plans.viewing import viewer_sittings
from cinelake.schemas import LISTING_PAGES, STAR_SESSIONS
from conftest import data
from landing import GENRES, movie, page_row, session, write_landing


def profiles_table(spark, rows):
    return spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(rows)],
                                 ", ".join(["user_id long"] + [f"{c} double" for c in segments.PROFILE]))


def segment_of(spark, rows, folder):
    segments.write_segments(profiles_table(spark, rows), folder)
    own = {r.user_id: r.segment for r in spark.read.parquet(f"{folder}/viewers").collect()}
    return np.array([own[i] for i in range(len(rows))]), spark.read.parquet(f"{folder}/segments").collect()


def test_viewers_belong_to_the_segment_with_the_nearest_mean(spark, tmp_dir):
    draw = np.random.default_rng(3)
    rows = np.round(draw.dirichlet(np.full(9, 0.4), 400), 1)
    own, table = segment_of(spark, rows, f"{tmp_dir}/a")
    sizes = Counter(own.tolist())
    assert sorted(sizes) == [1, 2, 3, 4, 5] and [sizes[k] for k in range(1, 6)] == sorted(sizes.values(), reverse=True)
    means = np.array([rows[own == k].mean(axis=0) for k in range(1, 6)])
    apart = ((rows[:, None] - means) ** 2).sum(axis=2)
    assert np.mean(apart[np.arange(400), own - 1] <= apart.min(axis=1) + 1e-12) >= 0.99
    for r in table:
        assert r.viewers == sizes[r.segment] and np.allclose([r[c] for c in segments.PROFILE], means[r.segment - 1])
    by_profile = defaultdict(set)
    for p, k in zip(rows.tolist(), own.tolist()):
        by_profile[tuple(p)].add(k)
    assert all(len(k) == 1 for k in by_profile.values())


def test_few_profiles_are_a_segment_each(spark, tmp_dir):
    one, two, three = np.eye(9)[:3]
    own, _ = segment_of(spark, [one, two, one, three, one, two], f"{tmp_dir}/a")
    assert own.tolist() == [1, 2, 1, 3, 1, 2]
    own, table = segment_of(spark, [], f"{tmp_dir}/b")
    assert len(own) == 0 and table == []


def test_lapse_risk_beats_the_share_of_lapsed_viewers(spark):
    source = data("sf0.01")
    rows = jobs.viewer_lapse_risk(spark, source).collect()
    starts = defaultdict(set)
    for r in jobs._p(spark, source).star().watch_sessions.where("user_id is not null").select("user_id", "watched_at").collect():
        starts[r.user_id].add(r.watched_at.date())
    end = max(map(max, starts.values())) + dt.timedelta(days=1)
    before = end - dt.timedelta(days=28)
    wanted = {(before, u): max(days) < before for u, days in starts.items() if min(days) < before}
    wanted |= {(end, u): None for u in starts}
    assert {(r.as_of, r.user_id): r.lapsed for r in rows} == wanted and len(rows) == len(wanted)
    known = [r for r in rows if r.lapsed is not None]
    share = np.mean([r.lapsed for r in known])
    loss = -np.mean([math.log(r.p_lapse if r.lapsed else 1 - r.p_lapse) for r in known])
    assert loss < -0.9 * (share * math.log(share) + (1 - share) * math.log(1 - share))


def test_a_short_log_gives_even_chances(spark, tmp_dir):
    rows = [(1, 7, 1, dt.datetime(2026, 6, 1, 20), 60, True, None, None, None)]
    got = viewer_lapse_risk(spark.createDataFrame(rows, STAR_SESSIONS), f"{tmp_dir}/a").collect()
    assert [tuple(r) for r in got] == [(dt.date(2026, 6, 2), 7, 0.5, None)]
    assert viewer_lapse_risk(spark.createDataFrame([], STAR_SESSIONS), f"{tmp_dir}/b").isEmpty()


def test_sittings_of_touching_equal_and_late_sessions(spark):
    def at(day, hour, minute=0):
        return dt.datetime(2026, 6, day, hour, minute)

    starts = [(at(1, 20), 200, 1), (at(1, 20), 10, 2), (at(1, 21), 5, 2), (at(1, 23, 50), 5, 1), (at(2, 0, 25), None, None),
              (at(2, 0, 56), -9, 3), (at(2, 3), 60, 1), (at(2, 4, 30), 1, 1)]
    rows = [(i, 1, m, t, mins, None, None, None, None) for i, (t, mins, m) in enumerate(starts)]
    rows += [(90, None, 1, at(1, 1), 5, None, None, None, None), (91, 2, None, at(1, 1), 5, None, None, None, None)]
    got = sorted(tuple(r) for r in viewer_sittings(spark.createDataFrame(rows, STAR_SESSIONS)).collect())
    assert got == [
        (1, at(1, 20), at(2, 0, 25), 5, 2, 220), (1, at(2, 0, 56), at(2, 0, 56), 1, 1, 0), (1, at(2, 3), at(2, 4, 31), 2, 1, 61),
        (2, at(1, 1), at(1, 1, 5), 1, 0, 5),
    ]


def test_a_release_loads_each_waiting_session_once(spark, tmp_dir):
    start = dt.datetime(2026, 6, 1, 20)
    source = write_landing(
        spark, f"{tmp_dir}/landing", pages=[page_row(1, "popular", 1, [movie(1, "First")])], genres=GENRES,
        viewers=[(1, "user_1", "18-24", "north")],
        sessions=[session(i, u, m, start) for i, (u, m) in enumerate([(1, 1), (1, 2), (9, 2), (1, 3), (None, 2), (9, None)])])
    later = [page_row(1, "popular", 1, [movie(1, "First, renamed"), movie(2, "Second")])]
    spark.createDataFrame(later, LISTING_PAGES).write.parquet(f"{source}/listing_pages_next.parquet")
    for _ in range(2):
        got = sorted(tuple(r) for r in jobs.release_quarantined_sessions(spark, source).collect())
        assert got == [(1, True, False, False), (2, False, True, False), (3, False, False, True), (4, True, False, False),
                       (5, False, True, False)]
        tables = released_tables(Project(spark, source))
        assert sorted(r.session_id for r in tables.watch_sessions.collect()) == [0, 1, 4]
        assert sorted((r.session_id, r.reason) for r in tables.quarantine.collect()) == [
            (2, "missing_user"), (3, "missing_movie"), (5, "missing_user")]
        assert sorted((r.movie_id, r.title) for r in tables.movies.collect()) == [(1, "First"), (2, "Second")]
        assert tables.users.count() == 1
