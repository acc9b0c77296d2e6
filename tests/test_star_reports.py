import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinelake import jobs
from cinelake.plans import reports as R
from cinelake.plans.project import Project
from cinelake.plans.star import StarValidationError
from landing import GENRES, movie, page_row, session, write_landing

T = dt.datetime(2026, 6, 1, 19, 0, 0)


def _landing(spark, folder, movies=None, viewers=None, sessions=None):
    movies = movies or [movie(1, vote_average=7.995), movie(2, title="B"), movie(3, title="C")]
    viewers = viewers or [(1, "user_001", "18-24", "Northvale"), (2, "user_002", " 25-34", "northvale "),
                          (2, "user_002", " 25-34", "northvale ")]
    sessions = sessions if sessions is not None else [
        session(1, 1, 1, T, mins=30),
        session(2, 1, 2, T, mins=None, completed=None),
        session(3, 2, 99, T),            # movie absent from the catalog
        session(4, None, None, T),       # null references pass
        session(5, 7, 1, T),             # unknown user
        session(6, 2, 1, T, mins=10, received_at=T + dt.timedelta(hours=1)),
        session(6, 2, 1, T, mins=50, received_at=T + dt.timedelta(hours=9)),  # re-send wins
    ]
    pages = [page_row(1, "popular", 1, movies)]
    return write_landing(spark, folder, pages=pages, genres=GENRES, viewers=viewers, sessions=sessions)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_load_quarantines_orphans_and_conforms_types(spark, tmp_dir):
    src = _landing(spark, tmp_dir)
    summary = dict((r[0], (r[1], r[2])) for r in _rows(jobs.load_star_schema(spark, src)))
    assert summary == {"movies": (3, 0), "users": (2, 0), "watch_sessions": (4, 2)}
    star = Project(spark, src).star()
    assert star.movies.schema["vote_average"].dataType.simpleString() == "decimal(4,2)"
    assert {float(r[0]) for r in star.movies.where("movie_id = 1").select("vote_average").collect()} == {8.0}
    assert _rows(star.watch_sessions.where("session_id = 6").select("watch_duration_mins")) == [(50,)]
    reasons = dict(_rows(star.quarantine.select("session_id", "reason")))
    assert reasons == {3: "missing_movie", 5: "missing_user"}
    orphans = _rows(jobs.orphan_session_references(spark, src).orderBy("session_id"))
    assert orphans == [(3, 2, 99, False, True), (5, 7, 1, True, False)]


def test_rerun_leaves_the_same_tables(spark, tmp_dir):
    src = _landing(spark, tmp_dir)
    p = Project(spark, src)
    first = p.star(force=True)
    second = p.star(force=True)
    for a, b in ((first.movies, second.movies), (first.watch_sessions, second.watch_sessions)):
        assert sorted(_rows(a)) == sorted(_rows(b))
    assert first.path != second.path


@pytest.mark.parametrize(
    "movies, check",
    [
        ([movie(1), movie(1, title="again")], None),  # same id twice: first listing kept, passes
        ([movie(1, popularity=1_000_000.0)], ("movies", "precision", "popularity")),
        ([movie(1, original_language="x" * 11)], ("movies", "length", "original_language")),
    ],
)
def test_failed_checks_write_nothing(spark, tmp_dir, movies, check):
    src = _landing(spark, tmp_dir, movies=movies)
    p = Project(spark, src)
    if check is None:
        p.star(force=True)
        return
    with pytest.raises(StarValidationError) as err:
        p.star(force=True)
    assert check in [f[:3] for f in err.value.failures]
    assert p.ws.current("star") is None
    checks = {(r[0], r[1], r[2]): r[3] for r in _rows(jobs.validate_star_schema(spark, src))}
    assert len(checks) == 18 and checks[check] == 1


def test_failed_refresh_keeps_previous_tables(spark, tmp_dir):
    src = _landing(spark, tmp_dir)
    p = Project(spark, src)
    good = p.star(force=True).path
    bad_viewers = [(1, "u" * 60, "18-24", "x")]
    src2 = tmp_dir + "/bad"
    _landing(spark, src2, viewers=bad_viewers)
    with pytest.raises(StarValidationError):
        jobs.run_full_refresh(spark, src2)
    assert Project(spark, src).star().path == good


def test_refresh_loads_sessions_that_landed_since(spark, tmp_dir):
    src = _landing(spark, tmp_dir)
    before = {r[0]: r[1] for r in jobs.run_full_refresh(spark, src).collect()}
    log = spark.read.parquet(f"{src}/watch_sessions.parquet")
    more = log.withColumn("session_id", F.col("session_id") + 1000).collect()
    spark.createDataFrame(more, log.schema).write.mode("append").parquet(f"{src}/watch_sessions.parquet")
    after = {r[0]: r[1] for r in jobs.run_full_refresh(spark, src).collect()}
    assert after == {name: n * (2 if "session" in name.lower() else 1) for name, n in before.items()}


def test_reports_order_ties_and_null_minutes(spark, tmp_dir):
    # Made-up viewing log: user 3 never records minutes and must top the minutes report.
    movies = [movie(1, title="Same", vote_average=6.0), movie(2, title="Same", vote_average=8.0),
              movie(3, title="Other", vote_average=7.0)]
    viewers = [(1, "a", "18-24", "r"), (2, "b", "18-24", "r"), (3, "c", "18-24", "r")]
    sessions = [session(i, 1, 1, T, mins=60) for i in range(1, 6)]
    sessions += [session(i, 2, 2, T, mins=40) for i in range(6, 11)]
    sessions += [session(i, 3, 3, T, mins=None, hour=23) for i in range(11, 14)]
    src = _landing(spark, tmp_dir, movies=movies, viewers=viewers, sessions=sessions)
    star = Project(spark, src).star()
    top = _rows(R.report_top_movies(star.watch_sessions, star.movies))
    assert top == [("Same", "Action", 6.0, 5, 60.0), ("Same", "Action", 8.0, 5, 40.0), ("Other", "Action", 7.0, 3, None)]
    ranks = _rows(R.report_rank_in_genre(star.watch_sessions, star.movies))
    assert ranks == [("Action", "Same", 10, 1), ("Action", "Other", 3, 2)]
    users = _rows(R.report_top_users(star.watch_sessions, star.users))
    assert users[0] == ("c", "r", "18-24", 3, None)
    tod = _rows(R.report_time_of_day(star.watch_sessions))
    assert tod == [("Evening", 10, 76.9), ("Night", 3, 23.1)]
    hours = _rows(R.panel_sessions_by_hour(star.watch_sessions))
    assert hours == [(19, 10), (23, 3)]
    assert R.panel_trending_movies(star.watch_sessions, star.movies).columns == ["Movie", "Genre", "Rating",
                                                                                   "Watch Count"]
    genre = _rows(R.report_genre_popularity(star.watch_sessions, star.movies))
    assert genre == [("Action", 13, round((5 * 6 + 5 * 8 + 3 * 7) / 13, 2))]


def test_rank_ties_share_a_rank_with_gaps(spark, tmp_dir):
    movies = [movie(1, title="x"), movie(2, title="y"), movie(3, title="z")]
    sessions = [session(i, 1, m, T) for i, m in enumerate([1] * 5 + [2] * 5 + [3] * 3, start=1)]
    src = _landing(spark, tmp_dir, movies=movies, sessions=sessions)
    star = Project(spark, src).star()
    assert _rows(R.report_rank_in_genre(star.watch_sessions, star.movies)) == [
        ("Action", "x", 5, 1), ("Action", "y", 5, 1), ("Action", "z", 3, 3)
    ]


def test_months_of_different_years_merge_by_name(spark, tmp_dir):
    sessions = [session(1, 1, 1, dt.datetime(2023, 1, 5, 10)), session(2, 1, 1, dt.datetime(2024, 1, 5, 10))]
    src = _landing(spark, tmp_dir, sessions=sessions)
    star = Project(spark, src).star()
    assert _rows(R.report_monthly_trend(star.watch_sessions)) == [("January", 2, 120)]
    by_month = _rows(jobs.monthly_trend_by_year_month(spark, src).orderBy("month"))
    assert [r[1] for r in by_month] == [1, 1]


def test_empty_tables_give_zero_counts(spark, tmp_dir):
    src = write_landing(spark, tmp_dir, pages=[page_row(1, "popular", 1, [])], genres=GENRES)
    counts = dict(_rows(jobs.report_table_counts(spark, src)))
    assert counts == {"movies": 0, "users": 0, "watch_sessions": 0}
    assert jobs.report_top_movies(spark, src).count() == 0
    assert jobs.report_time_of_day(spark, src).count() == 0


def test_reports_survive_repartitioning(spark, tmp_dir):
    src = _landing(spark, tmp_dir)
    star = Project(spark, src).star()
    for name in R.REPORT_NAMES:
        a = _rows(R.run_report(name, star.movies, star.users, star.watch_sessions))
        b = _rows(R.run_report(name, star.movies.repartition(5), star.users.repartition(3),
                               star.watch_sessions.repartition(7)))
        assert a == b, name
