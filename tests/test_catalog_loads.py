"""Catalog versions over several loads, published panels and stage types on small made-up landings."""

import datetime as dt

from pyspark.sql import functions as F

from cinelake import jobs
from cinelake.plans import stage_types
from cinelake.plans.concurrency import peak_concurrent_sessions
from cinelake.plans.history import CatalogHistory, catalog_changes
from cinelake.plans.project import Project
from cinelake.schemas import CATALOG, CATALOG_COLUMNS, LISTING_PAGES, STAR_SESSIONS
from cinelake.sources.csv_stage import read_csv_text, write_csv
from cinelake.workspace import Workspace
from landing import GENRES, movie, page_row, session, write_landing


def catalog(spark, *movies):
    rows = [(m, title, "Drama", 2000, 7.0, 5, pop, tier, "Good", None, "popular") for m, title, pop, tier in movies]
    return spark.createDataFrame(rows, CATALOG)


def test_history_keeps_every_version_and_merges_a_load_once(spark, tmp_dir):
    first = catalog(spark, (1, "One", 1.0, "Low"), (2, "Two", None, "Low"), (3, "Three", 3.0, "High"))
    second = catalog(spark, (1, "One", 1.0, "Low"), (2, "Two ", None, "Low"), (4, "Four", 9.0, "High"))
    history = CatalogHistory(Workspace(spark, "made-up", tmp_dir), "history")
    assert history.merge(first, 1) and history.merge(second, 2)
    rows = sorted((r.movie_id, r.title, r.from_load, r.until_load) for r in history.read().collect())
    assert rows == sorted([(1, "One", 1, None), (2, "Two", 1, 2), (2, "Two ", 2, None), (3, "Three", 1, 2), (4, "Four", 2, None)],
                          key=lambda r: r[:3])
    assert not history.merge(second, 2) and not history.merge(first, 1)
    current = history.read().where("until_load is null").select(*CATALOG_COLUMNS)
    assert current.exceptAll(second).isEmpty() and second.exceptAll(current).isEmpty()
    assert history.merge(first, 3) and history.read().where("movie_id = 3").count() == 2


def test_changes_add_up_and_a_catalog_has_none_against_itself(spark):
    old = catalog(spark, (1, "One", 1.0, "Low"), (2, "Two", 2.0, "Low"), (3, "Three", 3.0, "High"))
    new = catalog(spark, (1, "Uno", 1.0, "Low"), (2, "Two", 2.0, "High"), (4, "Four", 9.0, None))
    got = {tuple(r) for r in catalog_changes(old, new).collect()}
    assert got == {(2, "retiered", "Two", "Low", "High"), (3, "dropped", "Three", "High", None), (4, "added", "Four", None, None)}
    assert catalog_changes(old, old).isEmpty()


def test_types_come_from_all_values_whatever_the_files(spark, tmp_dir):
    rows = [("1", "1", "TRUE", "", None, "7", "2024-01-01"), ("-2", "2.5", "false", "NA", None, "7 ", "2024-01-02"),
            (None, "3e2", None, " ", None, "7", None)]
    table = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string")
    for files in (1, 3):
        write_csv(table.repartition(files), f"{tmp_dir}/{files}")
        got = [tuple(r)[1:] for r in stage_types.column_types(read_csv_text(spark, f"{tmp_dir}/{files}"), "t").collect()]
        assert got == [("a", "bigint", 2), ("b", "double", 3), ("c", "boolean", 2), ("d", "string", 3), ("e", "string", 0),
                       ("f", "string", 3), ("g", "string", 2)]


def landing(spark, folder, watched, user=1):
    start = dt.datetime(2026, 6, 1, 20)
    return write_landing(
        spark, folder, pages=[page_row(1, "popular", 1, [movie(1, "First"), movie(2, "Second")])], genres=GENRES,
        viewers=[(user, "user_1", "18-24", "north")],
        sessions=[session(i, user, m, start + dt.timedelta(hours=i)) for i, m in enumerate(watched)])


def test_a_new_publication_shows_in_an_open_session(spark, tmp_dir):
    source = landing(spark, f"{tmp_dir}/landing", [1, 1, 2])
    jobs.publish_reports(spark, source)
    assert jobs.dashboard_panels(spark, source).where("panel = 'panel_trending_movies'").first().label == "First"
    more = spark.createDataFrame([session(i, 1, 2, dt.datetime(2026, 6, 9, i)) for i in range(10, 13)],
                                 spark.read.parquet(f"{source}/watch_sessions.parquet").schema)
    more.write.mode("append").parquet(f"{source}/watch_sessions.parquet")
    assert jobs.dashboard_panels(spark, source).where("panel = 'panel_trending_movies'").first().label == "First"
    # Another process publishes: this one learns of it from the shared folder alone.
    jobs.publish_reports(spark.newSession(), source)
    rows = jobs.dashboard_panels(spark, source).where("panel = 'panel_trending_movies'").orderBy("position").collect()
    assert [(r.label, r.value) for r in rows] == [("Second", 4), ("First", 2)]


def test_peaks_count_sessions_across_midnight_and_not_touching_ones(spark):
    def day(d, h, m=0):
        return dt.datetime(2026, 6, d, h, m)

    starts = [(day(1, 23), 120), (day(1, 23, 30), 45), (day(2, 1), 30), (day(2, 1), None), (day(2, 9), 0), (day(2, 10), 60),
              (day(2, 11), 60), (day(5, 0), 10), (day(7, 3), 60 * 50), (day(9, 4), 60)]
    rows = [(i, 1, 1, at, mins, True, None, None, None) for i, (at, mins) in enumerate(starts)]
    got = {r.day.day: (r.peak_sessions, r.peak_at) for r in peak_concurrent_sessions(spark.createDataFrame(rows, STAR_SESSIONS)).collect()}
    assert got == {1: (2, day(1, 23, 30)), 2: (2, day(2, 0)), 5: (1, day(5, 0)), 7: (1, day(7, 3)), 9: (2, day(9, 4))}


def test_streams_and_merges_start_anew_when_landed_files_are_replaced(spark, tmp_dir):
    source = landing(spark, f"{tmp_dir}/landing", [1, 2, 1, 2])
    path = f"{source}/watch_sessions.parquet"
    schema = spark.read.parquet(path).schema
    followers = [jobs.stream_hourly_sessions, jobs.stream_ingest_sessions, jobs.upsert_watch_sessions,
                 jobs.stream_viewer_minutes, jobs.stream_genre_watch_counts]
    assert [f(spark, source).count() for f in followers] == [4, 4, 4, 1, 1]
    added = [session(9, 1, 1, dt.datetime(2026, 6, 3, 5))]
    spark.createDataFrame(added, schema).write.mode("append").parquet(path)
    kept = Project(spark, source).following("streams/hourly_sessions", "watch_sessions")
    assert [f(spark, source).count() for f in followers] == [5, 5, 5, 1, 1]
    assert Project(spark, source).following("streams/hourly_sessions", "watch_sessions") == kept
    replaced = [session(i, 1, 2, dt.datetime(2026, 7, 1, i)) for i in range(2)]
    spark.createDataFrame(replaced, schema).write.mode("overwrite").parquet(path)
    assert [f(spark, source).count() for f in followers] == [2, 2, 2, 1, 1]
    assert jobs.stream_viewer_minutes(spark, source).first().sessions == 2


def test_replaced_listing_pages_are_read_again(spark, tmp_dir):
    source = landing(spark, f"{tmp_dir}/landing", [1])
    assert jobs.stream_listing_pages(spark, source).count() == 2
    pages = spark.createDataFrame([page_row(5, "popular", 1, [movie(7, "Other")])], LISTING_PAGES)
    pages.write.mode("overwrite").parquet(f"{source}/listing_pages.parquet")
    assert [r.id for r in jobs.stream_listing_pages(spark, source).select(F.col("id")).collect()] == [7]
