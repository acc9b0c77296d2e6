"""Streams and daily merges against brute-force answers on small made-up logs."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from cinelake.plans import upsert
from cinelake.plans.catalog import clean_catalog
from cinelake.schemas import LISTING_PAGES, SESSION_LOG
from cinelake.streaming import listings as SL
from cinelake.streaming import sessions as SS
from cinelake.sources import keyed_table
from cinelake.streaming.sinks import SnapshotSink
from cinelake.plans.project import Project
from landing import GENRES, movie, page_row, session, write_landing

BASE = dt.datetime(2026, 6, 1, 0, 0, 0)


def made_up_log(n=400, seed=7, span_days=40, late_days=(0, 0, 0, 3, 20)):
    """Sessions with copies, re-sends that raise minutes, late arrivals and NULLs."""
    rnd = random.Random(seed)
    rows = []
    for sid in range(1, n + 1):
        start = BASE + dt.timedelta(hours=rnd.randrange(0, 24 * span_days), minutes=rnd.randrange(60))
        user = rnd.choice([1, 2, 3, 4, None, 5])
        mid = rnd.choice([1, 1, 1, 2, 3, None, 77])
        mins = rnd.choice([10, 20, 30, None])
        late = dt.timedelta(days=rnd.choice(late_days), minutes=rnd.randrange(1, 50))
        first = session(sid, user, mid, start, mins=mins, completed=rnd.choice([True, False, None]),
                        received_at=start + late)
        rows.append(first)
        if rnd.random() < 0.1:
            rows.append(first)  # exact copy
        if rnd.random() < 0.15:
            again = list(first)
            again[4] = (mins or 0) + 15
            again[5] = True
            again[9] = first[9] + dt.timedelta(days=rnd.choice([1, 5]))
            rows.append(tuple(again))
    rows.sort(key=lambda r: r[9])
    return rows


def latest(rows):
    best = {}
    for r in rows:
        if r[0] not in best or r[9] > best[r[0]][9]:
            best[r[0]] = r
    return best


def land_in_chunks(spark, folder, rows, chunks):
    size = (len(rows) + chunks - 1) // chunks
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        spark.createDataFrame(part, SESSION_LOG).coalesce(1).write.mode("append").parquet(folder)


def test_daily_merge_equals_latest_and_reruns_change_nothing(spark, tmp_dir):
    rows = made_up_log(span_days=5, late_days=(0, 0, 1, 3))
    log = spark.createDataFrame(rows, SESSION_LOG)
    table = upsert.sessions_table(spark, tmp_dir + "/t")
    days = upsert.arrival_days(log)
    # Merge the first days, then resume with a new handle as after a restart.
    first = upsert.merge_by_arrival_day(table, log.where(F.col("received_at") < F.lit(f"{days[3]} 00:00:00").cast("timestamp_ntz")))
    assert len(first) == 3
    resumed = upsert.sessions_table(spark, tmp_dir + "/t")
    merged = upsert.merge_by_arrival_day(resumed, log)
    assert len(merged) == len(days) - 3
    got = {r[0]: tuple(r) for r in resumed.read().collect()}
    assert got == latest(rows)
    again = upsert.sessions_table(spark, tmp_dir + "/t")
    assert upsert.merge_by_arrival_day(again, log) == []
    assert again.merge(upsert.day_batch(log, days[0]), first[0]) is None
    assert {r[0]: tuple(r) for r in again.read().collect()} == got


def test_rows_that_land_later_for_a_merged_day_are_merged(spark, tmp_dir):
    rows = made_up_log(span_days=2, late_days=(0,))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        table = upsert.sessions_table(spark, tmp_dir + "/t")
        upsert.merge_by_arrival_day(table, spark.createDataFrame(rows[::2], SESSION_LOG))
        upsert.merge_by_arrival_day(table, spark.createDataFrame(rows, SESSION_LOG))
        assert {r[0]: tuple(r) for r in table.read().collect()} == latest(rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_day_replaced_by_as_many_other_rows_is_merged(spark, tmp_dir):
    start, received = dt.datetime(2026, 6, 1, 10), dt.datetime(2026, 6, 1, 12)
    first, other = (session(k, 1, 1, start, mins=5, received_at=received) for k in (1, 2))
    table = upsert.sessions_table(spark, tmp_dir + "/t")
    for row in (first, other):
        assert len(upsert.merge_by_arrival_day(table, spark.createDataFrame([row], SESSION_LOG))) == 1
    assert sorted(tuple(r) for r in table.read().collect()) == sorted([first, other])


def test_stream_ingest_resumes_without_loss_or_doubles(spark, tmp_dir):
    rows = made_up_log(seed=11)
    landing = tmp_dir + "/log"
    half = len(rows) // 2
    land_in_chunks(spark, landing, rows[:half], 3)
    table = upsert.sessions_table(spark, tmp_dir + "/table")
    ckpt = tmp_dir + "/ckpt"

    def stream():
        return spark.readStream.schema(SESSION_LOG).option("maxFilesPerTrigger", 1).parquet(landing)

    SS.ingest_sessions(stream(), table, ckpt)
    land_in_chunks(spark, landing, rows[half:], 3)
    restarted = upsert.sessions_table(spark, tmp_dir + "/table")
    SS.ingest_sessions(stream(), restarted, ckpt)
    assert restarted.commit_log().select("batch_id").distinct().count() == 6
    assert {r[0]: tuple(r) for r in restarted.read().collect()} == latest(rows)


def test_viewer_minutes_replace_resent_minutes(spark, tmp_dir):
    rows = made_up_log(seed=5)
    landing = tmp_dir + "/log"
    land_in_chunks(spark, landing, rows, 4)
    table = upsert.sessions_table(spark, tmp_dir + "/table")
    stream = spark.readStream.schema(SESSION_LOG).option("maxFilesPerTrigger", 1).parquet(landing)
    SS.viewer_minutes(stream, table, tmp_dir + "/ckpt")
    totals = defaultdict(lambda: [0, None])
    for r in latest(rows).values():
        if r[1] is None:
            continue
        t = totals[r[1]]
        t[0] += 1
        if r[4] is not None:
            t[1] = (t[1] or 0) + r[4]
    got = {r[0]: [r[1], r[2]] for r in SS.read_viewer_minutes(spark, table).collect()}
    assert got == dict(totals)


def test_hourly_and_genre_counts_count_each_session_once(spark, tmp_dir):
    rows = made_up_log(seed=3)
    landing = tmp_dir + "/log"
    land_in_chunks(spark, landing, rows, 3)

    def stream():
        return spark.readStream.schema(SESSION_LOG).option("maxFilesPerTrigger", 1).parquet(landing)

    hourly = SnapshotSink(spark, tmp_dir + "/hourly")
    SS.hourly_sessions(stream(), hourly, tmp_dir + "/ck1")
    expected = defaultdict(set)
    for r in rows:
        expected[r[3].replace(minute=0, second=0, microsecond=0)].add(r[0])
    got = {r[0]: (r[1], r[2]) for r in hourly.read().collect()}
    assert got == {h: (h + dt.timedelta(hours=1), len(s)) for h, s in expected.items()}

    catalog = spark.createDataFrame([(1, "Action"), (2, "Drama"), (3, "Drama")], "movie_id long, genre string")
    genres = SnapshotSink(spark, tmp_dir + "/genres")
    SS.genre_watch_counts(stream(), catalog, genres, tmp_dir + "/ck2")
    names = {1: "Action", 2: "Drama", 3: "Drama"}
    want = defaultdict(set)
    for r in rows:
        if r[2] in names:
            want[names[r[2]]].add(r[0])
    assert {r[0]: r[1] for r in genres.read().collect()} == {g: len(s) for g, s in want.items()}


def test_listing_stream_matches_batch_extract_in_any_landing_order(spark, tmp_dir):
    pages = [
        page_row(1, "popular", 1, [movie(1, title="p1"), movie(2)]),
        page_row(2, "popular", 2, [movie(1, title="p2"), movie(None, title="no id")]),
        page_row(3, "upcoming", 1, [movie(2, title="u1"), movie(None, title="no id 2")]),
        page_row(4, "top_rated", 1, body='{"page": 1, "re'),
        page_row(5, "now_playing", 1, [movie(3)]),
    ]
    src = write_landing(spark, tmp_dir + "/src", pages=pages, genres=GENRES)
    batch = Project(spark, src).raw_listings()
    landing = tmp_dir + "/pages"
    for p in reversed(pages + [pages[0]]):
        spark.createDataFrame([p], LISTING_PAGES).write.mode("append").parquet(landing)
    table = SL.listings_table(spark, tmp_dir + "/table")
    stream = spark.readStream.schema(LISTING_PAGES).option("maxFilesPerTrigger", 2).parquet(landing)
    SL.extract_stream(stream, table, tmp_dir + "/ckpt")
    cols = batch.columns
    assert sorted(map(tuple, table.read().select(*cols).collect()), key=str) == sorted(
        map(tuple, batch.collect()), key=str)
    q = SL.read_quarantine(spark, table).collect()
    assert [(r["page_id"], r["reason"]) for r in q] == [(4, "invalid_json")]
    assert clean_catalog(table.read()).count() == clean_catalog(batch).count()


def test_resend_moving_to_another_week_leaves_no_stale_copy(spark, tmp_dir):
    first = session(1, 1, 1, dt.datetime(2026, 6, 1, 10), mins=10, received_at=dt.datetime(2026, 6, 1, 12))
    other = session(2, 1, 1, dt.datetime(2026, 6, 9, 10), received_at=dt.datetime(2026, 6, 9, 12))
    moved = session(1, 1, 1, dt.datetime(2026, 6, 20, 10), mins=40, received_at=dt.datetime(2026, 6, 21, 12))
    log = spark.createDataFrame([first, other, moved], SESSION_LOG)
    table = upsert.sessions_table(spark, tmp_dir + "/t")
    upsert.merge_by_arrival_day(table, log)
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == sorted([other, moved])
    reopened = upsert.sessions_table(spark, tmp_dir + "/t")
    assert sorted(tuple(r) for r in reopened.read().collect()) == got
    assert "2026-06-01" not in reopened.partition_paths()


def test_a_merge_writes_no_more_rows_than_its_batch(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(keyed_table, "_MOST_FOLDERS", 3)
    start = dt.datetime(2026, 6, 1, 10)
    stored = [session(k, 1, 1, start, mins=5, received_at=start) for k in range(50)]
    table = upsert.sessions_table(spark, tmp_dir + "/t")
    table.merge(spark.createDataFrame(stored, SESSION_LOG), "first")
    for day in range(1, 5):
        again = session(day, 1, 1, start, mins=9, received_at=start + dt.timedelta(days=day))
        table.merge(spark.createDataFrame([again, stored[9]], SESSION_LOG), f"day {day}")
        assert spark.read.parquet(table.folders()[-1]).count() == 1 and len(table.folders()) <= 3
        stored[day] = again
        assert sorted(map(tuple, upsert.sessions_table(spark, tmp_dir + "/t").read().collect())) == stored
