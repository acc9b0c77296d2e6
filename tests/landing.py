"""Builds small landing folders for tests.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from cinelake.schemas import GENRE_LIST, LISTING_PAGES, SESSION_LOG, VIEWERS

T0 = dt.datetime(2026, 8, 31, 2, 0, 0)


def movie(mid, title="A title", release_date="2024-03-15", popularity=1.0, vote_average=7.0, vote_count=10,
          genre_ids=(101,), **extra):
    m = {
        "id": mid, "title": title, "release_date": release_date, "popularity": popularity,
        "vote_average": vote_average, "vote_count": vote_count, "overview": "text",
        "original_language": "en", "genre_ids": list(genre_ids) if genre_ids is not None else None,
        "adult": False, "video": False,
    }
    m.update(extra)
    return m


def page_row(page_id, category, page, results=None, status=200, body=None):
    if body is None:
        body = json.dumps({"page": page, "results": results or [], "total_pages": 9, "total_results": 99})
    return (page_id, category, page, T0 + dt.timedelta(seconds=page_id), status, body)


def session(sid, user_id, movie_id, watched_at, mins=60, completed=True, received_at=None, hour=None,
            day=None, month=None):
    received_at = received_at or watched_at + dt.timedelta(minutes=30)
    hour = watched_at.hour if hour is None else hour
    day = watched_at.strftime("%A") if day is None else day
    month = watched_at.strftime("%B") if month is None else month
    return (sid, user_id, movie_id, watched_at, mins, completed, hour, day, month, received_at)


def write_landing(spark, folder, pages=(), genres=(), viewers=(), sessions=()):
    for name, schema, rows in (
        ("listing_pages", LISTING_PAGES, pages),
        ("genre_list", GENRE_LIST, genres),
        ("viewers", VIEWERS, viewers),
        ("watch_sessions", SESSION_LOG, sessions),
    ):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


GENRES = [(101, "Action"), (102, "Adventure"), (107, "Drama")]
