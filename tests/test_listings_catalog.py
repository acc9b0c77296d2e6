import datetime as dt
import os

from pyspark.sql import functions as F

from cinelake import jobs
from cinelake.plans.catalog import clean_catalog
from landing import GENRES, movie, page_row, session, write_landing


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_faulty_pages_are_quarantined_with_reason(spark, tmp_dir):
    pages = [
        page_row(1, "popular", 1, [movie(1), movie(2, title=None)]),
        page_row(2, "popular", 2, body="{}"),
        page_row(3, "popular", 3, body='{"page": 3, "re'),
        page_row(4, "popular", 4, status=502, body=""),
        page_row(5, "popular", 5, body='{"page": 5, "error_code": 7, "error": "unavailable"}'),
        page_row(6, "popular", 6, []),
        page_row(6, "popular", 6, []),
    ]
    src = write_landing(spark, tmp_dir, pages=pages, genres=GENRES)
    q = jobs.quarantine_listing_pages(spark, src)
    assert _rows(q, "page_id", "reason") == [(2, "no_results"), (3, "invalid_json"), (4, "http_status"),
                                               (5, "no_results")]
    raw = jobs.extract_listings(spark, src)
    assert _rows(raw, "id", "title") == [(1, "A title"), (2, None)]


def test_first_listing_in_list_order_wins_whatever_the_landing_order(spark, tmp_dir):
    # Movie 1 in upcoming (landed first) and popular; movie 2 with a NULL title first.
    pages = [
        page_row(10, "upcoming", 1, [movie(1, title="late"), movie(3)]),
        page_row(11, "top_rated", 2, [movie(2, title="good")]),
        page_row(12, "popular", 1, [movie(2, title=None), movie(1, title="early")]),
        page_row(13, "popular", 2, [movie(1, title="repeat")]),
    ]
    src = write_landing(spark, tmp_dir, pages=pages, genres=GENRES)
    raw = jobs.extract_listings(spark, src)
    assert _rows(raw.where(F.col("category") == "popular"), "id", "title") == [(1, "early"), (2, None)]
    order = [r["src_order"] for r in raw.orderBy("src_order").collect()]
    assert order == sorted(set(order))
    cat = jobs.clean_movie_catalog(spark, src)
    assert _rows(cat, "movie_id", "title", "category", "genre") == [
        (1, "early", "popular", "Action"), (2, "good", "top_rated", "Drama"), (3, "A title", "upcoming", "Adventure"),
    ]
    audit = dict(_rows(jobs.catalog_cleaning_audit(spark, src), "reason", "listing_rows"))
    assert audit == {"null_id": 0, "null_title": 1, "duplicate": 1, "kept": 3, "kept_without_release_date": 0}
    overlap = {(a, b): n for a, b, n in _rows(jobs.listing_category_overlap(spark, src), "category_a", "category_b",
                                               "movies")}
    assert len(overlap) == 6 and overlap[("popular", "upcoming")] == 1 and overlap[("popular", "top_rated")] == 1


def test_popularity_tiers_use_interpolated_cut_points(spark):
    raw = spark.createDataFrame(
        [("popular", i, f"m{i}", None, p, 7.0, 1, None, "en", None, i) for i, p in
         enumerate([10.0, 20.0, 30.0, 40.0, None], start=1)],
        "category string, id long, title string, release_date date, popularity double, vote_average double, "
        "vote_count int, overview string, original_language string, genre_ids array<long>, src_order long",
    )
    tiers = dict(_rows(clean_catalog(raw), "movie_id", "popularity_tier"))
    # Cut points 19.9 and 29.8: 10 Low, 20 Medium, 30 and 40 High, NULL Low.
    assert tiers == {1: "Low", 2: "Medium", 3: "High", 4: "High", 5: "Low"}
    same = raw.withColumn("popularity", F.lit(5.0))
    assert {r[0] for r in clean_catalog(same).select("popularity_tier").collect()} == {"High"}
    none = raw.withColumn("popularity", F.lit(None).cast("double"))
    assert {r[0] for r in clean_catalog(none).select("popularity_tier").collect()} == {"Low"}


def test_genre_from_first_genre_id(spark, tmp_dir):
    pages = [page_row(1, "popular", 1, [
        movie(1, genre_ids=[107, 101]), movie(2, genre_ids=[]), movie(3, genre_ids=None),
        movie(4, genre_ids=[999]), movie(5, genre_ids=[102]),
    ])]
    src = write_landing(spark, tmp_dir, pages=pages, genres=GENRES)
    got = dict(_rows(jobs.clean_movie_catalog_by_genre_ids(spark, src), "movie_id", "genre"))
    assert got == {1: "Drama", 2: "Other", 3: "Other", 4: "Other", 5: "Adventure"}


def test_missing_genre_list_makes_every_genre_other(spark, tmp_dir):
    pages = [page_row(1, "popular", 1, [movie(1, genre_ids=[107])])]
    src = write_landing(spark, tmp_dir, pages=pages, genres=GENRES)
    empty_src = tmp_dir + "/no_genres"
    os.makedirs(empty_src)
    os.symlink(f"{src}/listing_pages.parquet", f"{empty_src}/listing_pages.parquet")
    got = jobs.clean_movie_catalog_by_genre_ids(spark, empty_src).select("genre").collect()
    assert [r[0] for r in got] == ["Other"]


def test_summary_ranks_popular_movies_with_list_order_ties(spark, tmp_dir):
    pages = [page_row(1, "popular", 1, [movie(i, title=f"t{i}", popularity=p) for i, p in
                                         enumerate([5.0, 9.0, 9.0, 1.0, None, 7.0, 3.0], start=1)])]
    t = dt.datetime(2026, 6, 1, 20)
    src = write_landing(spark, tmp_dir, pages=pages, genres=GENRES, viewers=[(1, "u", "18-24", "x")] * 2,
                        sessions=[session(1, 1, 1, t), session(1, 1, 1, t)])
    s = jobs.transform_summary(spark, src)
    top = _rows(s.where(F.col("section") == "top_popular"), "position", "item", "value")
    assert top == [(1, "t2", 9.0), (2, "t3", 9.0), (3, "t6", 7.0), (4, "t1", 5.0), (5, "t7", 3.0)]
    rows = dict(_rows(s.where(F.col("section") == "rows"), "item", "value"))
    assert rows == {"movies": 7.0, "users": 1.0, "watch_sessions": 1.0}
