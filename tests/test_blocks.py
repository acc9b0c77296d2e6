"""Building blocks without their own SQL, checked against the jobs they compose."""

from pyspark.sql import functions as F

from cinelake import blocks, jobs
from conftest import data

SRC = data("odd")


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_checks_are_the_validation_rows(spark):
    validation = _set(jobs.validate_star_schema(spark, SRC))
    parts = set()
    for fn in (blocks.check_primary_key, blocks.check_not_null, blocks.check_foreign_key, blocks.check_column_bounds):
        parts |= _set(fn(spark, SRC))
    assert parts == validation


def test_genre_lookup_names_the_first_id(spark):
    got = {r[0]: (r[1], r[2]) for r in blocks.lookup_genre(spark, SRC).collect()}
    names = {r[0]: r[1] for r in blocks.scan_genre_dim(spark, SRC).collect()}
    assert got and all(g == names.get(i, "Other") for i, g in got.values())


def test_lenient_dates_cover_every_scanned_result(spark):
    dates = blocks.parse_date_lenient(spark, SRC)
    assert dates.count() == blocks.scan_listing_pages(spark, SRC).count()
    bad = dates.where(F.col("release_date").isNull() & F.col("release_date_text").rlike(r"^\d{4}-\d{2}-\d{2}$"))
    assert all(r["release_date_text"][5:] in ("02-30", "02-31", "04-31", "06-31", "09-31", "11-31", "02-29")
               or int(r["release_date_text"][5:7]) > 12 for r in bad.collect())


def test_group_means_match_the_top_report(spark):
    means = {(r[0], r[1], r[2]): r[3] for r in blocks.agg_group_avg(spark, SRC).collect()}
    for r in jobs.report_top_movies(spark, SRC).collect():
        assert means[(r["title"], r["genre"], r["vote_average"])] == r["avg_watch_duration"]


def test_completion_score_block_equals_job(spark):
    assert _set(blocks.completion_score_of(spark, SRC)) == _set(jobs.expected_completion_score(spark, SRC))
