import datetime as dt
import hashlib

from pyspark.sql import functions as F

from cinelake.functions import (
    day_name,
    hour_of_day,
    month_name,
    padded_label,
    parse_release_date,
    rating_category,
    release_year,
    round_ratio,
    time_of_day,
    wall_clock_text,
    weighted_choice,
    hash_uniform,
    seeded_hash,
    age_key,
    region_key,
)


def test_rating_buckets_treat_null_and_nan_as_poor(spark):
    df = spark.createDataFrame([(8.0,), (7.99,), (6.5,), (5.0,), (4.99,), (None,), (float("nan"),)], "v double")
    got = [r[0] for r in df.select(rating_category(F.col("v"))).collect()]
    assert got == ["Excellent", "Good", "Good", "Average", "Poor", "Poor", "Poor"]


def test_round_ratio_is_exact_half_away_from_zero(spark):
    empty = spark.createDataFrame([(3, 0), (None, 3), (3, None)], "n long, d long")
    assert [r[0] for r in empty.select(round_ratio(F.col("n"), F.col("d"), 1)).collect()] == [None, None, None]
    pct = spark.createDataFrame([(1, 16)], "n long, d long").select(round_ratio(F.col("n"), F.col("d"), 1, scale=100))
    assert pct.first()[0] == 6.3
    # 9,999 sessions rated 7.01 and 10,001 rated 7.00: mean 7.0049995 rounds to 7.00.
    num = 9999 * 701 + 10001 * 700
    mean = spark.createDataFrame([(num, 20000)], "n long, d long").select(
        round_ratio(F.col("n"), F.col("d") * 100, 2)
    )
    assert mean.first()[0] == 7.0
    halves = spark.createDataFrame([(5, 10), (-5, 10), (15, 10)], "n long, d long").select(
        round_ratio(F.col("n"), F.col("d"), 0)
    )
    assert [r[0] for r in halves.collect()] == [1.0, -1.0, 2.0]


def test_time_of_day_boundaries(spark):
    hours = [5, 6, 11, 12, 17, 18, 22, 23, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    got = [r[0] for r in df.select(time_of_day(F.col("h"))).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night"]


def test_padded_label_never_cuts(spark):
    df = spark.createDataFrame([(7,), (1234,), (None,)], "id long")
    assert [r[0] for r in df.select(padded_label(F.col("id"))).collect()] == ["user_007", "user_1234", None]


def test_release_dates_strict_and_lenient_padding(spark):
    vals = ["2024-03-15", "", "2024-02-30", None, "2019-7-4", "2024-3-5 ", "abc"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = df.select(parse_release_date(F.col("s")).alias("d")).select("d", release_year(F.col("d"))).collect()
    assert [r[0] for r in got] == [dt.date(2024, 3, 15), None, None, None, dt.date(2019, 7, 4), None, None]
    assert [r[1] for r in got] == [2024, 0, 0, 0, 2019, 0, 0]


def test_calendar_features_ignore_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
        r = df.select(
            wall_clock_text(F.col("t")), hour_of_day(F.col("t")), day_name(F.col("t")), month_name(F.col("t"))
        ).first()
        assert tuple(r) == ("2024-03-10 02:30:00", 2, "Sunday", "March")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_seeded_hash_matches_md5_and_ignores_partitioning(spark):
    key = 10000000123
    expected = int(hashlib.md5(f"42:cohort:{key}".encode()).hexdigest()[:8], 16)
    one = spark.createDataFrame([(key,)], "k long").select(seeded_hash(F.col("k"), 42, "cohort")).first()[0]
    assert one == expected
    ids = spark.range(0, 2000).withColumnRenamed("id", "k")

    def pick(df):
        cols = df.select(
            "k",
            weighted_choice(F.col("k"), ["a", "b", "c"], [50, 30, 20], 42, "cohort"),
            hash_uniform(F.col("k"), 42, "completion"),
        )
        return {r[0]: (r[1], r[2]) for r in cols.collect()}

    assert pick(ids.coalesce(1)) == pick(ids.repartition(7))
    shares = [v[0] for v in pick(ids).values()]
    assert 0.45 < shares.count("a") / 2000 < 0.55


def test_region_and_age_keys(spark):
    df = spark.createDataFrame([("Northvale ", " 25-34"), ("NORTHVALE", "unknown"), (None, None)], "r string, a string")
    got = [tuple(r) for r in df.select(region_key(F.col("r")), age_key(F.col("a"))).collect()]
    assert got == [("northvale", "25-34"), ("northvale", "unknown"), (None, "unknown")]
