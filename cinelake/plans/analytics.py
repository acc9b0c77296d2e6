"""Analyses of the loaded sessions against the catalog and the account export.

Inputs are DataFrames: ``sessions`` as loaded (one row per session, no dangling
reference), ``catalog`` as cleaned (unrounded numbers), ``users`` the distinct
account rows, ``session_log`` every delivered row.  Sessions are pre-aggregated
per join key before they meet a dimension (see ``operators.aggregates``), which
keeps hot movies and very active accounts from concentrating in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.calendar import day_name, hour_of_day, month_start, session_date
from cinelake.functions.labels import age_key, region_key
from cinelake.functions.numeric import round_ratio
from cinelake.operators.aggregates import roll_up, session_totals
from cinelake.plans.catalog import CATALOG_CTES_SQL
from cinelake.plans.star import STAR_CTES_SQL


def _with_movie(sessions: DataFrame, catalog: DataFrame, cols: list[str]) -> DataFrame:
    return session_totals(sessions, ["movie_id"]).join(catalog.select("movie_id", *cols), "movie_id")


def _completion(sessions: DataFrame, catalog: DataFrame, attr: str) -> DataFrame:
    g = roll_up(_with_movie(sessions, catalog, [attr]), [attr])
    return g.select(
        attr,
        F.col("n").alias("sessions"),
        F.col("n_done").alias("completed_count"),
        round_ratio(F.col("n_done"), F.col("n"), 1, scale=100).alias("completion_pct"),
    )


def completion_by_rating_category(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    return _completion(sessions, catalog, "rating_category")


def completion_by_popularity_tier(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    return _completion(sessions, catalog, "popularity_tier")


def genre_share_of_watches(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each genre's percentage (2 places) of the sessions that have a catalog movie."""
    g = roll_up(_with_movie(sessions, catalog, ["genre"]), ["genre"])
    total = F.sum("n").over(Window.partitionBy())  # over genres, not sessions
    return g.select(
        "genre", F.col("n").alias("sessions"), round_ratio(F.col("n"), total, 2, scale=100).alias("share_pct")
    )


def genre_hour_heatmap(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sessions per (genre, hour of session start) and the hour's share of the genre."""
    per = session_totals(sessions, ["movie_id", hour_of_day(F.col("watched_at")).alias("hour")])
    joined = per.join(catalog.select("movie_id", "genre"), "movie_id")
    g = roll_up(joined, ["genre", "hour"])
    genre_total = F.sum("n").over(Window.partitionBy("genre"))
    return g.select("genre", F.col("hour").cast("int"), F.col("n").alias("sessions"),
                    (F.col("n") / genre_total).alias("share"))


def top_movies_per_genre(sessions: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """The movies ranked k or better by watches within their genre, ties kept."""
    per = _with_movie(sessions, catalog, ["genre", "title"])
    w = Window.partitionBy("genre").orderBy(F.col("n").desc())
    ranked = per.withColumn("rank_in_genre", F.rank().over(w)).where(F.col("rank_in_genre") <= k)
    return ranked.select("genre", "movie_id", "title", F.col("n").alias("watches"),
                         F.col("rank_in_genre").cast("int"))


def movie_engagement_summary(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per watched catalog movie: sessions, viewers, completions, mean minutes, first and last start."""
    per = sessions.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("viewers"),
        F.count_if(F.col("completed")).alias("completed_count"),
        F.avg("watch_duration_mins").alias("avg_mins"),
        F.min("watched_at").alias("first_watched_at"),
        F.max("watched_at").alias("last_watched_at"),
    )
    return per.join(catalog.select("movie_id", "title", "genre"), "movie_id").select(
        "movie_id", "title", "genre", "sessions", "viewers", "completed_count", "avg_mins",
        "first_watched_at", "last_watched_at",
    )


def unwatched_movies(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog movies that no session refers to."""
    watched = sessions.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return catalog.join(watched, "movie_id", "left_anti").select(
        "movie_id", "title", "genre", "category", "popularity_tier"
    )


def watches_by_release_decade(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sessions and distinct watched movies per release decade (NULL: unknown year)."""
    y = F.col("release_year")
    decade = F.when(y > 0, y - F.pmod(y, F.lit(10)))
    per = _with_movie(sessions, catalog, ["release_year"]).withColumn("decade", decade.cast("int"))
    return per.groupBy("decade").agg(
        F.count(F.lit(1)).alias("movies"), F.sum("n").alias("sessions")
    ).select("decade", F.col("movies").cast("bigint"), F.col("sessions").cast("bigint"))


def duration_quantiles_by_genre(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exact, linearly interpolated quartiles of minutes watched per genre.

    Minutes are pre-counted per (movie, minutes) and the quartiles are weighted
    percentiles over those counts, so a genre's buffer holds its distinct minute
    values rather than its sessions.
    """
    per = (
        sessions.where(F.col("movie_id").isNotNull() & F.col("watch_duration_mins").isNotNull())
        .groupBy("movie_id", "watch_duration_mins")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    joined = per.join(catalog.select("movie_id", "genre"), "movie_id")
    by_value = joined.groupBy("genre", "watch_duration_mins").agg(F.sum("c").alias("c"))
    q = F.percentile(F.col("watch_duration_mins"), [0.25, 0.5, 0.75], F.col("c"))
    g = by_value.groupBy("genre").agg(F.sum("c").alias("n"), q.alias("q"))
    return g.select("genre", F.col("n").cast("bigint"), F.col("q")[0].alias("q25"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def approx_duration_median_by_genre(sessions: DataFrame, catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and an approximate median (rank error 1/accuracy) of minutes per genre."""
    rows = sessions.where(F.col("movie_id").isNotNull() & F.col("watch_duration_mins").isNotNull()).join(
        catalog.select("movie_id", "genre"), "movie_id"
    )
    return rows.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("watch_duration_mins", 0.5, accuracy).cast("double").alias("approx_median"),
    )


def approx_distinct_viewers_per_movie(sessions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct viewers per movie from mergeable HLL sketches (about 1 % error)."""
    return sessions.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("viewers_estimate")
    )


def approx_top_movies(sessions: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all sessions, with their session counts.

    Counting per movie is one partially aggregated pass whose shuffle carries one
    row per (map task, movie), so the exact count costs what a sketch would; the
    threshold compares with the total as a scalar subquery.
    """
    total = sessions.agg(F.count(F.lit(1)).alias("n")).scalar()
    per = sessions.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("c")
    )
    return per.where(F.col("c") >= total * F.lit(share)).select(
        "movie_id", F.col("c").cast("double").alias("est_sessions")
    )


def watch_minutes_by_region(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Viewers, sessions and minutes per unified home region."""
    per_user = session_totals(sessions, ["user_id"])
    joined = per_user.join(users.select("user_id", region_key(F.col("region")).alias("region_key")), "user_id")
    g = joined.groupBy("region_key").agg(
        F.count(F.lit(1)).alias("viewers"),  # per_user holds one row per user_id
        F.sum("n").alias("sessions"),
        F.sum("mins").alias("total_mins"),
    )
    return g.select("region_key", "viewers", "sessions", F.col("total_mins").cast("bigint"),
                    (F.col("total_mins") / F.col("viewers")).alias("mins_per_viewer"))


def _user_genre_totals(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (user_id, genre) totals; the genre lookup joins per-(user, movie) totals."""
    per = session_totals(sessions, ["user_id", "movie_id"])
    joined = per.join(catalog.select("movie_id", "genre"), "movie_id")
    return roll_up(joined, ["user_id", "genre"])


def sessions_by_age_group_and_genre(sessions: DataFrame, users: DataFrame, catalog: DataFrame) -> DataFrame:
    ug = _user_genre_totals(sessions, catalog)
    joined = ug.join(users.select("user_id", age_key(F.col("age_group")).alias("age_key")), "user_id")
    g = roll_up(joined, ["age_key", "genre"])
    return g.select("age_key", "genre", F.col("n").alias("sessions"), F.col("mins").cast("bigint").alias("total_mins"))


def region_top_genre(sessions: DataFrame, users: DataFrame, catalog: DataFrame) -> DataFrame:
    """The most watched genre(s) of each unified region with its share of the region."""
    ug = _user_genre_totals(sessions, catalog)
    joined = ug.join(users.select("user_id", region_key(F.col("region")).alias("region_key")), "user_id")
    g = joined.groupBy("region_key", "genre").agg(F.sum("n").alias("sessions"))
    region = Window.partitionBy("region_key")
    ranked = g.withColumn("region_sessions", F.sum("sessions").over(region)).withColumn(
        "__r", F.rank().over(region.orderBy(F.col("sessions").desc()))
    )
    return ranked.where(F.col("__r") == 1).select(
        "region_key", "genre", "sessions", "region_sessions",
        (F.col("sessions") / F.col("region_sessions")).alias("share"),
    )


def viewer_genre_affinity(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each viewer's sessions per genre and that genre's share of the viewer's sessions."""
    ug = _user_genre_totals(sessions, catalog)
    total = F.sum("n").over(Window.partitionBy("user_id"))
    return ug.select("user_id", "genre", F.col("n").alias("sessions"), (F.col("n") / total).alias("share"))


def sessions_by_weekday(sessions: DataFrame) -> DataFrame:
    g = session_totals(sessions, [day_name(F.col("watched_at")).alias("weekday")], drop_null_keys=False)
    return g.select(
        "weekday",
        F.col("n").alias("sessions"),
        F.col("mins").cast("bigint").alias("total_mins"),
        round_ratio(F.col("mins"), F.col("n_mins"), 1).alias("avg_mins"),
        F.col("n_done").alias("completed_count"),
    )


def daily_session_counts(sessions: DataFrame) -> DataFrame:
    g = sessions.groupBy(session_date(F.col("watched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("viewers"),
        F.sum("watch_duration_mins").alias("total_mins"),
        F.count_if(F.col("completed")).alias("completed_count"),
    )
    return g.select("day", "sessions", "viewers", F.col("total_mins").cast("bigint"), "completed_count")


def monthly_trend_by_year_month(sessions: DataFrame) -> DataFrame:
    g = sessions.groupBy(month_start(F.col("watched_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("watch_duration_mins").alias("total_mins"),
        F.count_distinct("user_id").alias("viewers"),
    )
    return g.select("month", "sessions", F.col("total_mins").cast("bigint"), "viewers")


def repeat_viewings(sessions: DataFrame) -> DataFrame:
    g = sessions.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()).groupBy(
        "user_id", "movie_id"
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("watch_duration_mins").alias("total_mins"),
        F.min("watched_at").alias("first_watched_at"),
        F.max("watched_at").alias("last_watched_at"),
    )
    return g.where(F.col("sessions") > 1).select(
        "user_id", "movie_id", "sessions", F.col("total_mins").cast("bigint"), "first_watched_at", "last_watched_at"
    )


def viewer_activity_summary(sessions: DataFrame) -> DataFrame:
    g = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("watch_duration_mins").alias("total_mins"),
        F.count_distinct("movie_id").alias("distinct_movies"),
        F.count_if(F.col("completed")).alias("completed_count"),
        F.min("watched_at").alias("first_watched_at"),
        F.max("watched_at").alias("last_watched_at"),
    )
    return g.select("user_id", "sessions", F.col("total_mins").cast("bigint"), "distinct_movies",
                    "completed_count", "first_watched_at", "last_watched_at")


def catalog_by_language(catalog: DataFrame) -> DataFrame:
    """Movies per lower-cased original language, mean rating and share of the catalog."""
    total = catalog.agg(F.count(F.lit(1)).alias("n")).scalar()
    g = catalog.groupBy(F.lower(F.col("original_language")).alias("language")).agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg(F.nanvl(F.col("vote_average"), F.lit(None).cast("double"))).alias("avg_vote"),
    )
    return g.select("language", "movies", "avg_vote", (F.col("movies") / total).alias("share"))


LATE_BUCKETS = ["under_1h", "under_1d", "under_7d", "over_7d"]


def late_arrival_profile(session_log: DataFrame) -> DataFrame:
    """Delivered rows and distinct sessions by delay between start and arrival."""
    delay = F.col("received_at") - F.col("watched_at")  # wall-clock interval, no zone involved
    bucket = (
        F.when(delay < F.make_dt_interval(hours=F.lit(1)), "under_1h")
        .when(delay < F.make_dt_interval(days=F.lit(1)), "under_1d")
        .when(delay < F.make_dt_interval(days=F.lit(7)), "under_7d")
        .otherwise("over_7d")
    )
    per = session_log.groupBy(bucket.alias("bucket"), "session_id").agg(F.count(F.lit(1)).alias("r"))
    g = per.groupBy("bucket").agg(F.sum("r").alias("rows"), F.count(F.lit(1)).alias("sessions"))
    wide = g.agg(*[
        F.coalesce(F.sum(F.when(F.col("bucket") == b, F.col(m))), F.lit(0)).cast("bigint").alias(f"{b}|{m}")
        for b in LATE_BUCKETS for m in ("rows", "sessions")
    ])
    return wide.select(
        F.inline(F.array(*[
            F.struct(F.lit(b).alias("bucket"), F.col(f"{b}|rows").alias("rows"),
                     F.col(f"{b}|sessions").alias("sessions"))
            for b in LATE_BUCKETS
        ]))
    )


def duplicate_session_deliveries(session_log: DataFrame) -> DataFrame:
    """Sessions delivered more than once; versions counts distinct rows (NULL equals NULL).

    Rows are hash-partitioned by session_id once; both aggregations then run inside
    those partitions, so the log is shuffled a single time.
    """
    cols = session_log.columns
    versions = session_log.repartition("session_id").groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    g = versions.groupBy("session_id").agg(
        F.sum("c").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return g.where(F.col("deliveries") > 1).select(
        "session_id", F.col("deliveries").cast("bigint"), F.col("versions").cast("bigint"),
        "first_received_at", "last_received_at", (F.col("versions") > 1).alias("changed"),
    )



def quarantine_by_reason(quarantine: DataFrame) -> DataFrame:
    """Sessions the load set aside, per reason and arrival day, to watch references drift."""
    return quarantine.groupBy("reason", F.to_date("received_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("viewers"),
        F.count_distinct("movie_id").alias("movies"),
    )


def weekly_active_viewers(sessions: DataFrame) -> DataFrame:
    """Distinct viewers, sessions and minutes per week (Monday start) of session start."""
    week = F.date_trunc("week", session_date(F.col("watched_at"))).cast("date")
    return sessions.groupBy(week.alias("week")).agg(
        F.count_distinct("user_id").alias("viewers"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum("watch_duration_mins").cast("bigint").alias("total_mins"),
    )


def retention_by_first_week(sessions: DataFrame) -> DataFrame:
    """Viewers by week of first session, and how many of them watched again N weeks later.

    Sessions are first reduced to distinct (viewer, week) pairs; the first week per
    viewer comes from a grouped minimum, so no window spans a viewer's sessions.
    """
    week = F.date_trunc("week", session_date(F.col("watched_at"))).cast("date")
    active = sessions.where(F.col("user_id").isNotNull()).select("user_id", week.alias("week")).distinct()
    first = active.groupBy("user_id").agg(F.min("week").alias("first_week"))
    joined = active.join(first, "user_id")
    offset = (F.datediff(F.col("week"), F.col("first_week")) / 7).cast("int")
    g = joined.groupBy("first_week", offset.alias("weeks_after")).agg(F.count(F.lit(1)).alias("viewers"))
    size = F.max(F.when(F.col("weeks_after") == 0, F.col("viewers"))).over(Window.partitionBy("first_week"))
    return g.select("first_week", "weeks_after", "viewers", (F.col("viewers") / size).alias("retained_share"))


# DuckDB statements of the same results, used by the tests -------------------------

def _over_star(select: str) -> str:
    return "WITH " + CATALOG_CTES_SQL + "," + STAR_CTES_SQL + select


def _completion_sql(attr: str) -> str:
    return _over_star(f"""
SELECT {attr}, count(*) AS sessions, count(*) FILTER (WHERE completed) AS completed_count,
  ((2000 * count(*) FILTER (WHERE completed) + count(*)) // (2 * count(*))) / 10.0 AS completion_pct
FROM star_sessions JOIN catalog USING (movie_id) GROUP BY {attr}
""")


COMPLETION_BY_RATING_CATEGORY_SQL = _completion_sql("rating_category")
COMPLETION_BY_POPULARITY_TIER_SQL = _completion_sql("popularity_tier")

GENRE_SHARE_SQL = _over_star(r"""
SELECT genre, n AS sessions, ((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0 AS share_pct
FROM (SELECT genre, count(*) AS n FROM star_sessions JOIN catalog USING (movie_id) GROUP BY genre)
""")

GENRE_HOUR_HEATMAP_SQL = _over_star(r"""
SELECT genre, hour, n AS sessions, n / sum(n) OVER (PARTITION BY genre) AS share
FROM (SELECT genre, CAST(hour(watched_at) AS INTEGER) AS hour, count(*) AS n
      FROM star_sessions JOIN catalog USING (movie_id) GROUP BY genre, hour(watched_at))
""")

TOP_MOVIES_PER_GENRE_SQL = _over_star(r"""
SELECT genre, movie_id, title, watches, rank_in_genre FROM (
  SELECT genre, movie_id, title, n AS watches,
         CAST(rank() OVER (PARTITION BY genre ORDER BY n DESC) AS INTEGER) AS rank_in_genre
  FROM (SELECT movie_id, count(*) AS n FROM star_sessions GROUP BY movie_id) JOIN catalog USING (movie_id)
) WHERE rank_in_genre <= 3
""")

MOVIE_ENGAGEMENT_SQL = _over_star(r"""
SELECT movie_id, title, genre, count(*) AS sessions, count(DISTINCT user_id) AS viewers,
  count(*) FILTER (WHERE completed) AS completed_count, avg(watch_duration_mins) AS avg_mins,
  min(watched_at) AS first_watched_at, max(watched_at) AS last_watched_at
FROM star_sessions JOIN catalog USING (movie_id) GROUP BY movie_id, title, genre
""")

UNWATCHED_MOVIES_SQL = _over_star(r"""
SELECT movie_id, title, genre, category, popularity_tier FROM catalog c
WHERE NOT EXISTS (SELECT 1 FROM star_sessions s WHERE s.movie_id = c.movie_id)
""")

RELEASE_DECADE_SQL = _over_star(r"""
SELECT CAST(CASE WHEN release_year > 0 THEN release_year - release_year % 10 END AS INTEGER) AS decade,
  count(DISTINCT movie_id) AS movies, count(*) AS sessions
FROM star_sessions JOIN catalog USING (movie_id) GROUP BY 1
""")

DURATION_QUARTILES_SQL = _over_star(r"""
SELECT genre, count(watch_duration_mins) AS n,
  quantile_cont(watch_duration_mins, 0.25) AS q25, quantile_cont(watch_duration_mins, 0.5) AS q50,
  quantile_cont(watch_duration_mins, 0.75) AS q75
FROM star_sessions JOIN catalog USING (movie_id) WHERE watch_duration_mins IS NOT NULL GROUP BY genre
""")

WATCH_MINUTES_BY_REGION_SQL = _over_star(r"""
SELECT lower(trim(region)) AS region_key, count(DISTINCT user_id) AS viewers, count(*) AS sessions,
  sum(watch_duration_mins) AS total_mins, sum(watch_duration_mins) / count(DISTINCT user_id) AS mins_per_viewer
FROM star_sessions JOIN star_users USING (user_id) GROUP BY 1
""")

AGE_GROUP_GENRE_SQL = _over_star(r"""
SELECT CASE WHEN trim(age_group) IN ('18-24', '25-34', '35-44', '45-54', '55+') THEN trim(age_group)
            ELSE 'unknown' END AS age_key,
  genre, count(*) AS sessions, sum(watch_duration_mins) AS total_mins
FROM star_sessions JOIN star_users USING (user_id) JOIN catalog USING (movie_id) GROUP BY 1, 2
""")

REGION_TOP_GENRE_SQL = _over_star(r"""
SELECT region_key, genre, sessions, region_sessions, sessions / region_sessions AS share FROM (
  SELECT region_key, genre, n AS sessions, sum(n) OVER (PARTITION BY region_key) AS region_sessions,
         rank() OVER (PARTITION BY region_key ORDER BY n DESC) AS r
  FROM (SELECT lower(trim(region)) AS region_key, genre, count(*) AS n
        FROM star_sessions JOIN star_users USING (user_id) JOIN catalog USING (movie_id) GROUP BY 1, 2)
) WHERE r = 1
""")

VIEWER_GENRE_AFFINITY_SQL = _over_star(r"""
SELECT user_id, genre, n AS sessions, n / sum(n) OVER (PARTITION BY user_id) AS share
FROM (SELECT user_id, genre, count(*) AS n FROM star_sessions JOIN catalog USING (movie_id)
      WHERE user_id IS NOT NULL GROUP BY user_id, genre)
""")

SESSIONS_BY_WEEKDAY_SQL = _over_star(r"""
SELECT dayname(watched_at) AS weekday, count(*) AS sessions, sum(watch_duration_mins) AS total_mins,
  CASE WHEN count(watch_duration_mins) > 0 THEN
    sign(sum(watch_duration_mins)) * ((20 * abs(sum(watch_duration_mins)) + count(watch_duration_mins))
      // (2 * count(watch_duration_mins))) / 10.0 END AS avg_mins,
  count(*) FILTER (WHERE completed) AS completed_count
FROM star_sessions GROUP BY 1
""")

DAILY_SESSIONS_SQL = _over_star(r"""
SELECT CAST(watched_at AS DATE) AS day, count(*) AS sessions, count(DISTINCT user_id) AS viewers,
  sum(watch_duration_mins) AS total_mins, count(*) FILTER (WHERE completed) AS completed_count
FROM star_sessions GROUP BY 1
""")

MONTHLY_BY_YEAR_MONTH_SQL = _over_star(r"""
SELECT CAST(date_trunc('month', watched_at) AS DATE) AS month, count(*) AS sessions,
  sum(watch_duration_mins) AS total_mins, count(DISTINCT user_id) AS viewers
FROM star_sessions GROUP BY 1
""")

REPEAT_VIEWINGS_SQL = _over_star(r"""
SELECT user_id, movie_id, count(*) AS sessions, sum(watch_duration_mins) AS total_mins,
  min(watched_at) AS first_watched_at, max(watched_at) AS last_watched_at
FROM star_sessions WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY user_id, movie_id HAVING count(*) > 1
""")

VIEWER_ACTIVITY_SQL = _over_star(r"""
SELECT user_id, count(*) AS sessions, sum(watch_duration_mins) AS total_mins,
  count(DISTINCT movie_id) AS distinct_movies, count(*) FILTER (WHERE completed) AS completed_count,
  min(watched_at) AS first_watched_at, max(watched_at) AS last_watched_at
FROM star_sessions WHERE user_id IS NOT NULL GROUP BY user_id
""")

LATE_ARRIVAL_SQL = r"""
WITH b AS (
  SELECT session_id, CASE WHEN received_at - watched_at < INTERVAL 1 HOUR THEN 'under_1h'
                          WHEN received_at - watched_at < INTERVAL 24 HOUR THEN 'under_1d'
                          WHEN received_at - watched_at < INTERVAL 7 DAY THEN 'under_7d'
                          ELSE 'over_7d' END AS bucket
  FROM watch_sessions
), names(bucket) AS (VALUES ('under_1h'), ('under_1d'), ('under_7d'), ('over_7d'))
SELECT n.bucket, count(b.session_id) AS rows, count(DISTINCT b.session_id) AS sessions
FROM names n LEFT JOIN b USING (bucket) GROUP BY n.bucket
"""

DUPLICATE_DELIVERIES_SQL = r"""
WITH versions AS (SELECT *, count(*) AS c FROM watch_sessions GROUP BY ALL)
SELECT session_id, sum(c) AS deliveries, count(*) AS versions, min(received_at) AS first_received_at,
  max(received_at) AS last_received_at, count(*) > 1 AS changed
FROM versions GROUP BY session_id HAVING sum(c) > 1
"""

QUARANTINE_BY_REASON_SQL = _over_star(r"""
SELECT CASE WHEN missing_user AND missing_movie THEN 'missing_user_and_movie'
            WHEN missing_user THEN 'missing_user' ELSE 'missing_movie' END AS reason,
  CAST(received_at AS DATE) AS arrival_day, count(*) AS sessions, count(DISTINCT user_id) AS viewers,
  count(DISTINCT movie_id) AS movies
FROM flagged_sessions WHERE missing_user OR missing_movie GROUP BY 1, 2
""")

WEEKLY_ACTIVE_VIEWERS_SQL = _over_star(r"""
SELECT CAST(date_trunc('week', watched_at) AS DATE) AS week, count(DISTINCT user_id) AS viewers,
  count(*) AS sessions, sum(watch_duration_mins) AS total_mins
FROM star_sessions GROUP BY 1
""")

RETENTION_SQL = _over_star(r""",
active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', watched_at) AS DATE) AS week FROM star_sessions
  WHERE user_id IS NOT NULL
), firsts AS (SELECT user_id, min(week) AS first_week FROM active GROUP BY user_id),
g AS (
  SELECT first_week, CAST((week - first_week) / 7 AS INTEGER) AS weeks_after, count(*) AS viewers
  FROM active JOIN firsts USING (user_id) GROUP BY 1, 2
)
SELECT first_week, weeks_after, viewers,
  viewers / max(CASE WHEN weeks_after = 0 THEN viewers END) OVER (PARTITION BY first_week) AS retained_share
FROM g
""")
