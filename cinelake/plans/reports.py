"""The eleven reports and dashboard panels over the loaded star schema.

Each takes the loaded tables as DataFrames and keeps the report's column names.
Where a report has a limit, rows tied at the cut are broken by the group keys in
ascending order (NULLs last), so the result is deterministic.  Means and
percentages are exact: integer sums rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.labels import time_of_day
from cinelake.functions.numeric import round_ratio
from cinelake.operators.aggregates import roll_up, session_totals
from cinelake.plans.catalog import CATALOG_CTES_SQL
from cinelake.plans.star import STAR_CTES_SQL, table_counts

REPORT_NAMES = [
    "report_table_counts",
    "report_top_movies",
    "report_genre_popularity",
    "report_time_of_day",
    "report_completion_by_genre",
    "report_top_users",
    "report_monthly_trend",
    "report_rank_in_genre",
    "panel_trending_movies",
    "panel_genre_watches",
    "panel_sessions_by_hour",
]


def _movie_totals(sessions: DataFrame, movies: DataFrame, cols: list[str]) -> DataFrame:
    per_movie = session_totals(sessions, ["movie_id"])
    return per_movie.join(movies.select("movie_id", *cols), "movie_id")


def report_table_counts(movies: DataFrame, users: DataFrame, sessions: DataFrame) -> DataFrame:
    return table_counts(movies, users, sessions)


def _title_groups(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    joined = _movie_totals(sessions, movies, ["title", "genre", "vote_average"])
    return roll_up(joined, ["title", "genre", "vote_average"])


def report_top_movies(sessions: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k most watched (title, genre, rating) groups with mean minutes to 1 place."""
    g = _title_groups(sessions, movies)
    return g.orderBy(
        F.col("n").desc(),
        F.col("title").asc_nulls_last(),
        F.col("genre").asc_nulls_last(),
        F.col("vote_average").asc_nulls_last(),
    ).limit(k).select(
        "title",
        "genre",
        F.col("vote_average").cast("double").alias("vote_average"),
        F.col("n").alias("total_watches"),
        round_ratio(F.col("mins"), F.col("n_mins"), 1).alias("avg_watch_duration"),
    )


def _genre_ratings(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    joined = _movie_totals(sessions, movies, ["genre", "vote_average"])
    rated = F.col("vote_average").isNotNull()
    hundredths = (F.col("vote_average") * 100).cast("bigint")
    return joined.groupBy("genre").agg(
        F.sum("n").alias("total_watches"),
        F.sum(F.when(rated, F.col("n") * hundredths)).alias("__num"),
        F.sum(F.when(rated, F.col("n"))).alias("__den"),
    )


def report_genre_popularity(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Watches per genre and the session-weighted mean rating to 2 places."""
    g = _genre_ratings(sessions, movies)
    return g.orderBy(F.col("total_watches").desc(), F.col("genre").asc_nulls_last()).select(
        "genre",
        "total_watches",
        round_ratio(F.col("__num"), F.col("__den") * 100, 2).alias("avg_rating"),
    )


def report_time_of_day(sessions: DataFrame) -> DataFrame:
    """Sessions and share (1 place) per part of the day of the recorded hour."""
    g = sessions.groupBy(time_of_day(F.col("watch_hour")).alias("time_of_day")).agg(
        F.count(F.lit(1)).alias("total_sessions")
    )
    # The window spans the grouped rows (at most four), never the sessions.
    total = F.sum("total_sessions").over(Window.partitionBy())
    return g.select(
        "time_of_day", "total_sessions", round_ratio(F.col("total_sessions"), total, 1, scale=100).alias("pct")
    ).orderBy(F.col("total_sessions").desc(), F.col("time_of_day").asc())


def report_completion_by_genre(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Completed sessions and completion percentage (1 place) per genre."""
    g = roll_up(_movie_totals(sessions, movies, ["genre"]), ["genre"])
    pct = round_ratio(F.col("n_done"), F.col("n"), 1, scale=100)
    return g.select(
        "genre",
        F.col("n").alias("total_watches"),
        F.col("n_done").alias("completed_count"),
        pct.alias("completion_pct"),
    ).orderBy(F.col("completion_pct").desc_nulls_last(), F.col("genre").asc_nulls_last())


def report_top_users(sessions: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """The k (username, region, age_group) groups with the most minutes.

    A group without any recorded minutes sorts first, as NULL does in a
    descending sort of the original database.
    """
    per_user = session_totals(sessions, ["user_id"])
    joined = per_user.join(users.select("user_id", "username", "region", "age_group"), "user_id")
    g = joined.groupBy("username", "region", "age_group").agg(
        F.sum("n").alias("sessions"), F.sum("mins").alias("total_mins_watched")
    )
    return g.orderBy(
        F.col("total_mins_watched").desc_nulls_first(),
        F.col("username").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
        F.col("age_group").asc_nulls_last(),
    ).limit(k).select("username", "region", "age_group", "sessions", "total_mins_watched")


def report_monthly_trend(sessions: DataFrame) -> DataFrame:
    """Sessions and minutes per recorded month name (years merge), by volume."""
    g = sessions.groupBy("watch_month").agg(
        F.count(F.lit(1)).alias("total_sessions"), F.sum("watch_duration_mins").alias("total_mins")
    )
    return g.orderBy(F.col("total_sessions").desc(), F.col("watch_month").asc_nulls_last()).select(
        "watch_month", "total_sessions", F.col("total_mins").cast("bigint")
    )


def report_rank_in_genre(sessions: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    """Titles ranked by watches within genre; the first k rows in (genre, rank, title) order."""
    g = roll_up(_movie_totals(sessions, movies, ["genre", "title"]), ["genre", "title"])
    w = Window.partitionBy("genre").orderBy(F.col("n").desc())
    # A row ranked below k has k rows of its genre before it, so it cannot be in the
    # first k rows; filtering on the rank lets Spark keep only k rows per genre.
    ranked = g.withColumn("rank_in_genre", F.rank().over(w)).where(F.col("rank_in_genre") <= k)
    return ranked.orderBy(
        F.col("genre").asc_nulls_last(), F.col("rank_in_genre").asc(), F.col("title").asc_nulls_last()
    ).limit(k).select("genre", "title", F.col("n").alias("total_watches"), F.col("rank_in_genre").cast("int"))


def panel_trending_movies(sessions: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Dashboard panel: the k most watched titles with display column names."""
    g = _title_groups(sessions, movies)
    return g.orderBy(
        F.col("n").desc(),
        F.col("title").asc_nulls_last(),
        F.col("genre").asc_nulls_last(),
        F.col("vote_average").asc_nulls_last(),
    ).limit(k).select(
        F.col("title").alias("Movie"),
        F.col("genre").alias("Genre"),
        F.col("vote_average").cast("double").alias("Rating"),
        F.col("n").alias("Watch Count"),
    )


def panel_genre_watches(sessions: DataFrame, movies: DataFrame) -> DataFrame:
    """Dashboard panel: watches per genre."""
    g = roll_up(_movie_totals(sessions, movies, ["genre"]), ["genre"])
    return g.orderBy(F.col("n").desc(), F.col("genre").asc_nulls_last()).select(
        F.col("genre").alias("Genre"), F.col("n").alias("Total Watches")
    )


def panel_sessions_by_hour(sessions: DataFrame) -> DataFrame:
    """Dashboard panel: sessions per recorded hour, NULL hour as its own row, last."""
    g = sessions.groupBy("watch_hour").agg(F.count(F.lit(1)).alias("Sessions"))
    return g.orderBy(F.col("watch_hour").asc_nulls_last()).select(
        F.col("watch_hour").alias("Hour"), "Sessions"
    )


def run_report(name: str, movies: DataFrame, users: DataFrame, sessions: DataFrame) -> DataFrame:
    """A report by name over the loaded tables."""
    if name == "report_table_counts":
        return report_table_counts(movies, users, sessions)
    if name == "report_top_users":
        return report_top_users(sessions, users)
    if name in ("report_time_of_day", "report_monthly_trend", "panel_sessions_by_hour"):
        return globals()[name](sessions)
    return globals()[name](sessions, movies)


# DuckDB statements of the same results, used by the tests -------------------------
# Each statement runs over the catalog and star CTEs; exact rounding is written as
# integer division, as in round_ratio.

def _over_star(select: str) -> str:
    return "WITH " + CATALOG_CTES_SQL + "," + STAR_CTES_SQL + select


TOP_MOVIES_SQL = _over_star(r"""
SELECT title, genre, CAST(vote_average AS DOUBLE) AS vote_average, count(*) AS total_watches,
  CASE WHEN count(watch_duration_mins) > 0 THEN
    sign(sum(watch_duration_mins)) * ((20 * abs(sum(watch_duration_mins)) + count(watch_duration_mins))
      // (2 * count(watch_duration_mins))) / 10.0 END AS avg_watch_duration
FROM star_sessions s JOIN star_movies m USING (movie_id)
GROUP BY title, genre, vote_average
ORDER BY total_watches DESC, title NULLS LAST, genre NULLS LAST, vote_average NULLS LAST
LIMIT 10
""")

GENRE_POPULARITY_SQL = _over_star(r"""
SELECT genre, count(*) AS total_watches,
  CASE WHEN count(vote_average) > 0 THEN
    ((2 * sum(CAST(vote_average * 100 AS BIGINT)) + count(vote_average)) // (2 * count(vote_average))) / 100.0
  END AS avg_rating
FROM star_sessions s JOIN star_movies m USING (movie_id)
GROUP BY genre ORDER BY total_watches DESC, genre
""")

TIME_OF_DAY_SQL = _over_star(r"""
SELECT time_of_day, total_sessions,
  ((2000 * total_sessions + sum(total_sessions) OVER ()) // (2 * sum(total_sessions) OVER ())) / 10.0 AS pct
FROM (
  SELECT CASE WHEN watch_hour BETWEEN 6 AND 11 THEN 'Morning' WHEN watch_hour BETWEEN 12 AND 17 THEN 'Afternoon'
              WHEN watch_hour BETWEEN 18 AND 22 THEN 'Evening' ELSE 'Night' END AS time_of_day,
         count(*) AS total_sessions
  FROM star_sessions GROUP BY 1
) ORDER BY total_sessions DESC, time_of_day
""")

COMPLETION_BY_GENRE_SQL = _over_star(r"""
SELECT genre, count(*) AS total_watches, count(*) FILTER (WHERE completed) AS completed_count,
  ((2000 * count(*) FILTER (WHERE completed) + count(*)) // (2 * count(*))) / 10.0 AS completion_pct
FROM star_sessions s JOIN star_movies m USING (movie_id)
GROUP BY genre ORDER BY completion_pct DESC, genre
""")

TOP_USERS_SQL = _over_star(r"""
SELECT username, region, age_group, count(*) AS sessions, sum(watch_duration_mins) AS total_mins_watched
FROM star_sessions s JOIN star_users u USING (user_id)
GROUP BY username, region, age_group
ORDER BY total_mins_watched DESC NULLS FIRST, username NULLS LAST, region NULLS LAST, age_group NULLS LAST
LIMIT 5
""")

MONTHLY_TREND_SQL = _over_star(r"""
SELECT watch_month, count(*) AS total_sessions, sum(watch_duration_mins) AS total_mins
FROM star_sessions GROUP BY watch_month ORDER BY total_sessions DESC, watch_month NULLS LAST
""")

RANK_IN_GENRE_SQL = _over_star(r"""
SELECT genre, title, total_watches,
  CAST(rank() OVER (PARTITION BY genre ORDER BY total_watches DESC) AS INTEGER) AS rank_in_genre
FROM (SELECT genre, title, count(*) AS total_watches
      FROM star_sessions s JOIN star_movies m USING (movie_id) GROUP BY genre, title)
ORDER BY genre, rank_in_genre, title
LIMIT 20
""")

TRENDING_MOVIES_SQL = _over_star(r"""
SELECT title AS "Movie", genre AS "Genre", CAST(vote_average AS DOUBLE) AS "Rating", count(*) AS "Watch Count"
FROM star_sessions s JOIN star_movies m USING (movie_id)
GROUP BY title, genre, vote_average
ORDER BY count(*) DESC, title NULLS LAST, genre NULLS LAST, vote_average NULLS LAST
LIMIT 10
""")

GENRE_WATCHES_SQL = _over_star(r"""
SELECT genre AS "Genre", count(*) AS "Total Watches"
FROM star_sessions s JOIN star_movies m USING (movie_id)
GROUP BY genre ORDER BY count(*) DESC, genre
""")

SESSIONS_BY_HOUR_SQL = _over_star(r"""
SELECT watch_hour AS "Hour", count(*) AS "Sessions" FROM star_sessions GROUP BY watch_hour
ORDER BY watch_hour NULLS LAST
""")
