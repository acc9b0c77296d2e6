"""Per-row features of sessions and accounts.

These label rows the user already has: calendar fields from the start time, the
completion score implied by a movie's rating, seeded cohort draws, display labels,
and a rebasing of all start times onto a chosen anchor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.calendar import day_name, hour_of_day, month_name, wall_clock_text
from cinelake.functions.hashing import hash_uniform, weighted_choice
from cinelake.functions.labels import padded_label
from cinelake.functions.numeric import completion_score
from cinelake.plans.catalog import CATALOG_CTES_SQL
from cinelake.plans.star import STAR_CTES_SQL

# Rating assumed for a session whose movie is not in the catalog.
DEFAULT_RATING = 6.0

# Cohort draw: labels and integer weights, seed and salt.
COHORT_LABELS = ["control", "variant_a", "variant_b"]
COHORT_WEIGHTS = [50, 30, 20]
SEED = 42
COHORT_SALT = "cohort"
COMPLETION_SALT = "completion"

DEFAULT_ANCHOR = "2026-12-01 00:00:00"


def calendar_features(sessions: DataFrame) -> DataFrame:
    """watched_at as text, hour, weekday and month name, all wall-clock."""
    ts = F.col("watched_at")
    return sessions.select(
        "session_id",
        wall_clock_text(ts).alias("watched_at_text"),
        hour_of_day(ts).alias("hour"),
        day_name(ts).alias("day_name"),
        month_name(ts).alias("month_name"),
    )


RECORDED = [("watch_hour", "hour"), ("watch_day", "day_name"), ("watch_month", "month_name")]


def recorded_calendar_check(sessions: DataFrame) -> DataFrame:
    """Per recorded calendar column: sessions, missing values, and values that disagree."""
    derived = sessions.select(
        "watch_hour", "watch_day", "watch_month",
        hour_of_day(F.col("watched_at")).alias("hour"),
        day_name(F.col("watched_at")).alias("day_name"),
        month_name(F.col("watched_at")).alias("month_name"),
    )
    aggs = [F.count(F.lit(1)).alias("sessions")]
    for rec, der in RECORDED:
        aggs.append(F.count_if(F.col(rec).isNull()).alias(f"{rec}|null"))
        aggs.append(F.count_if(F.col(rec).isNotNull() & (F.col(rec) != F.col(der))).alias(f"{rec}|mismatch"))
    wide = derived.agg(*aggs)
    return wide.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(rec).alias("column_name"),
                F.col("sessions").alias("sessions"),
                F.col(f"{rec}|null").cast("bigint").alias("null_count"),
                F.col(f"{rec}|mismatch").cast("bigint").alias("mismatch_count"),
            )
            for rec, _ in RECORDED
        ]))
    )


def with_completion_score(sessions: DataFrame, catalog: DataFrame, default_rating: float = DEFAULT_RATING) -> DataFrame:
    """Adds completion_score from the movie's rating.

    An unknown (or NULL) movie takes the default rating; a catalog movie without a
    rating scores the cap.  A match marker, not coalesce, tells the two apart.
    """
    ratings = catalog.select("movie_id", F.col("vote_average").alias("__rating"), F.lit(True).alias("__known"))
    joined = sessions.join(ratings, "movie_id", "left")
    rating = F.when(F.col("__known"), F.col("__rating")).otherwise(F.lit(default_rating))
    return joined.withColumn("completion_score", completion_score(rating)).drop("__rating", "__known")


def expected_completion_score(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    return with_completion_score(sessions, catalog).select("session_id", "movie_id", "completion_score")


def expected_vs_actual_completion(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per genre: sessions, mean completion score, and recorded completion rate."""
    known = sessions.join(
        catalog.select("movie_id", "genre", F.col("vote_average").alias("__rating")), "movie_id"
    ).withColumn("__score", completion_score(F.col("__rating")))
    g = known.groupBy("genre").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("__score").alias("expected_rate"),
        F.count_if(F.col("completed")).alias("__done"),
        F.count("completed").alias("__known"),
    )
    return g.select("genre", "sessions", "expected_rate",
                    F.when(F.col("__known") > 0, F.col("__done") / F.col("__known")).alias("actual_rate"))


def flag_by_probability(scored: DataFrame, p_col: str = "completion_score", seed: int = SEED,
                        salt: str = COMPLETION_SALT) -> DataFrame:
    """flagged = seeded uniform draw of session_id < the row's own probability."""
    u = hash_uniform(F.col("session_id"), seed, salt)
    return scored.select("session_id", F.col(p_col).alias("p"), (u < F.col(p_col)).alias("flagged"))


def assign_cohorts(users: DataFrame, labels: Sequence[str] = COHORT_LABELS, weights: Sequence[int] = COHORT_WEIGHTS,
                   seed: int = SEED, salt: str = COHORT_SALT) -> DataFrame:
    """One weighted cohort per account, a function of user_id and the parameters only."""
    ids = users.select("user_id").distinct()
    return ids.select("user_id", weighted_choice(F.col("user_id"), labels, weights, seed, salt).alias("cohort"))


def display_names(users: DataFrame) -> DataFrame:
    """The standard label user_<id padded to 3 digits> and whether the stored username equals it."""
    label = padded_label(F.col("user_id"))
    return users.select(
        "user_id", "username", label.alias("label"),
        F.coalesce(F.col("username") == label, F.lit(False)).alias("matches"),
    )


def rebase_times(sessions: DataFrame, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Shifts every start by one offset so the latest lands on ``anchor``; gaps are kept."""
    latest = sessions.agg(F.max("watched_at").alias("m")).scalar()
    offset = F.lit(anchor).cast("timestamp_ntz") - latest
    return sessions.select("session_id", "watched_at", (F.col("watched_at") + offset).alias("shifted_at"))


# DuckDB statements of the same results, used by the tests -------------------------

def _over_star(select: str) -> str:
    return "WITH " + CATALOG_CTES_SQL + "," + STAR_CTES_SQL + select


CALENDAR_FEATURES_SQL = _over_star(r"""
SELECT session_id, strftime(watched_at, '%Y-%m-%d %H:%M:%S') AS watched_at_text,
  CAST(hour(watched_at) AS INTEGER) AS hour, dayname(watched_at) AS day_name, monthname(watched_at) AS month_name
FROM current_sessions
""")

RECORDED_CALENDAR_SQL = _over_star(r"""
SELECT 'watch_hour' AS column_name, count(*) AS sessions, count(*) FILTER (WHERE watch_hour IS NULL) AS null_count,
  count(*) FILTER (WHERE watch_hour <> hour(watched_at)) AS mismatch_count FROM current_sessions
UNION ALL SELECT 'watch_day', count(*), count(*) FILTER (WHERE watch_day IS NULL),
  count(*) FILTER (WHERE watch_day <> dayname(watched_at)) FROM current_sessions
UNION ALL SELECT 'watch_month', count(*), count(*) FILTER (WHERE watch_month IS NULL),
  count(*) FILTER (WHERE watch_month <> monthname(watched_at)) FROM current_sessions
""")

# Completion score per current session; a movie absent from the catalog rates 6.0.
_SCORED_SQL = r"""
SELECT s.session_id, s.movie_id,
  CASE WHEN c.movie_id IS NULL THEN 0.8
       WHEN c.vote_average IS NULL THEN 0.9
       ELSE least(0.9, c.vote_average / 10.0 + 0.2) END AS completion_score
FROM current_sessions s LEFT JOIN catalog c ON c.movie_id = s.movie_id
"""

EXPECTED_COMPLETION_SQL = _over_star(_SCORED_SQL)

EXPECTED_VS_ACTUAL_SQL = _over_star(r"""
SELECT genre, count(*) AS sessions,
  avg(CASE WHEN c.vote_average IS NULL THEN 0.9 ELSE least(0.9, c.vote_average / 10.0 + 0.2) END) AS expected_rate,
  CASE WHEN count(completed) > 0 THEN count(*) FILTER (WHERE completed) / count(completed) END AS actual_rate
FROM current_sessions s JOIN catalog c ON c.movie_id = s.movie_id GROUP BY genre
""")

FLAG_BY_PROBABILITY_SQL = _over_star(r"""
SELECT session_id, completion_score AS p,
  CAST(('0x' || substr(md5('42:completion:' || CAST(session_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0
    < completion_score AS flagged
FROM (""" + _SCORED_SQL + ")")

VIEWER_COHORTS_SQL = r"""
SELECT user_id,
  CASE WHEN h % 100 < 50 THEN 'control' WHEN h % 100 < 80 THEN 'variant_a' ELSE 'variant_b' END AS cohort
FROM (SELECT DISTINCT user_id,
        CAST(('0x' || substr(md5('42:cohort:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) AS h
      FROM viewers)
"""

DISPLAY_NAMES_SQL = r"""
SELECT user_id, username, printf('user_%03d', user_id) AS label,
  coalesce(username = printf('user_%03d', user_id), false) AS matches
FROM (SELECT DISTINCT * FROM viewers)
"""

REBASE_TIMES_SQL = _over_star(r"""
SELECT session_id, watched_at,
  watched_at + (TIMESTAMP '2026-12-01 00:00:00' - (SELECT max(watched_at) FROM current_sessions)) AS shifted_at
FROM current_sessions
""")
