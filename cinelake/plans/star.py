"""Conform, validate and load the star schema (movies, users, watch_sessions).

The load is a full refresh: all three tables are validated before anything is
written, written together into a new version folder, and committed at once, so a
failed check or a crash leaves the previously loaded tables in place.  Sessions
whose non-null user or movie has no parent are quarantined with the reason instead
of being loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.aggregates import deal_out
from cinelake.operators.dedup import latest_per_key
from cinelake.operators.quality import (
    CHECK_COLUMNS,
    column_violations,
    flag_listed,
    flag_missing_parent,
    foreign_key_violations,
    missing_parents,
    primary_key_violations,
)
from cinelake.schemas import (
    CATALOG_COLUMNS,
    DECIMALS,
    MAX_LENGTHS,
    REQUIRED,
    STAR_MOVIES,
    STAR_SESSIONS,
    STAR_USERS,
)
from cinelake.workspace import Workspace

STAR_STAGE = "star"
STAR_TABLES = ("movies", "users", "watch_sessions")


class StarValidationError(Exception):
    """Raised when a key, required-column, length or precision check fails."""

    def __init__(self, failures: list[tuple[str, str, str, int]]):
        self.failures = failures
        lines = ", ".join(f"{t}.{c} {k}: {n}" for t, k, c, n in failures)
        super().__init__(f"star schema checks failed, nothing written: {lines}")


def distinct_users(viewers: DataFrame) -> DataFrame:
    """The account export without its repeated rows."""
    return viewers.select(*STAR_USERS.fieldNames()).distinct()


def current_sessions(session_log: DataFrame) -> DataFrame:
    """Per session_id the delivery with the latest received_at (the current state)."""
    return latest_per_key(session_log, "session_id", "received_at")


def flag_orphans(sessions: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Adds missing_user and missing_movie; NULL references are never missing."""
    s = flag_missing_parent(sessions, "user_id", users, "user_id", "missing_user")
    return flag_missing_parent(s, "movie_id", movies, "movie_id", "missing_movie")


def write_orphan_keys(sessions: DataFrame, users: DataFrame, movies: DataFrame, path: str) -> None:
    """Writes the unknown users and movies that ``sessions`` refer to, to the new folder ``path``."""
    missing_parents(sessions, "user_id", users, "user_id").write.parquet(f"{path}/users")
    missing_parents(sessions, "movie_id", movies, "movie_id").write.parquet(f"{path}/movies")


def flag_by_orphan_keys(sessions: DataFrame, path: str) -> DataFrame:
    """As ``flag_orphans``, from the keys in ``path``.

    Unknown keys are few as a rule, so Spark sends them to the sessions and no session is shuffled.
    """
    read = sessions.sparkSession.read
    s = flag_listed(sessions, "user_id", read.parquet(f"{path}/users"), "missing_user")
    return flag_listed(s, "movie_id", read.parquet(f"{path}/movies"), "missing_movie")


def conform_movies(catalog: DataFrame) -> DataFrame:
    """Catalog columns cast to the loaded types.

    Doubles become DECIMAL(4,2) and DECIMAL(10,4) rounded half up from their
    shortest decimal text (7.995 gives 8.00); run after the precision check.
    """
    return catalog.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAR_MOVIES.fields])


def conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def validate_star(catalog: DataFrame, users: DataFrame, flagged_sessions: DataFrame) -> DataFrame:
    """Every declared check with its violation count (zeros included)."""
    movies = catalog.select(*CATALOG_COLUMNS)
    session_ids = flagged_sessions.select("session_id")
    session_ids = deal_out(session_ids, "session_id", session_ids.count())
    parts = [
        primary_key_violations(movies, "movies", "movie_id"),
        column_violations(
            movies, "movies", REQUIRED["movies"], MAX_LENGTHS["movies"], DECIMALS["movies"]
        ),
        primary_key_violations(users, "users", "user_id"),
        column_violations(users, "users", max_lengths=MAX_LENGTHS["users"]),
        primary_key_violations(session_ids, "watch_sessions", "session_id"),
        foreign_key_violations(flagged_sessions, "watch_sessions", "user_id", "missing_user"),
        foreign_key_violations(flagged_sessions, "watch_sessions", "movie_id", "missing_movie"),
        column_violations(flagged_sessions, "watch_sessions", max_lengths=MAX_LENGTHS["watch_sessions"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*CHECK_COLUMNS)


def raise_on_violations(checks: DataFrame) -> None:
    """Raises StarValidationError if a check other than a reference check failed."""
    failures = [
        (r.table_name, r.check_name, r.column_name, r.violations)
        for r in checks.collect()
        if r.check_name != "foreign_key" and r.violations
    ]
    if failures:
        raise StarValidationError(failures)


def quarantine_reason() -> F.Column:
    return (
        F.when(F.col("missing_user") & F.col("missing_movie"), F.lit("missing_user_and_movie"))
        .when(F.col("missing_user"), F.lit("missing_user"))
        .otherwise(F.lit("missing_movie"))
    )


class StarTables:
    """The committed star tables of one load, read when first used."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._tables: dict[str, DataFrame] = {}

    def _table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(f"{self.path}/{name}")
        return self._tables[name]

    @property
    def movies(self) -> DataFrame:
        return self._table("movies")

    @property
    def users(self) -> DataFrame:
        return self._table("users")

    @property
    def watch_sessions(self) -> DataFrame:
        return self._table("watch_sessions")

    @property
    def quarantine(self) -> DataFrame:
        return self._table("quarantine")


def read_star(spark: SparkSession, path: str) -> StarTables:
    return StarTables(spark, path)


def load_star(
    ws: Workspace, catalog: DataFrame, viewers: DataFrame, flagged: DataFrame, stage: str = STAR_STAGE
) -> StarTables:
    """Validates, then replaces the three tables as one refresh; returns the new tables.

    ``flagged`` holds the current state of each session (see current_sessions) with its orphan
    flags.  It is read for the checks and again for each write, so it should come from stored data.
    Raises StarValidationError (writing nothing) when a non-reference check fails.
    """
    spark = ws.spark
    users = distinct_users(viewers)
    raise_on_violations(validate_star(catalog, users, flagged))
    path = ws.new_version(stage)
    orphan = F.col("missing_user") | F.col("missing_movie")
    conform_movies(catalog).write.parquet(f"{path}/movies")
    conform(users, STAR_USERS).write.parquet(f"{path}/users")
    conform(flagged.where(~orphan), STAR_SESSIONS).write.parquet(f"{path}/watch_sessions")
    flagged.where(orphan).select(
        *STAR_SESSIONS.fieldNames(), "received_at", "missing_user", "missing_movie",
        quarantine_reason().alias("reason"),
    ).write.parquet(f"{path}/quarantine")
    ws.commit(stage, path)
    return read_star(spark, path)


def load_summary(star: StarTables) -> DataFrame:
    """Rows written and quarantined per table."""
    q = star.quarantine.agg(F.count(F.lit(1)).alias("q"))
    qn = q.select("q").scalar()
    parts = []
    for name, df in (("movies", star.movies), ("users", star.users), ("watch_sessions", star.watch_sessions)):
        quarantined = qn if name == "watch_sessions" else F.lit(0).cast("bigint")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows_written")).select(
                F.lit(name).alias("table_name"), "rows_written", quarantined.alias("rows_quarantined")
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def table_counts(movies: DataFrame, users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Row count of each loaded table, three rows always."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("total")).select(F.lit(name).alias("table_name"), "total")
        for name, df in (("movies", movies), ("users", users), ("watch_sessions", sessions))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# DuckDB statements of the same results, used by the tests -------------------------

# CTEs after the catalog CTEs: distinct users, current sessions with orphan flags,
# and the loaded tables (movies with fixed-point numbers, sessions without orphans).
STAR_CTES_SQL = r"""
users AS (SELECT DISTINCT user_id, username, age_group, region FROM viewers),
current_sessions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC) AS rn FROM watch_sessions
  ) WHERE rn = 1
),
flagged_sessions AS (
  SELECT s.*,
    (s.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)) AS missing_user,
    (s.movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.movie_id = s.movie_id)) AS missing_movie
  FROM current_sessions s
),
star_sessions AS (
  SELECT session_id, user_id, movie_id, watched_at, watch_duration_mins, completed, watch_hour, watch_day,
         watch_month
  FROM flagged_sessions WHERE NOT missing_user AND NOT missing_movie
),
star_movies AS (
  SELECT movie_id, title, genre, release_year,
    CAST(CAST(vote_average AS VARCHAR) AS DECIMAL(4,2)) AS vote_average, vote_count,
    CAST(CAST(popularity AS VARCHAR) AS DECIMAL(10,4)) AS popularity,
    popularity_tier, rating_category, original_language, category
  FROM catalog
),
star_users AS (SELECT * FROM users)
"""

VALIDATE_STAR_SQL = r"""
SELECT 'movies' AS table_name, 'primary_key' AS check_name, 'movie_id' AS column_name,
  CAST(coalesce(sum(n) FILTER (WHERE movie_id IS NULL OR n > 1), 0) AS BIGINT) AS violations
FROM (SELECT movie_id, count(*) AS n FROM catalog GROUP BY movie_id)
UNION ALL SELECT 'movies', 'not_null', 'title', count(*) FILTER (WHERE title IS NULL) FROM catalog
UNION ALL SELECT 'movies', 'length', 'genre', count(*) FILTER (WHERE length(genre) > 50) FROM catalog
UNION ALL SELECT 'movies', 'length', 'popularity_tier', count(*) FILTER (WHERE length(popularity_tier) > 10) FROM catalog
UNION ALL SELECT 'movies', 'length', 'rating_category', count(*) FILTER (WHERE length(rating_category) > 10) FROM catalog
UNION ALL SELECT 'movies', 'length', 'original_language', count(*) FILTER (WHERE length(original_language) > 10) FROM catalog
UNION ALL SELECT 'movies', 'length', 'category', count(*) FILTER (WHERE length(category) > 20) FROM catalog
UNION ALL SELECT 'movies', 'precision', 'vote_average', count(*) FILTER (WHERE abs(vote_average) >= 99.995) FROM catalog
UNION ALL SELECT 'movies', 'precision', 'popularity', count(*) FILTER (WHERE abs(popularity) >= 999999.99995) FROM catalog
UNION ALL SELECT 'users', 'primary_key', 'user_id', coalesce(sum(n) FILTER (WHERE user_id IS NULL OR n > 1), 0)
FROM (SELECT user_id, count(*) AS n FROM users GROUP BY user_id)
UNION ALL SELECT 'users', 'length', 'username', count(*) FILTER (WHERE length(username) > 50) FROM users
UNION ALL SELECT 'users', 'length', 'age_group', count(*) FILTER (WHERE length(age_group) > 10) FROM users
UNION ALL SELECT 'users', 'length', 'region', count(*) FILTER (WHERE length(region) > 50) FROM users
UNION ALL SELECT 'watch_sessions', 'primary_key', 'session_id',
  coalesce(sum(n) FILTER (WHERE session_id IS NULL OR n > 1), 0)
FROM (SELECT session_id, count(*) AS n FROM flagged_sessions GROUP BY session_id)
UNION ALL SELECT 'watch_sessions', 'foreign_key', 'user_id', count(*) FILTER (WHERE missing_user) FROM flagged_sessions
UNION ALL SELECT 'watch_sessions', 'foreign_key', 'movie_id', count(*) FILTER (WHERE missing_movie) FROM flagged_sessions
UNION ALL SELECT 'watch_sessions', 'length', 'watch_day', count(*) FILTER (WHERE length(watch_day) > 10) FROM flagged_sessions
UNION ALL SELECT 'watch_sessions', 'length', 'watch_month', count(*) FILTER (WHERE length(watch_month) > 10) FROM flagged_sessions
"""

LOAD_SUMMARY_SQL = r"""
SELECT 'movies' AS table_name, (SELECT count(*) FROM star_movies) AS rows_written, 0 AS rows_quarantined
UNION ALL SELECT 'users', (SELECT count(*) FROM star_users), 0
UNION ALL SELECT 'watch_sessions', (SELECT count(*) FROM star_sessions),
  (SELECT count(*) FROM flagged_sessions WHERE missing_user OR missing_movie)
"""

ORPHAN_SESSIONS_SQL = r"""
SELECT session_id, user_id, movie_id, missing_user, missing_movie
FROM flagged_sessions WHERE missing_user OR missing_movie
"""

TABLE_COUNTS_SQL = r"""
SELECT 'movies' AS table_name, count(*) AS total FROM star_movies
UNION ALL SELECT 'users', count(*) FROM star_users
UNION ALL SELECT 'watch_sessions', count(*) FROM star_sessions
"""
