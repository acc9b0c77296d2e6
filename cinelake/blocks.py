"""The building blocks of the jobs, each runnable over a landing folder.

Every function takes (spark, landing folder) and applies one operator of the
pipeline to the landed or loaded tables, so each step can be inspected, tested and
timed on its own: scans, projections and dedup, integrity checks, joins and
lookups, aggregates, windows, sorts and top-k, unions and the column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.calendar import parse_release_date, release_year
from cinelake.functions.labels import genre_from_category, popularity_tier, rating_category, time_of_day
from cinelake.functions.numeric import nan_to_null, round_ratio
from cinelake.operators.dedup import drop_copies
from cinelake.operators.projection import select_existing
from cinelake.operators.quality import (
    column_violations,
    foreign_key_violations,
    primary_key_violations,
)
from cinelake.plans.catalog import CATALOG_CTES_SQL, first_listing_per_movie, tier_cut_points, usable_listings
from cinelake.plans.features import with_completion_score
from cinelake.plans.project import Project
from cinelake.plans.star import STAR_CTES_SQL, conform_movies
from cinelake.schemas import CATALOG, CATALOG_COLUMNS, DECIMALS, MAX_LENGTHS, RAW_LISTING_COLUMNS, REQUIRED
from cinelake.sources.csv_stage import read_csv, write_csv
from cinelake.sources.listing_pages import explode_results, parse_pages

# The fields taken from each listing result, after the category.
LISTING_FIELDS = ["id", "title", "release_date", "popularity", "vote_average", "vote_count", "overview",
                  "original_language"]


def _p(spark: SparkSession, source: str) -> Project:
    return Project(spark, source)


# Scans and sinks -----------------------------------------------------------------

def scan_listing_pages(spark: SparkSession, source: str) -> DataFrame:
    """Every result of every usable page, the four feeds concatenated; a page landed twice counts once."""
    rows = explode_results(parse_pages(drop_copies(_p(spark, source).listing_pages(), "page_id")))
    return rows.select(*RAW_LISTING_COLUMNS)


def scan_genre_dim(spark: SparkSession, source: str) -> DataFrame:
    """The genre id to name lookup; an absent list is empty."""
    return _p(spark, source).genre_list()


def scan_csv(spark: SparkSession, source: str) -> DataFrame:
    """The committed catalog CSV stage read with declared types (written first if missing)."""
    p = _p(spark, source)
    path = p.ws.current("catalog_csv")
    if path is None:
        path = p.ws.new_version("catalog_csv")
        write_csv(p.catalog().select(*CATALOG_COLUMNS), path)
        p.ws.commit("catalog_csv", path)
    return read_csv(spark, path, CATALOG)


def sink_csv(spark: SparkSession, source: str) -> DataFrame:
    """Writes the catalog as a new headed CSV stage version; returns (name, rows) read back from it."""
    p = _p(spark, source)
    path = p.ws.new_version("catalog_csv")
    write_csv(p.catalog().select(*CATALOG_COLUMNS), path)
    p.ws.commit("catalog_csv", path)
    back = read_csv(spark, path, CATALOG)
    return back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("catalog_csv").alias("name"), "rows")


def scan_table(spark: SparkSession, source: str) -> DataFrame:
    """A loaded table by name through Spark SQL over temporary views of the star schema."""
    star = _p(spark, source).star()
    star.movies.createOrReplaceTempView("movies")
    star.users.createOrReplaceTempView("users")
    star.watch_sessions.createOrReplaceTempView("watch_sessions")
    return spark.sql("SELECT * FROM watch_sessions")


# Projections and dedup -----------------------------------------------------------

def project_listing_fields(spark: SparkSession, source: str) -> DataFrame:
    """Category plus the eight listing fields of every result (missing keys give NULL)."""
    return scan_listing_pages(spark, source).select("category", *LISTING_FIELDS)


def rename_columns(spark: SparkSession, source: str) -> DataFrame:
    """Raw listing rows with ``id`` named ``movie_id``, as the catalog names it."""
    return _p(spark, source).raw_listings().withColumnsRenamed({"id": "movie_id"})


def drop_null_keys(spark: SparkSession, source: str) -> DataFrame:
    """Raw listing rows that have both an id and a title."""
    return usable_listings(_p(spark, source).raw_listings()).select(*RAW_LISTING_COLUMNS)


def dedup_movie(spark: SparkSession, source: str) -> DataFrame:
    """The first usable listing row of each movie in list order."""
    return first_listing_per_movie(_p(spark, source).raw_listings()).select(*RAW_LISTING_COLUMNS)


def select_existing_columns(spark: SparkSession, source: str) -> DataFrame:
    """The catalog stage projected to the catalog column list, skipping absent columns."""
    return select_existing(_p(spark, source).catalog(), CATALOG_COLUMNS + ["not_a_column"])


def conform_types(spark: SparkSession, source: str) -> DataFrame:
    """Catalog rows cast to the loaded types (fixed-point rating and popularity)."""
    return conform_movies(_p(spark, source).catalog())


# Integrity checks ----------------------------------------------------------------

def _inputs(p: Project):
    return p.catalog().select(*CATALOG_COLUMNS), p.users(), p.flagged_sessions()


def check_primary_key(spark: SparkSession, source: str) -> DataFrame:
    catalog, users, sessions = _inputs(_p(spark, source))
    return (
        primary_key_violations(catalog, "movies", "movie_id")
        .unionByName(primary_key_violations(users, "users", "user_id"))
        .unionByName(primary_key_violations(sessions, "watch_sessions", "session_id"))
    )


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    catalog, _, _ = _inputs(_p(spark, source))
    return column_violations(catalog, "movies", required=REQUIRED["movies"])


def check_foreign_key(spark: SparkSession, source: str) -> DataFrame:
    _, _, sessions = _inputs(_p(spark, source))
    return foreign_key_violations(sessions, "watch_sessions", "user_id", "missing_user").unionByName(
        foreign_key_violations(sessions, "watch_sessions", "movie_id", "missing_movie")
    )


def check_column_bounds(spark: SparkSession, source: str) -> DataFrame:
    catalog, users, sessions = _inputs(_p(spark, source))
    return (
        column_violations(catalog, "movies", max_lengths=MAX_LENGTHS["movies"], decimals=DECIMALS["movies"])
        .unionByName(column_violations(users, "users", max_lengths=MAX_LENGTHS["users"]))
        .unionByName(column_violations(sessions, "watch_sessions", max_lengths=MAX_LENGTHS["watch_sessions"]))
    )


# Joins and lookups ---------------------------------------------------------------

def join_sessions_movies(spark: SparkSession, source: str) -> DataFrame:
    """Loaded sessions with their movie's title, genre and rating (inner join)."""
    star = _p(spark, source).star()
    return star.watch_sessions.join(star.movies.select("movie_id", "title", "genre", "vote_average"), "movie_id")


def join_sessions_users(spark: SparkSession, source: str) -> DataFrame:
    """Loaded sessions with their viewer's username, region and age group (inner join)."""
    star = _p(spark, source).star()
    return star.watch_sessions.join(star.users, "user_id")


def lookup_genre(spark: SparkSession, source: str) -> DataFrame:
    """Each catalog movie's first genre id and the genre it names (else Other)."""
    p = _p(spark, source)
    kept = first_listing_per_movie(p.raw_listings())
    ids = kept.select(F.col("id").alias("movie_id"), F.try_element_at("genre_ids", F.lit(1)).alias("primary_genre_id"))
    genres = p.catalog_by_genre_ids().select("movie_id", "genre")
    return ids.join(genres, "movie_id")


def lookup_rating(spark: SparkSession, source: str) -> DataFrame:
    """Each current session's movie rating; a movie absent from the catalog rates 6.0."""
    p = _p(spark, source)
    ratings = p.catalog().select("movie_id", F.col("vote_average").alias("__r"), F.lit(True).alias("__known"))
    joined = p.sessions_current().select("session_id", "movie_id").join(ratings, "movie_id", "left")
    rating = F.when(F.col("__known"), F.col("__r")).otherwise(F.lit(6.0))
    return joined.select("session_id", "movie_id", rating.alias("rating"))


# Aggregates ----------------------------------------------------------------------

def _joined(p: Project) -> DataFrame:
    star = p.star()
    return star.watch_sessions.join(star.movies.select("movie_id", "title", "genre", "vote_average"), "movie_id")


def agg_group_count(spark: SparkSession, source: str) -> DataFrame:
    """Sessions per (genre, title)."""
    return _joined(_p(spark, source)).groupBy("genre", "title").agg(F.count("session_id").alias("total_watches"))


def agg_group_sum(spark: SparkSession, source: str) -> DataFrame:
    """Minutes watched per viewer (NULL when none recorded)."""
    s = _p(spark, source).star().watch_sessions
    return s.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("watch_duration_mins").alias("total_mins")
    )


def agg_group_avg(spark: SparkSession, source: str) -> DataFrame:
    """Mean minutes per (title, genre, rating) group, rounded half away from zero to 1 place."""
    g = _joined(_p(spark, source)).groupBy("title", "genre", "vote_average").agg(
        F.sum("watch_duration_mins").alias("s"), F.count("watch_duration_mins").alias("c")
    )
    return g.select("title", "genre", F.col("vote_average").cast("double"),
                    round_ratio(F.col("s"), F.col("c"), 1).alias("avg_watch_duration"))


def agg_conditional_count(spark: SparkSession, source: str) -> DataFrame:
    """Completed sessions per genre (NULL counts as not completed)."""
    return _joined(_p(spark, source)).groupBy("genre").agg(F.count_if(F.col("completed")).alias("completed_count"))


def agg_group_by_expression(spark: SparkSession, source: str) -> DataFrame:
    """Sessions per part of the day, grouped by the computed label."""
    s = _p(spark, source).star().watch_sessions
    return s.groupBy(time_of_day(F.col("watch_hour")).alias("time_of_day")).agg(
        F.count("session_id").alias("total_sessions")
    )


def agg_exact_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """The exact interpolated 0.33 and 0.66 quantiles of the catalog's popularity."""
    cat = _p(spark, source).catalog()
    q = tier_cut_points(cat)
    return spark.range(1).select(q[0].alias("p33"), q[1].alias("p66"))


def agg_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Catalog movies per genre, most frequent first."""
    cat = _p(spark, source).catalog()
    return cat.where(F.col("genre").isNotNull()).groupBy("genre").count().orderBy(
        F.col("count").desc(), F.col("genre").asc()
    )


# Windows, sorts, top-k -----------------------------------------------------------

def window_rank_in_group(spark: SparkSession, source: str) -> DataFrame:
    """Every (genre, title) ranked by watches within its genre, ties sharing a rank.

    Only the different numbers of watches of a genre are sorted together; n sessions make
    fewer than the root of 2n of them.  The titles take their rank from there.
    """
    titles = agg_group_count(spark, source)
    tied = titles.groupBy("genre", "total_watches").agg(F.count(F.lit(1)).alias("titles"))
    above = Window.partitionBy("genre").orderBy(F.col("total_watches").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rank = (F.coalesce(F.sum("titles").over(above), F.lit(0)) + 1).cast("int")
    ranks = tied.select(F.col("genre").alias("g"), F.col("total_watches").alias("n"), rank.alias("rank_in_genre"))
    same = F.col("genre").eqNullSafe(F.col("g")) & (F.col("total_watches") == F.col("n"))
    return titles.join(ranks, same).drop("g", "n")


def sort_rows(spark: SparkSession, source: str) -> DataFrame:
    """The catalog sorted by popularity, highest first with NULLs first, then by title."""
    cat = _p(spark, source).catalog().select(*CATALOG_COLUMNS)
    return cat.orderBy(F.col("popularity").desc_nulls_first(), F.col("title").asc_nulls_last(), "movie_id")


def top_popular_movies(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """The k most popular catalog movies; ties go to the movie listed earlier."""
    cat = _p(spark, source).catalog()
    pop = nan_to_null(F.col("popularity"))
    return cat.where(pop.isNotNull()).orderBy(pop.desc(), F.col("src_order")).limit(k).select(
        "title", "genre", "vote_average", "popularity"
    )


# Column functions over the tables ------------------------------------------------

def parse_date_lenient(spark: SparkSession, source: str) -> DataFrame:
    """Release date text of every result with its parsed date (NULL when not a real date)."""
    parsed = parse_pages(drop_copies(_p(spark, source).listing_pages(), "page_id"))
    rows = parsed.where(F.col("fault").isNull()).select("category", F.explode("results").alias("r"))
    text = F.col("r.release_date")
    return rows.select("category", F.col("r.id").alias("id"), text.alias("release_date_text"),
                       parse_release_date(text).alias("release_date"))


def release_year_of(spark: SparkSession, source: str) -> DataFrame:
    raw = _p(spark, source).raw_listings()
    return raw.select("category", "id", "release_date", release_year(F.col("release_date")).alias("release_year"))


def primary_genre_id(spark: SparkSession, source: str) -> DataFrame:
    raw = _p(spark, source).raw_listings()
    return raw.select("category", "id", "genre_ids",
                      F.try_element_at("genre_ids", F.lit(1)).alias("primary_genre_id"))


def genre_from_category_of(spark: SparkSession, source: str) -> DataFrame:
    raw = _p(spark, source).raw_listings()
    return raw.select("category", "id", genre_from_category(F.col("category")).alias("genre"))


def rating_category_of(spark: SparkSession, source: str) -> DataFrame:
    cat = _p(spark, source).catalog()
    return cat.select("movie_id", "vote_average", rating_category(F.col("vote_average")).alias("rating_category"))


def popularity_tier_of(spark: SparkSession, source: str) -> DataFrame:
    cat = _p(spark, source).catalog()
    cuts = tier_cut_points(cat)
    return cat.select("movie_id", "popularity",
                      popularity_tier(F.col("popularity"), cuts[0], cuts[1]).alias("popularity_tier"))


def time_of_day_of(spark: SparkSession, source: str) -> DataFrame:
    s = _p(spark, source).star().watch_sessions
    return s.select("session_id", "watch_hour", time_of_day(F.col("watch_hour")).alias("time_of_day"))


def completion_score_of(spark: SparkSession, source: str) -> DataFrame:
    p = _p(spark, source)
    return with_completion_score(p.sessions_current(), p.catalog()).select("session_id", "movie_id",
                                                                         "completion_score")


# DuckDB statements of the same results, used by the tests -------------------------

def _over_star(select: str) -> str:
    return "WITH " + CATALOG_CTES_SQL + "," + STAR_CTES_SQL + select


_RAW = ("category, id, title, release_date, popularity, vote_average, vote_count, overview, original_language, "
        "genre_ids, src_order")

BLOCKS_SQL = {
    "scan_listing_pages": _over_star(f"SELECT {_RAW} FROM listing_rows"),
    "scan_genre_dim": "SELECT genre_id, name FROM genre_list",
    "scan_csv": _over_star(
        "SELECT movie_id, title, genre, release_year, vote_average, vote_count, popularity, popularity_tier, "
        "rating_category, original_language, category FROM catalog"),
    "sink_csv": _over_star("SELECT 'catalog_csv' AS name, count(*) AS rows FROM catalog"),
    "scan_table": _over_star("SELECT * FROM star_sessions"),
    "project_listing_fields": _over_star(
        "SELECT category, id, title, release_date, popularity, vote_average, vote_count, overview, "
        "original_language FROM listing_rows"),
    "rename_columns": _over_star(f"SELECT {_RAW.replace('id,', 'id AS movie_id,', 1)} FROM raw_listings"),
    "drop_null_keys": _over_star(f"SELECT {_RAW} FROM raw_listings WHERE id IS NOT NULL AND title IS NOT NULL"),
    "dedup_movie": _over_star(f"SELECT {_RAW} FROM kept_listings"),
    "select_existing": _over_star(
        "SELECT movie_id, title, genre, release_year, vote_average, vote_count, popularity, popularity_tier, "
        "rating_category, original_language, category FROM catalog"),
    "conform_types": _over_star("SELECT * FROM star_movies"),
    "join_sessions_movies": _over_star(
        "SELECT s.movie_id, s.session_id, s.user_id, s.watched_at, s.watch_duration_mins, s.completed, "
        "s.watch_hour, s.watch_day, s.watch_month, m.title, m.genre, m.vote_average "
        "FROM star_sessions s JOIN star_movies m USING (movie_id)"),
    "join_sessions_users": _over_star(
        "SELECT s.user_id, s.session_id, s.movie_id, s.watched_at, s.watch_duration_mins, s.completed, "
        "s.watch_hour, s.watch_day, s.watch_month, u.username, u.age_group, u.region "
        "FROM star_sessions s JOIN star_users u USING (user_id)"),
    "lookup_rating": _over_star(
        "SELECT s.session_id, s.movie_id, CASE WHEN c.movie_id IS NULL THEN 6.0 ELSE c.vote_average END AS rating "
        "FROM current_sessions s LEFT JOIN catalog c ON c.movie_id = s.movie_id"),
    "agg_group_count": _over_star(
        "SELECT genre, title, count(session_id) AS total_watches FROM star_sessions JOIN star_movies USING (movie_id) "
        "GROUP BY genre, title"),
    "agg_group_sum": _over_star(
        "SELECT user_id, sum(watch_duration_mins) AS total_mins FROM star_sessions WHERE user_id IS NOT NULL "
        "GROUP BY user_id"),
    "agg_conditional_count": _over_star(
        "SELECT genre, count(*) FILTER (WHERE completed) AS completed_count "
        "FROM star_sessions JOIN star_movies USING (movie_id) GROUP BY genre"),
    "agg_group_by_expression": _over_star(
        "SELECT CASE WHEN watch_hour BETWEEN 6 AND 11 THEN 'Morning' WHEN watch_hour BETWEEN 12 AND 17 "
        "THEN 'Afternoon' WHEN watch_hour BETWEEN 18 AND 22 THEN 'Evening' ELSE 'Night' END AS time_of_day, "
        "count(session_id) AS total_sessions FROM star_sessions GROUP BY 1"),
    "agg_exact_quantiles": _over_star("SELECT p33, p66 FROM tier_cuts"),
    "agg_value_counts": _over_star(
        "SELECT genre, count(*) AS count FROM catalog GROUP BY genre ORDER BY count DESC, genre"),
    "window_rank_in_group": _over_star(
        "SELECT genre, title, total_watches, CAST(rank() OVER (PARTITION BY genre ORDER BY total_watches DESC) "
        "AS INTEGER) AS rank_in_genre FROM (SELECT genre, title, count(session_id) AS total_watches "
        "FROM star_sessions JOIN star_movies USING (movie_id) GROUP BY genre, title)"),
    "sort_rows": _over_star(
        "SELECT movie_id, title, genre, release_year, vote_average, vote_count, popularity, popularity_tier, "
        "rating_category, original_language, category FROM catalog "
        "ORDER BY popularity DESC NULLS FIRST, title NULLS LAST, movie_id"),
    "top_popular_movies": _over_star(
        "SELECT title, genre, vote_average, popularity FROM catalog WHERE popularity IS NOT NULL "
        "ORDER BY popularity DESC, src_order LIMIT 5"),
    "release_year": _over_star(
        "SELECT category, id, release_date, CAST(coalesce(year(release_date), 0) AS INTEGER) AS release_year "
        "FROM raw_listings"),
    "primary_genre_id": _over_star("SELECT category, id, genre_ids, genre_ids[1] AS primary_genre_id FROM raw_listings"),
    "genre_from_category": _over_star(
        "SELECT category, id, CASE category WHEN 'popular' THEN 'Action' WHEN 'top_rated' THEN 'Drama' "
        "WHEN 'now_playing' THEN 'Thriller' WHEN 'upcoming' THEN 'Adventure' ELSE 'Other' END AS genre "
        "FROM raw_listings"),
    "rating_category": _over_star("SELECT movie_id, vote_average, rating_category FROM catalog"),
    "popularity_tier": _over_star("SELECT movie_id, popularity, popularity_tier FROM catalog"),
    "time_of_day": _over_star(
        "SELECT session_id, watch_hour, CASE WHEN watch_hour BETWEEN 6 AND 11 THEN 'Morning' "
        "WHEN watch_hour BETWEEN 12 AND 17 THEN 'Afternoon' WHEN watch_hour BETWEEN 18 AND 22 THEN 'Evening' "
        "ELSE 'Night' END AS time_of_day FROM star_sessions"),
}
