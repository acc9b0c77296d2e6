"""Listing rows to the movie catalog, and views of the cleaning.

clean_catalog keeps the order that decides the result: rows without id or title go
first, then one row per movie survives (the first in list order, so the
higher-priority list wins), and only then are the popularity cut points taken over
the survivors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.labels import (
    CATEGORY_PRIORITY,
    OTHER_GENRE,
    genre_from_category,
    popularity_tier,
    rating_category,
)
from cinelake.functions.calendar import release_year
from cinelake.functions.numeric import nan_to_null
from cinelake.operators.dedup import keep_first
from cinelake.operators.quantiles import exact_quantiles
from cinelake.schemas import CATALOG_COLUMNS, RAW_LISTING_COLUMNS

# Popularity cut points: quantiles of the kept movies' popularity.
TIER_QUANTILES = (0.33, 0.66)


def usable_listings(raw: DataFrame) -> DataFrame:
    """Listing rows that can become a movie: id and title present (the text 'NA' is a title)."""
    return raw.where(F.col("id").isNotNull() & F.col("title").isNotNull())


def first_listing_per_movie(raw: DataFrame) -> DataFrame:
    """The first usable listing row of each movie id in list order."""
    return keep_first(usable_listings(raw), ["id"], [F.col("src_order")])


def tier_cut_points(movies: DataFrame, exact: bool = True, accuracy: int = 10000) -> Column:
    """A column holding [p33, p66] of the non-null popularity.

    Exact cut points interpolate linearly at q*(n-1) of the sorted values (see
    operators.quantiles).  ``exact=False`` uses a quantile summary, rank error 1/accuracy.
    """
    pop = nan_to_null(F.col("popularity"))
    qs = list(TIER_QUANTILES)
    if exact:
        return exact_quantiles(movies, pop, qs)
    return movies.agg(F.percentile_approx(pop, qs, accuracy).alias("cuts")).scalar()


def genre_by_ids(first: DataFrame, genres: DataFrame) -> DataFrame:
    """Genre named by the first genre id through the genre list, else 'Other'."""
    names = genres.select(F.col("genre_id").alias("__gid"), F.col("name").alias("__gname")).dropDuplicates(["__gid"])
    with_id = first.withColumn("__gid", F.try_element_at(F.col("genre_ids"), F.lit(1)))
    joined = with_id.join(names, "__gid", "left")
    return joined.withColumn("genre", F.coalesce(F.col("__gname"), F.lit(OTHER_GENRE))).drop("__gid", "__gname")


def clean_catalog(raw: DataFrame, genres: DataFrame | None = None, exact_tiers: bool = True) -> DataFrame:
    """Raw listing rows to the catalog (its eleven columns plus ``src_order``).

    With ``genres`` the genre comes from each movie's first genre id; without it,
    from the listing category.
    """
    first = first_listing_per_movie(raw)
    if genres is None:
        first = first.withColumn("genre", genre_from_category(F.col("category")))
    else:
        first = genre_by_ids(first, genres)
    cuts = tier_cut_points(first, exact=exact_tiers)
    return first.select(
        F.col("id").alias("movie_id"),
        "title",
        "genre",
        release_year(F.col("release_date")).cast("int").alias("release_year"),
        "vote_average",
        "vote_count",
        "popularity",
        popularity_tier(F.col("popularity"), cuts[0], cuts[1]).alias("popularity_tier"),
        rating_category(F.col("vote_average")).alias("rating_category"),
        "original_language",
        "category",
        "src_order",
    )


def catalog_columns(catalog: DataFrame) -> DataFrame:
    return catalog.select(*CATALOG_COLUMNS)


def approximate_tiers(catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Popularity tiers from approximate cut points (rank error 1/accuracy)."""
    cuts = tier_cut_points(catalog, exact=False, accuracy=accuracy)
    return catalog.select(
        "movie_id",
        "popularity",
        popularity_tier(F.col("popularity"), cuts[0], cuts[1]).alias("popularity_tier"),
    )


AUDIT_REASONS = ["null_id", "null_title", "duplicate", "kept", "kept_without_release_date"]


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Counts of listing rows by what cleaning does with them; every reason appears."""
    kept = first_listing_per_movie(raw)
    kept_counts = kept.agg(F.count(F.lit(1)).alias("k"), F.count_if(F.col("release_date").isNull()).alias("kd"))
    kept_n = kept_counts.select("k").scalar()
    kept_no_date = kept_counts.select("kd").scalar()
    id_null = F.col("id").isNull()
    counts = raw.agg(
        F.count_if(id_null).alias("null_id"),
        F.count_if(~id_null & F.col("title").isNull()).alias("null_title"),
        F.count_if(~id_null & F.col("title").isNotNull()).alias("__usable"),
    ).select(
        "null_id",
        "null_title",
        (F.col("__usable") - kept_n).alias("duplicate"),
        kept_n.alias("kept"),
        kept_no_date.alias("kept_without_release_date"),
    )
    return counts.unpivot([], AUDIT_REASONS, "reason", "listing_rows").select(
        "reason", F.col("listing_rows").cast("bigint")
    )


def category_overlap(raw: DataFrame) -> DataFrame:
    """Distinct movie ids listed in both categories of each pair, all six pairs."""
    flags = [F.max((F.col("category") == c).cast("int")).alias(c) for c in CATEGORY_PRIORITY]
    per_id = raw.where(F.col("id").isNotNull()).groupBy("id").agg(*flags)
    pairs = [
        (a, b) for i, a in enumerate(CATEGORY_PRIORITY) for b in CATEGORY_PRIORITY[i + 1 :]
    ]
    counts = per_id.agg(
        *[F.count_if((F.col(a) == 1) & (F.col(b) == 1)).alias(f"{a}|{b}") for a, b in pairs]
    )
    long = counts.unpivot([], [f"{a}|{b}" for a, b in pairs], "pair", "movies")
    parts = F.split(F.col("pair"), r"\|")
    return long.select(
        parts[0].alias("category_a"), parts[1].alias("category_b"), F.col("movies").cast("bigint")
    )


def preview(raw: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` listing rows in list order, without the order column."""
    cols = [c for c in RAW_LISTING_COLUMNS if c != "src_order"]
    return raw.orderBy("src_order").limit(n).select(*cols)


def transform_summary(catalog: DataFrame, viewers: DataFrame, session_log: DataFrame, top: int = 5) -> DataFrame:
    """Row counts, movies per genre and rating category, and the most popular movies.

    Rows are (section, item, value, position); position is set only for the
    ranking section, where ties go to the movie listed earlier.
    """
    null_pos = F.lit(None).cast("int")

    def section(df: DataFrame, name: str, item: Column, value: Column, pos: Column = null_pos) -> DataFrame:
        return df.select(
            F.lit(name).alias("section"),
            item.cast("string").alias("item"),
            value.cast("double").alias("value"),
            pos.cast("int").alias("position"),
        )

    rows = catalog.agg(F.count(F.lit(1)).alias("n")).select(F.lit("movies").alias("item"), "n")
    users = viewers.agg(F.count_distinct("user_id").alias("n")).select(F.lit("users").alias("item"), "n")
    sess = session_log.agg(F.count_distinct("session_id").alias("n")).select(
        F.lit("watch_sessions").alias("item"), "n"
    )
    counts = rows.unionByName(users).unionByName(sess)
    genre = catalog.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    rating = catalog.groupBy("rating_category").agg(F.count(F.lit(1)).alias("n"))
    pop = nan_to_null(F.col("popularity"))
    best = (
        catalog.where(pop.isNotNull())
        .orderBy(pop.desc(), F.col("src_order").asc())
        .limit(top)
        .withColumn("position", F.row_number().over(Window.orderBy(pop.desc(), F.col("src_order").asc())))
    )
    return (
        section(counts, "rows", F.col("item"), F.col("n"))
        .unionByName(section(genre, "genre", F.col("genre"), F.col("n")))
        .unionByName(section(rating, "rating_category", F.col("rating_category"), F.col("n")))
        .unionByName(section(best, "top_popular", F.col("title"), F.col("popularity"), F.col("position")))
    )


# DuckDB statements of the same results, used by the tests -------------------------
# The tables are views named listing_pages, genre_list, viewers and watch_sessions.

# CTEs: listing rows of usable pages (first per category and id), then the catalog.
CATALOG_CTES_SQL = r"""
pages AS (
  SELECT DISTINCT page_id, category, page, http_status,
    CASE WHEN json_valid(body) THEN body ELSE 'null' END AS js
  FROM listing_pages
),
good_pages AS (
  SELECT category, page, json_extract(js, '$.results') AS res
  FROM pages
  WHERE http_status = 200 AND json_type(js) = 'OBJECT' AND json_type(json_extract(js, '$.results')) = 'ARRAY'
),
elements AS (
  SELECT category, page, generate_subscripts(arr, 1) - 1 AS pos, unnest(arr) AS e
  FROM (SELECT category, page, json_extract(res, '$[*]') AS arr FROM good_pages)
),
listing_rows AS (
  SELECT category,
    CAST(json_extract_string(e, '$.id') AS BIGINT) AS id,
    json_extract_string(e, '$.title') AS title,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.release_date'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(json_extract_string(e, '$.release_date'), '%Y-%m-%d') AS DATE) END AS release_date,
    CAST(json_extract_string(e, '$.popularity') AS DOUBLE) AS popularity,
    CAST(json_extract_string(e, '$.vote_average') AS DOUBLE) AS vote_average,
    CAST(json_extract_string(e, '$.vote_count') AS INTEGER) AS vote_count,
    json_extract_string(e, '$.overview') AS overview,
    json_extract_string(e, '$.original_language') AS original_language,
    CAST(json_extract(e, '$.genre_ids') AS BIGINT[]) AS genre_ids,
    CAST((CASE category WHEN 'popular' THEN 0 WHEN 'top_rated' THEN 1 WHEN 'now_playing' THEN 2
                        WHEN 'upcoming' THEN 3 ELSE 4 END) AS BIGINT) * 72057594037927936
      + CAST(page AS BIGINT) * 16777216 + pos AS src_order
  FROM elements
),
raw_listings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY category, id ORDER BY src_order) AS rn FROM listing_rows
  ) WHERE rn = 1
),
kept_listings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_order) AS rn
    FROM raw_listings WHERE id IS NOT NULL AND title IS NOT NULL
  ) WHERE rn = 1
),
tier_cuts AS (
  SELECT quantile_cont(popularity, 0.33) AS p33, quantile_cont(popularity, 0.66) AS p66 FROM kept_listings
),
catalog AS (
  SELECT id AS movie_id, title,
    CASE category WHEN 'popular' THEN 'Action' WHEN 'top_rated' THEN 'Drama'
                  WHEN 'now_playing' THEN 'Thriller' WHEN 'upcoming' THEN 'Adventure' ELSE 'Other' END AS genre,
    CAST(coalesce(year(release_date), 0) AS INTEGER) AS release_year,
    vote_average, vote_count, popularity,
    CASE WHEN popularity >= p66 THEN 'High' WHEN popularity >= p33 THEN 'Medium' ELSE 'Low' END AS popularity_tier,
    CASE WHEN vote_average >= 8.0 THEN 'Excellent' WHEN vote_average >= 6.5 THEN 'Good'
         WHEN vote_average >= 5.0 THEN 'Average' ELSE 'Poor' END AS rating_category,
    original_language, category, src_order, genre_ids
  FROM kept_listings, tier_cuts
)
"""

EXTRACT_LISTINGS_SQL = "WITH " + CATALOG_CTES_SQL + """
SELECT category, id, title, release_date, popularity, vote_average, vote_count, overview,
       original_language, genre_ids, src_order FROM raw_listings
"""

PAGE_QUARANTINE_SQL = """
WITH checked AS (
  SELECT DISTINCT page_id, category, page, fetched_at, http_status,
    CASE WHEN json_valid(body) THEN body ELSE 'null' END AS js
  FROM listing_pages
)
SELECT page_id, category, page, fetched_at, http_status,
  CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
       WHEN json_type(js) <> 'OBJECT' THEN 'invalid_json'
       ELSE 'no_results' END AS reason
FROM checked
WHERE http_status IS DISTINCT FROM 200 OR json_type(js) <> 'OBJECT'
   OR json_type(json_extract(js, '$.results')) IS DISTINCT FROM 'ARRAY'
"""

PREVIEW_LISTINGS_SQL = "WITH " + CATALOG_CTES_SQL + """
SELECT category, id, title, release_date, popularity, vote_average, vote_count, overview,
       original_language, genre_ids FROM raw_listings ORDER BY src_order LIMIT 20
"""

CLEAN_CATALOG_SQL = "WITH " + CATALOG_CTES_SQL + """
SELECT movie_id, title, genre, release_year, vote_average, vote_count, popularity, popularity_tier,
       rating_category, original_language, category FROM catalog
"""

CATALOG_BY_GENRE_IDS_SQL = "WITH " + CATALOG_CTES_SQL + """
SELECT movie_id, title, coalesce(g.name, 'Other') AS genre, release_year, vote_average, vote_count,
       popularity, popularity_tier, rating_category, original_language, category
FROM catalog c LEFT JOIN genre_list g ON g.genre_id = c.genre_ids[1]
"""

CLEANING_AUDIT_SQL = "WITH " + CATALOG_CTES_SQL + """
SELECT 'null_id' AS reason, count(*) FILTER (WHERE id IS NULL) AS listing_rows FROM raw_listings
UNION ALL SELECT 'null_title', count(*) FILTER (WHERE id IS NOT NULL AND title IS NULL) FROM raw_listings
UNION ALL SELECT 'duplicate', (SELECT count(*) FROM raw_listings WHERE id IS NOT NULL AND title IS NOT NULL)
                              - (SELECT count(*) FROM kept_listings)
UNION ALL SELECT 'kept', count(*) FROM kept_listings
UNION ALL SELECT 'kept_without_release_date', count(*) FILTER (WHERE release_date IS NULL) FROM kept_listings
"""

CATEGORY_OVERLAP_SQL = "WITH " + CATALOG_CTES_SQL + """,
pairs(category_a, category_b) AS (VALUES ('popular', 'top_rated'), ('popular', 'now_playing'),
  ('popular', 'upcoming'), ('top_rated', 'now_playing'), ('top_rated', 'upcoming'), ('now_playing', 'upcoming')),
ids AS (SELECT DISTINCT category, id FROM raw_listings WHERE id IS NOT NULL)
SELECT p.category_a, p.category_b,
  (SELECT count(*) FROM ids a JOIN ids b ON a.id = b.id
   WHERE a.category = p.category_a AND b.category = p.category_b) AS movies
FROM pairs p
"""

TRANSFORM_SUMMARY_SQL = "WITH " + CATALOG_CTES_SQL + """
SELECT 'rows' AS section, 'movies' AS item, CAST(count(*) AS DOUBLE) AS value, CAST(NULL AS INTEGER) AS position
FROM catalog
UNION ALL SELECT 'rows', 'users', count(DISTINCT user_id), NULL FROM viewers
UNION ALL SELECT 'rows', 'watch_sessions', count(DISTINCT session_id), NULL FROM watch_sessions
UNION ALL SELECT 'genre', genre, count(*), NULL FROM catalog GROUP BY genre
UNION ALL SELECT 'rating_category', rating_category, count(*), NULL FROM catalog GROUP BY rating_category
UNION ALL SELECT 'top_popular', title, popularity, CAST(row_number() OVER (ORDER BY popularity DESC, src_order) AS INTEGER)
FROM (SELECT * FROM catalog WHERE popularity IS NOT NULL ORDER BY popularity DESC, src_order LIMIT 5)
"""

CATALOG_BY_LANGUAGE_SQL = "WITH " + CATALOG_CTES_SQL + """
SELECT lower(original_language) AS language, count(*) AS movies, avg(vote_average) AS avg_vote,
       count(*) / (SELECT count(*) FROM catalog) AS share
FROM catalog GROUP BY lower(original_language)
"""
