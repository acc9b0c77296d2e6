"""Declared types of the project's tables and the rules the star schema enforces."""

from __future__ import annotations

from pyspark.sql import types as T

# One element of a listing page's ``results`` array.  Only the fields the catalog
# uses are declared; the JSON reader skips the rest without materialising them.
LISTING_RESULT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("overview", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("genre_ids", T.ArrayType(T.LongType())),
    ]
)

# A listing page body.  Results stay JSON text here, so that an odd one spoils no other.
LISTING_PAGE_BODY = T.StructType([T.StructField("results", T.ArrayType(T.StringType()))])

LISTING_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

GENRE_LIST = T.StructType([T.StructField("genre_id", T.LongType()), T.StructField("name", T.StringType())])

VIEWERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

SESSION_LOG = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("watched_at", T.TimestampNTZType()),
        T.StructField("watch_duration_mins", T.IntegerType()),
        T.StructField("completed", T.BooleanType()),
        T.StructField("watch_hour", T.IntegerType()),
        T.StructField("watch_day", T.StringType()),
        T.StructField("watch_month", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

RAW_LISTING_COLUMNS = [
    "category",
    "id",
    "title",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "overview",
    "original_language",
    "genre_ids",
    "src_order",
]

# The eleven catalog columns, in order, with their types before loading.
CATALOG = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("popularity_tier", T.StringType()),
        T.StructField("rating_category", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)
CATALOG_COLUMNS = CATALOG.fieldNames()

# Loaded star schema.  Ids are 64-bit; two catalog numbers become fixed-point.
STAR_MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("vote_average", T.DecimalType(4, 2)),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("popularity", T.DecimalType(10, 4)),
        T.StructField("popularity_tier", T.StringType()),
        T.StructField("rating_category", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)
STAR_USERS = VIEWERS
STAR_SESSIONS = T.StructType([f for f in SESSION_LOG.fields if f.name != "received_at"])

STAR_SCHEMAS = {"movies": STAR_MOVIES, "users": STAR_USERS, "watch_sessions": STAR_SESSIONS}

# Primary keys of the star tables.
PRIMARY_KEYS = {"movies": "movie_id", "users": "user_id", "watch_sessions": "session_id"}

# Required (NOT NULL) columns besides the keys.
REQUIRED = {"movies": ["title"]}

# References: (table, column) -> (parent table, parent key).
FOREIGN_KEYS = {
    ("watch_sessions", "user_id"): ("users", "user_id"),
    ("watch_sessions", "movie_id"): ("movies", "movie_id"),
}

# Maximum text length in characters, per table and column.
MAX_LENGTHS = {
    "movies": {
        "genre": 50,
        "popularity_tier": 10,
        "rating_category": 10,
        "original_language": 10,
        "category": 20,
    },
    "users": {"username": 50, "age_group": 10, "region": 50},
    "watch_sessions": {"watch_day": 10, "watch_month": 10},
}

# Fixed-point columns as (precision, scale): a value fits when it rounds below 10^(p-s).
DECIMALS = {"movies": {"vote_average": (4, 2), "popularity": (10, 4)}}
