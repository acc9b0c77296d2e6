"""Landed listing pages to listing rows and a page quarantine.

Each landed response is one row (page_id, category, page, fetched_at, http_status,
body).  The body is parsed once with a declared schema; the parse yields both the
rows of good pages and the reason a faulty page produced nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from cinelake.functions.calendar import parse_release_date
from cinelake.functions.labels import category_rank
from cinelake.schemas import LISTING_PAGE_BODY, LISTING_RESULT

# Bit layout of src_order: category rank, then page number, then position in page.
PAGE_SHIFT = 24
RANK_SHIFT = 56

# A count may be written as 12.0, which a parser for integers would not read.
_RESULT = StructType([StructField(f.name, DoubleType()) if f.name == "vote_count" else f for f in LISTING_RESULT])

FAULT_HTTP = "http_status"
FAULT_JSON = "invalid_json"
FAULT_NO_RESULTS = "no_results"


def list_order(category: Column, page: Column, position: Column) -> Column:
    """A BIGINT that rises strictly with (category priority, page, position in page).

    Pages are numbered from 1 below 2^32 and a page holds fewer than 2^24 results.
    """
    return (
        category_rank(category).cast("bigint") * F.lit(1 << RANK_SHIFT)
        + page.cast("bigint") * F.lit(1 << PAGE_SHIFT)
        + position.cast("bigint")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Adds ``results`` (parsed array or NULL) and ``fault`` (NULL for a usable page).

    fault is 'http_status' when the fetch failed, 'invalid_json' when the body is not
    a JSON object (empty, truncated, with text behind it), 'no_results' when the object
    has no ``results`` array.  A page whose ``results`` is an empty array is usable.  A
    result that is not an object keeps its place, with all fields NULL.
    """
    # Read as the only element of an array: a parser for one object ignores what follows it.
    listed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), ArrayType(LISTING_PAGE_BODY))
    parsed = F.when(F.size(listed) == 1, listed[0])
    ok = F.col("http_status") == 200
    raw = F.when(ok, parsed.getField("results"))
    results = F.transform(raw, lambda r: F.from_json(r, _RESULT))
    fault = (
        F.when(~ok | F.col("http_status").isNull(), F.lit(FAULT_HTTP))
        .when(F.col("results").isNotNull(), F.lit(None).cast("string"))
        .when(parsed.isNull() | F.json_object_keys(F.col("body")).isNull(), F.lit(FAULT_JSON))
        .otherwise(F.lit(FAULT_NO_RESULTS))
    )
    return pages.withColumn("results", results).withColumn("fault", fault)


def explode_results(parsed: DataFrame) -> DataFrame:
    """One row per element of a usable page's results, tagged with its list order."""
    rows = parsed.where(F.col("fault").isNull()).select(
        "category", "page", F.posexplode("results").alias("pos", "r")
    )
    count = F.col("r.vote_count")
    return rows.select(
        "category",
        F.col("r.id").alias("id"),
        F.col("r.title").alias("title"),
        parse_release_date(F.col("r.release_date")).alias("release_date"),
        F.col("r.popularity").alias("popularity"),
        F.col("r.vote_average").alias("vote_average"),
        F.when(count == F.floor(count), count.cast("int")).alias("vote_count"),
        F.col("r.overview").alias("overview"),
        F.col("r.original_language").alias("original_language"),
        F.col("r.genre_ids").alias("genre_ids"),
        list_order(F.col("category"), F.col("page"), F.col("pos")).alias("src_order"),
    )


def faulty_pages(parsed: DataFrame) -> DataFrame:
    """Pages that yield no rows because of a fault, once per page_id, with the reason."""
    return (
        parsed.where(F.col("fault").isNotNull())
        .select("page_id", "category", "page", "fetched_at", "http_status", F.col("fault").alias("reason"))
        .dropDuplicates(["page_id"])
    )
