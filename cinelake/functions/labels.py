"""Label expressions: genre, rating and popularity buckets, day parts, keys.

The constant tables below are the project's fixed vocabularies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.functions.numeric import nan_to_null

# Listing categories in priority order; earlier lists win when a movie is listed twice.
CATEGORY_PRIORITY = ["popular", "top_rated", "now_playing", "upcoming"]

# Genre assumed for each listing category when the listing carries no genre ids.
CATEGORY_GENRES = {
    "popular": "Action",
    "top_rated": "Drama",
    "now_playing": "Thriller",
    "upcoming": "Adventure",
}
OTHER_GENRE = "Other"

# Rating buckets: (lower bound inclusive, label), highest first; below all is Poor.
RATING_BUCKETS = [(8.0, "Excellent"), (6.5, "Good"), (5.0, "Average")]
RATING_FLOOR = "Poor"

# Parts of the day by hour, inclusive ranges; any other hour (and NULL) is Night.
DAY_PARTS = [(6, 11, "Morning"), (12, 17, "Afternoon"), (18, 22, "Evening")]
DAY_PART_REST = "Night"

# Age groups of the account export; anything else is 'unknown'.
AGE_GROUPS = ["18-24", "25-34", "35-44", "45-54", "55+"]
UNKNOWN_AGE = "unknown"


def category_rank(category: Column) -> Column:
    """Priority of a listing category, 0 for popular; unknown categories rank last."""
    expr = F.lit(len(CATEGORY_PRIORITY))
    for i, name in reversed(list(enumerate(CATEGORY_PRIORITY))):
        expr = F.when(category == name, F.lit(i)).otherwise(expr)
    return expr


def genre_from_category(category: Column, mapping: dict[str, str] | None = None) -> Column:
    """Genre implied by the listing category, 'Other' for anything unmapped."""
    mapping = CATEGORY_GENRES if mapping is None else mapping
    expr = F.lit(OTHER_GENRE)
    for cat, genre in reversed(list(mapping.items())):
        expr = F.when(category == cat, F.lit(genre)).otherwise(expr)
    return expr


def rating_category(score: Column) -> Column:
    """Excellent / Good / Average from the raw score; NULL and NaN fall to Poor."""
    s = nan_to_null(score)
    expr = F.lit(RATING_FLOOR)
    for bound, label in reversed(RATING_BUCKETS):
        expr = F.when(s >= F.lit(bound), F.lit(label)).otherwise(expr)
    return expr


def popularity_tier(score: Column, p33: Column, p66: Column) -> Column:
    """High at or above p66, Medium at or above p33, else (NULL too) Low."""
    s = nan_to_null(score)
    return (
        F.when(s >= p66, F.lit("High"))
        .when(s >= p33, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def time_of_day(hour: Column) -> Column:
    """Morning 6-11, Afternoon 12-17, Evening 18-22, everything else Night."""
    expr = F.lit(DAY_PART_REST)
    for lo, hi, label in reversed(DAY_PARTS):
        expr = F.when(hour.between(lo, hi), F.lit(label)).otherwise(expr)
    return expr


def padded_label(user_id: Column, prefix: str = "user_", width: int = 3) -> Column:
    """prefix + id zero-padded to at least ``width`` digits, never cut; NULL stays NULL."""
    return F.when(user_id.isNotNull(), F.format_string(f"{prefix}%0{width}d", user_id.cast("bigint")))


def strip_space(c: Column) -> Column:
    """Removes leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def region_key(region: Column) -> Column:
    """Region spelling unified: edge white space removed, lower-cased; NULL stays NULL."""
    return F.lower(strip_space(region))


def age_key(age_group: Column) -> Column:
    """Age group with edge white space removed when it is a known group, else 'unknown'."""
    a = strip_space(age_group)
    return F.when(a.isin(AGE_GROUPS), a).otherwise(F.lit(UNKNOWN_AGE))
