"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage
codegen; none needs a Python worker.
"""

from cinelake.functions.calendar import (
    day_name,
    hour_of_day,
    month_name,
    month_start,
    parse_release_date,
    release_year,
    session_date,
    wall_clock_text,
)
from cinelake.functions.labels import (
    AGE_GROUPS,
    CATEGORY_GENRES,
    CATEGORY_PRIORITY,
    age_key,
    category_rank,
    genre_from_category,
    padded_label,
    popularity_tier,
    rating_category,
    region_key,
    time_of_day,
)
from cinelake.functions.numeric import completion_score, nan_to_null, round_ratio
from cinelake.functions.hashing import hash_bucket, hash_uniform, seeded_hash, weighted_choice

__all__ = [
    "AGE_GROUPS",
    "CATEGORY_GENRES",
    "CATEGORY_PRIORITY",
    "age_key",
    "category_rank",
    "completion_score",
    "day_name",
    "genre_from_category",
    "hash_bucket",
    "hash_uniform",
    "hour_of_day",
    "month_name",
    "month_start",
    "nan_to_null",
    "padded_label",
    "parse_release_date",
    "popularity_tier",
    "rating_category",
    "region_key",
    "release_year",
    "round_ratio",
    "seeded_hash",
    "session_date",
    "time_of_day",
    "wall_clock_text",
    "weighted_choice",
]
