"""Viewers in a few segments of similar habits.

A viewer's profile is a list of shares of their sessions: by genre, by part of the day, and those
watched to the end.  Profiles are grouped by k-means.  Each pass over the distinct profiles is one
Spark job that returns the sums of each segment, so only a few centres are ever on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.labels import time_of_day
from cinelake.operators.aggregates import deal_out

GENRES = ["Action", "Drama", "Thriller", "Adventure"]
DAY_PARTS = ["Morning", "Afternoon", "Evening", "Night"]
PROFILE = [name.lower() for name in GENRES + DAY_PARTS] + ["completed"]
SEGMENTS = 5
#: The search ends once no more than this share of viewers changes segment in a pass, or after so many passes.
_SETTLED, _MOST_PASSES = 0.001, 200


def viewer_profiles(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """user_id and the nine shares of ``PROFILE``, for viewers with sessions of catalog movies."""
    # Viewers seldom watch a movie twice, so counting per viewer and movie first would hold a group for each session.
    known = sessions.where("user_id is not null and movie_id is not null")
    watched = known.select("user_id", "movie_id", "completed", time_of_day(F.col("watch_hour")).alias("part"))
    joined = watched.join(catalog.select("movie_id", "genre"), "movie_id").drop("movie_id")
    counted = deal_out(joined, "user_id", known.count()).groupBy("user_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("completed")).alias("completed"),
        *[F.count_if(F.col("genre") == name).alias(name.lower()) for name in GENRES],
        *[F.count_if(F.col("part") == name).alias(name.lower()) for name in DAY_PARTS],
    )
    return counted.select("user_id", *[(F.col(c) / F.col("n")).alias(c) for c in PROFILE])


def _nearest(centres: list[list[float]]) -> Column:
    """(distance squared, number) of the centre nearest to a ``profile``; ties go to the first.

    The centres are one array value, so that Spark compiles the passes once and not for each set of centres.
    """
    def distance(centre: Column) -> Column:
        squares = F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squares, F.lit(0.0), lambda a, x: a + x)

    return F.array_min(F.transform(F.lit(centres), lambda c, k: F.struct(distance(c).alias("distance"), k.alias("segment"))))


def _most_apart(profiles: DataFrame, centres: list[list[float]]) -> list[float] | None:
    """The profile that most viewers share furthest from all centres; None if all profiles are centres."""
    apart = F.col("viewers") * (_nearest(centres)["distance"] if centres else F.lit(1.0))
    top = profiles.agg(F.max(F.struct(apart.alias("apart"), "profile")).alias("top")).first()["top"]
    return list(top["profile"]) if top and top["apart"] > 0 else None


def find_centres(profiles: DataFrame, k: int = SEGMENTS) -> list[list[float]]:
    """At most ``k`` centres for distinct profiles (``profile``, ``viewers``), each the nearest to some of them."""
    centres: list[list[float]] = []
    while len(centres) < k and (one := _most_apart(profiles, centres)):
        centres.append(one)
    before, total = None, profiles.agg(F.sum("viewers")).first()[0]
    means = [(F.sum(F.col("profile")[j] * F.col("viewers")) / F.sum("viewers")).alias(c) for j, c in enumerate(PROFILE)]
    for _ in range(_MOST_PASSES if centres else 0):
        segment = _nearest(centres)["segment"]
        moved = F.lit(True) if before is None else segment != _nearest(before)["segment"]
        rows = profiles.groupBy(segment.alias("segment")).agg(
            F.sum(F.when(moved, F.col("viewers")).otherwise(0)).alias("moved"), *means
        ).orderBy("segment").collect()  # a row per segment
        if before is not None and sum(r["moved"] for r in rows) <= _SETTLED * total:
            # ``centres`` are the means of the segments around ``before``, which still fit.
            return before
        found = [[r[c] for c in PROFILE] for r in rows]
        before = centres if len(found) == len(centres) else None
        while len(found) < len(centres):  # a centre was left without profiles: put it elsewhere
            found.append(_most_apart(profiles, found))
        centres = found
    return before or centres


def write_segments(profiles: DataFrame, folder: str, k: int = SEGMENTS) -> None:
    """Writes ``viewers`` (user_id, segment) and ``segments`` (size and mean profile) to the new ``folder``.

    Segments are numbered from 1, the largest first.  Viewers with equal profiles share a segment.
    """
    spark = profiles.sparkSession
    profiles.write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    profile = F.array(*PROFILE).alias("profile")
    profiles.groupBy(profile).agg(F.count("*").alias("viewers")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    centres = find_centres(distinct, k)
    near = _nearest(centres)["segment"] if centres else F.lit(0)
    sizes = distinct.groupBy(near.alias("near")).agg(F.sum("viewers").alias("viewers")).collect()  # a row per segment
    order = [r["near"] for r in sorted(sizes, key=lambda r: (-r["viewers"], r["near"]))]
    number = F.array_position(F.array(*map(F.lit, order)), near) if order else F.lit(1)
    placed = profiles.withColumn("profile", profile).withColumn("segment", number.cast("int"))
    placed.select("user_id", "segment").write.parquet(f"{folder}/viewers")
    placed.groupBy("segment").agg(F.count("*").alias("viewers"), *[F.avg(c).alias(c) for c in PROFILE]).write.parquet(f"{folder}/segments")
