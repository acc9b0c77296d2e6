"""Shards by weighted rendezvous hashing.

Every shard draws a score for every record key, and the highest score wins.  A score depends
on the key, the shard and its weight only.  So when a shard is added it takes over just the
records on which it scores highest, its fair share, and no record moves between old shards.

Shards are numbered from 0.  Records with a null key are placed by their text.  Repeated keys
share a shard; each row has a slot of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.sources.landing import read_landed

SHARDS = 24
#: Rows that are numbered together; a shard of any size consists of many such runs.
ROWS_PER_RUN = 50_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard that wins ``key``; shard i gets a share of the keys in proportion to ``weights[i]``."""

    def score(shard: int, weight: float) -> Column:
        # -ln(u) / weight is exponential with that rate: the smallest is shard i's with chance weight / sum.
        drawn = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(drawn) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights) if w > 0]
    if not scores:
        raise ValueError("no shard has a weight above 0")
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(rows: DataFrame, *order: str) -> DataFrame:
    """Numbers the rows of each ``shard`` from 0 without gaps.

    A shard is numbered in many runs at once; the counts of the runs before give each its start.
    """
    runs = max(1, -(-rows.count() // ROWS_PER_RUN))
    rows = rows.withColumn("_run", F.pmod(F.xxhash64(*order), F.lit(runs)).cast("int"))
    counts = rows.groupBy("shard", "_run").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("shard", "_run").orderBy(*order))
    placed = rows.withColumn("_own", own).join(starts, ["shard", "_run"])
    return placed.withColumn("slot", F.col("_start") + F.col("_own") - 1).drop("_run", "_own", "_start")


def shard_documents(documents: DataFrame, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """Where each document (doc_id, text) goes: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's bytes in UTF-8 plus eight for the id.  With ``grown``, the weights
    after shards were added, ``grown_shard`` says where the document goes then.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    key = F.coalesce(F.col("doc_id"), F.col("text_crc32"))
    placed = sized.withColumn("shard", shard_of(key, weights))
    if grown is not None:
        placed = placed.withColumn("grown_shard", shard_of(key, grown))
    return with_slots(placed, "doc_id", "text_crc32", "size")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table over 24 equal shards, and where each document goes with 25."""
    documents = read_landed(spark, folder, "documents", ["doc_id", "text"])
    placed = shard_documents(documents, [1.0] * SHARDS, [1.0] * (SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
