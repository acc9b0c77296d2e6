"""A Merkle manifest of a dataset, and proofs that its documents are the ones recorded.

Each document is a leaf: a digest of its fields.  The leaves of a language, in order of
``doc_id``, are hashed together eight at a time, level by level, up to one digest, and the
digests of the languages likewise up to the root.  Every level is stored as node rows that
name their parent.  A document is checked with a recursive query that climbs from its leaf:
each step hashes what it has so far with the stored siblings, and what comes out at the top
must be the root.

A null field counts as a value of its own.  Rows without a language are one group, before all
others; rows without a ``doc_id`` come first in theirs.  Rows that share a ``doc_id`` are
ordered by digest, and repeated rows are leaves of their own.  A table without rows has no
root and gives no proofs.  Columns other than the five recorded ones are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.tables import Scratch

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: So many neighbouring nodes share a parent.
FAN_OUT = 8
_DIGEST_BYTES = 32
#: A node's number holds its level above these bits; levels above the languages count on from _TOP.
_LEVEL_BITS = 48
_TOP = 32


def leaf_digest(**replaced: Column) -> Column:
    """SHA-256 of a document's fields, each with its length so that no two rows read alike."""

    def field(name: str) -> Column:
        value = replaced.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


@dataclass
class Manifest:
    """The stored tree.

    ``leaves``: leaf, doc_id, digest, received, subtree and the place in the tree.
    ``nodes``: node, parent (null at the root), slot among its parent's children, digest, and
    ``children``, their digests in bytes, joined in order.  ``subroots``: subtree and digest per language.
    """

    spark: SparkSession
    leaves: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str | None


def _numbered(df: DataFrame, order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """The rows of a written table with their place in ``order``, sorted by many tasks.

    Equal rows are spread over the tasks by where they were read.
    """
    by = [*order, "_read"]
    ordered = df.withColumn("_read", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
    # The id made here holds the number of the range above bit 33 and the row's place in it below.
    stored = scratch.save(ordered.drop("_read").withColumn("_id", F.monotonically_increasing_id()), name)
    part = F.shiftright("_id", 33)
    sizes = stored.groupBy(part.alias("_part")).count().collect()  # a row per range
    before, starts = 0, {}
    for row in sorted(sizes):
        starts[row["_part"]] = before
        before += row["count"]
    if not starts:
        return stored.withColumnRenamed("_id", "place")
    start = F.array(*[F.lit(starts.get(k, 0)).cast("long") for k in range(max(starts) + 1)])
    place = F.get(start, part.cast("int")) + F.col("_id").bitwiseAND((1 << 33) - 1)
    return stored.withColumn("place", place).drop("_id")


def _linked(df: DataFrame, level: int, n_subtrees: int) -> DataFrame:
    """Adds each node's number, its parent's number and its slot there.

    Nodes are told by subtree (number of its first leaf), place and size (of the level in it).
    The only node that is left of a subtree is a child above the languages.
    """
    above = F.lit(None).cast("long")
    if n_subtrees > 1:
        above = F.lit((_TOP + 1) << _LEVEL_BITS) + F.floor(F.col("rank") / FAN_OUT)
    inside = F.lit((level + 1) << _LEVEL_BITS) + F.col("subtree") + F.floor(F.col("place") / FAN_OUT)
    last = F.col("size") == 1
    return df.select(
        "*",
        (F.lit(level << _LEVEL_BITS) + F.col("subtree") + F.col("place")).alias("node"),
        F.when(last, above).otherwise(inside).alias("parent"),
        (F.when(last, F.col("rank")).otherwise(F.col("place")) % FAN_OUT).cast("int").alias("slot"),
    )


def _parents(children: DataFrame, same: dict[str, Column]) -> DataFrame:
    """The parents of a level's nodes; ``same`` are columns that the children of one parent share."""
    in_order = F.array_sort(F.collect_list(F.struct("slot", "digest")))
    grouped = children.groupBy(*[c.alias(name) for name, c in same.items()])
    joined = grouped.agg(F.array_join(F.transform(in_order, lambda c: c["digest"]), "").alias("_joined"))
    return joined.select(*same, F.unhex("_joined").alias("children"), F.sha2("_joined", 256).alias("digest"))


def build(documents: DataFrame, received: Column | None = None) -> Manifest:
    """Records ``documents``; ``received`` is the digest of each row's copy that is to be checked."""
    spark, scratch = documents.sparkSession, Scratch(documents.sparkSession, "manifest")
    own = leaf_digest()
    digests = documents.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), own.alias("digest"),
        (own if received is None else received).alias("received"),
    )
    digests = scratch.save(digests, "digests")
    leaves = _numbered(digests, ["lang", "doc_id", "digest"], scratch, "ordered").withColumnRenamed("place", "leaf")
    langs = leaves.groupBy("lang").agg(F.min("leaf").alias("subtree"), F.count("*").alias("size"))
    langs = scratch.save(langs, "languages")
    n_subtrees, largest = langs.agg(F.count("*"), F.max("size")).first()
    langs = _numbered(langs, ["subtree"], scratch, "ranked").withColumnRenamed("place", "rank")
    placed = leaves.join(langs.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")))
    placed = placed.withColumn("place", F.col("leaf") - F.col("subtree")).drop("lang", "_lang")
    leaves = level = scratch.save(_linked(placed, 0, n_subtrees), "leaves")

    columns = ["node", "parent", "slot", "digest", "children"]
    levels, subroots, depth = [], [leaves.where("size = 1").select("subtree", "rank", "digest")], 0
    while largest and largest > 1:
        largest, depth = -(-largest // FAN_OUT), depth + 1
        same = {c: F.col(c) for c in ("subtree", "rank")}
        same |= {"place": F.floor(F.col("place") / FAN_OUT), "size": F.ceil(F.col("size") / FAN_OUT)}
        level = scratch.save(_linked(_parents(level.where("size > 1"), same), depth, n_subtrees), f"level-{depth}")
        levels.append(level.select(*columns))
        subroots.append(level.where("size = 1").select("subtree", "rank", "digest"))
    tops = subroots[0]
    for more in subroots[1:]:
        tops = tops.unionByName(more)
    tops = scratch.save(tops, "subroots")

    level, depth, width = tops.select(F.col("rank").alias("place"), "digest"), _TOP, n_subtrees
    while width > 1:
        width, depth = -(-width // FAN_OUT), depth + 1
        level = level.withColumn("slot", (F.col("place") % FAN_OUT).cast("int"))
        above = F.lit((depth + 1) << _LEVEL_BITS) + F.floor(F.col("place") / FAN_OUT) if width > 1 else F.lit(None)
        level = _parents(level, {"place": F.floor(F.col("place") / FAN_OUT)}).select(
            "place", "digest", "children", (F.lit(depth << _LEVEL_BITS) + F.col("place")).alias("node"),
            above.cast("long").alias("parent"), (F.col("place") % FAN_OUT).cast("int").alias("slot"),
        )
        level = scratch.save(level, f"level-{depth}")
        levels.append(level.select(*columns))
    root = level.select("digest").first()  # one row is left
    nodes = spark.createDataFrame([], "node long, parent long, slot int, digest string, children binary")
    for more in levels:
        nodes = nodes.unionByName(more)
    scratch.drop("digests", "ordered", "languages")
    return Manifest(spark, leaves, nodes, tops.select("subtree", "digest"), root and root["digest"])


_CLIMB = """
WITH RECURSIVE climb AS (
  SELECT leaf, 0 AS step, parent, slot, unhex(received) AS folded, CAST('' AS BINARY) AS siblings FROM {leaves}
  UNION ALL
  SELECT leaf, step + 1, parent, slot, unhex(sha2(lower(hex(concat(before, folded, after))), 256)), concat(before, after)
  FROM (
    SELECT c.leaf, c.step, n.parent, n.slot, c.folded,
           substr(n.children, 1, {size} * c.slot) AS before, substr(n.children, {size} * (c.slot + 1) + 1) AS after
    FROM climb c JOIN {nodes} n ON n.node = c.parent
  )
)
SELECT * FROM climb LIMIT ALL
"""


def prove(manifest: Manifest) -> DataFrame:
    """Per leaf: doc_id, leaf, subroot, root, proof_sha256, folded_root and verified.

    ``proof_sha256`` is the digest of all siblings on the way up, and ``folded_root`` what the
    received copy comes to with them.  A row is verified if that is the root.
    """
    steps = manifest.spark.sql(_CLIMB, leaves=manifest.leaves, nodes=manifest.nodes, size=_DIGEST_BYTES)
    way = F.array_sort(F.collect_list(F.struct("step", "siblings")))
    climbed = steps.groupBy("leaf").agg(
        F.sha2(F.array_join(F.transform(way, lambda s: F.lower(F.hex(s["siblings"]))), ""), 256).alias("proof_sha256"),
        F.lower(F.hex(F.max_by("folded", "step"))).alias("folded_root"),
    )
    root = F.lit(manifest.root).cast("string")
    proved = manifest.leaves.select("leaf", "doc_id", "digest", "subtree").join(climbed, "leaf")
    proved = proved.join(manifest.subroots.withColumnRenamed("digest", "subroot"), "subtree")
    return proved.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )
