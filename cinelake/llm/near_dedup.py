"""Near-duplicate documents by one-permutation MinHash, star-shaped candidates and exact checks.

1. A text becomes the set of its distinct word shingles (64-bit hashes).  Texts with
   equal sets are one node from here on, so a group of copies costs one node.
2. One hash function fills the bins of a signature: a bin holds the smallest shingle hash
   that falls into it.  An empty bin copies a full one, chosen by a hash of its own number
   (optimal densification), so short texts have full signatures too.
3. Runs of bins are bands.  Nodes that agree on a band share a bucket.  The smallest set of
   a bucket is its centre, and each other node is compared with it on the full sets: a
   bucket of m nodes makes a star of m pairs, not m squared.
4. Connected components merge what is linked.  Where the nodes around a centre are still in
   several components, two of them may be alike though one is unlike the centre.  These nodes
   get a second star around the node with the fewest shingles of its own: in a group of edited
   copies that is the least edited one, which links most of the group.
5. What is still apart is checked by exact bounds.  Similar nodes share one of their rarest
   shingles (prefix filter), and their parity bitmaps differ in no more bits than their sets
   may differ in shingles (bitmap filter).  Only pairs that pass both are compared in full.

With 30 bands of 5 bins, a pair of similarity 0.8 shares no bucket in 7 of a million cases.

Empty and null texts have no shingles and are linked with nothing.  Rows with a null
``doc_id`` take part, but never name a component.  ``keep_one_of_each`` tells rows apart by
``doc_id`` and text, so only rows that agree in both count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.components import connected_components
from cinelake.llm.tables import Scratch
from cinelake.llm.terms import mix, shingles, words
from cinelake.sources.landing import read_landed

BANDS, ROWS = 30, 5
_BINS = BANDS * ROWS
#: 64-bit words of a parity bitmap.
_PARITY = 16
#: A frequent shingle's nodes are spread over so many tasks.
_SPREAD = 16
_EDGES = np.array([(k << 64) // _BINS for k in range(_BINS)], np.uint64)


@lru_cache(maxsize=64)
def _donors(attempts: int) -> np.ndarray:
    """For each bin the bins it tries in turn when it is empty; the same for every text."""
    return np.random.default_rng(attempts).integers(0, _BINS, (_BINS, 64))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin of a sorted non-empty set, empty bins densified."""
    at = np.searchsorted(hashes, _EDGES)
    full = np.diff(at, append=len(hashes)) > 0
    out = hashes[np.minimum(at, len(hashes) - 1)]
    empty, attempt = np.flatnonzero(~full), 0
    while len(empty):
        tries = _donors(attempt % 64)[empty]
        hit = full[tries]
        found = hit.any(axis=1)
        out[empty[found]] = out[tries[found, hit[found].argmax(axis=1)]]
        empty, attempt = empty[~found], attempt + 1
    return out


def _band_keys(hashes: np.ndarray) -> np.ndarray:
    rows = signature(hashes).reshape(BANDS, ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys


def _node(hashes: np.ndarray) -> int:
    """One number for a set of shingles."""
    return int(mix(mix(hashes).sum(keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0])


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    for run in words(texts):
        for a, b in zip(run.bounds[:-1], run.bounds[1:]):
            yield shingles(run.hashes[a:b], n)


def _signed(documents: DataFrame, n: int) -> DataFrame:
    """Per row its text's hash and its set's size, node and band keys."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for s in _sets(batch.column("text"), n):
                sizes.append(len(s))
                nodes.append(_node(s) if len(s) else None)
                keys.append(_band_keys(s).view(np.int64) if len(s) else np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate([*keys, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                ["doc_id", "text_hash", "n_shingles", "node", "bands"],
            )

    slim = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    return slim.mapInArrow(rows, "doc_id long, text_hash long, n_shingles long, node long, bands array<long>")


def _parity(hashes: np.ndarray) -> np.ndarray:
    """A bitmap with a bit for each odd count of hashes; one more hash changes one bit."""
    bits = np.bincount((hashes & np.uint64(64 * _PARITY - 1)).astype(np.int64), minlength=64 * _PARITY) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _node_sets(documents: DataFrame, n: int) -> DataFrame:
    """Per text its node, whole set and parity bitmap."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                found = [s for s in _sets(batch.column("text").slice(start, 256), n) if len(s)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s) for s in found], pa.int64()),
                     pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
                     pa.array([_parity(s) for s in found], pa.list_(pa.int64()))],
                    ["node", "shingles", "parity"],
                )

    return documents.select("text").mapInArrow(rows, "node long, shingles array<long>, parity array<long>")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    enough = shared * 100 >= (F.size("sa") + F.size("sb") - shared) * percent
    return pairs.join(first, "a").join(second, "b").where(enough).select("a", "b")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    named = nodes.join(components.withColumnRenamed("id", "node"), "node", "left")
    return named.withColumn("component", F.coalesce("component", "node"))


def _mixed(members: DataFrame, key: str) -> DataFrame:
    """The members (with component) of those groups that hold more than one component."""
    several = members.groupBy(key).agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    return members.join(several.select(key), key)


def _ranked(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Per node its set's size and the shingles that other ``nodes`` have too, rarest first."""
    own = sets.join(nodes, "node", "left_semi")
    each = own.select("node", F.explode("shingles").alias("shingle"))
    found_in = each.groupBy("shingle").agg(F.count("*").alias("f")).where("f > 1")
    common = each.join(found_in, "shingle").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("f", "shingle"))).alias("common")
    )
    return own.select("node", "parity", F.size("shingles").alias("n")).join(common, "node")


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and bitmaps of two nodes (n, parity and m, other) allow a link."""
    bits = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("other")[k])) for k in range(_PARITY))
    near = (F.col("n") * 100 >= F.col("m") * percent) & (F.col("m") * 100 >= F.col("n") * percent)
    return near & (bits * (100 + percent) <= (F.col("n") + F.col("m")) * (100 - percent))


def _candidates(ranked: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of different components that the exact bounds allow.

    In each bucket the nodes outside its largest component are paired with the others.
    """
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    rare = F.col("n") - F.size("common")
    dealt = ranked.withColumn("key", F.slice("common", F.lit(1), F.greatest(prefix - rare, F.lit(0)).cast("int")))
    dealt = _with_component(dealt.drop("common"), components)
    dealt = _mixed(dealt.withColumn("key", F.explode("key.shingle")), "key")
    parts = dealt.groupBy("key", "component").agg(F.count("*").alias("size"))
    largest = parts.groupBy("key").agg(F.max(F.struct("size", "component"))["component"].alias("largest"))
    outside = dealt.join(largest, "key").where("component <> largest").select(
        "key", F.col("node").alias("a"), F.col("component").alias("apart"), F.col("n").alias("m"),
        F.col("parity").alias("other"), F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))).alias("part"),
    )
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(_SPREAD)).cast("int"))
    same = (dealt["key"] == outside["key"]) & (dealt["part"] == outside["part"])
    pairs = dealt.join(outside, same & (F.col("component") != F.col("apart")) & _may_be_similar(percent))
    return pairs.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()


def _grouped(documents: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Per row doc_id, text_hash, n_shingles and the node that stands for its component, null without shingles."""
    spark = documents.sparkSession
    scratch = Scratch(spark, "near-dedup")
    signed = scratch.save(_signed(documents, words_per_shingle), "signed")
    bands = signed.select("node", F.explode("bands").alias("band")).distinct()
    shared = bands.groupBy("band").agg(F.count("*").alias("m")).where("m > 1").select("band")
    buckets = scratch.save(bands.join(shared, "band"), "buckets")

    nodes = buckets.select("node").distinct()
    ids = signed.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    without_id = signed.join(nodes, "node").where("doc_id is null").limit(1).count() > 0
    ids = ids.select("doc_id").distinct()
    same = documents["doc_id"].eqNullSafe(ids["doc_id"]) if without_id else documents["doc_id"] == ids["doc_id"]
    sets = _node_sets(documents.join(ids, same, "left_semi"), words_per_shingle)
    sets = scratch.save(sets.dropDuplicates(["node"]), "sets")

    sizes = sets.select("node", F.size("shingles").alias("n"))
    smallest = buckets.join(sizes, "node").groupBy("band").agg(F.min(F.struct("n", "node")).alias("least"))
    stars = buckets.join(smallest.select("band", F.col("least.node").alias("centre")), "band")
    stars = scratch.save(stars.where("node <> centre").select("centre", "node").distinct(), "stars")
    links = scratch.save(_links(stars.toDF("a", "b"), sets, percent), "links-0")
    components = connected_components(links, scratch, "components-0")

    stars = scratch.save(_mixed(_with_component(stars, components), "centre"), "mixed-stars")
    ranked = scratch.save(_ranked(stars.select("node").distinct(), sets), "ranked")
    own = ranked.select("node", (F.col("n") - F.size("common")).alias("own"))
    inner = stars.join(own, "node").groupBy("centre").agg(F.min(F.struct("own", "node"))["node"].alias("a"))
    pairs = stars.join(inner, "centre").where("node <> a").select("a", F.col("node").alias("b")).distinct()
    for k in (1, 2):
        links = scratch.save(_links(pairs, sets, percent), f"links-{k}")
        if not links.isEmpty():
            known = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
            components = connected_components(known.union(links), scratch, f"components-{k}")
        if k == 1:
            pairs = scratch.save(_candidates(ranked, components, percent), "candidates")
    scratch.drop("sets", "buckets")

    rows = signed.select("doc_id", "text_hash", "n_shingles", "node")
    return _with_component(rows, components).drop("node")


def near_duplicates(documents: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``documents`` (doc_id, text) its near-duplicate component.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links of
    at least ``percent`` similarity) and kept (whether that is the row's own doc_id; also
    true if no row of the component has a doc_id).
    """
    grouped = _grouped(documents, words_per_shingle, percent)
    first = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    alone = F.col("component").isNull()
    named = grouped.join(first, "component", "left").withColumn(
        "component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first_id"))
    )
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return named.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Three-word shingles, 85 percent: one row per row of the documents table."""
    return near_duplicates(read_landed(spark, folder, "documents", ["doc_id", "text"]), 3, 85)


def keep_one_of_each(documents: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row left of each group of near duplicates: the smallest doc_id, null last."""
    def row(text_hash: Column) -> Column:
        doc_id = F.col("doc_id").cast("long")
        return F.struct(doc_id.isNull().alias("nameless"), F.coalesce(doc_id, F.lit(0)).alias("id"), text_hash.alias("text"))

    rows = _grouped(documents, words_per_shingle, percent).select("component", row(F.col("text_hash")).alias("row"))
    alone = F.when(F.col("component").isNull(), F.col("row"))
    key = "_" * (1 + max(map(len, documents.columns)))  # longer than any name in use
    chosen = rows.groupBy("component", alone.alias("alone")).agg(F.min("row").alias(key)).select(key)
    keyed = documents.withColumn(key, row(F.xxhash64("text")))
    return keyed.join(chosen, key, "left_semi").dropDuplicates([key]).select(*documents.columns)
