"""Seeded, partition-independent draws.

A draw is a function of (seed, salt, key) only: the first 8 hex digits of
``md5('seed:salt:key')`` read as an unsigned 32-bit integer.  The same row gets the
same draw however the data is split or ordered, on any engine that has MD5.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(key: Column, seed: int, salt: str) -> Column:
    """Unsigned 32-bit integer from the MD5 digest of 'seed:salt:key' (BIGINT)."""
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_uniform(key: Column, seed: int, salt: str) -> Column:
    """Draw in [0, 1): seeded_hash / 2^32."""
    return seeded_hash(key, seed, salt).cast("double") / F.lit(4294967296.0)


def weighted_choice(key: Column, labels: Sequence[str], weights: Sequence[int], seed: int, salt: str) -> Column:
    """One of ``labels`` by integer ``weights``: seeded_hash mod total against cumulative weights."""
    if len(labels) != len(weights) or not labels:
        raise ValueError("labels and weights must be non-empty and of equal length")
    if any(w <= 0 for w in weights):
        raise ValueError("weights must be positive integers")
    total = sum(weights)
    r = F.pmod(seeded_hash(key, seed, salt), F.lit(total))
    cum = 0
    expr = None
    for label, w in zip(labels, weights):
        cum += w
        cond = r < F.lit(cum)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def hash_bucket(key: Column, buckets: int) -> Column:
    """Stable bucket 0..buckets-1 of a key (for bucketed table layouts)."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
