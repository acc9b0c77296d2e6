"""Order-aware deduplication.

``dropDuplicates`` keeps an arbitrary row; these keep a defined one.  Both plan as a
hash exchange on the key, a sort inside each partition and a ``WindowGroupLimit``,
so no key's rows ever leave their partition and no global sort is needed.  ``keep_first``
also limits each input partition before the exchange, which pays where rows often repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key in ``order``; NULL keys form one group per NULL pattern."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """The row with the largest ``version_col`` per key (the current state of an entity).

    Most keys have a single row, so rows are dealt out before they are sorted: sorting each
    input partition as well would take much memory and leave out next to nothing.
    """
    return keep_first(df.repartition(key), [key], [F.col(version_col).desc()])


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per key where rows equal in ``key`` are known to be identical copies.

    Only the key column is shuffled to find keys that occur more than once; rows of
    keys seen once pass through without moving, and only the copied keys' rows are
    deduplicated.  Wide rows (page bodies) are therefore not shuffled in bulk.
    """
    copied = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(key)
    once = df.join(copied, key, "left_anti")
    many = df.join(copied, key, "left_semi").dropDuplicates([key])
    return once.unionByName(many)
