"""Exact quantiles without gathering a column, or its ties, into one task.

Equal values are counted once, before they leave the tasks that read them.  A quantile summary
of bounded size cuts the distinct values into ranges, and the counts per range tell which of
them hold the wanted ranks.  Only these are sorted, each on its own.  The result equals linear
interpolation at position q*(n-1) of the sorted values, for a column of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that the distinct values are cut into.
RANGES = 200


def exact_quantiles(df: DataFrame, value: Column, qs: Sequence[float], ranges: int = RANGES) -> Column:
    """An array of the exact interpolated quantiles, NULLs left out; NULL if there is no value.

    The quantiles are computed at once, in three small queries; the column holds their values.
    """
    values = df.select(value.cast("double").alias("v")).where(F.col("v").isNotNull())
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    cuts = counts.agg(F.percentile_approx("v", [k / ranges for k in range(1, ranges)], 10 * ranges)).first()[0]
    if cuts is None:
        return F.lit(None).cast("array<double>")
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts))])
    ranged = counts.withColumn("range", F.size(F.filter(cuts, lambda c: c < F.col("v"))))
    sizes = sorted(ranged.groupBy("range").agg(F.sum("n")).collect())
    before, total = {}, 0
    for number, size in sizes:
        before[number] = total
        total += size
    positions = [q * (total - 1) for q in qs]
    ranks = sorted({r for p in positions for r in (int(p), min(int(p) + 1, total - 1))})
    needed = {r: max(number for number, start in before.items() if start <= r) for r in ranks}
    running = F.sum("n").over(Window.partitionBy("range").orderBy("v"))
    some = ranged.where(F.col("range").isin(sorted(set(needed.values())))).withColumn("up_to", running)
    # A rank is held by the first value whose running count passes it.
    held = [
        F.min(F.when((F.col("range") == needed[r]) & (F.col("up_to") > r - before[needed[r]]), F.col("v"))) for r in ranks
    ]
    at = dict(zip(ranks, some.agg(*held).first()))
    found = []
    for p in positions:
        low, high = at[int(p)], at[min(int(p) + 1, total - 1)]
        found.append(F.lit(low if p == int(p) else low + (high - low) * (p - int(p))))
    return F.array(*found)
