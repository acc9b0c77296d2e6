"""Exact quantiles against numpy's linear interpolation."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.operators.quantiles import exact_quantiles

QS = [0.0, 0.01, 0.25, 0.33, 0.5, 0.66, 0.999, 1.0]


@pytest.mark.parametrize(
    "n, distinct, ranges",
    [(0, 1, 200), (1, 1, 200), (2, 2, 200), (7, 3, 200), (1000, 1000, 200),
     (5000, 1700, 7), (20000, 50, 500), (30001, 30001, 90)],
)
def test_matches_linear_interpolation(spark, n, distinct, ranges):
    rnd = random.Random(n)
    vals = [float(rnd.randrange(distinct)) + rnd.random() * (distinct > 100) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    got = df.select(exact_quantiles(df, F.col("x"), QS, ranges=ranges).alias("q")).first()["q"]
    if n == 0:
        assert got is None
        return
    want = [float(np.quantile(vals, q)) for q in QS]
    assert got == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_a_column_of_mostly_ties(spark):
    df = spark.range(10_000).select(F.when(F.col("id") % 10 < 6, 5.0).otherwise(F.col("id").cast("double")).alias("x"))
    vals = [r[0] for r in df.collect()]
    got = df.select(exact_quantiles(df, F.col("x"), QS).alias("q")).first()["q"]
    assert got == pytest.approx([float(np.quantile(vals, q)) for q in QS], rel=1e-12)
