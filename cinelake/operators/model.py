"""Unpenalised logistic regression fitted with Spark ML.

The binomial GLM with logit link is solved by iteratively reweighted least
squares: each iteration is one distributed pass that sums a small normal-equation
system, so the fit scales with the rows and returns the exact maximum-likelihood
coefficients (no regularisation, no feature scaling).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_logistic(rows: DataFrame, label: str, features: Sequence[str], max_iter: int = 100,
                 tol: float = 1e-12) -> dict[str, float]:
    """Coefficients {'intercept': b0, feature: b, ...} minimising the mean log loss."""
    data = VectorAssembler(inputCols=list(features), outputCol="__x").transform(
        rows.select(F.col(label).cast("double").alias("__y"), *[F.col(f).cast("double") for f in features])
    ).select("__y", "__x")
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="__x", labelCol="__y",
        maxIter=max_iter, tol=tol, regParam=0.0, fitIntercept=True,
    )
    # Every iteration is a pass over the rows: keep the assembled rows instead of
    # recomputing the join each time (lost blocks recompute from lineage).
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = glm.fit(data)
    finally:
        data.unpersist()
    out = {"intercept": float(model.intercept)}
    for name, b in zip(features, model.coefficients.toArray()):
        out[name] = float(b)
    return out


def coefficient_table(spark: SparkSession, coefficients: dict[str, float]) -> DataFrame:
    return spark.createDataFrame(list(coefficients.items()), "term string, coefficient double")


def logistic_probability(coefficients: dict[str, float], features: Sequence[str]) -> Column:
    """1 / (1 + exp(-(b0 + sum b_i x_i))) as a JVM-side expression."""
    z = F.lit(coefficients["intercept"])
    for f in features:
        z = z + F.lit(coefficients[f]) * F.col(f).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
