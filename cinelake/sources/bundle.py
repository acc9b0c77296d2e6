"""Exporting several tables together as named datasets under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_bundle(spark: SparkSession, tables: dict[str, DataFrame], root: str, fmt: str = "parquet") -> DataFrame:
    """Writes each table to ``root/<name>`` and returns (name, rows) read back from the export."""
    for name, df in tables.items():
        df.write.format(fmt).save(f"{root}/{name}")
    parts = [
        spark.read.format(fmt).load(f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), "rows"
        )
        for name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
