"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinelake.workspace import shared_root


class Scratch:
    """Tables of one run.

    A table is written once and read back, which cuts the lineage: a lost executor costs
    the tasks it ran, not the steps before.  ``drop`` removes a table that this run wrote
    and needs no more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/cinelake-llm/{name}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def save(self, df: DataFrame, table: str) -> DataFrame:
        path = self.path(table)
        df.write.parquet(path)
        self._written.add(table)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *tables: str) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            if table in self._written:
                path = jvm.org.apache.hadoop.fs.Path(self.path(table))
                path.getFileSystem(conf).delete(path, True)
                self._written.discard(table)
