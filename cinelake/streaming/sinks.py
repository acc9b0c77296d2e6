"""Idempotent sinks for ``foreachBatch``."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SnapshotSink:
    """Keeps the latest complete result of a streaming aggregation.

    Each micro-batch of a complete-mode query carries the whole result; it is
    written to its own folder and then committed.  Readers get the result of the
    highest committed batch; a replayed batch id is skipped.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def write(self, df: DataFrame, batch_id: int) -> None:
        log = self._commits()
        if log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count():
            return
        path = f"{self.root}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        self.spark.createDataFrame([(batch_id, path)], "batch_id long, path string").coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.root}/_commits")

    def read(self) -> DataFrame | None:
        log = self._commits()
        if log is None:
            return None
        last = log.orderBy(F.col("batch_id").desc()).first()
        return None if last is None else self.spark.read.parquet(last["path"])
