"""Where jobs keep their stages.

A stage is written once per build into a fresh version folder and then committed;
readers always get the last committed version.  A failed or interrupted build
therefore never replaces what an earlier build committed, and a DataFrame that is
still reading an older version keeps working while a new one is written.

The root is the cluster's shared checkpoint folder (``spark.checkpoint.dir`` or the
folder given to ``SparkContext.setCheckpointDir``) unless the caller names one.
"""

from __future__ import annotations

import hashlib
import threading
import time
import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "_commits"
_lock = threading.Lock()
# Committed versions seen by this process: (root, stage) -> path.
_committed: dict[tuple[str, str], str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the cluster names none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder for stages: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def source_key(source: str) -> str:
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]


class Workspace:
    """Versioned stages of the jobs that read one landing folder."""

    def __init__(self, spark: SparkSession, source: str, root: str | None = None):
        self.spark = spark
        self.source = source.rstrip("/")
        base = (root or shared_root(spark)).rstrip("/")
        self.root = f"{base}/cinelake/{source_key(self.source)}"

    def stage_dir(self, stage: str) -> str:
        return f"{self.root}/{stage}"

    def new_version(self, stage: str) -> str:
        """A fresh, never used folder for one build of ``stage``."""
        return f"{self.stage_dir(stage)}/v={time.time_ns()}-{uuid.uuid4().hex[:8]}"

    def commit(self, stage: str, path: str) -> None:
        """Makes ``path`` the current version of ``stage``."""
        row = [(stage, path, datetime.now())]
        log = self.spark.createDataFrame(row, "stage string, path string, committed_at timestamp_ntz")
        log.coalesce(1).write.mode("append").parquet(f"{self.stage_dir(stage)}/{_COMMITS}")
        with _lock:
            _committed[(self.root, stage)] = path

    def current(self, stage: str) -> str | None:
        """Path of the last committed version of ``stage``, or None."""
        with _lock:
            hit = _committed.get((self.root, stage))
        if hit:
            return hit
        try:
            log = self.spark.read.parquet(f"{self.stage_dir(stage)}/{_COMMITS}")
        except AnalysisException:
            return None
        last = log.orderBy(F.col("committed_at").desc(), F.col("path").desc()).select("path").first()
        if last is None:
            return None
        with _lock:
            _committed[(self.root, stage)] = last["path"]
        return last["path"]

    def versions(self, stage: str) -> list[str]:
        """Paths of all committed versions of ``stage``, oldest first, read from the log each time."""
        try:
            log = self.spark.read.parquet(f"{self.stage_dir(stage)}/{_COMMITS}")
        except AnalysisException:
            return []
        return [row["path"] for row in log.orderBy("committed_at", "path").select("path").collect()]

    def read(self, stage: str, name: str | None = None) -> DataFrame | None:
        path = self.current(stage)
        if path is None:
            return None
        return self.spark.read.parquet(f"{path}/{name}" if name else path)
