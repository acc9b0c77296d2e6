"""A keyed table that batches are merged into, safe to restart.

Rows live in partitions (for sessions, the start date).  Each key keeps one row:
the one that ranks first on the rank column (the latest ``received_at`` of a
session, or the smallest list position of a listing).  A batch row replaces the
stored row of its key only when it ranks strictly better, so exact copies and
older re-sends change nothing.  Keys may compare NULL-safely (a NULL id is then a key).

A merge looks up the keys of its batch and writes only the rows that win, into a fresh
version folder; then it appends the commit records that name the folder and the batch id.
Its cost follows the batch, not the table.  Replaced rows stay in their folders, and readers
take the row that ranks first of each key.  Once many folders have gathered, the next merge
first writes the current rows into one.  Files are never changed or removed: readers of an
older version keep working, a crash before the commit leaves the table as it was, and a batch
whose id is committed is skipped when merged again.  One writer at a time.

Layout under ``root``:
  data/v=<version>/part-*.parquet
  _commits/   append-only rows (version, batch_id, part, path, rows, whole): by how many rows
              a partition grew, and whether the folder holds the whole table
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cinelake.operators.dedup import keep_first

_PART = "__part"
#: Folders that readers put together, at most.
_MOST_FOLDERS = 24
_COMMIT_SCHEMA = "version string, batch_id string, part string, path string, rows long, whole boolean"


@dataclass
class MergeOutcome:
    """What one merge changed."""

    batch_id: str
    version: str
    inserted: DataFrame  # winning batch rows: new keys and better-ranked versions
    replaced: DataFrame  # stored rows the winners replaced


class KeyedTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        rank_col: str,
        newest_wins: bool,
        partition: Callable[[], Column],
        null_keys: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.rank_col = rank_col
        self.newest_wins = newest_wins
        self.partition = partition
        # NULL-safe key matching costs a reshuffle (its join keys are expressions);
        # use it only for tables whose keys can be NULL.
        self.null_keys = null_keys
        self._folders: list[str] | None = None
        self._known: dict[str, bool] = {}

    # Reading ---------------------------------------------------------------------
    def commit_log(self) -> DataFrame | None:
        """The commit records as a DataFrame, or None."""
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def folders(self) -> list[str]:
        """The folders that hold the current rows, oldest first: the last whole one and those since."""
        if self._folders is None:
            log = self.commit_log()
            rows = [] if log is None else (
                log.where("path is not null").groupBy("version", "path").agg(F.max("whole")).orderBy("version").collect()
            )
            start = max((i for i, row in enumerate(rows) if row[2]), default=0)
            self._folders = [row["path"] for row in rows[start:]]
        return list(self._folders)

    def partition_paths(self) -> dict[str, str]:
        """The folder that last changed each partition, for partitions that have rows."""
        log = self.commit_log()
        if log is None:
            return {}
        changed = log.where("part is not null").groupBy("part").agg(F.max_by("path", "version").alias("path"), F.sum("rows").alias("rows"))
        return dict(changed.where("rows > 0").select("part", "path").collect())

    def committed_batches(self, batch_ids: Sequence[str]) -> set[str]:
        """Which of ``batch_ids`` are committed (looked up in the log, not loaded whole)."""
        unknown = [b for b in batch_ids if b not in self._known]
        if unknown:
            log = self.commit_log()
            found = set()
            if log is not None:
                hits = log.where(F.col("batch_id").isin(unknown)).select("batch_id").distinct()
                found = {r[0] for r in hits.collect()}
            for b in unknown:
                self._known[b] = b in found
        return {b for b in batch_ids if self._known[b]}

    def is_committed(self, batch_id: str) -> bool:
        return bool(self.committed_batches([batch_id]))

    def committed_versions(self) -> DataFrame:
        """Versions of all committed merges, for joining side outputs in Spark."""
        log = self.commit_log()
        if log is None:
            return self.spark.createDataFrame([], "version string")
        return log.select("version").distinct()

    def _stored(self) -> DataFrame:
        """All stored versions of the rows."""
        schema = StructType([*self.schema.fields, StructField(_PART, StringType())])
        folders = self.folders()
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def _current(self, stored: DataFrame) -> DataFrame:
        rank = F.col(self.rank_col)
        return keep_first(stored, self.keys, [rank.desc() if self.newest_wins else rank.asc_nulls_last()])

    def read(self) -> DataFrame:
        """The current rows, one per key."""
        return self._current(self._stored()).select(*self.schema.fieldNames())

    # Merging ---------------------------------------------------------------------
    def _better(self, new: Column, old: Column) -> Column:
        return new > old if self.newest_wins else new < old

    def merge(
        self,
        batch: DataFrame,
        batch_id: str,
        before_commit: Callable[[MergeOutcome, str], None] | None = None,
    ) -> MergeOutcome | None:
        """Merges ``batch`` once; None when ``batch_id`` is already committed.

        ``before_commit(outcome, version)`` may write side outputs named by the
        version; they count only once the commit record exists.
        """
        if self.is_committed(batch_id):
            return None
        if len(self.folders()) >= _MOST_FOLDERS:
            self._gather()
        keys, rank = self.keys, self.rank_col
        fields = self.schema.fieldNames()
        order = F.col(rank).desc() if self.newest_wins else F.col(rank).asc()
        incoming = keep_first(batch.select(*fields), keys, [order]).withColumn(
            _PART, self.partition().cast("string")
        )
        stored = self._stored()
        # Of the stored keys, only those of the batch are kept before anything is grouped.
        asked = batch.select(*[F.col(k).alias(f"__o_{k}") for k in keys])
        eq = (lambda a, b: a.eqNullSafe(b)) if self.null_keys else (lambda a, b: a == b)

        def same_keys(rows: DataFrame, others: DataFrame) -> Column:
            return reduce(lambda a, b: a & b, [eq(rows[k], others[f"__o_{k}"]) for k in keys])

        versions = stored.select(*keys, rank, _PART)
        old = self._current(versions.join(asked, same_keys(versions, asked), "left_semi")).select(
            *[F.col(k).alias(f"__o_{k}") for k in keys], F.col(rank).alias("__old_rank"), F.col(_PART).alias("__old_part")
        )
        winners = (
            incoming.join(old, same_keys(incoming, old), "left")
            .where(F.col("__old_rank").isNull() | self._better(F.col(rank), F.col("__old_rank")))
            .drop(*[f"__o_{k}" for k in keys])
        )
        # The commit and any side output read the winners from the new folder.
        version, path = self._new_version()
        winners.write.parquet(path)
        winners = self.spark.read.schema(winners.schema).parquet(path)
        lost = winners.where(F.col("__old_part").isNotNull()).select(
            *[F.col(k).alias(f"__o_{k}") for k in keys], F.col("__old_rank").alias("__o_rank")
        )
        replaced = stored.join(lost, same_keys(stored, lost) & (stored[rank] == lost["__o_rank"]), "left_semi")
        outcome = MergeOutcome(batch_id, version, winners.select(*fields), replaced.select(*fields))
        if before_commit is not None:
            before_commit(outcome, version)
        gained = winners.select(F.col(_PART).alias("part"), F.lit(1).alias("rows"))
        gone = winners.where(F.col("__old_part").isNotNull()).select("__old_part", F.lit(-1))
        self._commit(gained.union(gone).groupBy("part").agg(F.sum("rows").alias("rows")), version, batch_id, path)
        self._known[batch_id] = True
        return outcome

    def _new_version(self) -> tuple[str, str]:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return version, f"{self.root}/data/v={version}"

    def _commit(self, grown: DataFrame | None, version: str, batch_id: str | None, path: str) -> None:
        """Appends a record of the folder and one for each partition that ``grown`` (part, rows) names."""
        records = self.spark.range(1).select(F.lit(None).cast("string").alias("part"), F.lit(0).cast("long").alias("rows"))
        if grown is not None:
            records = records.union(grown)
        records.select(
            F.lit(version).alias("version"), F.lit(batch_id).cast("string").alias("batch_id"), "part", F.lit(path).alias("path"),
            "rows", F.lit(grown is None).alias("whole"),
        ).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        self._folders = [path] if grown is None else [*self.folders(), path]

    def _gather(self) -> None:
        """Writes the current rows into one folder, which readers use from then on."""
        version, path = self._new_version()
        self._current(self._stored()).write.parquet(path)
        self._commit(None, version, None, path)
