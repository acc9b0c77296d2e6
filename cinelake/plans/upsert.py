"""Merging the session log into a sessions table keyed by session_id.

The table keeps, per session_id, the delivery with the latest received_at.  A day of
arrivals writes only the sessions it adds or replaces.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.calendar import session_date
from cinelake.schemas import SESSION_LOG
from cinelake.sources.keyed_table import KeyedTable


def sessions_table(spark: SparkSession, root: str) -> KeyedTable:
    """The keyed sessions table stored under ``root``."""
    return KeyedTable(
        spark,
        root,
        SESSION_LOG,
        keys=["session_id"],
        rank_col="received_at",
        newest_wins=True,
        partition=lambda: F.date_format(F.date_trunc("week", session_date(F.col("watched_at"))), "yyyy-MM-dd"),
    )


def arrival_batches(session_log: DataFrame) -> dict[dt.date, str]:
    """Batch id per calendar day of received_at, ascending (one small row per day).

    It holds the day, its number of rows and the sum of their hashes, which no order of rows changes.
    """
    columns = [F.col(name) for name in SESSION_LOG.fieldNames()]
    # A hash passes over nulls, so where they stand is hashed too.
    row_hash = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(20,0)")
    days = session_log.groupBy(F.to_date("received_at").alias("d")).agg(F.count("*"), F.sum(row_hash))
    days = days.where("d is not null").orderBy("d").collect()
    return {day: f"day={day.isoformat()},rows={n},sum={total}" for day, n, total in days}


def arrival_days(session_log: DataFrame) -> list[dt.date]:
    """Calendar days of received_at, ascending."""
    return list(arrival_batches(session_log))


def day_batch(session_log: DataFrame, day: dt.date) -> DataFrame:
    """Rows that arrived on ``day``; a range on the raw column so Parquet skips other row groups."""
    # Limits are cast from text: a Python datetime would shift with the session's time zone.
    start, end = (F.lit(f"{d} 00:00:00").cast("timestamp_ntz") for d in (day, day + dt.timedelta(days=1)))
    return session_log.where((F.col("received_at") >= start) & (F.col("received_at") < end))


def merge_by_arrival_day(table: KeyedTable, session_log: DataFrame) -> list[str]:
    """Merges one arrival day at a time, in day order.

    A day is skipped if it was merged with the same rows as it has now.  A day whose rows have
    changed is merged again, which changes nothing for the rows merged before.

    Returns the batch ids merged by this call (empty on a rerun).
    """
    batches = arrival_batches(session_log)
    done = table.committed_batches(list(batches.values()))
    waiting = {day: batch_id for day, batch_id in batches.items() if batch_id not in done}
    folder = f"{table.root}/days/{uuid.uuid4().hex}"
    if len(waiting) > 1:  # one pass over the log instead of one for each day
        day = F.to_date("received_at")
        session_log.where(day.isin(list(waiting))).withColumn("day", day).write.partitionBy("day").parquet(folder)
    for day, batch_id in waiting.items():
        several = len(waiting) > 1
        rows = table.spark.read.schema(SESSION_LOG).parquet(f"{folder}/day={day}") if several else day_batch(session_log, day)
        table.merge(rows, batch_id)
    return list(waiting.values())
