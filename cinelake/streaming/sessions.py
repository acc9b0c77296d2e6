"""Streaming over the session log: ingest with re-sends, hourly and genre counts, viewer minutes.

Hours are wall-clock hours, whatever the session time zone.  A session counts however late
it arrives and whatever times other rows carry, so the streams have no watermark.  The keys
of the sessions seen stay in the state store; give it a disk-backed provider for long logs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.calendar import session_date
from cinelake.plans.catalog import CATALOG_CTES_SQL
from cinelake.plans.star import STAR_CTES_SQL
from cinelake.sources.keyed_table import KeyedTable, MergeOutcome
from cinelake.streaming.sinks import SnapshotSink


def hour_start(ts: Column) -> Column:
    """Start of the wall-clock hour; truncating a zoneless timestamp would go through the session's zone."""
    return session_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def _run(writer, checkpoint: str, available_now: bool = True):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def ingest_sessions(stream: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True):
    """Upserts each micro-batch into ``table`` by session_id (latest received_at wins)."""
    prefix = checkpoint.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, f"{prefix}#{batch_id}")

    return _run(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def hourly_sessions(stream: DataFrame, sink: SnapshotSink, checkpoint: str, available_now: bool = True):
    """Distinct sessions per wall-clock hour of watched_at, late rows included."""
    rows = stream.select("session_id", hour_start(F.col("watched_at")).alias("window_start"))
    deduped = rows.dropDuplicates(["session_id", "window_start"])
    counts = deduped.groupBy("window_start").agg(F.count(F.lit(1)).alias("sessions"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sink.write(
            batch.select(
                "window_start",
                (F.col("window_start") + F.make_dt_interval(hours=F.lit(1))).alias("window_end"),
                "sessions",
            ),
            batch_id,
        )

    return _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def genre_watch_counts(stream: DataFrame, catalog: DataFrame, sink: SnapshotSink, checkpoint: str,
                       available_now: bool = True):
    """Distinct sessions per genre from the stream joined to the static catalog."""
    genres = catalog.select("movie_id", "genre")
    deduped = stream.join(genres, "movie_id").select("session_id", "genre").dropDuplicates(["session_id", "genre"])
    counts = deduped.groupBy("genre").agg(F.count(F.lit(1)).alias("sessions"))
    return _run(counts.writeStream.outputMode("complete").foreachBatch(sink.write), checkpoint, available_now)


def _minute_deltas(outcome: MergeOutcome) -> DataFrame:
    """Per user: +1 session and its minutes for each new version, -1 for each replaced one."""
    def side(df: DataFrame, sign: int) -> DataFrame:
        mins = F.col("watch_duration_mins").cast("bigint")
        return df.where(F.col("user_id").isNotNull()).select(
            "user_id",
            F.lit(sign).cast("bigint").alias("d_sessions"),
            (mins * sign).alias("d_mins"),
            (mins.isNotNull().cast("bigint") * sign).alias("d_n_mins"),
        )

    both = side(outcome.inserted, 1).unionByName(side(outcome.replaced, -1))
    return both.groupBy("user_id").agg(
        F.sum("d_sessions").alias("d_sessions"), F.sum("d_mins").alias("d_mins"), F.sum("d_n_mins").alias("d_n_mins")
    )


def viewer_minutes(stream: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True):
    """Keeps per-user session and minute totals where a re-send replaces its earlier minutes.

    Each micro-batch is merged into the keyed sessions table; the merge yields the
    new versions and the versions they replaced, whose difference per user is
    appended as a delta under the merge's version.  Only deltas of committed merges
    count, so a replayed batch adds nothing twice.
    """
    prefix = checkpoint.rstrip("/")

    def write_deltas(outcome: MergeOutcome, version: str) -> None:
        _minute_deltas(outcome).write.parquet(f"{table.root}/minute_deltas/v={version}")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, f"{prefix}#{batch_id}", before_commit=write_deltas)

    return _run(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def read_viewer_minutes(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """Current totals per user: the deltas of committed merges, summed in Spark."""
    schema = "user_id bigint, d_sessions bigint, d_mins bigint, d_n_mins bigint, v string"
    try:
        deltas = spark.read.schema(schema).parquet(f"{table.root}/minute_deltas")
    except AnalysisException:
        deltas = spark.createDataFrame([], schema)
    committed = table.committed_versions().select(F.col("version").alias("v"))
    deltas = deltas.join(committed, "v", "left_semi")
    g = deltas.groupBy("user_id").agg(
        F.sum("d_sessions").alias("sessions"), F.sum("d_mins").alias("m"), F.sum("d_n_mins").alias("n")
    )
    return g.where(F.col("sessions") > 0).select(
        "user_id", "sessions", F.when(F.col("n") > 0, F.col("m")).alias("total_mins")
    )


# DuckDB statements of the same results, used by the tests -------------------------

HOURLY_SESSIONS_SQL = r"""
SELECT date_trunc('hour', watched_at) AS window_start, date_trunc('hour', watched_at) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT session_id) AS sessions
FROM watch_sessions GROUP BY 1
"""


def _over_star(select: str) -> str:
    return "WITH " + CATALOG_CTES_SQL + "," + STAR_CTES_SQL + select


GENRE_WATCH_COUNTS_SQL = _over_star(r"""
SELECT genre, count(DISTINCT session_id) AS sessions FROM watch_sessions JOIN catalog USING (movie_id) GROUP BY genre
""")

VIEWER_MINUTES_SQL = _over_star(r"""
SELECT user_id, count(*) AS sessions, sum(watch_duration_mins) AS total_mins
FROM current_sessions WHERE user_id IS NOT NULL GROUP BY user_id
""")

CURRENT_SESSIONS_SQL = _over_star(r"""
SELECT session_id, user_id, movie_id, watched_at, watch_duration_mins, completed, watch_hour, watch_day,
       watch_month, received_at
FROM current_sessions
""")
