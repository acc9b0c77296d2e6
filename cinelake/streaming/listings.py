"""Listing pages as they land: raw listing rows and a page quarantine.

Pages may land in any order and more than once.  Each micro-batch is parsed as in
the batch extract and merged into a table keyed by (category, id) where the row
earliest in list order wins, so the end state equals the batch extract whatever
the arrival order.  Faulty pages of the batch are written beside the merge and
count once its commit exists.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.schemas import RAW_LISTING_COLUMNS
from cinelake.sources.keyed_table import KeyedTable, MergeOutcome
from cinelake.sources.listing_pages import explode_results, faulty_pages, parse_pages
from cinelake.streaming.sessions import _run

RAW_LISTING = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("overview", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("genre_ids", T.ArrayType(T.LongType())),
        T.StructField("src_order", T.LongType()),
    ]
)

QUARANTINE = "page_id bigint, category string, page int, fetched_at timestamp_ntz, http_status int, reason string"


def listings_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(
        spark, root, RAW_LISTING, keys=["category", "id"], rank_col="src_order", newest_wins=False,
        partition=lambda: F.col("category"), null_keys=True,
    )


def extract_stream(stream: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True):
    prefix = checkpoint.rstrip("/")

    def merge(pages: DataFrame, batch_id: int) -> None:
        parsed = parse_pages(pages)

        def write_quarantine(outcome: MergeOutcome, version: str) -> None:
            faulty_pages(parsed).write.parquet(f"{table.root}/quarantine/v={version}")

        rows = explode_results(parsed).select(*RAW_LISTING_COLUMNS)
        table.merge(rows, f"{prefix}#{batch_id}", before_commit=write_quarantine)

    return _run(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def read_quarantine(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """Faulty pages written by committed merges, once per page_id."""
    try:
        q = spark.read.schema(QUARANTINE + ", v string").parquet(f"{table.root}/quarantine")
    except AnalysisException:
        return spark.createDataFrame([], QUARANTINE)
    committed = table.committed_versions().select(F.col("version").alias("v"))
    return q.join(committed, "v", "left_semi").drop("v").dropDuplicates(["page_id"])
