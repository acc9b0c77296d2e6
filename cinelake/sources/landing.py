"""Reading the landed input tables.

A landing folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_landed(spark: SparkSession, folder: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """Batch read of one landed table; ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(folder, table))
    return df.select(*columns) if columns else df


def landed_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """path, length and modificationTime of each file of a table; raises if it has not landed."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return files.load(table_path(folder, table)).select("path", "length", "modificationTime")


def landed_state(spark: SparkSession, folder: str, table: str) -> str:
    """A checksum of the names, sizes and times of a table's files; 0 if it has not landed."""
    try:
        found = landed_files(spark, folder, table)
    except AnalysisException:
        return "0"
    state = found.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime") % (1 << 40))).first()
    return f"{state[0]:x}{(state[1] or 0) % (1 << 48):x}"


def read_optional(spark: SparkSession, folder: str, table: str, schema: StructType) -> DataFrame:
    """A landed table that may be absent: absence gives an empty DataFrame, not an error."""
    try:
        return spark.read.parquet(table_path(folder, table)).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_landed_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a landed table; new files in its dataset become new micro-batches.

    A table landed as a folder of files is streamed as that folder.  A table landed
    as a single file is streamed from its parent folder restricted to that file
    name, because the file stream source only watches folders.
    """
    path = table_path(folder, table)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    if single:
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return reader.parquet(path)
