"""Headed CSV datasets for handing tables between stages, lossless.

Spark's defaults trim edge spaces on write and read an empty string back as NULL.
Here NULL is written as an unquoted empty field and an empty string as a quoted
one (``""``); the reader maps only the unquoted empty field to NULL.  Quotes are
doubled inside quoted fields (RFC 4180), fields may span lines, and nothing is
trimmed, so text with quotes, commas, newlines, edge spaces and any script comes
back unchanged.  Doubles are written in their shortest exact form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Marker the reader substitutes for an unquoted empty field, then turns into NULL.
_NULL_MARK = "\u0000␀NULL␀\u0000"

_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as a headed CSV dataset at a new ``path``."""
    df.write.options(**_COMMON, nullValue="", emptyValue='""').csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A dataset written by write_csv with every column as text, named by its header."""
    return spark.read.options(**_COMMON, nullValue=_NULL_MARK, emptyValue="", multiLine=True, mode="FAILFAST").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, multiline: bool = True) -> DataFrame:
    """Reads a dataset written by write_csv with declared types.

    ``multiline`` allows fields with newlines; such files are read whole by one
    task each, so turn it off for large files known to have none.
    """
    return spark.read.options(
        **_COMMON, nullValue=_NULL_MARK, emptyValue="", multiLine=multiline, mode="FAILFAST"
    ).schema(schema).csv(path)
