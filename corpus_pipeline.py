"""Documents to packed training sequences, in four stages.

Each stage is a function of (spark, docs, folder).  Its result is written as Parquet and read
again as the ``docs`` of the next one, so a lost executor never costs an earlier stage.  All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.llm.decontaminate import without_leaks
from cinelake.llm.language_id import fit, with_known_language
from cinelake.llm.near_dedup import keep_one_of_each
from cinelake.llm.packing import pack, token_pieces
from cinelake.llm.tables import Scratch
from cinelake.sources.landing import read_landed


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out texts without a letter and those that fit no language of the labelled documents."""
    return with_known_language(docs, fit(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles agree to 80 percent or more."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that hold an item of the benchmark table."""
    return without_leaks(docs, read_landed(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the tokens of all documents into sequences of at most 2048 tokens."""
    return pack(token_pieces(docs))


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the documents table in ``folder``."""
    scratch = Scratch(spark, "corpus")
    docs = read_landed(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder), name)
    return docs
