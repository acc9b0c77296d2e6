"""Files of token ids: whole documents in ascending order, compressed block by block.

A dataset is a folder of Parquet files, which Spark commits as one.  A row is a segment: the
ids of a run of whole documents, cut into blocks of the range coder.  It holds

* ``part`` and ``first_token``: its place; parts follow each other, as do the segments of one,
* ``doc_id`` and ``n_tokens``: its documents and their lengths, end id included,
* ``alphabet``: the ids that occur, most frequent first; blocks hold positions in it,
* ``block_tokens``, ``block_crc32``, ``blocks``: length, checksum and bytes of each block.

Rows with a null ``doc_id`` come first, empty and null texts hold the end id alone, and
repeated rows are written as often as they occur, next to each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.tables import Scratch
from cinelake.llm.token_codec import BLOCK_TOKENS, checksum, decode_blocks, encode_blocks
from cinelake.llm.tokens import TEXTS_AT_ONCE, default_tokenizer, encoder
from cinelake.sources.landing import read_landed

END_ID = 2
#: A segment ends with the document that reaches so many tokens: some 5 MB of file.
SEGMENT_TOKENS = 512 * BLOCK_TOKENS

_SEGMENT = (
    "part int, first_token long, doc_id array<long>, n_tokens array<long>, alphabet binary, "
    "block_tokens array<int>, block_crc32 array<long>, blocks array<binary>"
)



def _segment(part: int, first: int, doc_ids: list, texts_ids: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts_ids), "<u4")
    blocks = [ids[i : i + BLOCK_TOKENS] for i in range(0, len(ids), BLOCK_TOKENS)]
    counts = np.bincount(ids)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    position = np.zeros(len(counts), np.int64)
    position[alphabet] = np.arange(len(alphabet))
    row = {
        "part": part,
        "first_token": first,
        "doc_id": doc_ids,
        "n_tokens": [len(t) // 4 for t in texts_ids],
        "alphabet": alphabet.astype("<u4").tobytes(),
        "block_tokens": [len(b) for b in blocks],
        "block_crc32": [checksum(b) for b in blocks],
        "blocks": encode_blocks([position[b] for b in blocks], len(alphabet)),
    }
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(),
             pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))


def token_segments(documents: DataFrame, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """The rows of the file format for ``documents`` (doc_id, text), to be written as Parquet."""
    path = tokenizer or default_tokenizer()
    end = np.array([end_id], "<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(path), TaskContext.get().partitionId()
        first, size, doc_ids, held = 0, 0, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                found = encode(some.column("text").to_pylist())
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), found):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    size += len(held[-1]) // 4
                    if size >= SEGMENT_TOKENS:
                        yield _segment(part, first, doc_ids, held)
                        first, size, doc_ids, held = first + size, 0, [], []
        if held:
            yield _segment(part, first, doc_ids, held)

    slim = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = slim.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.length("text"), "text")
    return ordered.mapInArrow(rows, _SEGMENT)


def read_token_files(segments: DataFrame) -> DataFrame:
    """Per document of a written dataset: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it.  A damaged block raises an error.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield _documents(batch.slice(row, 1).to_pylist()[0])

    tokens = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    parts = segments.groupBy("part").agg(F.sum(tokens).alias("tokens"))  # a row per written file
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).cast("long").alias("part_start"))
    return segments.join(starts, "part").mapInArrow(rows, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _documents(segment: dict) -> pa.RecordBatch:
    alphabet = np.frombuffer(segment["alphabet"], "<u4")
    blocks = decode_blocks(segment["blocks"], segment["block_tokens"], len(alphabet))
    blocks = [alphabet[b] for b in blocks]
    for k, (block, crc) in enumerate(zip(blocks, segment["block_crc32"])):
        if checksum(block) != crc:
            raise ValueError(f"block {k} of part {segment['part']} at token {segment['first_token']} is damaged")
    data, lengths = np.concatenate(blocks).tobytes(), np.array(segment["n_tokens"], np.int64)
    ends = np.cumsum(lengths)
    crcs = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
    start = segment["part_start"] + segment["first_token"] + ends - lengths
    return pa.RecordBatch.from_arrays(
        [pa.array(segment["doc_id"], pa.int64()), pa.array(start), pa.array(lengths), pa.array(crcs, pa.int64())],
        ["doc_id", "start", "n_tokens", "ids_crc32"],
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the documents table as token files and reads them back: one row per document."""
    documents = read_landed(spark, folder, "documents", ["doc_id", "text"])
    return read_token_files(Scratch(spark, "token-files").save(token_segments(documents), "tokens"))
