"""Packs the token pieces of documents into as few fixed-length sequences as possible.

Every Spark partition packs its own pieces best-fit decreasing.  Dual-feasible functions
turn the lengths into a lower bound of the number of sequences, for each partition and for
the whole corpus.  While the corpus holds more sequences than its bound, partitions whose
own count is above their bound give up the sequences that still have room; these pieces
change partitions and are packed again, over half as many partitions each time.  A
repacking is taken only if it saves sequences, so the result never gets worse.

No piece is dropped or moved through the driver, which sees counts only.  An empty or null
text is a piece of one token, the end id.  Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.tables import Scratch
from cinelake.llm.tokens import TEXTS_AT_ONCE, default_tokenizer, encoder
from cinelake.sources.landing import read_landed

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces that one task packs: some 10 MB of numbers.
PIECES_PER_TASK = 200_000
MOST_ROUNDS = 8

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACE = "sequence_id long, offset long, free long, gap double"


def token_pieces(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """One row per piece of each document's ids; only documents over ``capacity`` are cut.

    All pieces of a cut document but the first are full, so one piece at most has to share.
    """
    path = tokenizer or default_tokenizer()
    end = np.array([end_id], "<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, out = batch.slice(at, TEXTS_AT_ONCE), ([], [], [], [], [])
                ids = encode(part.column("text").to_pylist())
                for doc_id, data in zip(part.column("doc_id").to_pylist(), ids):
                    data += end
                    total, start = len(data) // 4, 0
                    for piece in range(-(-total // capacity)):
                        length = min((total - 1) % capacity + 1, total) if not piece else capacity
                        crc = zlib.crc32(data[4 * start : 4 * (start + length)])
                        for column, value in zip(out, (doc_id, piece, start, length, crc)):
                            column.append(value)
                        start += length
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(out, types)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, _PIECE)


def lower_bound(counts: np.ndarray) -> float:
    """No packing of ``counts[s]`` items of each size s needs fewer bins (before rounding up).

    A bin holds the largest size that ``counts`` has a place for.

    Two families of dual-feasible functions: one counts items over ``capacity - t`` as whole
    bins and leaves out those under ``t``; the other rounds sizes down to k-ths of a bin.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    t = np.arange(0, capacity // 2 + 1)
    whole = number[-1] - number[capacity - t]
    middle = total[capacity - t] - np.where(t > 0, total[np.maximum(t - 1, 0)], 0)
    best = float((whole + middle / capacity).max())
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        share = np.where(scaled % capacity == 0, sizes / capacity, (scaled // capacity) / k)
        best = max(best, float((counts * share).sum()))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and the room left in each bin; items in descending order."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r: a bin has room r
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        fits = some >> size
        if fits:
            r = size + (fits & -fits).bit_length() - 1
            b = with_room[r].pop()
            if not with_room[r]:
                some &= ~(1 << r)
        else:
            r, b = capacity, len(room)
            room.append(capacity)
        bins[i], offsets[i] = b, capacity - r
        room[b] = r - size
        if r > size:
            with_room[r - size].append(b)
            some |= 1 << (r - size)
    return bins, offsets, np.array(room, np.int64)


def _packed(pieces: DataFrame, partitions: int, round_: int, capacity: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if not own:
            return
        table = pa.Table.from_batches(own)
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = table.column("length").to_numpy()
        bins, offsets, room = best_fit_decreasing(lengths, capacity)
        gap = len(room) - lower_bound(np.bincount(lengths, minlength=capacity + 1))
        part = (round_ << 56) + (TaskContext.get().partitionId() << 32)
        for name, values in (
            ("sequence_id", bins + part), ("offset", offsets), ("free", room[bins]), ("gap", np.full(len(bins), gap)),
        ):
            table = table.append_column(name, pa.array(values))
        yield from table.to_batches(50_000)

    dealt = pieces.repartition(partitions, F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(round_)))
    return dealt.mapInArrow(rows, f"{_PIECE}, {_PLACE}")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset (gapless from 0 in each sequence)."""
    scratch = Scratch(pieces.sparkSession, "packing")
    pieces = scratch.save(pieces, "pieces")
    names = pieces.columns
    counts = pieces.groupBy("length").count().collect()  # a row for each length up to the capacity
    number = np.zeros(capacity + 1, np.int64)
    for row in counts:
        number[row["length"]] = row["count"]
    total = int(number.sum())
    if not total:
        return pieces.selectExpr("*", "0L AS sequence_id", "0L AS offset")
    bound = int(np.ceil(lower_bound(number) - 1e-6))

    partitions = max(1, -(-total // PIECES_PER_TASK))
    done, left = [], scratch.save(_packed(pieces, partitions, 0, capacity), "packed-0")
    sequences = left.where("offset = 0").count()
    for k in range(1, MOST_ROUNDS):
        if sequences <= bound:
            break
        # A partition at its bound has a gap below one: the room that its last sequence may leave.
        loose = left.where("free > 0 and gap > 1e-6")
        stats = loose.agg(F.count("*").alias("n"), F.count(F.when(F.col("offset") == 0, 1)).alias("open")).first()
        if stats["open"] < 2:
            break
        partitions = max(1, partitions // 2, -(-stats["n"] // PIECES_PER_TASK))
        again = scratch.save(_packed(loose.select(*names), partitions, k, capacity), f"packed-{k}")
        now = again.where("offset = 0").count()
        if now < stats["open"]:
            done.append(left.where("not (free > 0 and gap > 1e-6)"))
            left, sequences = again, sequences - stats["open"] + now
        elif partitions == 1:
            break
    for more in done:
        left = left.unionByName(more)
    return left.select(*names, "sequence_id", "offset")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table as sequences of at most 2048 tokens, one row per piece."""
    return pack(token_pieces(read_landed(spark, folder, "documents", ["doc_id", "text"])))
