"""Finds benchmark items inside training documents.

The test items form an inverted index with BM25 weights; each passage of each document is a
query.  Weights are divided by what an item scores against itself, so a passage that holds a
whole item scores 1 for it, and one threshold serves long and short items.

The index is searched by block-max WAND, for all passages of a run of documents at once:
items stand in small blocks, and each term keeps its largest weight in each block.  Where
the sum of these bounds stays below the threshold, the block is skipped for that passage.
Other blocks are scored exactly, so every item above the threshold is found.  A found item
is a leak if the passage also holds enough of the word sequences of both its question and its
answer.

A passage is twice as long as the longest item and starts every half, so each occurrence
lies whole in one passage.  Texts are read whole; null and empty ones hold nothing.  Case
and punctuation are ignored.  In scripts written without spaces each character is a word.

Items of fewer than ``LEAST_WORDS`` words are too short for a score.  They are found by their
exact word sequence; where question and answer are given apart, the answer must follow the
question no further off than the longest item is long.  Null items and those without a word
are ignored, and repeated items with the same id reported once.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.terms import PUNCTUATION, Words, sequences, shingles, words
from cinelake.sources.landing import read_landed

#: Items in one index, which is sent to every task; more items take more passes.
ITEMS_PER_INDEX = 2048
ITEMS_PER_BLOCK = 8
LEAST_WORDS = 6
#: Share of an item's own score that a passage needs, and of the word triples of question and answer.
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.6

_K1, _B = 1.2, 0.75
_FOUND = "item_id long, score double, question_overlap double, answer_overlap double"


class Short(NamedTuple):
    """An item of few words, by the hashes of its word sequences."""

    item: int  # its number
    parts: list[int]  # question and answer, or the whole
    size: int  # words in the first part


class Statistics(NamedTuple):
    """What weights depend on, over the scored items of all indexes."""

    items: int
    words: int
    longest: int
    terms: np.ndarray  # sorted hashes
    found_in: np.ndarray  # items that hold the term


class Index(NamedTuple):
    item_ids: list[int]  # the scored items, then the short ones
    questions: list[np.ndarray]  # hashes of the words
    answers: list[np.ndarray]
    vocabulary: np.ndarray  # sorted hashes of the items' terms
    maybe: np.ndarray  # whether a term may begin with these 16 bits
    first: np.ndarray  # by term, where its blocks begin in the next two; one more at the end
    block: np.ndarray  # blocks that hold the term
    bound: np.ndarray  # the term's largest weight there
    terms: list[np.ndarray]  # by block, its terms
    weights: list[np.ndarray]  # by block, the weight of its terms in its items
    half: int  # words between the starts of passages
    short: list[Short]
    sequences: dict[int, np.ndarray]  # by number of words, the hashes of the short items' parts


def _parts(items: list[tuple[int, str | None, str]]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The words of questions and answers.

    Where there is no question, the last third of the words, at least three, stands for the
    answer; a short item is not split.
    """
    questions, answers = (_hashes([item[k] for item in items]) for k in (1, 2))
    for i, (_, question, _) in enumerate(items):
        n = len(answers[i])
        if question is None and n >= LEAST_WORDS:
            questions[i], answers[i] = np.split(answers[i], [n - max(3, n // 3)])
    return questions, answers


def add_statistics(total: Statistics | None, items: list[tuple[int, str | None, str]]) -> Statistics:
    """``total`` with ``items`` counted in."""
    whole = [w for w in map(np.concatenate, zip(*_parts(items))) if len(w) >= LEAST_WORDS]
    terms, found_in = np.unique(np.concatenate([*map(np.unique, whole), np.zeros(0, np.uint64)]), return_counts=True)
    sizes = [len(w) for w in whole]
    own = Statistics(len(whole), sum(sizes), max(sizes, default=0), terms, found_in)
    if total is None:
        return own
    terms, at = np.unique(np.concatenate([total.terms, own.terms]), return_inverse=True)
    found_in = np.bincount(at, np.concatenate([total.found_in, own.found_in]), len(terms)).astype(np.int64)
    return Statistics(total.items + own.items, total.words + own.words, max(total.longest, own.longest), terms, found_in)


def build_index(items: list[tuple[int, str | None, str]], total: Statistics) -> Index:
    """An index of (item_id, question, answer); without a question, the answer is the whole item."""
    parts = _parts(items)
    whole = [np.concatenate(pair) for pair in zip(*parts)]
    kept = sorted((i for i, w in enumerate(whole) if len(w) >= LEAST_WORDS), key=lambda i: len(whole[i]))
    few = [i for i, w in enumerate(whole) if 0 < len(w) < LEAST_WORDS]
    short, by_size = [], defaultdict(list)
    for number, i in enumerate(few, len(kept)):
        own = [part[i] for part in parts if len(part[i])]
        keys = [int(sequences(part, len(part))[0]) for part in own]
        short.append(Short(number, keys, len(own[0])))
        for part, key in zip(own, keys):
            by_size[len(part)].append(key)
    ids = [items[i][0] for i in kept + few]
    whole = [whole[i] for i in kept]
    vocabulary = np.unique(np.concatenate([*whole, np.zeros(0, np.uint64)]))
    # Only terms that an item holds are stored: memory grows with the words of the items.
    sizes = np.array([len(w) for w in whole], np.int64)
    held = np.repeat(np.arange(len(kept)), sizes) * len(vocabulary)
    held, counts = np.unique(held + np.searchsorted(vocabulary, np.concatenate([*whole, vocabulary[:0]])), return_counts=True)
    item, term = np.divmod(held, max(len(vocabulary), 1))
    found_in = total.found_in[np.searchsorted(total.terms, vocabulary)]
    rarity = np.log(1 + (total.items - found_in + 0.5) / (found_in + 0.5))
    norm = _K1 * (1 - _B + _B * sizes / max(total.words / max(total.items, 1), 1))
    weights = rarity[term] * counts * (_K1 + 1) / (counts + norm[item])
    weights = (weights / np.bincount(item, weights, len(kept))[item]).astype(np.float32)
    used, blocks = [], []
    for start in range(0, len(kept), ITEMS_PER_BLOCK):
        a, b = np.searchsorted(item, (start, start + ITEMS_PER_BLOCK))
        own, row = np.unique(term[a:b], return_inverse=True)
        used.append(own)
        blocks.append(np.zeros((len(own), min(ITEMS_PER_BLOCK, len(kept) - start)), np.float32))
        blocks[-1][row, item[a:b] - start] = weights[a:b]
    by_term = np.concatenate([*used, np.zeros(0, np.int64)])
    order = np.argsort(by_term, kind="stable")
    maybe = np.zeros(1 << 16, bool)
    maybe[vocabulary >> np.uint64(48)] = True
    return Index(
        ids,
        [parts[0][i] for i in kept],
        [parts[1][i] for i in kept],
        vocabulary,
        maybe,
        np.searchsorted(by_term[order], np.arange(len(vocabulary) + 1)),
        np.repeat(np.arange(len(used)), [len(u) for u in used])[order],
        np.concatenate([*(b.max(axis=1) for b in blocks), np.zeros(0, np.float32)])[order],
        used,
        blocks,
        max(16, total.longest),
        short,
        {size: np.array(keys, np.uint64) for size, keys in by_size.items()},
    )


def _hashes(texts: list[str]) -> list[np.ndarray]:
    return [
        run.hashes[a:b]
        for run in words(pa.array(texts, pa.string()), PUNCTUATION, by_character=True)
        for a, b in zip(run.bounds[:-1], run.bounds[1:])
    ]


def _short_items(run: Words, index: Index) -> Iterator[tuple[int, int]]:
    """Text and item for each short item in a text of the run."""
    places: dict[int, np.ndarray] = {}
    for size, wanted in index.sequences.items():
        found = sequences(run.hashes, size)
        at = np.flatnonzero(np.isin(found, wanted))
        at = at[np.searchsorted(run.bounds, at, "right") == np.searchsorted(run.bounds, at + size - 1, "right")]
        at = at[np.argsort(found[at], kind="stable")]
        keys, starts = np.unique(found[at], return_index=True)
        places.update(zip(keys.tolist(), np.split(at, starts[1:])))
    for item, parts, size in index.short:
        if not all(key in places for key in parts):
            continue
        at = places[parts[0]]
        text = np.searchsorted(run.bounds, at, "right") - 1
        if len(parts) > 1:
            answers = np.append(places[parts[1]], len(run.hashes) + index.half)
            answer = answers[np.searchsorted(answers, at + size)]
            text = text[(answer <= at + size + index.half) & (answer < run.bounds[text + 1])]
        for t in np.unique(text).tolist():
            yield t, item


def search(texts: pa.Array, index: Index) -> Iterator[tuple[int, int, float, float, float]]:
    """Leaks as (number of the text, number of the item, score, question and answer overlap)."""
    if not index.item_ids:
        return
    for run in words(texts, PUNCTUATION, by_character=True):
        for t, i in sorted(_short_items(run, index)):
            yield run.first + t, i, 1.0, 1.0, 1.0
        known = np.flatnonzero(index.maybe[run.hashes >> np.uint64(48)])
        term = np.searchsorted(index.vocabulary, run.hashes[known])
        term[term == len(index.vocabulary)] = 0
        hit = index.vocabulary[term] == run.hashes[known]
        known, term = known[hit], term[hit]
        if not len(known):
            continue
        text = np.searchsorted(run.bounds, known, "right") - 1
        # Half-passages are numbered through the run, with one left empty after each text.
        halves = (np.diff(run.bounds) // index.half) + 2
        first_half = np.cumsum(halves) - halves
        half = first_half[text] + (known - run.bounds[text]) // index.half
        half, term = np.divmod(np.unique(half * len(index.vocabulary) + term), len(index.vocabulary))
        n = index.first[term + 1] - index.first[term]
        at = np.arange(n.sum()) + np.repeat(index.first[term] - np.cumsum(n) + n, n)
        shape = int(halves.sum()) + 1, len(index.terms)
        cell = np.repeat(half * shape[1], n) + index.block[at]
        sums = np.bincount(cell, index.bound[at], shape[0] * shape[1]).reshape(shape)
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for passage, block in np.argwhere(sums[:-1] + sums[1:] >= LEAST_SCORE - 1e-4).tolist():
            a, b = np.searchsorted(half, (passage, passage + 2))
            own = np.unique(term[a:b])
            at = np.minimum(np.searchsorted(index.terms[block], own), len(index.terms[block]) - 1)
            at = at[index.terms[block][at] == own]
            scores = index.weights[block][at].sum(axis=0)
            for k in np.flatnonzero(scores >= LEAST_SCORE - 1e-4).tolist():
                i, t = block * ITEMS_PER_BLOCK + k, int(np.searchsorted(first_half, passage, "right")) - 1
                start = int(run.bounds[t] + (passage - first_half[t]) * index.half)
                end = min(start + 2 * index.half, int(run.bounds[t + 1]))
                q, r = (_share(part[i], run.hashes[start:end]) for part in (index.questions, index.answers))
                if min(q, r) >= LEAST_OVERLAP:
                    found = (float(scores[k]), q, r)
                    best[t, i] = max(found, best.get((t, i), found))
        for (t, i), found in sorted(best.items()):
            yield run.first + t, i, *found


def _share(part: np.ndarray, hashes: np.ndarray) -> float:
    """Share of the word triples of an item's part in a passage; a shorter part is looked for whole."""
    if not len(part):
        return 1.0
    return float(np.isin(shingles(part, 3), shingles(hashes, min(3, len(part)))).mean())


def indexes(items: DataFrame) -> Iterator[Index]:
    """One index for each ``ITEMS_PER_INDEX`` items or so of ``items``, weighted by the statistics of all.

    ``items`` has item_id and either question and answer, or text.
    """
    if {"question", "answer"} <= set(items.columns):
        sides = items.select("item_id", F.coalesce("question", F.lit("")), F.coalesce("answer", F.lit("")))
    else:
        sides = items.where("text is not null").select("item_id", F.lit(None).cast("string"), "text")
    sides = sides.toDF("item_id", "question", "answer").distinct()
    passes = -(-sides.count() // ITEMS_PER_INDEX)

    def parts() -> Iterator[list[tuple[int, str | None, str]]]:
        for k in range(passes):
            own = sides.where(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(passes)) == k)
            yield sorted(map(tuple, own.collect()), key=repr)

    total = functools.reduce(add_statistics, parts(), None)
    for part in parts():
        yield build_index(part, total)


def find_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it: doc_id, item_id, score and overlaps."""
    slim = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for index in indexes(items):

        def rows(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = list(search(batch.column("text"), index))
                text, item, *rest = zip(*leaks) if leaks else ((),) * 5
                columns = [
                    batch.column("doc_id").take(pa.array(text, pa.int64())),
                    pa.array([index.item_ids[i] for i in item], pa.int64()),
                    *(pa.array(c, pa.float64()) for c in rest),
                ]
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
                )

        leaks = slim.mapInArrow(rows, f"doc_id long, {_FOUND}")
        found = leaks if found is None else found.union(leaks)
    if found is None:
        return documents.sparkSession.createDataFrame([], f"doc_id long, {_FOUND}")
    return found


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without the rows that hold a benchmark item; columns and other rows stay."""
    for index in indexes(items):

        def rows(batches: Iterator[pa.RecordBatch], index: Index = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaked = {leak[0] for leak in search(batch.column("text"), index)}
                keep = pa.array([i not in leaked for i in range(batch.num_rows)], pa.bool_())
                yield pc.filter(batch, keep)

        documents = documents.mapInArrow(rows, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    documents = read_landed(spark, folder, "documents", ["doc_id", "text"])
    return find_leaks(documents, read_landed(spark, folder, "benchmark"))
