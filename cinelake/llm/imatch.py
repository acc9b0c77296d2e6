"""I-Match fingerprints: hashes of the terms of a text that are neither common nor rare.

The lexicon holds the terms whose inverse document frequency, counted over all documents,
lies in a band.  Each must be in at least one of ``RAREST`` documents, so the lexicon has at
most ``RAREST`` times as many terms as a document has on average, however many documents
there are; that is what may be sent to every task.

One hash covers all lexicon terms of a text.  Further hashes cover the terms in randomised
parts of the lexicon, of several densities: a sparse part often misses what an edit changed,
so its hash survives.  The likeness of two fingerprints is the share of equal hashes, taken
at the sparsest density that still finds terms for half of its parts.

Equal texts have equal fingerprints; order, case, punctuation and repetition of words do not
matter.  A text without a term of the lexicon is hashed over all its terms, one without any
term (null, empty, only punctuation) over none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.terms import PUNCTUATION, mix, words

#: The band: terms in one of ten to one of a thousand documents.
COMMONEST, RAREST = 10, 1000

_PARTS = 32  # for each density
_DENSITIES = 5  # a quarter of the lexicon, a quarter of that, and so on
_SEEDS = mix(np.arange(1, 1 + _PARTS * _DENSITIES, dtype=np.uint64))
_LIMITS = np.array([1 << (62 - 2 * (k // _PARTS)) for k in range(_PARTS * _DENSITIES)], np.uint64)


def _term_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for run in words(texts, PUNCTUATION):
        for a, b in zip(run.bounds[:-1], run.bounds[1:]):
            yield np.unique(run.hashes[a:b])


def lexicon(documents: DataFrame, commonest: int = COMMONEST, rarest: int = RAREST) -> np.ndarray:
    """Sorted hashes of the terms of all ``documents`` (text) in the band."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([*_term_sets(batch.column("text")), np.zeros(0, np.uint64)])
            terms, counts = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])

    total = documents.count()
    counts = documents.select(F.col("text").cast("string")).mapInArrow(rows, "term long, n long")
    found = counts.groupBy("term").agg(F.sum("n").alias("n"))
    band = found.where((F.col("n") * rarest >= total) & (F.col("n") * commonest <= total)).select("term")
    return np.sort(band.toArrow().column("term").to_numpy().view(np.uint64))


def fingerprint(terms: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Hashes (16 bits, 0 for no term) of a sorted set of terms: the whole lexicon's, then each part's."""
    if len(lexicon) and len(terms):
        at = np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)
        own = terms[lexicon[at] == terms]
        terms = own if len(own) else terms
    out = np.zeros(1 + len(_SEEDS), np.uint16)
    if len(terms):
        drawn = mix(terms[None, :] ^ _SEEDS[:, None])
        sums = np.where(drawn < _LIMITS[:, None], mix(drawn), np.uint64(0)).sum(axis=1)
        sums = np.concatenate([mix(terms).sum(keepdims=True), sums])
        out[:] = np.where(sums > 0, (sums >> np.uint64(48)) % np.uint64(65535) + np.uint64(1), np.uint64(0))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 (nothing in common) to 1 (equal fingerprints)."""
    if np.array_equal(a, b):
        return 1.0
    for k in range(_DENSITIES, 0, -1):
        part = slice(1 + (k - 1) * _PARTS, 1 + k * _PARTS)
        found = (a[part] > 0) | (b[part] > 0)
        if found.sum() * 2 >= _PARTS or k == 1 and found.any():
            return float((a[part] == b[part])[found].mean())
    return 0.0


def with_fingerprints(documents: DataFrame, lexicon: np.ndarray, columns: dict[str, str], like: dict[str, tuple]) -> DataFrame:
    """Replaces text columns by fingerprints.

    ``columns`` maps text columns to the names of their fingerprints, written in hexadecimal;
    ``like`` maps names of new columns to two text columns each, whose likeness they hold.
    All other columns stay.
    """
    rest = [c for c in documents.columns if c not in columns]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = {c: [fingerprint(t, lexicon) for t in _term_sets(batch.column(c))] for c in columns}
            hexed = [pa.array([f.astype(">u2").tobytes().hex() for f in prints[c]], pa.string()) for c in columns]
            near = [pa.array(map(likeness, prints[a], prints[b]), pa.float64()) for a, b in like.values()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), *hexed, *near], [*rest, *columns.values(), *like]
            )

    schema = documents.select(*rest).schema
    for name in columns.values():
        schema = schema.add(name, "string")
    for name in like:
        schema = schema.add(name, "double")
    return documents.mapInArrow(rows, schema)
