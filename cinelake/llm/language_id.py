"""Language identification: sparse multinomial logistic regression on character n-grams.

A text is a TF-IDF vector of its hashed character 1- to 3-grams.  Document frequencies come
from every document that may be learned from.  The weights are fitted by follow the
regularised leader with L1 and L2 penalties, on about ``SAMPLE_PER_LANGUAGE`` labelled
documents of each language; then one temperature, fitted on a fifth of that sample left out
before, makes the probabilities match how often they are right.

A text that is null or has no letter is ``und`` with score 0; so is every text when no
document has a label.  Equal texts get equal answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources.landing import read_landed

SAMPLE_PER_LANGUAGE = 800
LEAST_SCORE = 0.35
UNKNOWN = "und"

_BITS = 15
_FEATURES = 1 << _BITS
_MULTIPLIERS = (2654435761, 2246822519, 3266489917)


class Model(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # by feature and language
    temperature: float


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed 1-, 2- and 3-gram occurs in the whole text, letter case ignored."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    counts, gram = np.zeros(_FEATURES, np.int64), np.zeros(len(codes), np.uint32)
    for n, multiplier in enumerate(_MULTIPLIERS):
        if n >= len(codes):
            break
        gram = (gram[: len(codes) - n] + codes[n:] + np.uint32(n)) * np.uint32(multiplier)
        counts += np.bincount(gram >> np.uint32(32 - _BITS), minlength=_FEATURES)
    return counts


def _vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text and their weights, of length 1 together."""
    counts = ngram_counts(text)
    at = np.flatnonzero(counts)
    weights = np.log1p(counts[at]) * idf[at]
    return at.astype(np.uint16), (weights / max(float(np.sqrt(weights @ weights)), 1e-12)).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def document_frequencies(documents: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and of those with each feature."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(_FEATURES, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                if text.is_valid:
                    found += ngram_counts(text.as_py()) > 0
                    total += 1
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *some], pa.int32()), pa.array([total, *found[some]], pa.int64())], ["feature", "n"]
        )

    counts = documents.select(F.col("text").cast("string")).mapInArrow(rows, "feature int, n long")
    out = np.zeros(_FEATURES + 1, np.int64)
    for feature, n in counts.groupBy("feature").agg(F.sum("n")).collect():  # a row for each feature
        out[feature] = n
    return int(out[-1]), out[:-1]


def fit_weights(
    vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
    rate: float = 1.0, l1: float = 2e-4, l2: float = 1e-3, passes: int = 3,
) -> np.ndarray:
    """Follow the (proximally) regularised leader, one document at a time."""
    z = np.zeros((_FEATURES, classes), np.float32)
    squares = np.zeros_like(z)
    order = np.random.default_rng(0)

    def leader(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[at])) / rate + l2)

    for _ in range(passes):
        for i in order.permutation(len(vectors)):
            at, x = vectors[i]
            w = leader(at)
            error = _softmax(x @ w)
            error[labels[i]] -= 1
            gradient = x[:, None] * error
            more = squares[at] + gradient**2
            z[at] += gradient - (np.sqrt(more) - np.sqrt(squares[at])) / rate * w
            squares[at] = more
    return leader(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.1, 10, 80)
    right = [np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmax(right))])


def fit(documents: DataFrame) -> Model:
    """A model of the languages named in ``lang``, learned from ``documents`` (doc_id, text, lang)."""
    total, found_in = document_frequencies(documents)
    idf = np.log((1 + total) / (1 + found_in)).astype(np.float32) + 1
    labelled = documents.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return Model([], idf, np.zeros((_FEATURES, 0), np.float32), 1.0)
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, SAMPLE_PER_LANGUAGE / n)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    sample = sorted(map(tuple, labelled.where(draw < share).select("text", "lang").collect()))
    np.random.default_rng(1).shuffle(sample)
    vectors = [_vector(text, idf) for text, _ in sample]
    labels = np.array([languages.index(lang) for _, lang in sample], np.int64)
    left_out = np.arange(len(sample)) % 5 == 4
    weights = fit_weights([v for v, out in zip(vectors, left_out) if not out], labels[~left_out], len(languages))
    logits = [x @ weights[at] for (at, x), out in zip(vectors, left_out) if out]
    logits = np.reshape(logits, (-1, len(languages)))
    return Model(languages, idf, weights, fit_temperature(logits, labels[left_out]))


def predict(texts: pa.Array, model: Model) -> Iterator[tuple[str, float]]:
    """Language and score of each text."""
    for text in texts:
        text = text.as_py()
        if not model.languages or not _has_letter(text):
            yield UNKNOWN, 0.0
            continue
        at, x = _vector(text, model.idf)
        chances = _softmax(x @ model.weights[at] / model.temperature)
        best = int(chances.argmax())
        yield model.languages[best], min(1.0, float(chances[best]))


def predict_languages(documents: DataFrame, model: Model, *keep: str | Column) -> DataFrame:
    """The columns ``keep`` of each document with lang_pred and score."""
    slim = documents.select(*keep, F.col("text").cast("string").alias("_text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(predict(batch.column("_text"), model))
            columns = [c for c, name in zip(batch.columns, batch.schema.names) if name != "_text"]
            columns += [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            names = [n for n in batch.schema.names if n != "_text"]
            yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "score"])

    schema = slim.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    return slim.mapInArrow(rows, schema)


def with_known_language(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` without texts that have no letter or fit no language; all columns stay."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model.languages:
                keep = [score >= LEAST_SCORE for _, score in predict(batch.column("text"), model)]
            else:
                keep = [_has_letter(text.as_py()) for text in batch.column("text")]
            yield pc.filter(batch, pa.array(keep, pa.bool_()))

    return documents.mapInArrow(rows, documents.schema)


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document, with a fifth of the documents held out of learning.

    A document is held out if the checksum of its id is divisible by five, or it has no id.
    """
    documents = read_landed(spark, folder, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = fit(documents.where(~held_out))
    return predict_languages(documents, model, "doc_id", held_out.alias("held_out"))
