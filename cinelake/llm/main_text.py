"""The main text of web pages by a linear-chain conditional random field.

A page is a chain of leaf blocks, each either main text or not.  Features of a block are the
tags and names of its ancestors and the look of its text.  Weights are trained on labelled
pages by the likelihood of their labels; Viterbi's algorithm finds the likeliest labels of
a new page, so a short paragraph inside an article is judged with its neighbours.

Blocks are kept whole, in page order, joined by an empty line.  Null and empty pages, and
pages without main text, give an empty text.  Nothing is cut off or left out by length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.html_blocks import Ancestors, Block, leaf_blocks
from cinelake.llm.labelled_pages import labelled_pages
from cinelake.sources.landing import read_landed

class Model(NamedTuple):
    weights: dict[str, tuple[float, float]]  # by feature, for "not main" and "main"
    moves: np.ndarray  # from label to label
    first: np.ndarray


@functools.lru_cache(maxsize=20_000)
def _ancestor_features(ancestors: Ancestors) -> tuple[str, ...]:
    found = [f"in {tag}" for tag in ancestors.tags] + [f"for {purpose}" for purpose in ancestors.purposes]
    return *sorted(found), f"nearest {ancestors.nearest}", f"leaf {ancestors.leaf}"


def features(block: Block) -> tuple[str, ...]:
    text, size = block.text, len(block.text)
    links = 4 * block.link_chars // max(size, 1)
    return (
        "any",
        *_ancestor_features(block.ancestors),
        f"size {min(size.bit_length(), 10)}",
        f"links {min(links, 4)}",
        "sentence" if text[-1] in ".!?…:;\"”»)" else "no sentence",
        "commas" if "," in text else "no comma",
    )


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


def train(pages: list[str], passes: int = 12, rate: float = 0.3, shrink: float = 1e-3) -> Model:
    """Fits the field to pages whose main text is marked with the label attribute."""
    chains = [(b, [features(x) for x in b]) for b in map(leaf_blocks, pages) if b]
    names = {name: i for i, name in enumerate(sorted({f for _, fs in chains for x in fs for f in x}))}
    data = []
    for blocks, found in chains:
        x = np.zeros((len(blocks), len(names)))
        for row, own in zip(x, found):
            row[[names[f] for f in own]] = 1
        data.append((x, np.array([int(b.is_main) for b in blocks])))
    params = [np.zeros((len(names), 2)), np.zeros((2, 2)), np.zeros(2)]
    squares = [np.full_like(p, 1e-6) for p in params]
    draw = np.random.default_rng(0)
    for _ in range(passes):
        for i in draw.permutation(len(data)):
            x, y = data[i]
            for p, s, g in zip(params, squares, _gradient(x, y, *params)):
                g = g - shrink * p
                s += g * g
                p += rate * g / np.sqrt(s)
    weights, moves, first = params
    return Model({name: tuple(weights[i].tolist()) for name, i in names.items()}, moves, first)


def _gradient(x: np.ndarray, y: np.ndarray, weights: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple:
    """Of the log-likelihood of labels ``y``: what is there less what the model expects."""
    n, scores = len(y), x @ weights
    forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
    forward[0] = first + scores[0]
    for t in range(1, n):
        forward[t] = _log_sum(forward[t - 1][:, None] + moves, 0) + scores[t]
    for t in range(n - 2, -1, -1):
        backward[t] = _log_sum(moves + scores[t + 1] + backward[t + 1], 1)
    total = _log_sum(forward[-1], 0)
    chance = np.exp(forward + backward - total)
    pairs = np.exp(forward[:-1, :, None] + moves + (scores[1:] + backward[1:])[:, None, :] - total).sum(axis=0)
    there = np.eye(2)[y]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:-1], y[1:]), 1)
    return x.T @ (there - chance), seen - pairs, there[0] - chance[0]


def decode(blocks: list[Block], model: Model) -> list[bool]:
    """Whether each block is main text, by the likeliest chain of labels."""
    (m00, m01), (m10, m11) = model.moves.tolist()
    a, b = model.first.tolist()
    came: list[tuple[bool, bool]] = []
    for k, block in enumerate(blocks):
        if k:
            from_main = (a + m00 < b + m10, a + m01 < b + m11)
            a, b = max(a + m00, b + m10), max(a + m01, b + m11)
            came.append(from_main)
        for name in features(block):
            off, on = model.weights.get(name, (0.0, 0.0))
            a += off
            b += on
    labels = [b > a]
    for from_main in reversed(came):
        labels.append(from_main[labels[-1]])
    return labels[::-1]


def main_text(html: str | None, model: Model) -> str:
    blocks = leaf_blocks(html)
    return "\n\n".join(b.text for b, main in zip(blocks, decode(blocks, model)) if main) if blocks else ""


def extract_main_text(pages: DataFrame, model: Model) -> DataFrame:
    """Per page (page_id, url, html) its main ``text`` and the text's length in code points, ``n_chars``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = [main_text(html.as_py(), model) for html in some.column("html")]
                columns = [some.column("page_id"), some.column("url"), pa.array(texts, pa.string()),
                           pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    slim = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return slim.mapInArrow(rows, "page_id long, url string, text string, n_chars long")


def text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the pages table, by a model trained on the built-in labelled layouts."""
    return extract_main_text(read_landed(spark, folder, "pages"), train(labelled_pages()))
