"""Hashes of the words of many texts at once, with numpy over Arrow's text buffers.

A word's hash is a polynomial over its bytes, taken from running sums of the whole
buffer, so the cost is a few passes over the bytes and no Python per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in runs of about so many bytes, which bounds memory; a longer text is a run of its own.
RUN_BYTES = 1 << 19
#: So many texts at most are copied at once to be worked on.
_RUN_TEXTS = 500

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]

#: Bytes between words: ASCII white space, or everything in ASCII but letters and digits.
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Characters by their first code point: of a script written without spaces (each is a word), between words, or other.
_KINDS = [(0, ""), (0x0E00, "word"), (0x10A0, ""), (0x1780, "word"), (0x1800, ""), (0x2E80, "word"), (0x3000, "between"),
          (0x3040, "word"), (0x3130, ""), (0x3190, "word"), (0xA000, ""), (0xF900, "word"), (0xFB00, ""),
          (0xFF01, "between"), (0xFF10, ""), (0xFF1A, "between"), (0xFF21, ""), (0xFF3B, "between"), (0xFF41, ""),
          (0xFF5B, "between"), (0xFF66, "word"), (0xFFA0, ""), (0x20000, "word"), (0x32400, "")]
_KIND_STARTS = np.array([k for k, _ in _KINDS])
_ALONE, _BETWEEN = (np.array([name == own for _, name in _KINDS]) for own in ("word", "between"))

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Words(NamedTuple):
    """The words of a run of texts in order."""

    first: int  # index of the run's first text
    bounds: np.ndarray  # text i of the run has the words bounds[i] to bounds[i + 1]
    hashes: np.ndarray  # uint64, A-Z as a-z


def words(texts: pa.Array, between: np.ndarray = SPACE, by_character: bool = False) -> Iterator[Words]:
    """The words of ``texts`` (strings, null as empty), run by run.

    With ``by_character`` each character of a script written without spaces (Chinese, Japanese,
    Thai and the like) is a word, and the punctuation of these scripts stands between words.
    """
    for first in range(0, len(texts), _RUN_TEXTS):
        some = texts.slice(first, _RUN_TEXTS).cast(pa.large_string()).fill_null("")
        n = len(some)
        offsets = np.frombuffer(some.buffers()[1], np.int64, n + 1, some.offset * 8)
        data = np.frombuffer(some.buffers()[2] or b"", np.uint8)
        at = 0
        while at < n:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + RUN_BYTES, "right")) - 1)
            yield _run(first + at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at], between, by_character)
            at = end


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the characters that are words, and the bytes of those between words, in UTF-8."""
    at = np.flatnonzero(data >= 0xE0)
    long = data[at] >= 0xF0
    code = data[at].astype(np.int64) & np.where(long, 7, 15)
    for k in (1, 2):
        code = code << 6 | data[at + k] & 63
    code[long] = code[long] << 6 | data[at[long] + 3] & 63
    kind = np.searchsorted(_KIND_STARTS, code, "right") - 1
    alone, between = _ALONE[kind], at[_BETWEEN[kind]]
    return np.concatenate([at[alone], at[alone] + 3 + long[alone]]), np.concatenate([between, between + 1, between + 2])


def _run(first: int, data: np.ndarray, offsets: np.ndarray, between: np.ndarray, by_character: bool) -> Words:
    size = len(data)
    inside, edges = ~between[data], offsets
    if by_character:
        cuts, outside = _unspaced(data)
        inside[outside] = False
        edges = np.concatenate([offsets, cuts])
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = edges[(edges > 0) & (edges < size)]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    power, inverse = _power(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_VALUE[data] * power[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(first, np.searchsorted(starts, offsets), hashes)


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The different ``numbers`` in ascending order; ``np.unique`` hashes them first, which takes many times as long."""
    numbers = np.sort(numbers)
    return numbers[np.concatenate([[True], numbers[1:] != numbers[:-1]])] if len(numbers) else numbers


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words that start at each word, in order."""
    with np.errstate(over="ignore"):
        out = np.full(max(len(hashes) - n + 1, 0), n, np.uint64)
        for k in range(n):
            out = mix(out * np.uint64(_BASE) + hashes[k : k + len(out)])
    return out


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words of one text; a shorter text is one run."""
    return distinct(sequences(hashes, min(n, len(hashes)))) if len(hashes) else hashes
