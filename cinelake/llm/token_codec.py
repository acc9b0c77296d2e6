"""A range coder for token ids that mixes predictions of three orders.

The stream is cut into blocks.  Each block starts from an empty model, so blocks are coded
and decoded independently, and many at once: one numpy step advances every block by one id.

The coding range of an id is a mixture of

* order 0: how often each id occurred in the block so far (counted anew at fixed points),
* order 1 and 2: the id that last followed the previous one or two ids.

The weight of a prediction is learned in the block from how often predictions with the same
record (new, right once, right more often) came true.  Encoder and decoder share the model.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_TOKENS = 8192
#: Blocks that are coded together; each holds a table of the whole vocabulary (some 200 KB).
LANES = 512

_TOTAL_BITS = 28  # shares of the coding range
_MOST = 60_000  # largest weight of a prediction, of 2^16; leaves every id a share
_COUNT = 32  # what an occurrence adds to an id's order-0 share of 1
_RECOUNT = (64, 256, 1024, 4096)
_SLOTS = 1 << 11
_U = np.uint64
_WORD = _U(32)
_LOW_WORD = _U(0xFFFFFFFF)


class _Model:
    """The state of all blocks; every method works on the first ``k``, those not yet ended."""

    def __init__(self, lanes: int, vocabulary: int, most: int):
        self.vocabulary = vocabulary
        self.row = np.arange(lanes, dtype=np.int64)
        self.below = np.tile(np.arange(vocabulary + 1, dtype=np.uint32), (lanes, 1))
        self.flat = self.below.reshape(-1)
        self.first = self.row * (vocabulary + 1)
        self.occurrences = vocabulary
        self.seen = np.zeros((lanes, most), np.uint16 if vocabulary <= 1 << 16 else np.uint32)
        self.guess = [np.full(lanes * _SLOTS, -1, np.int32) for _ in (1, 2)]
        self.record = [np.zeros(lanes * _SLOTS, np.uint8) for _ in (1, 2)]
        weights = np.tile(np.array([0, 8_000, 25_000, 45_000], np.int64), (lanes, 1))
        self.weight = [weights.reshape(-1).copy(), weights.reshape(-1).copy()]
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)

    def predict(self, t: int, k: int) -> None:
        if t in _RECOUNT:
            for row in range(k):
                counts = np.bincount(self.seen[row, :t], minlength=self.vocabulary)
                np.cumsum(counts * _COUNT + 1, out=self.below[row, 1:], dtype=np.uint32)
            self.occurrences = self.vocabulary + _COUNT * t
        row, last = self.row[:k], self.last[:k]
        base = row * _SLOTS
        self.slot = [
            base + ((last * 40503) >> 4) % _SLOTS,
            base + ((last * 40503 + self.before[:k] * 30011) >> 4) % _SLOTS,
        ]
        self.id = [self.guess[o][self.slot[o]].astype(np.int64) for o in (0, 1)]
        self.known = [self.record[o][self.slot[o]] for o in (0, 1)]
        self.cell = [row * 4 + self.known[o] for o in (0, 1)]
        w1, w2 = (self.weight[o][self.cell[o]] for o in (0, 1))
        second = w2 << (_TOTAL_BITS - 16)
        rest = (1 << _TOTAL_BITS) - second
        first = (rest >> 16) * w1
        self.unit = (rest - first) // self.occurrences
        self.share = [first, second]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id in the mixture."""
        at = self.first[: len(ids)] + ids
        low = self.flat[at].astype(np.int64)
        start, width = low * self.unit, (self.flat[at + 1] - low) * self.unit
        for guess, share in zip(self.id, self.share):
            start += share * (guess < ids)
            width += share * (guess == ids)
        return start, width

    def find(self, target: np.ndarray) -> np.ndarray:
        """The id whose interval holds each target."""
        out = np.full(len(target), -1, np.int64)
        rest = target.copy()
        for guess, share in zip(self.id, self.share):
            some = np.maximum(guess, 0)
            start, width = self.interval(some)
            over = target - start
            out = np.where((over >= 0) & (over < width) & (guess >= 0), guess, out)
            rest -= share * (over >= width)
        left = np.flatnonzero(out < 0)
        if len(left):
            count = rest[left] // self.unit[left]
            first = self.first[left]
            found = np.zeros(len(left), np.int64)
            step = 1 << (self.vocabulary.bit_length() - 1)
            while step:
                after = np.minimum(found + step, self.vocabulary)
                found = np.where(self.flat[first + after] <= count, after, found)
                step >>= 1
            out[left] = found
        return out

    def update(self, t: int, ids: np.ndarray) -> None:
        k = len(ids)
        self.seen[:k, t] = ids
        for o in (0, 1):
            hit = self.id[o] == ids
            cell, weight = self.cell[o], self.weight[o]
            old = weight[cell]
            weight[cell] = np.where(self.known[o] > 0, old + ((hit * _MOST - old) >> 5), 0)
            self.guess[o][self.slot[o]] = ids
            self.record[o][self.slot[o]] = np.where(hit, np.minimum(self.known[o] + 1, 3), 1)
        self.before[:k] = self.last[:k]
        self.last[:k] = ids


def _narrow(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Blocks whose next 32 bits are settled; a range across a boundary keeps its lower part."""
    ready = np.flatnonzero(width <= _LOW_WORD)
    if len(ready):
        at, size = low[ready], width[ready]
        across = (at >> _WORD) != ((at + size - _U(1)) >> _WORD)
        width[ready] = np.where(across, _LOW_WORD - (at & _LOW_WORD) + _U(1), size)
    return ready


def _counts_over(lengths: np.ndarray) -> list[int]:
    """For each step the number of blocks (longest first) that are longer."""
    return np.searchsorted(-lengths, -np.arange(lengths[0]), "left").tolist() if len(lengths) else []


def encode_blocks(blocks: list[np.ndarray], vocabulary: int) -> list[bytes]:
    """Each block of ids below ``vocabulary`` as bytes."""
    out: list[bytes] = [b""] * len(blocks)
    order = sorted(range(len(blocks)), key=lambda i: -len(blocks[i]))
    for at in range(0, len(order), LANES):
        own = order[at : at + LANES]
        lengths = np.array([len(blocks[i]) for i in own])
        most, lanes = int(lengths[0]), len(own)
        ids = np.zeros((most, lanes), np.int64)
        for lane, i in enumerate(own):
            ids[: lengths[lane], lane] = blocks[i]
        model = _Model(lanes, vocabulary, most)
        low, width = np.zeros(lanes, _U), np.full(lanes, ~_U(0), _U)
        words, number = np.zeros((lanes, most + 1), "<u4"), np.zeros(lanes, np.int64)
        for t, k in enumerate(_counts_over(lengths)):
            now = ids[t, :k]
            model.predict(t, k)
            start, size = model.interval(now)
            unit = width[:k] >> _U(_TOTAL_BITS)
            low[:k] += unit * start.astype(_U)
            width[:k] = unit * size.astype(_U)
            ready = _narrow(low[:k], width[:k])
            if len(ready):
                words[ready, number[ready]] = low[ready] >> _WORD
                number[ready] += 1
                low[ready] <<= _WORD
                width[ready] <<= _WORD
            model.update(t, now)
        # One word is enough to end: the range holds a number whose lower word is zero.
        words[np.arange(lanes), number] = (low + _LOW_WORD) >> _WORD
        for lane, i in enumerate(own):
            out[i] = words[lane, : number[lane] + 1].tobytes() if lengths[lane] else b""
    return out


def decode_blocks(data: list[bytes], lengths: list[int], vocabulary: int) -> list[np.ndarray]:
    """The ids of each block; the inverse of ``encode_blocks``."""
    out: list[np.ndarray] = [np.zeros(0, "<u4")] * len(data)
    order = sorted(range(len(data)), key=lambda i: -lengths[i])
    for at in range(0, len(order), LANES):
        own = order[at : at + LANES]
        sizes = np.array([lengths[i] for i in own])
        most, lanes = int(sizes[0]), len(own)
        words = np.zeros((lanes, max(len(data[i]) for i in own) // 4 + 2), _U)
        for lane, i in enumerate(own):
            words[lane, : len(data[i]) // 4] = np.frombuffer(data[i], "<u4")
        ids = np.zeros((most, lanes), "<u4")
        model = _Model(lanes, vocabulary, most)
        low, width = np.zeros(lanes, _U), np.full(lanes, ~_U(0), _U)
        code, number = (words[:, 0] << _WORD) | words[:, 1], np.full(lanes, 2)
        for t, k in enumerate(_counts_over(sizes)):
            model.predict(t, k)
            unit = width[:k] >> _U(_TOTAL_BITS)
            now = model.find(((code[:k] - low[:k]) // unit).astype(np.int64))
            start, size = model.interval(now)
            low[:k] += unit * start.astype(_U)
            width[:k] = unit * size.astype(_U)
            ready = _narrow(low[:k], width[:k])
            if len(ready):
                code[ready] = (code[ready] << _WORD) | words[ready, np.minimum(number[ready], words.shape[1] - 1)]
                number[ready] += 1
                low[ready] <<= _WORD
                width[ready] <<= _WORD
            ids[t, :k] = now
            model.update(t, now)
        for lane, i in enumerate(own):
            out[i] = np.ascontiguousarray(ids[: sizes[lane], lane])
    return out


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes())
