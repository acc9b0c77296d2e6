"""How the tokens of two vocabularies lie over each other in the same texts.

Vocabulary A is byte-level, B is a sentence-piece model that puts a space before each text, so
A gets the text with a space in front.  Where a token of A and one of B end at the same byte,
both sequences are cut; between two cuts lies a group.  Two tokens are linked if they share a
byte.  A pair of ids counts the documents that hold it linked, in the whole corpus.

Neither vocabulary has a token that reaches from a word over the space after it, so words are
aligned apart from each other, and each different one once for some megabytes of text.

Null and empty texts have no tokens, and neither have texts that a vocabulary cannot give back
byte for byte.  Such rows hold zeros and an empty digest.  Repeated rows count as documents of
their own.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.tables import Scratch
from cinelake.llm.terms import distinct
from cinelake.llm.tokens import BYTE_CHARACTERS, OTHER_SPACE, SPACE_AFTER_SPACE, default_tokenizer, encoder
from cinelake.sources.landing import read_landed

#: Pairs that a task looks up at once: some 50 MB.  With more of them the texts are read once for each share.
PAIRS_AT_ONCE = 4_000_000
_REMEMBERED = 500_000
_LONGEST_REMEMBERED = 64
#: Texts that are aligned together; a longer text is aligned alone.
_BYTES_AT_ONCE = 1 << 22
_NO_TEXT = 1 << 40
_B_BITS = 20  # a pair of ids is one number: A's above B's

_WORD_END = re.compile(rf"(?<=[^\s{OTHER_SPACE.pattern[1:-1]}]) ")


def default_piece_model() -> str:
    """The sentence-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def first_not_below(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each number in ``short`` the place of the first one in ``long`` that is no smaller.

    Both ascend, and each search begins at its own ``start``: in steps that double until they
    pass the number, and then by halves.
    """
    low, step, some = start.copy(), 1, np.arange(len(short))
    high = np.full(len(short), len(long))
    while len(some):
        probe = low[some] + step
        below = probe < len(long)
        below[below] = long[probe[below]] < short[some[below]]
        high[some[~below]] = np.minimum(probe[~below], len(long))
        some = some[below]
        low[some] += step
        step *= 2
    while (some := np.flatnonzero(low < high)).size:
        middle = (low[some] + high[some]) // 2
        below = long[middle] < short[some]
        low[some[below]] = middle[below] + 1
        high[some[~below]] = middle[~below]
    return low


class Words(NamedTuple):
    """The alignments of different words, each with a space in front."""

    counts: np.ndarray  # per word: A's tokens, B's tokens, groups, links; -1 if the bytes differ
    pairs: np.ndarray  # linked ids, word by word
    text_ends: np.ndarray  # where each word's groups end in ``text``, after a leading 0
    text: bytes


class Alignment:
    """The two tokenizers of a worker, and the words that B encoded lately."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor

        self._a = encoder(a_path, True)
        self._b = SentencePieceProcessor(model_file=b_path)
        byte_level = set(BYTE_CHARACTERS.values())
        a_names = self._a.names()
        # A token that does not stand for bytes gets a length that no text has.
        self._a_bytes = np.array([len(n) if n and byte_level.issuperset(n) else _NO_TEXT for n in a_names], np.int64)
        self._b_bytes = np.array([self._length(i) for i in range(self._b.get_piece_size())], np.int64)
        self._space = [self._b.piece_to_id("▁")]
        self._known: dict[str, bytes] = {}
        # Ids as text, with the sign that follows them inside a group and at the end of their part of it.
        numbers = [f"{i}{sign}" for size, signs in ((len(a_names), ",|"), (len(self._b_bytes), ",;"))
                   for sign in signs for i in range(size)]
        self._numbers = pa.array(numbers, pa.large_string())

    def _length(self, i: int) -> int:
        if self._b.is_unknown(i) or self._b.is_control(i):
            return _NO_TEXT
        return 1 if self._b.is_byte(i) else len(self._b.id_to_piece(i).replace("▁", " ").encode())

    def _encode_a(self, words: list[str]) -> list[bytes]:
        joined = "".join(words)
        if " " not in joined and not OTHER_SPACE.search(joined):
            return self._a.after_space(words)
        spaced = [" " in w or bool(OTHER_SPACE.search(w)) for w in words]
        plain = iter(self._a.after_space([w for w, s in zip(words, spaced) if not s]))
        others = iter(self._a([" " + w for w, s in zip(words, spaced) if s]))
        return [next(others if s else plain) for s in spaced]

    def _encode_b(self, words: list[str]) -> list[bytes]:
        out = list(map(self._known.get, words))
        new = [i for i, ids in enumerate(out) if ids is None]
        if len(self._known) > _REMEMBERED:
            self._known = {}
        for i, ids in zip(new, self._b.encode([words[i] for i in new], num_threads=1)):
            out[i] = array("I", ids if words[i] else self._space).tobytes()
            if len(words[i]) <= _LONGEST_REMEMBERED:
                self._known[words[i]] = out[i]
        return out

    def words(self, words: list[str]) -> Words:
        """Aligns all words at once: their tokens lie one after the other, as in one text."""
        a_ids, b_ids = self._encode_a(words), self._encode_b(words)
        size = np.array([len(w.encode()) + 1 for w in words], np.int64)
        tokens = np.array([[len(x) // 4 for x in ids] for ids in (a_ids, b_ids)], np.int64).reshape(2, -1)
        flat = [np.frombuffer(b"".join(ids), "<u4").astype(np.int64) for ids in (a_ids, b_ids)]
        lengths = [self._a_bytes[flat[0]], self._b_bytes[flat[1]]]
        whole = np.ones(len(words), bool)
        for number, length in zip(tokens, lengths):
            sums = np.concatenate([[0], np.cumsum(length)])
            ends = np.cumsum(number)
            whole &= sums[ends] - sums[ends - number] == size
        a, b = (ids[np.repeat(whole, number)] for ids, number in zip(flat, tokens))
        n_a, n_b = np.where(whole, tokens, 0)
        a_ends, b_ends = np.cumsum(self._a_bytes[a]), np.cumsum(self._b_bytes[b])
        a_word = np.repeat(np.arange(len(words)), n_a)

        # How many ends of B lie at or before each end of A, found from the shorter list.
        common = np.zeros(len(a), bool)
        if len(a) <= len(b):
            at = first_not_below(a_ends, b_ends, (np.cumsum(n_b) - n_b)[a_word])
            common = b_ends[at] == a_ends
            up_to = at + common
        else:
            at = first_not_below(b_ends, a_ends, np.repeat(np.cumsum(n_a) - n_a, n_b))
            common[at[a_ends[at] == b_ends]] = True
            up_to = np.cumsum(np.bincount(at, minlength=len(a)))
        first = np.concatenate([[0], up_to[:-1]]) if len(a) else up_to
        links = up_to - common - first + 1
        place = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
        pairs = np.repeat(a, links) << _B_BITS | b[np.repeat(first, links) + place]

        # The groups as text: A's part of each, then B's.
        a_last, b_last = np.flatnonzero(common), up_to[common] - 1
        in_groups = np.diff(b_last, prepend=-1)
        group = np.concatenate([[0], np.cumsum(common)[:-1]]) if len(a) else up_to
        b_at = np.arange(len(b)) + np.repeat(a_last + 1, in_groups)
        a_at = np.arange(len(a)) + np.concatenate([[0], b_last + 1])[group]
        b_end = np.zeros(len(b), bool)
        b_end[b_last] = True
        shown = np.zeros(len(a) + len(b), np.int64)
        shown[a_at] = a + common * len(self._a_bytes)
        shown[b_at] = b + b_end * len(self._b_bytes) + 2 * len(self._a_bytes)
        text = self._numbers.take(pa.array(shown))
        ends = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1)
        per_word = [np.bincount(a_word, x, len(words)).astype(np.int64) for x in (common, links)]
        counts = np.where(whole, np.array([n_a, n_b, *per_word]), -1).T
        text_ends = np.concatenate([[0], ends[np.cumsum(n_a + n_b)]])
        return Words(counts, pairs, text_ends, text.buffers()[2].to_pybytes() if len(text) else b"")


@functools.lru_cache(maxsize=1)
def _alignment(a_path: str, b_path: str) -> Alignment:
    return Alignment(a_path, b_path)


def _cut(texts: list[str | None]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts, the text that each run of words belongs to, and where the runs begin and end."""
    plain, others, ends = [], [], []
    for i, text in enumerate(texts):
        if text and text[0] != " " and not SPACE_AFTER_SPACE.search(text) and not OTHER_SPACE.search(text):
            plain.append(i)
    parts = pc.split_pattern(pa.array([texts[i] for i in plain], pa.large_string()), " ")
    words, bounds = parts.flatten(), parts.offsets.to_numpy()
    owner = plain + [i for i in sorted(set(range(len(texts))).difference(plain)) if texts[i]]
    for i in owner[len(plain) :]:
        others += _WORD_END.split(texts[i])
        ends.append(len(words) + len(others))
    return (
        pa.concat_arrays([words, pa.array(others, pa.large_string())]), np.array(owner, np.int64),
        np.concatenate([bounds, np.array(ends, np.int64)]).astype(np.int64),
    )


class Aligned:
    """The alignments of some texts: one of each different word, and the words of each text."""

    def __init__(self, alignment: Alignment, texts: list[str | None]):
        words, self.owner, self.bounds = _cut(texts)
        coded = words.dictionary_encode()
        self.counts, self.pairs, text_ends, text = alignment.words(coded.dictionary.to_pylist())
        self.word = coded.indices.to_numpy()
        self.groups = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self.counts), [None, pa.py_buffer(text_ends.astype(np.int64)), pa.py_buffer(text)])
        self.pair_ends = np.concatenate([[0], np.cumsum(np.maximum(self.counts[:, 3], 0))])
        # A text is whole if none of its words lost a byte.
        self.whole = self.per_text((self.counts[:, 0] < 0).astype(np.int64)) == 0

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of a number per word over each text."""
        sums = np.concatenate([[0], np.cumsum(values[self.word])])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Sums of a number per pair over each different word."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.pair_ends[1:]] - sums[self.pair_ends[:-1]]

    def pair_documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Each linked pair and the number of texts that hold it."""
        text = np.repeat(np.arange(len(self.owner)), np.diff(self.bounds))
        some = self.whole[text]
        # Each word once per text, then each pair once per text.
        held = distinct(text[some] * len(self.counts) + self.word[some])
        text, word = np.divmod(held, max(len(self.counts), 1))
        number = self.counts[word, 3]  # words of whole texts have no -1
        places = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        pairs, pair = np.unique(self.pairs, return_inverse=True)
        pair = pair[np.repeat(self.pair_ends[word], number) + places]
        once = distinct(np.repeat(text, number) * len(pairs) + pair)
        counts = np.bincount(once % max(len(pairs), 1), minlength=len(pairs))
        return pairs[counts > 0], counts[counts > 0]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, at = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    return pairs, np.bincount(at, np.concatenate([n for _, n in parts]), len(pairs)).astype(np.int64)


def pair_counts(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """a, b and documents: how many rows of ``documents`` (text) hold the two ids linked."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, parts = _alignment(a_path, b_path), []

        def batch() -> pa.RecordBatch:
            pairs, counts = _merged(parts)
            columns = [pairs >> _B_BITS, pairs & ((1 << _B_BITS) - 1), counts]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "documents"])

        for texts in _some(batches):
            parts.append(Aligned(own, texts.column("text").to_pylist()).pair_documents())
            if sum(len(p) for p, _ in parts) > PAIRS_AT_ONCE:
                yield batch()
                parts.clear()
        if parts:
            yield batch()

    partial = documents.select(F.col("text").cast("string")).mapInArrow(rows, "a long, b long, documents long")
    return partial.groupBy("a", "b").agg(F.sum("documents").alias("documents"))


def _some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts have a few megabytes together."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy().astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + _BYTES_AT_ONCE, "right")))
            yield batch.slice(at, end - at)
            at = end


_RESULT = (
    "doc_id long, text string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
    "groups_sha256 string"
)


def _scored(documents: DataFrame, a_path: str, b_path: str, counts: pa.Table) -> DataFrame:
    """Adds what the pairs in ``counts`` give to n_best and count_sum; other pairs give nothing."""
    pair = np.left_shift(counts["a"].to_numpy(), _B_BITS) | counts["b"].to_numpy()
    order = np.argsort(pair)
    pair, number = pair[order], counts["documents"].to_numpy()[order]
    a = pair >> _B_BITS
    first = np.flatnonzero(np.diff(a, prepend=-1))
    highest = np.maximum.reduceat(number, first) if len(first) else number
    best = number == np.repeat(highest, np.diff(first, append=len(a)))
    shared = documents.sparkSession.sparkContext.broadcast((pair, number, best))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (pair, number, best) = _alignment(a_path, b_path), shared.value
        for some in _some(batches):
            aligned = Aligned(own, some.column("text").to_pylist())
            at = np.minimum(np.searchsorted(pair, aligned.pairs), max(len(pair) - 1, 0))
            hit = pair[at] == aligned.pairs if len(pair) else np.zeros(len(at), bool)
            values = [*aligned.counts.T]
            for known in (best, number):
                values.append(aligned.per_word(np.where(hit, known[at], 0) if len(pair) else hit.astype(np.int64)))
            columns = np.zeros((6, some.num_rows), np.int64)
            for column, value in zip(columns, values):
                column[aligned.owner] = np.where(aligned.whole, aligned.per_text(value), 0)
            for k, name in ((4, "n_best"), (5, "count_sum")):
                columns[k] += some.column(name).to_numpy()
            digests = [""] * some.num_rows
            groups = aligned.groups.take(pa.array(aligned.word))
            ends, data = np.frombuffer(groups.buffers()[1], np.int64, len(groups) + 1), groups.buffers()[2]
            bytes_at = ends[aligned.bounds].tolist()
            for i, whole, start, end in zip(aligned.owner.tolist(), aligned.whole, bytes_at, bytes_at[1:]):
                if whole:
                    digests[i] = hashlib.sha256(data[start : end - 1]).hexdigest()
            yield pa.RecordBatch.from_arrays(
                [some.column("doc_id"), some.column("text"), *map(pa.array, columns), pa.array(digests)],
                ["doc_id", "text", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return documents.mapInArrow(rows, _RESULT)


def align(documents: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): tokens, groups and links, and what their pairs count.

    ``n_best`` links have a pair that no other of the same id in A beats.  ``groups_sha256`` is
    the digest of the groups, as ``a1,a2|b1;a3|b2,b3`` in decimal ids.
    """
    a_path, b_path = a_path or default_tokenizer(), b_path or default_piece_model()
    counts = Scratch(documents.sparkSession, "alignment").save(pair_counts(documents, a_path, b_path), "pairs")
    # Shares of A's ids whose pairs fit into a task; usually there is one.
    shares = max(1, -(-counts.count() // PAIRS_AT_ONCE))
    zero = F.lit(0).cast("long")
    scored = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), zero.alias("n_best"), zero.alias("count_sum")
    )
    for share in range(shares):
        scored = _scored(scored, a_path, b_path, counts.where(F.col("a") % shares == share).toArrow())
    return scored.drop("text")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table in both vocabularies, one row per document."""
    return align(read_landed(spark, folder, "documents", ["doc_id", "text"]))
