"""Token ids of whole texts, with a cache of the ids of words.

A byte-level tokenizer never lets a token reach from a character that is not white
space over the white space after it.  So a text may be cut there, and the ids of the
pieces, one after the other, are the ids of the text.  Most pieces recur, and a worker
remembers those it met lately.  Pieces of plain words, numbers and signs are cut further,
as the tokenizer itself does before it merges, so that a word is remembered with any sign
after it.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space with the run of other characters after it, or what is left at the end.
_PIECE = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
#: Other characters that may count as white space; texts with one are encoded in one go.
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0 ᠎ -​    　﻿]")
#: White space before a space: elsewhere each space begins a piece.
SPACE_AFTER_SPACE = re.compile(r"[ \t-\r] ")
#: What follows a space: a plain word and the signs after it, which the tokenizer cuts apart, or anything else.
_AFTER_SPACE = re.compile(r" (?:([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)(?= |\Z)|[^ ]*)")
#: Texts to encode at once: each different word is looked up once for all of them.
TEXTS_AT_ONCE = 1000
#: Two lots of so many words are kept at most: some 20 MB in each Python worker.
_REMEMBERED = 50_000
_LONGEST_REMEMBERED = 64


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


BYTE_CHARACTERS = _byte_characters()


class Encoder:
    """Texts to ids (little-endian unsigned 32-bit integers).

    The name of a special token inside a text gives that token, unless ``specials_as_text``.
    """

    def __init__(self, path: str, specials_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._model = self._tokenizer.model
        # The state of this one part: the whole setup as text would hold the vocabulary once more.
        cut = self._tokenizer.pre_tokenizer
        cut = json.loads(cut.__getstate__()) if cut else {}
        # Only the usual byte-level cut into words, numbers and signs is known here.
        self._cuts = (
            self._tokenizer.normalizer is None and cut.get("type") == "ByteLevel"
            and cut["use_regex"] and not cut["add_prefix_space"]
        )
        # Ids of what follows a space, and of other pieces; the second dictionary of each holds those met before.
        self._words: list[dict[str, bytes]] = [{}, {}]
        self._pieces: list[dict[str, bytes]] = [{}, {}]

    def names(self) -> list[str]:
        """What the vocabulary calls each id."""
        return [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]

    def _encode(self, text: str) -> bytes:
        encoded = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        return np.array(encoded.ids, "<u4").tobytes()

    def _encode_pieces(self, text: str) -> bytes:
        known, before = self._pieces
        out = []
        for piece in _PIECE.findall(text):
            ids = known.get(piece)
            if ids is None:
                ids = before.get(piece) or self._encode(piece)
                if len(piece) <= _LONGEST_REMEMBERED:
                    known[piece] = ids
            out.append(ids)
        if len(known) > _REMEMBERED:
            self._pieces = [{}, known]
        return b"".join(out)

    def _encode_word(self, plain: str) -> bytes:
        named = plain if plain.isascii() else plain.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [t.id for t in self._model.tokenize("Ġ" + named)]).tobytes()

    def after_space(self, words: list[str]) -> list[bytes]:
        """The ids of texts that hold no space, each with one put in front."""
        (known, before), signs_known = self._words, self._pieces[0]
        out = list(map(known.get, words))
        new = [i for i, ids in enumerate(out) if ids is None]
        forms = _AFTER_SPACE.findall(" " + " ".join([words[i] for i in new])) if new else []
        for i, (plain, signs) in zip(new, forms):
            word = words[i]
            ids = before.get(word) if before else None
            if ids is None:
                if not plain or not self._cuts:
                    ids = self._encode_pieces(" " + word)
                elif signs:
                    ids = known.get(plain) or self._encode_word(plain)
                    ids += signs_known.get(signs) or self._encode_pieces(signs)
                else:
                    ids = self._encode_word(plain)
            if len(word) <= _LONGEST_REMEMBERED:
                known[word] = ids
            out[i] = ids
        if len(known) > _REMEMBERED:
            self._words = [{}, known]
        return out

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        out = [b""] * len(texts)
        spaced = []
        for i, text in enumerate(texts):
            if text and OTHER_SPACE.search(text):
                out[i] = self._encode(text)
            elif text and (text[0] == " " or SPACE_AFTER_SPACE.search(text)):
                out[i] = self._encode_pieces(text)
            elif text:
                spaced.append(i)
        # Each different word is looked up once; Arrow puts the ids in their places.
        parts = pc.split_pattern(pa.array([texts[i] for i in spaced], pa.large_string()), " ")
        words = parts.flatten().dictionary_encode()
        ids = pa.array(self.after_space(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)
        data = ids.buffers()[2]
        starts = parts.offsets.to_numpy()
        for i, first, end in zip(spaced, starts[:-1].tolist(), starts[1:].tolist()):
            # Nothing stands before the first word.
            out[i] = self._encode_pieces(texts[i].partition(" ")[0]) + data[ends[first + 1] : ends[end]].to_pybytes()
        return out


@functools.lru_cache(maxsize=2)
def encoder(path: str, specials_as_text: bool = False) -> Encoder:
    """The worker's encoder for the vocabulary at ``path``."""
    return Encoder(path, specials_as_text)
