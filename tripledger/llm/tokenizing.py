"""Encode texts with a tokenizer file, word by word from a cache.

A byte-level tokenizer never joins a space to the character before it, so a
text may be cut in front of every space that follows another character, and the
parts encoded alone. Of a column of texts, each distinct part is looked up once,
and only those not seen before reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words a task remembers before it starts afresh, and the longest it keeps.
CACHED_WORDS, CACHED_CHARS = 1_000_000, 60

_SPACE_AFTER_SPACE = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}] "
_SPACE_AFTER_TEXT = re.compile(r"(?<=\S) ")


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


#: Letters of all Latin alphabets stand before this one.
_AFTER_LATIN = "\u0250"


def _byte_letters() -> dict[int, str]:
    """The letter that a byte-level vocabulary writes for each byte.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Encoder(dict):
    """Maps a word that follows a space to its ids, as little-endian bytes."""

    def __init__(self, json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.letters = _byte_letters()
        self.stops = {x: self._encode(x) for x in ",."}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in self.stops and word[:-1].isalpha():
            ids = self[word[:-1]] + self.stops[word[-1]]
        elif word.isalpha() and max(word) < _AFTER_LATIN:  # one unit to the tokenizer, so its splitting can be skipped
            written = (" " + word).encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(written)], self.dtype).tobytes()
        else:
            ids = self._encode(" " + word)
        if len(word) <= CACHED_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and where each text's ids start.

        No special tokens are put around a text. A null text is empty.
        """
        texts = texts.fill_null("")
        parts = pc.split_pattern(texts, " ")
        odd = np.flatnonzero(pc.match_substring_regex(texts, _SPACE_AFTER_SPACE).to_numpy(zero_copy_only=False))
        if len(odd):
            place = np.arange(len(texts))
            place[odd] = len(texts) + np.arange(len(odd))
            again = [_SPACE_AFTER_TEXT.split(texts[i].as_py()) for i in odd.tolist()]
            parts = pa.concat_arrays([parts, pa.array(again, parts.type)]).take(pa.array(place))
        bounds, words = parts.offsets.to_numpy().astype("i8"), parts.flatten().dictionary_encode()
        bounds -= bounds[0]
        found = list(map(self.__getitem__, words.dictionary.to_pylist()))
        word = words.indices.to_numpy().astype("i8")
        word[bounds[:-1]] = len(found) + np.arange(len(texts))  # no space before the first word
        found += [self._encode(text[0].as_py()) if text[0].as_py() else b"" for text in parts]
        found.append(np.array([end_id], self.dtype).tobytes())
        word = np.insert(word, bounds[1:], len(found) - 1)

        sizes = np.fromiter(map(len, found), "i8", len(found)) // self.dtype.itemsize
        starts, lengths = np.cumsum(sizes) - sizes, sizes[word]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.frombuffer(b"".join(found), self.dtype)[
            np.repeat(starts[word] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[bounds + np.arange(len(bounds))]


def binary_column(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for each text's ids."""
    offsets = (starts * ids.dtype.itemsize).astype("i8")
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary())


@cache
def encoder(json: str) -> Encoder:
    """One encoder per worker process and tokenizer."""
    return Encoder(json)


@contextmanager
def task_encoder(json: str) -> Iterator[Encoder]:
    """The worker's encoder. It forgets its words when the task ends, as other tasks need their memory."""
    try:
        yield encoder(json)
    finally:
        encoder(json).clear()
