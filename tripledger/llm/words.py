"""Hashes of words and of word windows, over whole Arrow columns.

Words are runs of bytes other than the six ASCII white-space bytes. A window's
hash is a polynomial in its words' hashes, so sliding it by one word takes one
step whatever its width (Rabin-Karp), here as differences of running sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes between terms: all ASCII bytes but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], "u1")

#: An odd multiplier, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15

#: Bytes or words handled at once.
CHUNK = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = mixed(np.arange(1, 257, dtype="u8") * np.uint64(BASE))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, "u8")
    out[0] = 1
    return np.cumprod(out, dtype="u8")


_TABLES = [_powers(1, BASE), _powers(1, BASE)]


def _tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if len(_TABLES[0]) < n:
        n = max(n, CHUNK + 4096)
        _TABLES[:] = _powers(n, BASE), _powers(n, pow(BASE, -1, 1 << 64))
    return _TABLES


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], "i8", len(texts) + 1, 8 * texts.offset)
    content = texts.buffers()[2]
    data = np.frombuffer(content, "u1") if content is not None and content.size else np.zeros(0, "u1")
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, lower: bool = False, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of a column, and where each text's words start.

    ``lower`` compares A to Z in lower case; ``gaps`` tells which bytes stand between words.
    """
    data, offsets = utf8_buffers(texts)
    hashes, starts, a = [], [], 0
    while a < len(data):
        b = _cut(data, offsets, a + CHUNK, gaps)
        part = LOWER[data[a:b]] if lower else data[a:b]
        inside = ~gaps[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, b, side="right")] - a] = True
        edge[0] = edge[-1] = True
        first = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
        last = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
        power, inverse = _tables(len(part))
        total = np.concatenate([np.zeros(1, "u8"), np.cumsum(BYTES[part] * power[: len(part)], dtype="u8")])
        hashes.append(mixed((total[last] - total[first]) * inverse[first] + (last - first).astype("u8")))
        starts.append(first + a)
        a = b
    if not hashes:
        return np.zeros(0, "u8"), np.zeros(len(offsets), "i8")
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _cut(data: np.ndarray, offsets: np.ndarray, b: int, gaps: np.ndarray) -> int:
    """The first place from ``b`` on where no word is cut."""
    if b >= len(data):
        return len(data)
    end = int(offsets[np.searchsorted(offsets, b)])
    while b < end:
        spaces = np.flatnonzero(gaps[data[b:min(end, b + CHUNK)]])
        if len(spaces):
            return b + int(spaces[0])
        b = min(end, b + CHUNK)
    return end


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive words, by first word; empty if there are fewer."""
    out = []
    for a in range(0, len(hashes) - width + 1, CHUNK):
        part = hashes[a:a + CHUNK + width - 1]
        power, inverse = _tables(len(part))
        total = np.concatenate([np.zeros(1, "u8"), np.cumsum(part * power[: len(part)], dtype="u8")])
        out.append(mixed((total[width:] - total[:-width]) * inverse[: len(part) - width + 1]))
    return np.concatenate(out) if out else np.zeros(0, "u8")


def document_of(bounds: np.ndarray) -> np.ndarray:
    """For every word, the number of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def inside_documents(bounds: np.ndarray, width: int) -> np.ndarray:
    """For every window of all words, whether it lies in one text."""
    n = int(bounds[-1])
    if n < width:
        return np.zeros(0, bool)
    owner = document_of(bounds)
    return owner[: n - width + 1] == owner[width - 1:]


def text_parts(batch: pa.RecordBatch, column: str = "text", limit: int = 1 << 22):
    """Slices of ``batch`` with about ``limit`` bytes of text each, one text at least."""
    _, offsets = utf8_buffers(batch[column])
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last
