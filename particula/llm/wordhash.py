"""Vectorised word and shingle hashing over Arrow text columns.

A word is a run of bytes other than ASCII white space (`[^\\x20\\x09-\\x0D]+`), with A-Z
lower-cased. Texts are hashed straight from the column's UTF-8 buffer, a megabyte or so at a
time, so no Python string is made for any word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection that spreads every input bit over the word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null rows are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows holding about `most` bytes each; a longer text stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, min(end, rows)
        row = end
    # Python workers live on through later stages, so what this batch took goes back.
    pa.default_memory_pool().release_unused()


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes belong to words, where words start, and the offsets of each row's words among them."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    return inside, starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash per word, in order, and the offsets of each row's words among them."""
    inside, starts, rows = word_bounds(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    place = np.arange(len(data), dtype=np.int32)
    place -= np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)])))).astype(np.int32)
    powers = np.full(int(place.max()) + 1, _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    terms = _BYTE_CODES[_LOWER[data]]
    terms *= powers[place]
    terms[~inside] = 0
    return mix(np.add.reduceat(terms, starts)), rows


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words within a row, and the row of each.

    A row with fewer words gives its whole word sequence as one shingle; one without words
    gives none.
    """
    counts = np.diff(offsets)
    shingles = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    rows = np.repeat(np.arange(len(counts)), shingles)
    if not len(rows):
        return np.zeros(0, np.uint64), rows
    first = offsets[:-1][rows] + np.arange(len(rows)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    length = np.minimum(counts, size)[rows]
    total = length.astype(np.uint64)
    for k in range(size):
        word = words[np.minimum(first + k, len(words) - 1)]
        total = np.where(k < length, mix(total * _BASE + word), total)
    return total, rows
