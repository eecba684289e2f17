"""Hashes of words and word shingles for whole batches of texts, with numpy.

A word is a run of bytes other than space and the control characters 9 to 13; since these
bytes never occur inside a longer UTF-8 character, the bytes can be split without decoding.
All hashes have 64 bits.  Two different words or shingles of one corpus share a hash with a
chance of about 1 in 10^19 for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in groups of about this many bytes, which bounds the working memory.
CHUNK_BYTES = 2_000_000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_KEEP_CASE = np.arange(256, dtype=np.uint8)
_LOWER_CASE = np.where((_KEEP_CASE >= 65) & (_KEEP_CASE <= 90), _KEEP_CASE + 32, _KEEP_CASE).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing function (the finaliser of SplitMix64): one to one, no visible pattern."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _weights(n: int) -> np.ndarray:
    """A fixed random odd factor for each position in a word or shingle."""
    return mix(np.arange(n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)) | np.uint64(1)


@dataclass
class Words:
    """The words of some texts in order: hash, text number, and first and last byte + 1."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    n_texts: int

    def bounds(self) -> np.ndarray:
        """Where the words of each text begin; one more entry closes the last text."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = True, breaks: np.ndarray = _IS_SPACE) -> Words:
    """Hash the words of the texts that lie in ``data`` from each offset to the next.

    ``breaks`` says of each byte whether it parts words, if others than white space do.
    """
    data = data[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    start = np.flatnonzero(begins)
    ends = inside
    ends[:-1] &= ~ends[1:] | edge[1:-1]
    end = np.flatnonzero(ends) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    if not len(start):
        return Words(np.zeros(0, np.uint64), text, start, end, len(offsets) - 1)
    # Each word hash is a sum of its bytes times a factor for their position, mixed at the end.
    length = end - start
    first = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(first, length)
    table = _LOWER_CASE if lower else _KEEP_CASE
    chars = table[data[place + np.repeat(start, length)]].astype(np.uint64) + np.uint64(1)
    sums = np.add.reduceat(chars * _weights(int(length.max()))[place], first)
    return Words(mix(sums + length.astype(np.uint64)), text, start, end, len(offsets) - 1)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` words of one text, and the number of its first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    weights = _weights(size)
    sums = np.zeros(n, np.uint64)
    for i in range(size):
        sums += words.hashes[i:i + n] * weights[i]
    whole = np.flatnonzero(words.text[:n] == words.text[size - 1:])
    return mix(sums[whole]), whole


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first row, last row + 1, bytes, offsets`` of groups of texts; NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        last = min(last, len(column))
        yield row, last, data, offsets[row:last + 1]
        row = last
