"""Hashes of words and word windows for whole Arrow text columns.

A word is a maximal run of bytes other than ASCII white space. All work is on
numpy arrays over the column's own bytes, so no Python object is made per word.
Hashes depend on the text alone and agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b"\t\n\x0b\x0c\r "
SLICE_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUE[list(WHITE_SPACE)] = 0
_IS_WORD = _BYTE_VALUE != 0
_STEP, _LEAP, _NEXT_WORD, _LENGTH = (int(x) | 1 for x in _rng.integers(1 << 62, 1 << 63, 4, dtype=np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWER = _powers(_STEP, 1024)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass
class Words:
    """Words of consecutive rows: row r has ``hashes[first[r]:first[r + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, length: int, seed: int = 0) -> np.ndarray:
        """Hash of the ``length`` words from each word on, across row ends too."""
        count = max(0, len(self.hashes) - length + 1)
        found = self.hashes[:count].copy()
        for k in range(1, length):
            found *= np.uint64(_NEXT_WORD ^ seed << 1)
            found += self.hashes[k:k + count]
        return mix(found)

    def whole(self, length: int) -> np.ndarray:
        """For each window of ``windows``: whether it ends within its row."""
        count = max(0, len(self.hashes) - length + 1)
        room = np.repeat(self.first[1:], np.diff(self.first))[:count]
        return np.arange(length, length + count) <= room


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, null read as empty, and each row's first byte."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about SLICE_BYTES of text each; a longer row stands alone."""
    at, rows = 0, len(offsets) - 1
    while at < rows:
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1
        to = min(max(to, at + 1), rows)
        yield at, to
        at = to


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the byte ranges; white space between them counts as 0."""
    begin = int(starts[0])
    place = np.arange(len(data) - begin) - np.repeat(starts - begin, np.diff(starts, append=len(data)))
    values = _BYTE_VALUE[data[begin:]] * _POWER[place & 1023]
    if (longest := int((ends - starts).max())) > 1024:
        far = np.minimum(place >> 10, longest >> 10)
        values *= _powers(_LEAP, (longest >> 10) + 1)[far]
    return mix(np.add.reduceat(values, starts - begin) + (ends - starts).astype(np.uint64) * np.uint64(_LENGTH))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of rows given as bytes and row offsets begins and ends."""
    is_word = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.roll(is_word, 1), np.roll(is_word, -1)
    return np.flatnonzero(is_word & (~before | edge[:-1])), np.flatnonzero(is_word & (~after | edge[1:])) + 1


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of rows given as bytes and row offsets, in blocks of bounded size."""
    starts, ends = word_spans(data, offsets)
    found, at = [], 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, side="right")))
        found.append(_hash(data[:ends[to - 1]], starts[at:to], ends[at:to]))
        at = to
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    return Words(hashes, np.searchsorted(starts, offsets))


def sliced_words(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Words of a text column, slice by slice: first row, end row, their words."""
    data, offsets = text_bytes(column)
    for at, to in row_slices(offsets):
        yield at, to, hash_words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
