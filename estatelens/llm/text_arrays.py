"""Words, hashes and shingles of many texts at once.

The functions read Arrow's UTF-8 buffers with NumPy, so that a task handles
thousands of texts per call instead of one word at a time.  Words are runs of
bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  A null text is an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19  # texts handled at once; keeps the 64-bit work arrays within a few MB

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACE = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                   0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9C6E6877736C46E3], np.uint64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing(work: Work) -> Work:
    """The same work of a task, after which its Python worker gives free memory back.

    Workers live on for later tasks, and otherwise each keeps what its largest task took.
    """
    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)

    return run


class Texts(NamedTuple):
    """Some consecutive texts: the first one's row, where each begins in ``data``, and their bytes."""

    row: int
    bounds: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


class Words(NamedTuple):
    """Byte ranges of all words, and the number of the word with which each text begins."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts in order, so many at a time that they hold about ``size`` bytes; a longer text comes alone."""
    if not len(texts):
        return
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
    everything = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(filled):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield Texts(row, bounds[row:end + 1] - bounds[row], everything[bounds[row]:bounds[end]])
        row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def words(texts: Texts, breaks: np.ndarray = IS_SPACE) -> Words:
    """All runs of bytes that are no ``breaks`` (a flag for each of the 256 bytes)."""
    bounds, data = texts.bounds, texts.data
    if not len(data):
        nothing = np.zeros(0, np.int64)
        return Words(nothing, nothing, np.zeros(len(bounds), np.int64))
    solid = ~breaks[data]
    before, after = np.zeros_like(solid), np.zeros_like(solid)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    before[bounds[bounds < len(data)]] = False
    after[bounds[bounds > 0] - 1] = False
    starts = np.flatnonzero(solid & ~before)
    return Words(starts, np.flatnonzero(solid & ~after) + 1, np.searchsorted(starts, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values in order (by sorting, several times faster here than by ``np.unique``'s hash table)."""
    x = np.sort(x)
    return x[np.concatenate([np.ones(min(len(x), 1), bool), x[1:] != x[:-1]])]


class _Powers:
    """Powers of the hash base and of its inverse, kept for the longest text seen so far."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES * 5 // 4)
            cls.up, cls.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base)]))
                                for base in (_BASE, _BASE_INVERSE))
        return cls.up[:n], cls.down[:n]


class SpanHash:
    """64-bit hashes of any byte ranges of some data, each in constant time."""

    def __init__(self, data: np.ndarray):
        up, self._down = _Powers.get(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from each position on that has so many."""
        return mix((self._sums[width:] - self._sums[:-width]) * self._down[:len(self._sums) - width] + np.uint64(width))


def word_hashes(texts: Texts, found: Words, lower: bool = True) -> np.ndarray:
    return SpanHash(lower_ascii(texts.data) if lower else texts.data)(found.starts, found.ends)


def shingles(hashes: np.ndarray, firsts: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and where each text's runs begin among them.

    A text of fewer words has one run, its whole sequence; a text without words has none.
    """
    counts = np.diff(firsts)
    runs = np.maximum(counts - width + 1, np.minimum(counts, 1))
    begins = np.concatenate([np.zeros(1, np.int64), np.cumsum(runs)])
    at = np.arange(begins[-1]) + np.repeat(firsts[:-1] - begins[:-1], runs)
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for place in range(width):
        total += padded[place:place + len(hashes)] * _PLACE[place]
    total = total[at]
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        own = hashes[firsts[text]:firsts[text + 1]]
        total[begins[text]] = (own * _PLACE[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(total), begins
