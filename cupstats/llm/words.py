"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of bytes other than space and ``\\x09``-``\\x0D`` in the
text's UTF-8 form, with A-Z lower-cased, unless a caller asks for other tables.  Words are compared by a 64-bit
polynomial hash: prefix sums of ``value[byte] * BASE**position`` give the hash
of any byte range with one subtraction and one multiplication, so a slice of
many texts is split and hashed without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, which keeps the
# temporary arrays (about 60 bytes per byte of text) in cache and memory
# small.  A longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
AS_WRITTEN = np.arange(256, dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` for i below n, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, b, np.uint64))])
            for b in (BASE, INVERSE_BASE))
    return _powers[0][:n], _powers[1][:n]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`range_hashes` takes the hash of any range."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the ranges ``[start, end)``; equal content gives equal hashes."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start]
               + (end - start).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, bytes)`` of an Arrow text or binary column; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding about ``limit`` bytes each, at least one text."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


@dataclass
class Words:
    """The words of texts ``first`` to ``last`` of a column."""

    first: int
    last: int
    hashes: np.ndarray   # one per word, in text order
    offsets: np.ndarray  # words of text i: offsets[i - first] to offsets[i - first + 1]
    data: np.ndarray     # the texts' bytes; word j is data[start[j]:end[j]]
    start: np.ndarray
    end: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each word, its text's index within this slice."""
        return np.repeat(np.arange(self.last - self.first), self.counts)


def hashed_words(texts: pa.Array, limit: int = SLICE_BYTES, between: np.ndarray = SPACE,
                 letters: np.ndarray = LOWER) -> Iterator[Words]:
    """The hashed words of every text, slice by slice of about ``limit`` bytes.

    ``between`` marks the bytes that separate words, and ``letters`` has the byte
    that each byte counts as.
    """
    offsets, data = text_bytes(texts)
    for first, last in slices(offsets, limit):
        bounds = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        space = between[part]
        edge = np.ones(len(part) + 1, bool)
        edge[1:-1] = space[:-1]
        edge[bounds] = True
        start = np.flatnonzero(edge[:-1] & ~space)
        edge[1:-1] = space[1:]
        edge[bounds] = True
        end = np.flatnonzero(edge[1:] & ~space) + 1
        prefix = prefix_hashes(BYTE_VALUES[letters[part]])
        yield Words(first, last, range_hashes(prefix, start, end), np.searchsorted(start, bounds),
                    part, start, end)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, offsets)`` of each text's runs of ``size`` words, repeats included.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = words.counts
    n = len(words.hashes)
    prefix = prefix_hashes(words.hashes)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(made)])
    start = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], made)
    end = np.minimum(start + size, np.repeat(words.offsets[1:], made)) if n else start
    return range_hashes(prefix, start, end), offsets
