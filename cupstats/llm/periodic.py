"""Passages that repeat themselves at once, found by string synchronising sets.

A *run* is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal) that holds at least four periods and cannot be made longer.  Comparing
every word with every later one would take quadratic time.  Instead, each scale
``t`` (a power of two) chooses few positions by the hashes of the ``t``-word
fragments around them.  Whether a position is chosen depends on the next ``2 t``
words alone, so equal passages have their chosen positions in the same places:
two neighbours with equal contexts, ``t`` to ``2 t`` words apart, propose their
distance as a period, and comparing prefix hashes finds how far it reaches.

A run of period ``t`` to ``2 t`` has a chosen position in its first ``t`` words, and
that position's copy one period later is chosen too, so no run is missed.
Stretches with far smaller periods would fill a scale with chosen positions;
they are known from smaller scales and left out, and the smallest periods are
found by comparing the words directly.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupstats.llm.words import AS_WRITTEN, Words, hashed_words, mix, prefix_hashes, range_hashes

# A run holds so many periods and so many words at least.  The scales below
# cover every run only if it holds four periods or more.
PERIODS = 4
SHORTEST = 6
# Smaller periods are found by comparing words directly.
FIRST_SCALE = 8

NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
FACTOR = np.uint64(0xD6E8FEB86659FD93)


def close_repeats(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every longest stretch in which words ``period`` apart are equal."""
    same = np.zeros(max(len(words) - period, 0) + 2, np.int8)
    same[1:-1] = words[period:] == words[:-period]
    edge = np.diff(same)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + period


def lowest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values; ``width`` is a power of two plus one."""
    reach = 1
    while reach < width - 1:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:-1], values[1:])


def synchronising(names: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose fragment, or the one ``scale`` further, has the lowest hash of all between.

    ``names`` has the hash of the fragment at each position, ``NONE`` where the
    fragment belongs to a stretch of far smaller period.
    """
    lowest = lowest_within(names, scale + 1)
    ends = (lowest == names[:len(lowest)]) | (lowest == names[scale:])
    return np.flatnonzero(ends & (lowest != NONE))


def reach(prefix: np.ndarray, left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``left`` and ``right`` (``left < right``) on, or before them, are equal."""
    low = np.zeros(len(left), np.int64)
    high = (len(prefix) - 1 - right) if forward else left.copy()
    while np.any(low < high):
        middle = (low + high + 1) // 2
        same = (range_hashes(prefix, left, left + middle) == range_hashes(prefix, right, right + middle)
                if forward else
                range_hashes(prefix, left - middle, left) == range_hashes(prefix, right - middle, right))
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """``(start, stop, period)`` of every run, by start and period.

    ``longest`` is the number of words that a run can have at most.
    """
    found = [np.zeros((3, 0), np.int64)]

    def keep(start: np.ndarray, stop: np.ndarray, period: np.ndarray) -> None:
        enough = stop - start >= np.maximum(SHORTEST, PERIODS * period)
        found.append(np.stack([start, stop, period])[:, enough])

    for period in range(1, min(FIRST_SCALE, longest // PERIODS + 1)):
        start, stop = close_repeats(words, period)
        keep(start, stop, np.full(len(start), period))

    scale = FIRST_SCALE
    if PERIODS * scale <= longest:
        prefix = prefix_hashes(words)
        names = words
        for step in (1, 2, 4):
            names = mix(names[:-step] * FACTOR + names[step:])
    while PERIODS * scale <= longest:
        contexts = mix(names[:-scale] * FACTOR + names[scale:])
        start, stop, period = np.concatenate(found, axis=1)
        known = (period <= scale // 4) & (stop - start >= scale)
        if known.any():
            edges = (np.bincount(start[known], minlength=len(names) + 1)
                     - np.bincount(stop[known] - scale + 1, minlength=len(names) + 1))
            names = np.where(np.cumsum(edges[:-1]) > 0, NONE, names)
        chosen = synchronising(names, scale)
        chosen = chosen[chosen < len(contexts)]
        order = np.argsort(contexts[chosen], kind="stable")
        context, place = contexts[chosen][order], chosen[order]
        apart = np.diff(place)
        proposed = (context[1:] == context[:-1]) & (apart >= scale) & (apart < 2 * scale)
        left, period = place[:-1][proposed], apart[proposed]
        order = np.lexsort((left, period))
        left, period = left[order], period[order]
        # Proposals of one period that overlap belong to the same run.
        fresh = np.ones(len(left), bool)
        fresh[1:] = (np.diff(period) != 0) | (np.diff(left) > 2 * scale)
        left, period = left[fresh], period[fresh]
        keep(left - reach(prefix, left, left + period, False),
             left + period + reach(prefix, left, left + period, True), period)
        names, scale = contexts, 2 * scale

    start, stop, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, stop, start))
    runs = np.stack([start, stop, period])[:, order]
    # A stretch also has the multiples of its period; the smallest one counts.
    first = np.ones(len(order), bool)
    first[1:] = np.any(np.diff(runs[:2]) != 0, axis=0)
    runs = runs[:, first]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def covered(start: np.ndarray, stop: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in any of the ranges."""
    edges = np.bincount(start, minlength=length + 1) - np.bincount(stop, minlength=length + 1)
    return np.cumsum(edges)[:length] > 0


def collapsed_texts(words: Words, dropped: np.ndarray) -> pa.Array:
    """The words that are not ``dropped``, joined by one space in each text."""
    kept = np.flatnonzero(~dropped)
    owner = words.owners[kept]
    data = np.append(words.data, np.uint8(0))
    # The byte after a word becomes the space before the next one.
    followed = np.append(owner[1:] == owner[:-1], False) if len(kept) else np.zeros(0, bool)
    data[words.end[kept][followed]] = ord(" ")
    data = data[covered(words.start[kept], words.end[kept] + followed, len(data))]
    sizes = np.bincount(owner, words.end[kept] - words.start[kept] + followed, len(words.counts))
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every whole text.

    Words are separated by space and ``\\x09``-``\\x0D`` and compared as written.
    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` by start,
    then period.  ``collapsed`` is the text with only the first period of each run
    left, its words joined by one space.  Null texts, empty ones and those
    without words have no runs and an empty ``collapsed``.  Repeated rows are
    handled one by one, null ids are kept, and other columns are ignored.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for words in hashed_words(batch.column("text"), letters=AS_WRITTEN):
                n, counts = len(words.hashes), words.counts
                # One string of all texts, each closed by a word found nowhere else.
                place = np.arange(n) + words.owners
                line = mix(np.arange(n + len(counts), dtype=np.uint64) ^ FACTOR)
                line[place] = words.hashes
                start, stop, period = find_runs(line, int(counts.max(initial=0)))
                owner = np.searchsorted(words.offsets[1:] + np.arange(len(counts)), start, side="left")
                start, stop = start - owner, stop - owner
                dropped = covered(start + period, stop, n)
                listed = pa.StructArray.from_arrays(
                    [pa.array(x) for x in (start - words.offsets[owner], stop - start, period)], fields=list(run))
                offsets = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(done, len(counts)), "n_words": counts.astype(np.int64),
                    "runs": pa.ListArray.from_arrays(offsets, listed),
                    "collapsed": collapsed_texts(words, dropped)})
                done += len(counts)

    return documents.select("doc_id", "text").mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
