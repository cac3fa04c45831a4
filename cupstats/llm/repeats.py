"""Removal of passages that repeat across texts, found by a hash-compared suffix sort.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier:
in a text with a smaller id, or earlier in the same text.

Sorting every suffix of a corpus is out of reach, and needless, since nearly all
are unique.  Each window of ``length`` bytes is therefore named after its
smallest gram (by hash), and successive windows with the same one form a *run*.
Equal windows have equal grams at the same place, so only runs whose gram occurs
elsewhere can repeat.  Runs that are equal as a whole need no more work.  For the
others the suffixes at every window are sorted: prefix polynomial hashes give the
hash of any byte range, a binary search over them finds how far two suffixes
agree, and so a comparison in the merge sort takes a logarithmic number of steps.
Neighbours that agree for ``length`` bytes are verified byte by byte.

A gram held by very many runs is sorted in parts of bounded size; what is first
in its part is then matched across parts by fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cupstats.llm.tables import stored
from cupstats.llm.words import BYTE_VALUES, SLICE_BYTES, mix, powers, prefix_hashes, range_hashes, slices, text_bytes

GRAM = 32
# Runs sorted together at most, and suffixes worked on at a time.
PART_RUNS = 2_048
SORT_SUFFIXES = 1 << 19
PLACE_BITS = np.uint64(21)


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` successive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        x = np.minimum(x[:-step], x[step:])
        covered += step
    return x


def pieces(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """``(first text, last text, first byte, last byte)`` of parts that hold every window once."""
    for first, last in slices(offsets):
        low, high = int(offsets[first]), int(offsets[last])
        while high - low > 2 * SLICE_BYTES - length:  # one very long text
            yield first, last, low, low + SLICE_BYTES + length - 1
            low += SLICE_BYTES
        yield first, last, low, high


def window_runs(texts: pa.Array, length: int) -> Iterator[dict[str, np.ndarray]]:
    """The runs of all texts: text, first window, number of windows, gram place and hashes."""
    offsets, data = text_bytes(texts)
    low = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
    for first, last, begin, end in pieces(offsets, length):
        if end - begin < length:
            continue
        bounds = np.clip(offsets[first:last + 1], begin, end) - begin
        prefix = prefix_hashes(BYTE_VALUES[data[begin:end]])
        place = np.arange(end - begin - GRAM + 1)
        grams = range_hashes(prefix, place, place + GRAM)
        least = sliding_minimum((grams & ~low) | place.astype(np.uint64), length - GRAM + 1)
        gram = (least & low).astype(np.int64)
        text = np.repeat(np.arange(last - first), np.diff(bounds))[:len(gram)]
        fits = np.arange(len(gram)) + length <= bounds[text + 1]
        change = np.ones(len(gram), bool)
        change[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1]) | (fits[1:] != fits[:-1])
        start = np.flatnonzero(change)
        stop = np.append(start[1:], len(gram))
        start, stop = start[fits[start]], stop[fits[start]]
        shift = begin - offsets[first + text[start]]
        yield {"text": first + text[start], "start": start + shift, "windows": stop - start,
               "gram_at": gram[start] - start, "gram": grams[gram[start]].view(np.int64),
               "whole": range_hashes(prefix, start, stop + length - 1).view(np.int64)}


class Suffixes:
    """Suffixes of a buffer, compared over ``length`` bytes through prefix hashes."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length = data, length
        self.prefix = prefix_hashes(BYTE_VALUES[data])
        self.inverse = powers(len(data) + 1)[1]

    def hashes(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.prefix[start + size] - self.prefix[start]) * self.inverse[start]

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes, up to ``length``, two suffixes have in common."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        low[self.hashes(a, self.length) == self.hashes(b, self.length)] = self.length
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_] + 1) // 2
            same = self.hashes(a[open_], middle) == self.hashes(b[open_], middle)
            low[open_[same]] = middle[same]
            high[open_[~same]] = middle[~same] - 1
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether each suffix a sorts before b; ``ties`` decides for equal ones."""
        common = self.agreement(a, b)
        at = np.minimum(common, self.length - 1)
        return np.where(common == self.length, ties, self.data[a + at] < self.data[b + at])

    def sort(self, start: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Stable merge sort within groups that lie together; returns the order.

        All groups and all pairs of blocks merge at once: every element finds
        its place in the neighbouring block by binary search.
        """
        order = np.arange(len(start))
        bounds = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        size = np.diff(np.append(bounds, len(start)))
        base, size = np.repeat(bounds, size), np.repeat(size, size)
        width = 1
        while (moving := np.flatnonzero(size > width)).size:
            own = moving - base[moving]
            block = own // width
            other = np.minimum((block ^ 1) * width, size[moving])
            low, high = other.copy(), np.minimum(other + width, size[moving])
            right = block % 2 == 1
            here = start[order[moving]]
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                there = start[order[base[moving[open_]] + middle]]
                ahead = self.before(there, here[open_], right[open_])
                low[open_[ahead]] = middle[ahead] + 1
                high[open_[~ahead]] = middle[~ahead]
            target = base[moving] + (block // 2) * 2 * width + own % width + low - other
            merged = order.copy()
            merged[target] = order[moving]
            order, width = merged, width * 2
        return order

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether two suffixes agree for ``length`` bytes: by hash, then verified byte by byte."""
        same = self.hashes(a, self.length) == self.hashes(b, self.length)
        check = np.flatnonzero(same)
        for i in range(self.length):
            same[check] &= self.data[a[check] + i] == self.data[b[check] + i]
        return same


REPEATS = "doc_id long, start long, stop long, one long, two long"


def repeated_windows(runs: pa.Table, length: int) -> pa.RecordBatch:
    """Per run the bytes its repeated windows cover; for split grams also what came first.

    ``runs`` holds whole groups (``gram``, ``part``), ordered by group and place.
    """
    n = np.asarray(runs["windows"])
    offsets, data = text_bytes(runs["bytes"])
    _, group = np.unique(np.stack([np.asarray(runs["gram"]), np.asarray(runs["part"])]), axis=1, return_inverse=True)
    group = np.ravel(group)
    run = np.repeat(np.arange(len(n)), n)
    nth = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    # Equal windows have their gram at the same place, so only those are compared.
    gram_at = np.asarray(runs["gram_at"])[run] - nth
    key = group[run] * length + gram_at
    order = np.argsort(key, kind="stable")
    run, nth, key = run[order], nth[order], key[order]
    start = offsets[run] + nth
    suffixes = Suffixes(data, length)
    order = suffixes.sort(start, key)
    run, nth, start, key = run[order], nth[order], start[order], key[order]
    again = np.zeros(len(start), bool)
    pairs = np.flatnonzero(key[1:] == key[:-1])
    again[pairs + 1] = suffixes.equal(start[pairs], start[pairs + 1])

    low, high = np.full(len(n), np.iinfo(np.int64).max), np.full(len(n), -1)
    np.minimum.at(low, run[again], nth[again])
    np.maximum.at(high, run[again], nth[again])
    found = np.flatnonzero(high >= 0)
    doc_id, place = np.asarray(runs["doc_id"]), np.asarray(runs["start"])
    split = np.flatnonzero(~again & np.asarray(runs["split"])[run])
    one = mix(suffixes.hashes(start[split], length)).view(np.int64)
    two = mix(suffixes.hashes(start[split], length // 2)).view(np.int64)
    none = pa.nulls(len(found), pa.int64())
    first = place[run[split]] + nth[split]
    return pa.record_batch({
        "doc_id": np.concatenate([doc_id[found], doc_id[run[split]]]),
        "start": np.concatenate([place[found] + low[found], first]),
        "stop": np.concatenate([place[found] + high[found] + length, first + length]),
        "one": pa.concat_arrays([none, pa.array(one)]), "two": pa.concat_arrays([none, pa.array(two)])})


def find_repeats(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``start`` and ``stop`` of byte ranges that repeat earlier ones; ranges may overlap."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in window_runs(batch.column("text"), length):
                yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(found.pop("text"))), **found})

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches):
            yield batch.select(["gram"])

    columns = "doc_id long, start long, windows long, gram_at long, gram long, whole long"
    common = stored(documents.mapInArrow(grams, "gram long").groupBy("gram").count()
                    .where("count > 1").select("gram"), "shared-grams")
    shared = stored(documents.mapInArrow(runs, columns).join(common, "gram"), "shared-runs")

    # Of runs that are equal as a whole, all but the first are repeats throughout.
    place = F.struct("doc_id", "start")
    wholes = stored(shared.groupBy("gram", "whole").agg(
        F.min(F.struct("doc_id", "start", "windows", "gram_at")).alias("first")), "distinct-runs")
    copies = (shared.join(wholes, ["gram", "whole"])
              .where(place != F.struct("first.doc_id", "first.start"))
              .select("doc_id", "start", (F.col("start") + F.col("windows") + length - 1).alias("stop")))

    # The rest is sorted where a gram has several different runs.
    several = wholes.groupBy("gram").count().where("count > 1")
    part = F.pmod(F.xxhash64("whole"), F.ceil(F.col("count") / PART_RUNS))
    open_runs = (wholes.join(several, "gram")
                 .select("gram", part.alias("part"), (F.col("count") > PART_RUNS).alias("split"), "first.*")
                 .groupBy("doc_id").agg(F.collect_list(F.struct(
                     "start", "windows", "gram_at", "gram", "part", "split")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(batch.column("text"))
            found = batch.column("runs")
            owner = np.asarray(found.value_parent_indices() if hasattr(found, "value_parent_indices")
                               else pa.compute.list_parent_indices(found))
            fields = pa.RecordBatch.from_struct_array(found.flatten())
            start, size = np.asarray(fields["start"]), np.asarray(fields["windows"]) + length - 1
            begin = offsets[owner] + start
            for low in range(0, len(owner), 20_000):
                rows = slice(low, low + 20_000)
                strings = [data[a:a + n].tobytes() for a, n in zip(begin[rows].tolist(), size[rows].tolist())]
                yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(owner[rows])),
                                       **{c: fields[c].slice(low, 20_000) for c in fields.schema.names},
                                       "bytes": pa.array(strings, pa.binary())})

    strings = (documents.join(open_runs, "doc_id").select("doc_id", "text", "runs")
               .mapInArrow(cut, "doc_id long, start long, windows long, gram_at long, gram long, part long,"
                                " split boolean, bytes binary"))

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def ready(final: bool) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            gram, piece = np.asarray(rows["gram"]), np.asarray(rows["part"])
            ends = np.flatnonzero((gram[1:] != gram[:-1]) | (piece[1:] != piece[:-1])) + 1
            ends = np.append(ends, len(rows)) if final else ends
            done, total = 0, np.cumsum(np.asarray(rows["windows"]))
            while done < (ends[-1] if len(ends) else 0):
                fits = np.searchsorted(total[ends - 1], (total[done - 1] if done else 0) + SORT_SUFFIXES)
                stop = int(ends[min(max(fits - 1, np.searchsorted(ends, done, side="right")), len(ends) - 1)])
                yield repeated_windows(rows.slice(done, stop - done), length)
                done = stop
            waiting[:] = rows.slice(done).to_batches()

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= 4 * PART_RUNS:
                yield from ready(False)
        if waiting:
            yield from ready(True)

    sorted_out = stored(
        strings.repartition("gram", "part").sortWithinPartitions("gram", "part", "doc_id", "start")
        .mapInArrow(resolve, REPEATS), "sorted-windows")
    firsts = sorted_out.where("one is not null")
    earliest = firsts.groupBy("one", "two").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    across = firsts.join(earliest, ["one", "two"]).where(place != F.col("first"))
    ranges = ["doc_id", "start", "stop"]
    return copies.union(sorted_out.where("one is null").select(*ranges)).union(across.select(*ranges))


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` and ``kept`` of every text.

    ``removed`` lists the removed byte ranges, maximal and in order; ``kept`` holds
    the bytes that are left, joined, which may cut a character in two.  Matches
    never cross texts and are judged on the texts as they came.  A text equal
    to one with a smaller id goes as a whole if it has ``length`` bytes.  Null
    texts count as empty.  ``doc_id`` is expected to name one text; exact repeats
    of a row get the same answer as the row.  Other columns are ignored.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = F.sha2("text", 256)
    same = stored(texts.where(F.octet_length("text") >= length).groupBy(digest.alias("digest"))
                  .agg(F.min("doc_id").alias("first")), "equal-texts")
    firsts = texts.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").distinct()
    found = stored(find_repeats(firsts, length).groupBy("doc_id")
                   .agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("found")), "repeats")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(batch.column("text"))
            removed, kept = [], []
            for row, found in enumerate(batch.column("found").to_pylist()):
                text = data[offsets[row]:offsets[row + 1]]
                if not batch.column("is_first")[row].as_py():
                    found = [{"start": 0, "stop": len(text)}]
                spans: list[list[int]] = []
                for r in found or ():
                    if spans and r["start"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], r["stop"])
                    else:
                        spans.append([r["start"], r["stop"]])
                edges = [0, *[x for span in spans for x in span], len(text)]
                removed.append([{"start": a, "stop": b} for a, b in spans])
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets),
                "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                "kept": pa.array(kept, pa.binary())})

    is_first = F.coalesce(F.col("first") == F.col("doc_id"), F.lit(True))
    return (texts.withColumn("digest", digest).join(same, "digest", "left")
            .select("doc_id", "text", is_first.alias("is_first")).join(found, "doc_id", "left")
            .mapInArrow(remove, "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"))
