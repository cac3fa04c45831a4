"""Packing of tokenised texts into as few fixed-length training sequences as possible.

How well pieces fill sequences depends on their lengths alone, and there are no
more different lengths than a sequence has tokens.  So the search works on the
number of pieces of each length and returns *patterns*: which lengths share a
sequence, and in how many sequences.  It is small whatever the size of the corpus,
while cutting the texts and dealing their pieces out to the patterns are
distributed jobs.

The search is bin completion.  The largest piece left decides the next pattern:
the fillings of the room beside it are listed, without those that another one
dominates, and followed from the fullest on.  A branch ends when its sequences
and a lower bound for the pieces left reach the best packing known, which is
the best-fit packing at first.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from cupstats.llm.encoding import byte_letters
from cupstats.llm.tables import stored
from cupstats.llm.words import slices, text_bytes
from cupstats.operators.ordering import global_row_number

# So many sequences of these piece lengths, longest first.
Pattern = tuple[int, tuple[int, ...]]

# How long the search goes on: patterns tried in all, fillings looked at for one
# pattern, and fillings followed.  More effort can only save sequences.
PATTERNS_TRIED = 10_000
FILLINGS_SEEN = 100
FILLINGS_KEPT = 4

# Encoded words kept per Python worker; the store is emptied when full.
REMEMBERED = 1_000_000


def best_fit(counts: np.ndarray, room: int) -> list[Pattern]:
    """Each piece, from the longest, goes where it leaves the least room."""
    started: dict[int, list[Pattern]] = {}  # by room left
    for size in range(room, 0, -1):
        left = int(counts[size])
        while left:
            free = min((r for r in started if r >= size), default=room)
            number, pieces = started[free].pop() if free in started else (left, ())
            if free in started and not started[free]:
                del started[free]
            each = min(free // size, left)
            used = min(number, left // each)
            if pieces and used < number:
                started.setdefault(free, []).append((number - used, pieces))
            started.setdefault(free - each * size, []).append((used, pieces + (size,) * each))
            left -= used * each
    return [pattern for group in started.values() for pattern in group]


def fewest(counts: np.ndarray, room: int) -> int:
    """A lower bound for the sequences that pieces of these lengths need.

    For every ``k``: pieces over half a sequence need one each, and those of
    length ``k`` up to half of it fill at best the room beside pieces that leave ``k``.
    """
    sizes = np.arange(len(counts))
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    half = room // 2
    k = np.arange(half + 1)
    large = number[room] - number[half]
    beside = number[room - k] - number[half]
    free = beside * room - (total[room - k] - total[half])
    small = total[half] - np.where(k > 0, total[k - 1], 0)
    return int(large + np.maximum(0, -(-(small - free) // room)).max())


def dominated(filling: tuple[int, ...], waste: int, sizes: list[int], counts: list[int]) -> bool:
    """Whether one unused piece could take the place of several of the filling's, or of a shorter one."""
    for number in range(1, min(len(filling), 3) + 1):
        for part in set(combinations(filling, number)):
            whole = sum(part)
            for size in sizes[bisect_left(sizes, whole + (number == 1)):bisect_right(sizes, whole + waste)]:
                if counts[size] > filling.count(size):
                    return True
    return False


def fillings(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room``, those that leave the least free first."""
    sizes = np.flatnonzero(counts[:room + 1]).tolist()
    counts = counts[:room + 1].tolist()
    if not sizes:
        return [()]
    if sizes[-1] == room:
        return [(room,)]  # dominates all others
    found: list[tuple[int, tuple[int, ...]]] = []
    seen, least = 0, sizes[0]
    # Open choices: room left, pieces so far, place of the longest piece allowed, how many of it are used.
    open_choices = [(room, (), len(sizes) - 1, 0)]
    while open_choices and seen < FILLINGS_SEEN:
        free, pieces, longest, used = open_choices.pop()
        at = min(bisect_right(sizes, free) - 1, longest)
        if at == longest and longest >= 0 and used >= counts[sizes[longest]]:
            at -= 1
        if at < 0:
            seen += 1
            if not dominated(pieces, free, sizes, counts):
                found.append((free, pieces))
                if not free:
                    break
            continue
        size = sizes[at]
        if at and free > least:
            open_choices.append((free, pieces, at - 1, 0))  # without this length
        open_choices.append((free - size, pieces + (size,), at, used + 1 if at == longest else 1))
    return [pieces for _, pieces in sorted(found, key=lambda f: (f[0], len(f[1])))[:FILLINGS_KEPT]] or [()]


def pack_lengths(counts: np.ndarray, room: int) -> list[Pattern]:
    """Patterns that place ``counts[n]`` pieces of every length ``n`` in few sequences of ``room`` tokens."""
    best = best_fit(counts, room)
    least, known = fewest(counts, room), sum(n for n, _ in best)
    tried = 0
    branches: list[tuple[np.ndarray, int, tuple]] = [(counts.astype(np.int64), 0, ())]
    while branches and known > least and tried < PATTERNS_TRIED:
        left, made, patterns = branches.pop()
        present = np.flatnonzero(left)
        if not len(present):
            if made < known:
                known, best = made, []
                while patterns:
                    pattern, patterns = patterns
                    best.append(pattern)
            continue
        if made + fewest(left, room) >= known:
            continue
        tried += 1
        largest = int(present[-1])
        left[largest] -= 1
        options = fillings(left, room - largest)
        left[largest] += 1
        for filling in reversed(options):
            pieces = (largest, *filling)
            held, each = np.unique(pieces, return_counts=True)
            most = int((left[held] // each).min())
            # As often as it goes first; once leaves every other choice open.
            for times in {1, most} if most < 3 else (1, most):
                after = left.copy()
                after[held] -= times * each
                branches.append((after, made + times, ((times, pieces), patterns)))
    return best


class WordIds(dict):
    """The packed ids of every word met so far, under a vocabulary with word ends.

    Such a vocabulary drops white space and merges nothing across it, so the
    words of a text can be encoded one by one.  Printable Latin words take a
    short way, through a rank table with a zero byte for the end of a word;
    the tokenizer itself encodes all others.
    """

    # How these vocabularies split text, and where the short way ends.
    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    AFTER_LATIN = "\u0250"

    def __init__(self, vocabulary: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model, letters = json.loads(vocabulary)["model"], byte_letters()

        def spelled(token: str) -> bytes:
            word = token.removesuffix("</w>")
            return bytes(letters[c] for c in word) + b"\0" * (word != token)

        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        # Single bytes first, then last bytes with their mark, then the merges in order.
        tokens = [bytes([b]) for b in range(256)] + [bytes([b, 0]) for b in range(1, 256)]
        tokens += [spelled(left) + spelled(right) for left, right in merges]
        self.ranks = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", special_tokens={},
                                       mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
        ids = {spelled(token): number for token, number in model["vocab"].items()}
        self.packed = [struct.pack("<I", ids.get(token, 0)) for token in tokens]

    def __missing__(self, word: str) -> bytes:
        if word.isprintable() and max(word) < self.AFTER_LATIN and "<|" not in word:
            parts = self.PARTS.findall(word.lower())
            ids = b"".join(map(self.packed.__getitem__, self.ranks.encode_ordinary("\0".join(parts) + "\0")))
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """One store per Python worker, kept between tasks."""
    return WordIds(vocabulary)


def encoded(texts: list[str], vocabulary: str) -> list[bytes]:
    """The ids of whole texts as little-endian unsigned 32-bit integers."""
    known = word_ids(vocabulary)
    if len(known) > REMEMBERED:
        known.clear()
        known[""] = b""
    return [b"".join(map(known.__getitem__, text.replace("\n", " ").split(" "))) for text in texts]


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def cut_texts(documents: DataFrame, room: int, vocabulary: str) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every text's pieces of ``room`` tokens at most."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, _ = text_bytes(batch.column("text"))
            for first, last in slices(offsets):
                part = batch.slice(first, last - first)
                rows = [(row, start // room, start, min(room, len(ids) // 4 - start), zlib.crc32(ids[4 * start:4 * (start + room)]))
                        for row, text in enumerate(encoded(part.column("text").fill_null("").to_pylist(), vocabulary))
                        for ids in [text + b"\0\0\0\0"] for start in range(0, len(ids) // 4, room)]
                row, *columns = map(pa.array, zip(*rows))
                yield pa.record_batch([part.column("doc_id").take(row), columns[0].cast(pa.int32()), *columns[1:]],
                                      names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pattern_places(patterns: list[Pattern]) -> np.ndarray:
    """Where pieces numbered by length go: rows of first piece, pieces per sequence, first sequence, offset, length."""
    rows, sequence = [], 0
    for number, pieces in patterns:
        offset = 0
        for size in sorted(set(pieces)):
            each = pieces.count(size)
            rows.append((size, number * each, each, sequence, offset))
            offset += size * each
        sequence += number
    size, pieces, each, first, offset = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return np.stack([np.cumsum(pieces) - pieces, each, first, offset, size])


def pack_texts(documents: DataFrame, room: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Every text's pieces with their place: ``sequence_id`` and ``offset``.

    A text's ids are followed by id 0, and only texts longer than ``room`` tokens
    are cut.  ``piece`` counts a text's pieces from 0; ``start`` and ``length`` tell which
    of its ids they hold and ``ids_crc32`` is their checksum.  A null or empty text is
    one piece of one token.  Repeated rows are packed one by one, null ids are kept,
    and other columns are ignored.  ``vocabulary`` is the path of a vocabulary file
    with word ends, read once where the job is started.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        content = file.read()
    pieces = stored(cut_texts(documents, room, content), "text-pieces")
    counts = np.zeros(room + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # no more rows than a sequence has tokens
        counts[row[0]] = row[1]
    places = pattern_places(pack_lengths(counts, room))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            at = np.searchsorted(places[0], number, side="right") - 1
            first, each, sequence, offset, size = places[:, at]
            nth = number - first
            yield pa.record_batch([*batch.columns[:-1], pa.array(sequence + nth // each), pa.array(offset + nth % each * size)],
                                  names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    order = [F.col(c) for c in ("length", "doc_id", "piece", "ids_crc32")]
    return global_row_number(pieces, order, "number").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
