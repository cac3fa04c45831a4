"""Benchmark items that reappear in training texts, found with spaced seeds.

A fixed mask picks some word positions of a window and ignores the others, so
its hash still agrees when ignored words were substituted.  The masks below are
chosen together: within any 15 aligned words of which 12 agree, at least one
mask sees only agreeing words.  Items under 13 words have masks of their own that
span the whole item.

The seeds of texts and items are joined by hash.  A bit map of all item seeds, of
fixed size, first drops nearly all seeds of the texts, so that only likely ones are
shuffled.  Every hit is verified by comparing the words of the whole item along
that alignment.  Equal texts are searched once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, functions as F

from cupstats.llm.tables import stored
from cupstats.llm.words import BASE, hashed_words, mix
from cupstats.operators.joins import bounded_broadcast

MASKS = ("1101111", "11100010011", "10001101011")
WINDOW = 15
AGREEING = 12
# The masks above fit items from 13 words up; items under 7 words must agree in full.
LONG, SHORT = 13, 7

FILTER_BITS = 26
# A text is sent once for about this many alignments that are to be verified in it.
ALIGNMENTS = 1000
# Up to so many digests are sent to where the texts are; for more, the texts are shuffled.
SENT_DIGESTS = 1_000_000


def masks_of(n_words: int) -> tuple[str, ...]:
    """Masks of which one sees only agreeing words if an item of this length agrees well enough."""
    if n_words >= LONG:
        return MASKS
    other = n_words * (WINDOW - AGREEING) // WINDOW if n_words >= SHORT else 0
    # Positions fall into classes; so many substitutions touch no more classes than a mask ignores.
    classes = other + 2
    return tuple("".join("0" if i % classes in ignored else "1" for i in range(n_words))
                 for ignored in combinations(range(classes), other))


def seeds(hashes: np.ndarray, offsets: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the picked words at every place where the mask fits into one text, and these places."""
    room = len(hashes) - len(mask) + 1
    if room <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(room, zlib.crc32(mask.encode()), np.uint64)
    for i, picked in enumerate(mask):
        if picked == "1":
            total = total * BASE + hashes[i:i + room]
    inside = np.ones(room + len(mask), bool)
    for back in range(1, len(mask)):
        inside[np.maximum(offsets[1:] - back, 0)] = False
    places = np.flatnonzero(inside[:room])
    return mix(total[places]), places


def lowered(texts: pa.Array) -> pa.Array:
    """The texts in lower case, beyond A-Z too."""
    return pa.compute.utf8_lower(texts)


def item_words(benchmark: DataFrame, min_words: int) -> DataFrame:
    """The distinct items of at least ``min_words`` words, with the hashes of their words."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in hashed_words(lowered(batch.column("text"))):
                rows = batch.slice(part.first, part.last - part.first)
                words = [part.hashes[a:b].tobytes() for a, b in zip(part.offsets[:-1], part.offsets[1:])]
                yield pa.record_batch({"item": rows.column("item"), "item_id": rows.column("item_id"),
                                       "n_words": part.counts.astype(np.int64), "words": pa.array(words, pa.binary())})

    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    return stored(items.select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text")
                  .mapInArrow(split, "item long, item_id long, n_words long, words binary")
                  .where(F.col("n_words") >= max(min_words, 1)), "benchmark-words")


def item_seeds(items: DataFrame) -> DataFrame:
    """``seed``, ``item`` and ``item_place`` of every seed of the items."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words in zip(batch.column("item").to_pylist(), batch.column("words").to_pylist()):
                hashes = np.frombuffer(words, np.uint64)
                for mask in masks_of(len(hashes)):
                    found, places = seeds(hashes, np.array([0, len(hashes)]), mask)
                    yield pa.record_batch({"seed": found.view(np.int64), "item": np.full(len(found), item, np.int64),
                                           "item_place": places})

    return stored(items.select("item", "words").mapInArrow(find, "seed long, item long, item_place long"), "benchmark-seeds")


def probes(seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two places of a seed in the bit map: its highest and its lowest bits."""
    return seed >> np.uint64(64 - FILTER_BITS), seed & np.uint64((1 << FILTER_BITS) - 1)


def seed_filter(known: DataFrame) -> np.ndarray:
    """Bit map of all item seeds, as 64-bit cells; its size does not depend on theirs."""
    place = F.explode(F.array(F.shiftrightunsigned("seed", 64 - FILTER_BITS),
                              F.col("seed").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))))
    cells = known.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return bits


def likely_seeds(texts: DataFrame, masks: list[str], bits: np.ndarray) -> DataFrame:
    """``digest``, ``seed`` and ``place`` of the texts' seeds that the bit map has."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(lowered(batch.column("text"))):
                for mask in masks:
                    found, places = seeds(words.hashes, words.offsets, mask)
                    likely = np.ones(len(found), bool)
                    for place in probes(found):
                        likely &= (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
                    found, places = found[likely], places[likely]
                    text = np.searchsorted(words.offsets, places, side="right") - 1
                    if len(mask) < SHORT:  # the first place says it all
                        _, first = np.unique(np.stack([text.astype(np.uint64), found]), axis=1, return_index=True)
                        found, places, text = found[first], places[first], text[first]
                    yield pa.record_batch({"digest": batch.column("digest").take(pa.array(text + words.first)),
                                           "seed": found.view(np.int64), "place": places - words.offsets[text]})

    return texts.mapInArrow(find, "digest string, seed long, place long")


def agreement(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int] | None:
    """First word of the best window and all agreeing words, if the item agrees well enough there.

    Word ``i`` of the item is compared with word ``i + shift`` of the text.
    """
    low, high = max(0, -shift), min(len(item), len(text) - shift)
    window = min(WINDOW, len(item))
    if high - low < window:
        return None
    same = item[low:high] == text[low + shift:high + shift]
    total = np.concatenate([[0], np.cumsum(same)])
    run = total[window:] - total[:-window]
    best = int(run.argmax())
    enough = window if len(item) < SHORT else -(-window * AGREEING // WINDOW)
    return (low + shift + best, int(total[-1])) if run[best] >= enough else None


def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The alignments of each row's text that hold."""
    for batch in batches:
        for words in hashed_words(lowered(batch.column("text"))):
            out = []
            for row in range(words.first, words.last):
                text = words.hashes[words.offsets[row - words.first]:words.offsets[row - words.first + 1]]
                for hit in batch.column("alignments")[row].as_py():
                    held = agreement(text, np.frombuffer(hit["words"], np.uint64), hit["shift"])
                    if held:
                        out.append((batch.column("digest")[row].as_py(), hit["item_id"], *held))
            digest, item, first, same = zip(*out) if out else ((),) * 4
            yield pa.record_batch({"digest": pa.array(digest, pa.string()), "item_id": pa.array(item, pa.int64()),
                                   "first_word": pa.array(first, pa.int64()), "agreeing_words": pa.array(same, pa.int64())})


def best_match(found: DataFrame, text: str) -> DataFrame:
    best = F.max_by(F.struct("first_word", "agreeing_words"), F.struct("agreeing_words", -F.col("first_word")))
    return found.groupBy(text, "item_id").agg(best.alias("best")).select(text, "item_id", "best.*")


def leaks(documents: DataFrame, benchmark: DataFrame, min_words: int) -> DataFrame:
    """Each leaked item once per different text, which its MD5 ``digest`` stands for."""
    items = item_words(benchmark, min_words)
    known = item_seeds(items)
    lengths = items.select(F.least("n_words", F.lit(LONG)).alias("n")).distinct().collect()
    masks = sorted({mask for row in lengths for mask in masks_of(row.n)})
    texts = documents.where("text is not null").select(F.md5("text").alias("digest"), "text")
    aligned = stored(likely_seeds(texts, masks, seed_filter(known)).distinct().join(known, "seed")
                     .select("digest", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct(), "alignments")

    # A text with very many alignments is verified in several tasks.
    per_text = stored(aligned.groupBy("digest").agg(F.ceil(F.count("*") / ALIGNMENTS).alias("parts")), "aligned-texts")
    part = F.pmod(F.xxhash64("item", "shift"), F.col("parts"))
    grouped = (aligned.join(per_text, "digest").join(items, "item").groupBy("digest", part.alias("part"))
               .agg(F.collect_list(F.struct("item_id", "shift", "words")).alias("alignments")))
    likely = bounded_broadcast(per_text.select("digest"), SENT_DIGESTS)
    hit = texts.join(likely, "digest", "left_semi").dropDuplicates(["digest"])
    found = grouped.join(hit, "digest").select("digest", "text", "alignments").mapInArrow(
        verify, "digest string, item_id long, first_word long, agreeing_words long")
    return stored(best_match(found, "digest"), "leaks")


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``first_word`` and ``agreeing_words`` of every leaked item.

    An item counts as leaked into a text if at least 12 of some 15 successive
    words agree in place; items of 7 to 14 words need the same share of all
    their words, and shorter ones must agree in full.  Case is ignored.
    ``first_word`` is where the best such window starts in the text.  An item found
    at several places of a text is reported once, at its best match.  Null and empty
    texts match nothing; repeated rows are reported once.
    """
    found = leaks(documents, benchmark, 1)
    ids = documents.select("doc_id", F.md5("text").alias("digest"))
    return best_match(ids.join(found, "digest"), "doc_id")


def clean_texts(documents: DataFrame, benchmark: DataFrame, min_words: int = SHORT) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, into which no item leaked.

    Items under ``min_words`` words do not count, since ordinary texts hold such
    phrases by chance.  Rows with a null or empty text stay.
    """
    found = bounded_broadcast(leaks(documents, benchmark, min_words).select("digest").distinct(), SENT_DIGESTS)
    return documents.join(found, F.md5(documents.text) == found.digest, "left_anti")
