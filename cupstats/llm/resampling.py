"""Choosing texts that resemble a target collection, by importance resampling.

Every word falls into one of a fixed number of buckets.  A bucket's gain is the
logarithm of how much more often the target has it than the documents, and a
text's weight is the sum over its words.  Adding Gumbel noise to the weights and
taking the highest scores draws texts without replacement in proportion to
their weights.

Finding the highest scores needs no sort of all texts: each job counts, over the
stored scores, how many lie at or above a few thresholds, and so cuts the range
that holds the cutoff, first by score and then by id among equal scores.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cupstats.llm.tables import stored
from cupstats.llm.words import LOWER, hashed_words
from cupstats.operators.ordering import global_row_number

BUCKETS = 10_000
# One count job tries so many thresholds, which replaces four halvings.
THRESHOLDS = 15
# Everything but digits, letters and bytes of other alphabets separates words.
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def crc_table() -> np.ndarray:
    """What each byte adds to a CRC-32 checksum."""
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, (value >> 1) ^ np.uint32(0xEDB88320), value >> 1)
    return value


CRC = crc_table()
# Longer words get their checksum one by one.
SHORT = 32


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of every range of ``data``, byte by byte over all ranges at once."""
    sizes = end - start
    order = np.argsort(-np.minimum(sizes, SHORT + 1), kind="stable")
    left = np.searchsorted(-sizes[order], -np.arange(1, SHORT + 1), side="right")
    first, value = start[order], np.full(len(start), 0xFFFFFFFF, np.uint32)
    for i, n in enumerate(left):
        value[:n] = CRC[(value[:n] ^ data[first[:n] + i]) & 0xFF] ^ (value[:n] >> 8)
    out = np.empty(len(start), np.uint32)
    out[order] = ~value
    for i in np.flatnonzero(sizes > SHORT):
        out[i] = zlib.crc32(data[start[i]:end[i]])
    return out


def bucketed(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of a batch's texts: the bucket of every word, and each text's offset."""
    for words in hashed_words(batch.column("text"), between=BETWEEN):
        yield checksums(LOWER[words.data], words.start, words.end) % BUCKETS, words.offsets


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of all ``texts`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for found, _ in bucketed(batch):
                total += np.bincount(found, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": held, "n": total[held]})

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the smoothed log ratio of each bucket's shares, rounded down."""
    all_documents, all_target = int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_documents + BUCKETS) / ((s + 1) * (all_target + BUCKETS))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def noise(doc_id: int, seed: int) -> int:
    """1000 times a standard Gumbel number made from the id, rounded down."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def scored_texts(documents: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight`` and ``score`` of every text."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column("doc_id"), 0
            for found, offsets in bucketed(batch):
                sums = np.concatenate([[0], np.cumsum(gains[found])])
                weight = sums[offsets[1:]] - sums[offsets[:-1]]
                own = ids.slice(done, len(weight))
                score = [None if i is None else w + noise(i, seed) for i, w in zip(own.to_pylist(), weight.tolist())]
                yield pa.record_batch({"doc_id": own, "n_features": np.diff(offsets), "weight": weight,
                                       "score": pa.array(score, pa.int64())})
                done += len(weight)

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_features long, weight long, score long")


def highest_with(rows: DataFrame, low: int, high: int, wanted: int, reaches: Callable[[int], Column]) -> int:
    """The highest ``x`` from ``low`` to ``high`` that ``wanted`` rows reach; ``low`` must be reached."""
    while low < high:
        tried = sorted({low + -(-(high - low) * i // (THRESHOLDS + 1)) for i in range(1, THRESHOLDS + 1)} | {high})
        counts = rows.agg(*[F.count_if(reaches(x)) for x in tried]).first()
        enough = [x for x, n in zip(tried, counts) if n >= wanted]
        beyond = [x for x, n in zip(tried, counts) if n < wanted]
        low, high = max(enough, default=low), min(beyond, default=high + 1) - 1
    return low


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with at least ``least_words`` words, ``percent`` percent are
    drawn; ``rank`` counts them from 1 by falling score, equal scores by id, and is
    null for the others.  Null texts have no words and weight 0.  Rows without an
    id are returned without score and never drawn.  Repeated rows compete one by
    one; equal ones are interchangeable.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = stored(scored_texts(documents, gains, seed), "resampling-scores")
    able = (F.col("n_features") >= least_words) & F.col("score").isNotNull()
    rows = scored.where(able)
    held = rows.agg(F.count("*"), F.min("score"), F.max("score"), F.min("doc_id"), F.max("doc_id")).first()
    wanted = held[0] * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select("*", unranked)
    score, doc_id = F.col("score"), F.col("doc_id")
    cutoff = highest_with(rows, held[1], held[2], wanted, lambda x: score >= x)
    above = rows.where(score > cutoff).count()
    tied = rows.where(score == cutoff)
    # Of the tied rows the smallest ids are drawn, so ids are searched from above.
    last = -highest_with(tied, -held[4], -held[3], wanted - above, lambda x: doc_id <= -x)
    drawn = F.coalesce(able & ((score > cutoff) | ((score == cutoff) & (doc_id <= last))), F.lit(False))
    ranked = global_row_number(scored.where(drawn), [-score, doc_id, F.col("n_features")], "place")
    # Only equal rows can be more than wanted.
    place = F.col("place") + 1
    return scored.where(~drawn).select("*", unranked).union(
        ranked.select(*scored.columns, F.when(place <= wanted, place).alias("rank")))
