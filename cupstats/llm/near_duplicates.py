"""Near-duplicate texts by bottom-k sketches of their word shingles.

One hash function orders all shingles; a text's sketch is its k smallest
values.  Inverted lists of retained values give the texts that overlap, the
sketch of two texts' union estimates how much, and the full shingle sets of
the remaining pairs decide.

Texts with the same shingle set are one *class* from the start, so thousands of
copies cost no more than one text.  Within a sketch the values held by the
fewest classes are looked up first: two texts as similar as asked share at
least ``need`` retained values, so one of them is among the first
``size - need + 1`` in any common order.  Passages that many texts share come
last in that order, so their long lists are only read for texts made of little
else.

Large groups of slightly different copies are joined without looking at all
their pairs: first every text is compared with the most typical text of each of
its lists, and then only texts that are still apart are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cupstats.llm.components import components
from cupstats.llm.tables import stored
from cupstats.llm.words import hashed_words, mix, shingles

SHINGLE_WORDS = 5
RETAINED = 64
# How far, in standard deviations, a sketch may fall short of the similarity
# asked for before a pair is dropped: one in 30,000 pairs at the very limit.
SLACK = 4.0
# Besides, whether the number of values in each part of the hash range is odd.
# Each value that only one of two texts has flips one of these bits, so they tell
# how much two sets differ and are small enough to ride along in inverted lists.
PARTS = 512
BITS = [f"bits_{i}" for i in range(PARTS // 64)]
# Flipped in retained values, so that they sort as signed numbers in the order
# of the hashes, by which sketches are cut.
TOP_BIT = np.uint64(1 << 63)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of texts: the sorted distinct shingle hashes of each, and offsets."""
    for words in hashed_words(texts):
        found, offsets = shingles(words, size)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        fresh = np.ones(len(found), bool)
        fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        found, owner = found[fresh], owner[fresh]
        yield found, np.searchsorted(owner, np.arange(len(offsets)))


def sketch_texts(documents: DataFrame, size: int = SHINGLE_WORDS, retained: int = RETAINED) -> DataFrame:
    """``doc_id``, the number of distinct shingles, fingerprints of the set, the sketch and rough bits."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            # Few texts at a time, since each needs room for its bits.
            for batch in (whole.slice(i, 1_024) for i in range(0, len(whole), 1_024)):
                yield from rows(batch)

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        done = 0
        for found, offsets in shingle_sets(batch.column("text"), size):
            counts = np.diff(offsets)
            zero = np.zeros(1, np.uint64)
            total = np.concatenate([zero, np.cumsum(mix(found))])
            other = np.concatenate([zero, np.cumsum(mix(~found))])
            kept = np.minimum(counts, retained)
            ends = np.concatenate([[0], np.cumsum(kept)])
            place = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], kept)
            part = np.repeat(np.arange(len(counts)) * PARTS, counts) + (found % np.uint64(PARTS)).astype(np.int64)
            odd = np.bincount(part, minlength=len(counts) * PARTS).astype(np.uint8) & 1
            bits = np.packbits(odd.reshape(-1, PARTS), axis=1).view(np.int64)
            yield pa.record_batch({
                **{name: bits[:, i] for i, name in enumerate(BITS)},
                "doc_id": batch.column("doc_id").slice(done, len(counts)),
                "n_shingles": counts.astype(np.int64),
                "total": (total[offsets[1:]] - total[offsets[:-1]]).view(np.int64),
                "other": (other[offsets[1:]] - other[offsets[:-1]]).view(np.int64),
                "sketch": pa.ListArray.from_arrays(ends.astype(np.int32), (found[place] ^ TOP_BIT).view(np.int64))})
            done += len(counts)

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "".join(f"{b} long, " for b in BITS) + "doc_id long, n_shingles long, total long, other long, sketch array<long>")


def shared_at_least(count: Column, percent: int, retained: int) -> Column:
    """Retained values that two similar texts share, given the size of one's set.

    Sets that fit a sketch with room for a similar set are compared exactly.
    """
    p = percent / 100
    sampled = int(p * retained - SLACK * (p * (1 - p) * retained) ** 0.5)
    return F.when(count <= int(p * retained), F.ceil(count * percent / 100)).otherwise(sampled)


def rarest_values(classes: DataFrame, percent: int, retained: int) -> DataFrame:
    """The inverted lists that have to be read: ``value``, ``doc_id``, what pairs are judged by first.

    ``typical`` is higher the more other classes hold a text's retained values, and
    ``looked_up`` has the values of all lists that hold the text, in the common order.
    """
    carried = ["doc_id", "n_shingles", *BITS]
    values = classes.select(*carried, F.explode("sketch").alias("value"))
    held = values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    # Values that no other class holds come first in the order and find nothing.
    size = F.least(F.col("n_shingles"), F.lit(retained))
    places = size - shared_at_least(F.col("n_shingles"), percent, retained) + 1 - (size - F.size("common"))
    return (values.select("doc_id", "value").join(held, "value").groupBy("doc_id")
            .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("common"),
                 F.sum("holders").alias("typical"))
            .join(classes.select(*carried), "doc_id")
            .select(*carried, "typical",
                    F.slice("common.value", F.lit(1), F.greatest(places, F.lit(0)).cast("int")).alias("looked_up"))
            .select("*", F.explode("looked_up").alias("value")))


def may_be_similar(percent: int) -> Column:
    """Whether columns ``x_a`` and ``x_b`` of two texts leave room for the similarity asked for."""
    differing = sum((F.bit_count(F.col(f"{b}_a").bitwiseXOR(F.col(f"{b}_b"))) for b in BITS), F.lit(0))
    sizes = F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent
    # So many values at most are in one set only, and flip so many bits.
    single = (F.col("n_shingles_a") + F.col("n_shingles_b")) * ((100 - percent) / (100 + percent))
    flipped = (1 - F.exp(single * (-2 / PARTS))) * (PARTS / 2)
    spread = F.sqrt(F.greatest(F.lit(1.0), (1 - F.exp(single * (-4 / PARTS))) * (PARTS / 4)
                               - single * F.exp(single * (-4 / PARTS))))
    return sizes & (differing <= flipped + spread * SLACK)


def met_first() -> Column:
    """Whether this is the first of all lists that hold both texts, so that a pair is made once."""
    return F.get(F.array_intersect("looked_up_a", "looked_up_b"), 0) == F.col("value")


def sided(df: DataFrame, side: str) -> DataFrame:
    """``df`` with ``_a`` or ``_b`` after every column but ``value``."""
    return df.select(*[F.col(c) if c == "value" else F.col(c).alias(f"{c}_{side}") for c in df.columns])


def similar_texts(pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``, ``text_a``, ``text_b``) whose full sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few pairs at a time, since their texts are copied.
        for batch in (whole.slice(i, 1_024) for whole in batches for i in range(0, len(whole), 1_024)):
            # A text of many pairs is cut into shingles once.
            ids = np.concatenate([np.asarray(batch.column(c)) for c in ("a", "b")])
            _, first, place = np.unique(ids, return_index=True, return_inverse=True)
            texts = pa.concat_arrays([batch.column(c) for c in ("text_a", "text_b")]).take(pa.array(first))
            sets = [found[x:y] for found, offsets in shingle_sets(texts, size)
                    for x, y in zip(offsets[:-1], offsets[1:])]
            linked = np.zeros(len(batch), bool)
            for row, (one, two) in enumerate(zip(place[:len(batch)], place[len(batch):])):
                one, two = sets[one], sets[two]
                both = np.sort(np.concatenate([one, two]))
                both = np.count_nonzero(both[1:] == both[:-1])
                linked[row] = 100 * both >= percent * (len(one) + len(two) - both)
            yield pa.record_batch({c: batch.column(c).filter(pa.array(linked)) for c in ("a", "b")})

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def likely_pairs(pairs: DataFrame, sketch: DataFrame, percent: int, retained: int) -> DataFrame:
    """The ``pairs`` whose union's sketch holds enough values of both texts."""
    p = percent / 100
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, retained)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    limit = p * F.size(union) - F.when(F.size(union) < retained, 0.001).otherwise(
        SLACK * (p * (1 - p) * retained) ** 0.5)
    return stored(pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
                  .where(shared >= limit).select("a", "b"), "likely-pairs")


def near_duplicates(documents: DataFrame, percent: int = 80, size: int = SHINGLE_WORDS,
                    retained: int = RETAINED) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every text.

    Texts are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` percent; ``component_id`` is the smallest
    id reachable over links, and that text is ``kept``.  A text with fewer words
    has one shingle; null texts and texts without words have none, and stay
    alone.  Repeated rows get the same answer.  Other columns are ignored.
    """
    sketches = stored(sketch_texts(documents, size, retained), "sketches")
    same = ["n_shingles", "total", "other"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")),
                     "text-classes")
    firsts = stored(sketches.join(classes.select(F.col("first").alias("doc_id")), "doc_id")
                    .dropDuplicates(["doc_id"]), "class-sketches")
    index = stored(rarest_values(firsts, percent, retained), "inverted-lists")

    def links(pairs: DataFrame) -> DataFrame:
        likely = likely_pairs(pairs, firsts.select("doc_id", "sketch"), percent, retained)
        # Only texts that take part in a pair are read again.
        wanted = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        texts = stored(documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
                       .dropDuplicates(["doc_id"]), "paired-texts")
        return stored(similar_texts(likely.join(texts.toDF("a", "text_a"), "a")
                                    .join(texts.toDF("b", "text_b"), "b"), size, percent), "links")

    pair = [F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")]
    judged = ["doc_id", "n_shingles", *BITS]
    centre = index.groupBy("value").agg(
        F.max_by(F.struct(*judged), F.struct("typical", -F.col("doc_id"))).alias("centre")).select("value", "centre.*")
    near = links(sided(index, "a").join(sided(centre, "b"), "value")
                 .where((F.col("doc_id_a") != F.col("doc_id_b")) & may_be_similar(percent)).select(*pair).distinct())

    joined = components(near).toDF("doc_id", "root")
    apart = index.join(joined, "doc_id", "left").select(
        *judged, "looked_up", "value", F.coalesce("root", "doc_id").alias("root"))
    far = links(sided(apart, "a").join(sided(apart, "b"), "value")
                .where((F.col("doc_id_a") < F.col("doc_id_b")) & (F.col("root_a") != F.col("root_b"))
                       & may_be_similar(percent) & met_first()).select(*pair))

    roots = components(near.union(far))
    found = classes.join(roots.toDF("first", "root"), "first", "left").select(
        *same, F.coalesce("root", "first").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketches.drop("sketch", *BITS).join(found, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
