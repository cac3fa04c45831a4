"""Text probability under a Katz back-off model of all words and word pairs.

The model counts every training token and every pair of neighbours.  Good-Turing
discounts take probability from what was seen and give it to what was not; a pair
without a count backs off to its second word's own probability, with a weight that
makes the probabilities after each word add up to one exactly.

Every token starts from that back-off, which only needs one value for each word:
its own probability times its weight as the word before.  Pairs with a count then
add a *gain*, the log-ratio between their estimate and the back-off.  So a text is
scored by joining its distinct words and its distinct pairs to one value each.

Both tables grow with the corpus and stay distributed.  Pairs are counted and
looked up in parts of their hash range, one after another, so that the shuffle
files of only one part are on disk at a time.  Joins look values up in hash tables
of one partition's different words or pairs, so neither side is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cupstats.llm.tables import stored
from cupstats.llm.words import BASE, hashed_words, mix, prefix_hashes, range_hashes

# Words with at least this share of all tokens have their values sent to every
# task (at most as many words); the values of the others are joined.
COMMON = 1 << 18
# Good-Turing discounts apply to counts up to this one.
DISCOUNTED = 5
FLUSH = 1 << 21
# Counts leave a task in batches of at most so many rows: Spark holds each batch whole.
BATCH_ROWS = 1 << 16
# A part of the pairs is looked up for each so many training tokens, up to
# ``PARTS``; two parts are counted together.
PART_TOKENS = 20_000_000
PARTS = 6

END = np.uint64(0x656E64206F660000)    # stands for the end of a text
START = np.uint64(0x7374617274206F66)  # only ever precedes a word


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of texts: hashed words with an end after each text's last, and offsets."""
    for words in hashed_words(texts):
        ends = words.offsets[1:] + np.arange(1, len(words.offsets))
        out = np.full(ends[-1], END, np.uint64)
        out[np.arange(len(words.hashes)) + words.owners] = words.hashes
        yield out, np.concatenate([[0], ends])


def pair_keys(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(before * BASE + token)


def neighbours(token: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The token before each one, ``START`` for a text's first."""
    before = np.concatenate([[START], token[:-1]])
    before[offsets[:-1]] = START
    return before


def part_of(key: np.ndarray, parts: int) -> np.ndarray:
    return (key >> np.uint64(33)) % np.uint64(parts)


def in_batches(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The columns as record batches of ``BATCH_ROWS`` rows; no row gives one empty batch."""
    rows = len(next(iter(columns.values())))
    for i in range(0, max(rows, 1), BATCH_ROWS):
        yield pa.record_batch({name: values[i:i + BATCH_ROWS] for name, values in columns.items()})


def summed(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Distinct keys with their counts, at most about ``FLUSH`` keys held at a time."""
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merge(pending: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        fresh, n = np.unique(np.concatenate(pending), return_counts=True)
        both, place = np.unique(np.concatenate([keys, fresh]), return_inverse=True)
        return both, np.bincount(place, np.concatenate([counts, n])).astype(np.int64)

    pending: list[np.ndarray] = []
    for part in parts:
        pending.append(part)
        if sum(map(len, pending)) > FLUSH:
            keys, counts = merge(pending)
            pending = []
            if len(keys) > FLUSH:
                yield from in_batches(word=keys, n=counts)
                keys, counts = keys[:0], counts[:0]
    if pending:
        keys, counts = merge(pending)
    yield from in_batches(word=keys, n=counts)


def discounts(repeated: dict[int, int]) -> np.ndarray:
    """Share of a count that is kept, for counts 0 to ``DISCOUNTED``.

    ``repeated[r]`` is the number of n-grams seen r times.  Where these numbers
    are too irregular for a Good-Turing estimate, half a count is taken instead.
    """
    n = [repeated.get(r, 0) for r in range(DISCOUNTED + 2)]
    kept = np.ones(DISCOUNTED + 1)
    beyond = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        good = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond) if n[r] and beyond != 1 else 0
        kept[r] = good if 0 < good < 1 else (r - 0.5) / r
    return kept


def discounted(n: Column, kept: np.ndarray) -> Column:
    """What the discounts leave of a count."""
    share = F.lit(1.0)
    for r in range(1, DISCOUNTED + 1):
        share = F.when(n == r, float(kept[r])).otherwise(share)
    return share * n


@dataclass
class Katz:
    """Totals of the training texts and the values of common words."""

    train_tokens: int
    distinct: int
    kept: np.ndarray      # discounts of word counts
    scale: float          # makes all word probabilities add up to one
    unknown: float        # probability of all words never seen
    parts: int            # of the pairs' hash range
    words: np.ndarray     # common words, sorted hashes
    counts: np.ndarray
    values: np.ndarray | None = None  # log10 of own probability times back-off weight
    start: float = 0.0    # log10 of the back-off weight at a text's start

    def place(self, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where tokens are among the common words, and whether they are."""
        if not len(self.words):
            return np.zeros(len(token), np.int64), np.zeros(len(token), bool)
        place = np.minimum(np.searchsorted(self.words, token), len(self.words) - 1)
        return place, self.words[place] == token

    def own_probability(self, n: Column) -> Column:
        """Probability of a word seen ``n`` times, at least once."""
        return discounted(n, self.kept) * (self.scale / max(self.train_tokens, 1))

    def base(self, n: np.ndarray) -> np.ndarray:
        """log10 of the plain estimate that adds a tenth to every count."""
        return np.log10((n + 0.1) / (self.train_tokens + 0.1 * (self.distinct + 1)))


@dataclass
class NGrams:
    """``words``: ``word``, ``n``, ``own``, ``weight``; ``pairs``: ``key``, ``gain``, two parts a table."""

    words: DataFrame
    pairs: list[DataFrame]


def looked_up(values: DataFrame) -> DataFrame:
    """A join's side with one row for each key, so that every partition holds an even share of it."""
    return values.hint("shuffle_hash")


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from summed(token.view(np.int64) for batch in batches for token, _ in tokens(batch.column("text")))

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def merged_pairs(held: list[tuple[np.ndarray, ...]], model: Katz) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of the ``held`` keys, words before and words, with their counts; empties ``held``."""
    # One column after another, since all at once would take twice the memory.
    key, first, n = np.unique(np.concatenate([h[0] for h in held]), return_index=True, return_counts=True)
    before, word = (np.concatenate([h[i] for h in held])[first] for i in (1, 2))
    held.clear()
    for i in range(0, len(key), BATCH_ROWS):
        some = slice(i, i + BATCH_ROWS)
        place, common = model.place(word[some])
        known = np.zeros(len(common), np.int64)
        known[common] = model.counts[place[common]]
        yield pa.record_batch({
            "place": np.where(common, key[some], word[some]).view(np.int64), "key": key[some].view(np.int64),
            "before": before[some].view(np.int64), "known": known, "n": n[some]})


def count_pairs(texts: DataFrame, model: Katz, words: DataFrame, table: int) -> DataFrame:
    """``key``, ``before``, ``n`` and the second word's own count, for two parts of the pairs.

    Pairs are dealt out by their second word, whose count is joined there.  Those
    that end in a common word are dealt out by themselves and bring its count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for token, offsets in tokens(batch.column("text")):
                before = neighbours(token, offsets)
                key = pair_keys(before, token)
                mine = part_of(key, model.parts) // np.uint64(2) == table
                held.append((key[mine], before[mine], token[mine]))
                if sum(len(h[0]) for h in held) > FLUSH:
                    yield from merged_pairs(held, model)
        if held:
            yield from merged_pairs(held, model)

    counted = (texts.select("text").mapInArrow(count, "place long, key long, before long, known long, n long")
               .repartition("place").groupBy("place", "key")
               .agg(F.first("before").alias("before"), F.first("known").alias("known"), F.sum("n").alias("n")))
    return counted.join(looked_up(words.toDF("place", "joined")), "place", "left").select(
        "key", "before", "n", F.when(F.col("known") > 0, F.col("known")).otherwise(F.col("joined")).alias("word_n"))


def repeats(counts: DataFrame) -> dict[int, int]:
    """How many n-grams occur r times, for the small r that discounts need."""
    return {r.n: r["count"] for r in counts.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()}


def back_off(pairs: DataFrame, model: Katz, kept: np.ndarray) -> DataFrame:
    """For each word ``before`` others: log10 of its back-off ``weight`` and of what scales its pairs' counts.

    What the discounts free, half a count at least, is shared among the words
    never seen after it, in proportion to their own probability.
    """
    total, left = F.col("total"), F.col("left")
    free = F.greatest(1 - left / total, 0.5 / total)
    weight = free / F.greatest(1 - F.col("followers"), F.lit(model.unknown))
    return (pairs.groupBy("before")
            .agg(F.sum("n").alias("total"), F.sum(discounted(F.col("n"), kept)).alias("left"),
                 F.sum(model.own_probability(F.col("word_n"))).alias("followers"))
            .select("before", F.log10(weight).alias("weight"), F.log10((1 - free) / left).alias("scale")))


def fit_katz(texts: DataFrame) -> tuple[Katz, NGrams]:
    """The model of all ``texts`` and its tables of words and pairs."""
    counted = stored(count_words(texts), "word-counts")
    distinct, n_tokens = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    is_common = (F.col("n") * COMMON >= n_tokens) | (F.col("word") == int(END))

    few = repeats(counted)
    kept = discounts(few)
    freed = sum((1 - kept[r]) * r * few.get(r, 0) for r in range(1, DISCOUNTED + 1)) / max(n_tokens, 1)
    unknown = max(freed, 0.5 / max(n_tokens, 1)) if n_tokens else 1.0

    def common(table: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
        found = table.where(is_common).select("word", value).toArrow()
        word, values = np.asarray(found["word"]).view(np.uint64), np.asarray(found[value])
        order = np.argsort(word)
        return word[order], values[order]

    model = Katz(n_tokens, distinct, kept, (1 - unknown) / max(1 - freed, 1e-9), unknown,
                 min(PARTS, 1 + n_tokens // PART_TOKENS), *common(counted, "n"))

    tables = [stored(count_pairs(texts, model, counted, i), "pair-counts") for i in range((model.parts + 1) // 2)]
    pairs = reduce(DataFrame.union, tables)
    kept = discounts(repeats(pairs))
    befores = stored(back_off(pairs, model, kept), "back-off-weights")
    words = stored(counted.join(befores.select(F.col("before").alias("word"), "weight"), "word", "left").select(
        "word", "n", F.log10(model.own_probability(F.col("n"))).alias("own"),
        F.coalesce("weight", F.lit(0.0)).alias("weight")), "word-values")
    start = befores.where(F.col("before") == int(START)).first()
    model = replace(model, values=common(words.withColumn("value", F.col("own") + F.col("weight")), "value")[1],
                    start=start.weight if start else 0.0)
    gain = (F.log10(discounted(F.col("n"), kept) / model.own_probability(F.col("word_n")))
            + F.col("scale") - F.col("weight"))
    return model, NGrams(words, [t.join(looked_up(befores), "before").select("key", gain.cast("float").alias("gain"))
                                 for t in tables])


def text_keys(ids: pa.Array, token: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A key for each text that only rows with the same id and the same words share."""
    content = range_hashes(prefix_hashes(token), offsets[:-1], offsets[1:])
    return mix(content + mix(np.asarray(ids.fill_null(-1)).astype(np.int64).view(np.uint64)))


def distinct_in_texts(value: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct values, their text and how often they occur in it."""
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(fresh)
    return value[first], owner[first], np.diff(np.append(first, len(value)))


def score_words(documents: DataFrame, model: Katz, words: DataFrame) -> DataFrame:
    """Sums over the words of each text, as if all its pairs backed off."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for token, offsets in tokens(batch.column("text")):
                texts = len(offsets) - 1
                owner = np.repeat(np.arange(texts), np.diff(offsets))
                ids = batch.column("doc_id").slice(done, texts)
                done += texts
                rows = text_keys(ids, token, offsets)
                place, common = model.place(token)
                known, whose = place[common], owner[common]
                # One row per text with what is known here, under a key of its own ...
                yield pa.record_batch({
                    "row": rows.view(np.int64), "doc_id": ids, "word": mix(rows).view(np.int64),
                    "times": np.zeros(texts, np.int64), "copies": np.ones(texts, np.int64), "n_tokens": np.diff(offsets),
                    "n_known": np.bincount(whose, minlength=texts),
                    "base": np.bincount(whose, model.base(model.counts[known]), texts).astype(float),
                    "score": np.bincount(whose, model.values[known], texts) + model.start})
                # ... and one for each of its other words, whose values are joined.
                word, text, times = distinct_in_texts(token[~common], owner[~common])
                none = np.zeros(len(word), np.int64)
                yield pa.record_batch({
                    "row": rows[text].view(np.int64), "doc_id": ids.take(pa.array(text)), "word": word.view(np.int64),
                    "times": times, "copies": none, "n_tokens": none, "n_known": none,
                    "base": none.astype(float), "score": none.astype(float)})

    parts = documents.select("doc_id", "text").mapInArrow(
        score, "row long, doc_id long, word long, times long, copies long, n_tokens long, n_known long, "
               "base double, score double")
    n, times = F.coalesce("n", F.lit(0)), F.col("times")
    plain = (n + 0.1) / (model.train_tokens + 0.1 * (model.distinct + 1))
    value = F.coalesce(F.col("own") + F.col("weight"), F.lit(float(np.log10(model.unknown))))
    return parts.join(looked_up(words), "word", "left").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.sum("copies").alias("copies"), F.max("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(n > 0, times).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + times * F.log10(plain)).alias("base"), F.sum(F.col("score") + times * value).alias("score"))


def score_pairs(documents: DataFrame, model: Katz, pairs: DataFrame, part: int) -> DataFrame:
    """``row`` and the summed gain of the text's pairs in one part of the hash range."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for token, offsets in tokens(batch.column("text")):
                rows = text_keys(batch.column("doc_id").slice(done, len(offsets) - 1), token, offsets)
                done += len(rows)
                key = pair_keys(neighbours(token, offsets), token)
                mine = np.flatnonzero(part_of(key, model.parts) == part)
                key, text, times = distinct_in_texts(key[mine], np.searchsorted(offsets, mine, side="right") - 1)
                yield pa.record_batch({"key": key.view(np.int64), "row": rows[text].view(np.int64),
                                       "times": times.astype(np.int32)})

    own = documents.select("doc_id", "text").mapInArrow(split, "key long, row long, times int")
    here = pairs.where(F.shiftrightunsigned("key", 33) % model.parts == part)
    return own.join(looked_up(here), "key").groupBy("row").agg(F.sum(F.col("times") * F.col("gain").cast("double")).alias("gain"))


def score_texts(documents: DataFrame, model: Katz, ngrams: NGrams) -> DataFrame:
    """log10 probability of every whole text, and that of a plain word model.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``.  A null text counts as empty
    and has only its end.  Repeated rows each get a row; other columns are ignored.
    """
    gains = [stored(score_pairs(documents, model, ngrams.pairs[part // 2], part), "pair-gains")
             for part in range(model.parts)]
    gain = reduce(DataFrame.union, gains).groupBy("row").agg(F.sum("gain").alias("gain"))
    copies = F.col("copies")
    return (score_words(documents, model, ngrams.words).join(gain, "row", "left")
            # Rows with the same id and words were summed up together.
            .select("doc_id", "n_tokens", (F.col("n_known") / copies).cast("long").alias("n_known"),
                    F.lit(model.train_tokens).cast("long").alias("train_tokens"),
                    (F.col("base") / copies).alias("base_score"),
                    ((F.col("score") + F.coalesce("gain", F.lit(0.0))) / copies).alias("score"),
                    F.explode(F.array_repeat(F.lit(0), copies.cast("int"))).alias("copy")).drop("copy"))
