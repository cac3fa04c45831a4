"""Text quality: random-indexing word vectors, pooled per text, and a small network.

Learning uses a bounded sample of labelled texts.  Every vocabulary entry has a
sparse random *index vector*; an entry's *word vector* is the sum of the index
vectors seen around it (random indexing), so no word-by-word matrix is ever
built.  A text is the mean of the vectors of its words, and a two-layer numpy
network turns it into a probability, calibrated by a temperature fitted on
sample rows the network did not train on.

Each word counts twice: as itself, if it is in the vocabulary, and as its
*shape* (capitals, punctuation, digits, length, the same word again), which
covers words never seen before and repeated words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cupstats.llm.tables import stored
from cupstats.llm.words import Words, hashed_words, mix

# Bounds of the learning sample: labelled texts used, and the most frequent
# words among them that get a vector of their own.
SAMPLE_ROWS = 20_000
VOCABULARY = 8_192

SHAPES = 64
DIMENSIONS = 64
INDEX_ENTRIES = 6
WINDOW = 2
HIDDEN = 32
FIT_TASKS = 8
POOL_BYTES = 1 << 18


def word_shapes(words: Words) -> np.ndarray:
    """A number below ``SHAPES`` for each word's outer form."""
    data, start, end = words.data, words.start, words.end
    upper = (data >= ord("A")) & (data <= ord("Z"))
    digit = (data >= ord("0")) & (data <= ord("9"))
    letter = upper | ((data >= ord("a")) & (data <= ord("z"))) | (data >= 128)

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int32)])
        return total[end] - total[start]

    letters, uppers, digits = count(letter), count(upper), count(digit)
    marks = end - start - letters - digits
    again = np.zeros(len(start), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    first = words.offsets[:-1]
    again[first[words.counts > 0]] = False
    return (again + 2 * (uppers > 1) + 4 * (marks > 1) + 8 * (letters == 0)
            + 16 * (digits > 0) + 32 * (end - start > 12))


def entries(words: Words, vocabulary: np.ndarray) -> np.ndarray:
    """Vector rows of each word: its vocabulary entry (or none) and its shape."""
    found = np.searchsorted(vocabulary, words.hashes)
    found[found == len(vocabulary)] = 0
    known = vocabulary[found] == words.hashes if len(vocabulary) else np.zeros(len(found), bool)
    none = len(vocabulary) + SHAPES
    return np.stack([np.where(known, found, none), len(vocabulary) + word_shapes(words)], axis=1)


def index_vectors(size: int) -> np.ndarray:
    """Sparse random vectors with ``INDEX_ENTRIES`` entries of 1 or -1, the same in every task."""
    rows = np.repeat(np.arange(size, dtype=np.uint64), INDEX_ENTRIES)
    draws = mix(rows * np.uint64(INDEX_ENTRIES)
                + np.tile(np.arange(INDEX_ENTRIES, dtype=np.uint64), size) + np.uint64(1))
    out = np.zeros((size + 1, DIMENSIONS), np.float32)
    np.add.at(out, (rows.astype(int), (draws % np.uint64(DIMENSIONS)).astype(int)),
              np.where(draws >> np.uint64(63), 1, -1).astype(np.float32))
    return out


def pooled(words: Words, vectors: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words; zeros for a text without words."""
    rows = entries(words, vocabulary)
    summed = np.zeros((len(words.hashes) + 1, DIMENSIONS), np.float32)
    summed[:-1] = vectors[rows[:, 0]] + vectors[rows[:, 1]]
    out = np.zeros((words.last - words.first, DIMENSIONS), np.float32)
    filled = words.counts > 0
    if filled.any():
        out[filled] = np.add.reduceat(summed[:-1], words.offsets[:-1][filled])
    return out / np.maximum(words.counts, 1).astype(np.float32)[:, None]


@dataclass
class QualityModel:
    """Vocabulary, word vectors, network weights and temperature."""

    vocabulary: np.ndarray
    vectors: np.ndarray
    weights: list[np.ndarray]
    temperature: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of good quality for every whole text."""
        parts = [probability(self.weights, pooled(w, self.vectors, self.vocabulary), self.temperature)
                 for w in hashed_words(texts, POOL_BYTES)]
        return np.concatenate([*parts, np.zeros(0)])


def probability(weights: list[np.ndarray], x: np.ndarray, temperature: float = 1.0) -> np.ndarray:
    mean, scale, w1, b1, w2, b2 = weights
    logit = np.tanh(((x - mean) / scale) @ w1 + b1) @ w2 + b2
    return 1 / (1 + np.exp(-np.clip(logit / temperature, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 64,
                  rate: float = 0.01, decay: float = 1e-4) -> list[np.ndarray]:
    """Fit the two layers with Adam on the logistic loss."""
    random = np.random.default_rng(7)
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x = (x - mean) / scale
    w = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
         random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    m, v, step = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w], 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for i in range(0, len(x), batch):
            part, step = order[i:i + batch], step + 1
            hidden = np.tanh(x[part] @ w[0] + w[1])
            p = 1 / (1 + np.exp(-np.clip(hidden @ w[2] + w[3], -30, 30)))
            error = (p - y[part]) / len(part)
            back = np.outer(error, w[2]) * (1 - hidden ** 2)
            slopes = [x[part].T @ back + decay * w[0], back.sum(0),
                      hidden.T @ error + decay * w[2], np.array([error.sum()])]
            for j, g in enumerate(slopes):
                m[j] = 0.9 * m[j] + 0.1 * g
                v[j] = 0.999 * v[j] + 0.001 * g * g
                w[j] -= rate * (m[j] / (1 - 0.9 ** step)) / (np.sqrt(v[j] / (1 - 0.999 ** step)) + 1e-8)
    return [mean, scale, *w]


def fit_temperature(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the smallest logistic loss on rows not trained on."""
    def loss(t: float) -> float:
        p = np.clip(probability(weights, x, t), 1e-9, 1 - 1e-9)
        return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))

    return min(np.geomspace(0.25, 8, 41), key=loss) if len(x) else 1.0


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                vocabulary_size: int = VOCABULARY) -> QualityModel:
    """Learn from at most ``sample_rows`` labelled texts.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad).  Rows with a
    null in either are left out; an id labelled more than once counts as good
    if most of its labels say so.  Without any usable label every text scores 0.5.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg((F.avg("quality") >= 0.5).cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .repartition(FIT_TASKS, "doc_id"), "quality-sample")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column("text")):
                word, n = np.unique(words.hashes, return_counts=True)
                yield pa.record_batch({"word": word.view(np.int64), "n": n})

    counted = (texts.select("text").mapInArrow(count_words, "word long, n long")
               .groupBy("word").agg(F.sum("n").alias("n"))
               .orderBy(F.desc("n"), "word").limit(vocabulary_size))
    vocabulary = np.sort(np.array([r.word for r in counted.collect()], np.int64).view(np.uint64))
    size = len(vocabulary) + SHAPES

    def context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sums = index_vectors(size), np.zeros((size + 1, DIMENSIONS), np.float32)
        for batch in batches:
            for words in hashed_words(batch.column("text"), POOL_BYTES):
                rows, owner = entries(words, vocabulary), words.owners
                own = index[rows[:, 0]] + index[rows[:, 1]]
                around = np.zeros_like(own)
                for gap in range(1, min(WINDOW, len(own) - 1) + 1):
                    same = (owner[gap:] == owner[:-gap])[:, None]
                    around[gap:] += own[:-gap] * same
                    around[:-gap] += own[gap:] * same
                np.add.at(sums, rows[:, 0], around)
                np.add.at(sums, rows[:, 1], around)
        yield pa.record_batch({"sums": pa.array([sums.tobytes()], pa.binary())})

    vectors = np.zeros((size + 1, DIMENSIONS), np.float32)
    for row in texts.select("text").mapInArrow(context_sums, "sums binary").collect():
        vectors += np.frombuffer(row.sums, np.float32).reshape(vectors.shape)
    vectors = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-6) + 0.5 * index_vectors(size)
    vectors[size] = 0
    vectors = vectors.astype(np.float32)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for words in hashed_words(batch.column("text"), POOL_BYTES):
                x = pooled(words, vectors, vocabulary)
                part = batch.slice(done, len(x))
                done += len(x)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "quality": part.column("quality"),
                                       "x": pa.array([row.tobytes() for row in x], pa.binary())})

    rows = sorted(texts.mapInArrow(pool, "doc_id long, quality int, x binary").collect())
    if not rows:
        zeros = [np.zeros(DIMENSIONS), np.ones(DIMENSIONS), np.zeros((DIMENSIONS, HIDDEN)),
                 np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        return QualityModel(vocabulary, vectors, zeros, 1.0)
    x = np.stack([np.frombuffer(r.x, np.float32) for r in rows]).astype(float)
    y = np.array([r.quality for r in rows], float)
    spare = mix(np.array([r.doc_id for r in rows], np.int64).view(np.uint64)) % np.uint64(5) == 0
    if spare.all():
        spare[:] = False
    weights = train_network(x[~spare], y[~spare])
    return QualityModel(vocabulary, vectors, weights, fit_temperature(weights, x[spare], y[spare]))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    Null and empty texts get the network's answer for a text without words.
    Repeated rows are scored one by one; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "score": model.scores(batch.column("text"))})

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def good_texts(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, whose text scores at least ``threshold``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column("text")) >= threshold))

    return documents.mapInArrow(keep, documents.schema)
