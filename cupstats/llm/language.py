"""Language identification by cross-parsing against labelled text.

Each language is represented by a suffix automaton of sampled labelled text.
A text is cut greedily into the longest phrases that occur in a language's
sample; the fewer phrases per byte, the closer the text is to that language
(cross-parsing entropy).  All languages and thousands of text segments advance
together, one byte per step, as rows of a numpy table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cupstats.llm.words import LOWER, slices, text_bytes

# Bounds of the learning sample: about this many texts per language, of which
# this many pieces of PIECE_CHARS characters, spread over the whole texts,
# become the language's reference text.
TEXTS_PER_LANGUAGE = 300
PIECES_PER_LANGUAGE = 160
PIECE_CHARS = 240

SEGMENT = 512
PARSE_BYTES = 1 << 21

# Bytes that can take part in words: letters and every byte of a multi-byte
# character.  All others read as a space.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
FOLDED = np.where(LETTERS[LOWER], LOWER, ord(" ")).astype(np.uint8)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text``."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for c in text:
        new, p = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


@dataclass
class LanguageModel:
    """One joint transition table of all languages' automata.

    ``table[state, symbol]`` is the next state; when no longer match exists it
    is the bitwise complement of the state that starts the next phrase.
    """

    languages: list[str]
    symbols: np.ndarray   # byte -> column of the table
    table: np.ndarray
    roots: np.ndarray     # each language's start state
    phrase_bits: np.ndarray

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Number of phrases of every whole text in every language."""
        offsets, data = text_bytes(texts)
        out = np.zeros((len(offsets) - 1, len(self.languages)), np.int64)
        for first, last in slices(offsets, PARSE_BYTES):
            sizes = np.diff(offsets[first:last + 1])
            cuts = -(-sizes // SEGMENT)
            owner = np.repeat(np.arange(first, last), cuts)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            start = offsets[owner] + nth * SEGMENT
            size = np.minimum(SEGMENT, offsets[owner + 1] - start)
            order = np.argsort(-size, kind="stable")
            np.add.at(out, owner[order], self._parse(data, start[order], size[order]))
        return out

    def _parse(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Phrases of segments sorted by falling size; a cut between segments ends a phrase."""
        width = self.table.shape[1]
        table = self.table.ravel()
        state = np.repeat(self.roots[:, None], len(start), axis=1)
        found = np.ones((len(self.roots), len(start)), np.int32)
        active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
        for step, n in enumerate(active):
            symbol = self.symbols[data[start[:n] + step]]
            following = table[state[:, :n] * width + symbol]
            ended = following >> 31
            found[:, :n] -= ended
            state[:, :n] = following ^ ended
        return found.T


def compile_languages(references: dict[str, bytes]) -> LanguageModel:
    """The joint table of the suffix automata of each language's reference text."""
    languages = sorted(references)
    used = np.unique(np.frombuffer(b" " + b"".join(references.values()), np.uint8))
    symbols = np.full(256, len(used), np.int32)  # the last column: bytes no sample holds
    symbols[used] = np.arange(len(used))
    symbols = symbols[FOLDED]
    tables, roots, size = [], [], 0
    column = {int(b): i for i, b in enumerate(used)}
    for language in languages:
        moves = suffix_automaton(references[language])
        table = np.full((len(moves), len(used) + 1), -1, np.int32)
        for state, following in enumerate(moves):
            for byte, target in following.items():
                table[state, column[byte]] = target
        # Without a longer match the byte opens the next phrase, at the root.
        restart = np.where(table[0] >= 0, table[0], 0) + size
        table = np.where(table >= 0, table + size, ~restart)
        tables.append(table.astype(np.int32))
        roots.append(size)
        size += len(moves)
    bits = np.array([np.log2(len(references[x]) + 2) for x in languages])
    return LanguageModel(languages, symbols, np.concatenate(tables) if tables else np.zeros((0, 1), np.int32),
                         np.array(roots, np.int32), bits)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from the texts and non-null ``lang`` of ``labelled``.

    The rows are sampled by a hash of ``doc_id``, the pieces by a hash of their
    content, so the reference covers whole texts and repeated pieces count once.
    """
    rows = labelled.where("lang is not null and text is not null and doc_id is not null")
    sizes = rows.groupBy("lang").count().collect()
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r.lang, TEXTS_PER_LANGUAGE / r["count"])]) \
        if sizes else F.create_map(F.lit(""), F.lit(0.0))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    pieces = (rows.where(place < share[F.col("lang")])
              .select("lang", F.explode(F.expr(
                  f"transform(sequence(0, length(text) div {PIECE_CHARS}),"
                  f" i -> substring(text, i * {PIECE_CHARS} + 1, {PIECE_CHARS}))")).alias("piece"))
              .where("piece rlike '\\\\p{L}'").distinct())
    ranked = Window.partitionBy("lang").orderBy(F.xxhash64("piece"), "piece")
    sample = (pieces.withColumn("place", F.row_number().over(ranked))
              .where(F.col("place") <= PIECES_PER_LANGUAGE).collect())
    references: dict[str, bytes] = {}
    for row in sorted(sample):
        text = FOLDED[np.frombuffer(row.piece.encode(), np.uint8)].tobytes()
        references[row.lang] = references.get(row.lang, b"") + b" " + text + b" "
    return compile_languages(references)


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text.

    The prediction is the language with the fewest phrases, normalised by the
    bits it takes to name a place in its reference text; equal languages go to
    the first in alphabetical order.  ``score`` is the winner's share of the
    texts' probability at that cost.  Texts
    that are null or hold no letter give ``und`` with score 0, as does a model
    without languages.  Repeated rows are judged one by one.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            lettered = np.asarray(batch.column("lettered"), bool)
            best, score = np.full(len(lettered), len(names) - 1), np.zeros(len(lettered))
            if model.languages and len(lettered):
                cost = model.phrases(batch.column("text")) * model.phrase_bits
                best = np.where(lettered, cost.argmin(1), best)
                share = np.exp2(np.clip(cost.min(1, keepdims=True) - cost, -60, 0))
                score = np.where(lettered, 1 / share.sum(1), 0)
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "lang_pred": pa.array(names[best], pa.string()), "score": score})

    lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    return documents.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
