"""Importance resampling against a plain Python version, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from cupstats.llm.resampling import checksums, resample

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def expected(rows, target, percent, least):
    """``(doc_id, n_features, weight, score, rank)`` of every row with an id, by id."""
    ours = Counter(zlib.crc32(w) % 10_000 for _, t in rows for w in words(t))
    theirs = Counter(zlib.crc32(w) % 10_000 for t in target for w in words(t))
    s, t = ours.total() + 10_000, theirs.total() + 10_000
    out = []
    for doc_id, text in rows:
        found = words(text)
        weight = sum(math.floor(1000 * math.log((theirs[b] + 1) * s / ((ours[b] + 1) * t)))
                     for b in (zlib.crc32(w) % 10_000 for w in found))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[:len(able) * percent // 100])}
    return sorted((*r, rank.get(r[0])) for r in out)


def test_equals_a_plain_version(spark, texts_of):
    rng = random.Random(4)
    vocabulary = [f"{rng.choice('abcÉxyz')}{i}" for i in range(300)]
    texts = [None, "", "...", "ONE two\x00three-FOUR"] + [
        " ".join(rng.choices(vocabulary[: rng.choice([40, 300])], k=rng.randint(1, 80))) for _ in range(300)]
    target = texts_of(*[" ".join(rng.choices(vocabulary[:40], k=60)) for _ in range(20)], None)
    for percent in (10, 37, 100):
        found = resample(texts_of(*texts), target, percent, least_words=20).collect()
        assert sorted(map(tuple, found)) == expected(list(enumerate(texts)), [r.text for r in target.collect()], percent, 20)


def test_ties_repeated_rows_missing_ids_and_empty_tables(spark, texts_of):
    same = "a b c d"
    target = texts_of("a b", None)
    found = resample(texts_of(*[same] * 6, ids=[7, 7, 7, 7, 7, None]), target, 60, least_words=1).collect()
    # Five equal rows with an id compete; three are drawn.  The row without an id is left out.
    assert sorted(r.rank or 0 for r in found) == [0, 0, 0, 1, 2, 3]
    assert [(r.rank, r.score) for r in found if r.doc_id is None] == [(None, None)]
    assert resample(target.where("false"), target, 50).collect() == []
    assert {r.rank for r in resample(target, target.where("false"), 50, least_words=9).collect()} == {None}


def test_checksums_of_short_and_long_words():
    parts = [b"", b"a", b"abc" * 20, b"x" * 32, b"x" * 33, bytes(range(200))]
    ends = np.cumsum([len(p) for p in parts])
    starts = ends - [len(p) for p in parts]
    found = checksums(np.frombuffer(b"".join(parts), np.uint8), starts, ends)
    assert found.tolist() == [zlib.crc32(p) for p in parts]
