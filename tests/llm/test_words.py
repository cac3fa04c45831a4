"""Hashed words and shingles against plain Python splitting."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from cupstats.llm.words import hashed_words, shingles

TEXTS = ["The cat  sat", None, "", " \t\n", "ÉCOLE école THE", "a b c d e f", "the\x0bcat", "x" * 3000]


def split(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def grouped(limit):
    words, sets = [], []
    for part in hashed_words(pa.array(TEXTS), limit):
        runs, offsets = shingles(part, 3)
        for i in range(part.last - part.first):
            words.append(part.hashes[part.offsets[i]:part.offsets[i + 1]].tolist())
            sets.append(runs[offsets[i]:offsets[i + 1]].tolist())
    return words, sets


def test_words_are_split_and_compared_alike():
    expected = [split(t) for t in TEXTS]
    words, sets = grouped(1 << 20)
    assert [len(w) for w in words] == [len(w) for w in expected]
    names = {}
    for hashes, plain in zip(words, expected):
        for h, w in zip(hashes, plain):
            assert names.setdefault(w, h) == h
    assert len(set(names.values())) == len(names)
    assert [len(s) for s in sets] == [max(len(w) - 2, min(len(w), 1)) for w in expected]


def test_slices_do_not_change_hashes():
    assert grouped(1) == grouped(1 << 20)


def test_empty_column():
    assert list(hashed_words(pa.array([], pa.string()))) == []
    assert np.concatenate([w.hashes for w in hashed_words(pa.array([None], pa.string()))]).size == 0
