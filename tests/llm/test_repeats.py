"""Removal of repeated strings against a byte-by-byte search, on made-up texts."""

from __future__ import annotations

import random

import pytest

from cupstats.llm import repeats
from cupstats.llm.repeats import remove_repeats

LENGTH = 40


def expected(rows):
    """Removed ranges and kept bytes per id, by looking up every string."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data, covered = (text or "").encode(), set()
        for i in range(len(data) - LENGTH + 1):
            part = data[i:i + LENGTH]
            if part in seen:
                covered.update(range(i, i + LENGTH))
            seen.add(part)
        starts = [i for i in sorted(covered) if i - 1 not in covered]
        stops = [i + 1 for i in sorted(covered) if i + 1 not in covered]
        out[doc_id] = (list(zip(starts, stops)), bytes(b for i, b in enumerate(data) if i not in covered))
    return out


def made_up_texts():
    rng = random.Random(5)
    word = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6))) for _ in range(60)]
    passages = [" ".join(rng.choice(word) for _ in range(25)) for _ in range(5)]
    texts = [None, "", "short", "ab" * 60, "a" * 500, "x" * (LENGTH - 1), "x" * LENGTH, "x" * LENGTH]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choice(word) for _ in range(8))
                 for _ in range(rng.randint(1, 6))]
        texts.append(" ".join(parts))
    return texts + texts[10:14]


@pytest.mark.parametrize("part_runs", [2_048, 2])
def test_equals_exhaustive_search(texts_of, monkeypatch, part_runs):
    monkeypatch.setattr(repeats, "PART_RUNS", part_runs)
    texts = made_up_texts()
    found = {r.doc_id: ([(s.start, s.stop) for s in r.removed], bytes(r.kept))
             for r in remove_repeats(texts_of(*texts), LENGTH).collect()}
    assert found == expected(list(enumerate(texts)))


def test_empty_table(texts_of):
    assert remove_repeats(texts_of("x").where("false"), LENGTH).collect() == []
