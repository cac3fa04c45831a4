"""Periodic runs against comparing all words at all distances, on made-up texts."""

from __future__ import annotations

import random

from cupstats.llm.jobs import document_runs
from cupstats.llm.periodic import periodic_runs


def every_run(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def made_up_text(rng):
    words = [rng.choice("abAß"[: rng.choice([1, 2, 4])]) if rng.random() < 0.5 else f"w{rng.randrange(50)}"
             for _ in range(rng.choice([5, 40, 400]))]
    for _ in range(rng.randint(0, 4)):
        start = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - start) // 4))
        for i in range(start + period, min(len(words), start + period * rng.randint(2, 9))):
            words[i] = words[i - period]
    return words


def test_equals_comparing_all_words(texts_of):
    rng = random.Random(6)
    texts = [made_up_text(rng) for _ in range(250)]
    found = periodic_runs(texts_of(*[rng.choice(["  ", "\n", "\t \r"]).join(t) for t in texts])).collect()
    for row, words in zip(sorted(found, key=lambda r: r.doc_id), texts):
        runs = every_run(words)
        assert sorted(map(tuple, row.runs)) == runs and row.n_words == len(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_a_text_longer_than_a_slice(texts_of):
    phrase = " ".join(f"w{i}" for i in range(30_000))
    row, = periodic_runs(texts_of(f"start {phrase} {phrase} {phrase} {phrase} {phrase} end")).collect()
    assert [tuple(r) for r in row.runs] == [(1, 150_000, 30_000)]
    assert row.collapsed == f"start {phrase} end"


def test_odd_rows(texts_of):
    rows = periodic_runs(texts_of(None, "", " \n", "x", "x x x x x x", "x x x x x x", ids=[1, 2, None, 4, 5, 5])).collect()
    assert [(r.doc_id, r.n_words, len(r.runs), r.collapsed) for r in rows] == [
        (1, 0, 0, ""), (2, 0, 0, ""), (None, 0, 0, ""), (4, 1, 0, "x"), (5, 6, 1, "x"), (5, 6, 1, "x")]
    assert periodic_runs(texts_of("x").where("false")).collect() == []


def test_longest_run_and_digests(texts_of):
    ties = "a a a a a a b b b b b b c d c d c d c"
    row, none = document_runs(texts_of(ties, "plain words")).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 6, 1, 6000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    import hashlib
    assert row.runs_sha256 == hashlib.sha256(b"0,6,1\n6,6,1\n").hexdigest()
    assert none.runs_sha256 == hashlib.sha256(b"").hexdigest()
