"""Groups of similar texts against comparing all pairs, on made-up texts."""

from __future__ import annotations

import random

from cupstats.llm.components import components
from cupstats.llm.near_duplicates import near_duplicates


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts, percent):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def made_up_texts():
    rng = random.Random(11)
    word = [f"w{i}" for i in range(300)]
    line = " ".join(rng.choice(word) for _ in range(12))
    texts = [None, "", "  ", "one two", "One  two", "one two three", line, line]
    for _ in range(12):
        base = [rng.choice(word) for _ in range(rng.randint(15, 200))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):  # copies with a few words replaced, below the same line
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(word)
            texts.append(" ".join(copy) if rng.random() < 0.7 else line + "\n" + " ".join(copy))
    return texts


def test_equals_comparing_all_pairs(texts_of):
    texts = made_up_texts()
    for percent in (80, 85):
        rows = sorted(near_duplicates(texts_of(*texts), percent).collect())
        assert [(r.doc_id, r.n_shingles, r.component_id) for r in rows] == expected(texts, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_texts_that_hold_another_at_the_limit(texts_of):
    for percent in (80, 85):
        texts = []
        for pair in range(204):  # the longer text has 80 to 130 shingles, the shorter one just enough of them
            whole = 80 + pair % 51
            words = [f"{pair}w{i}" for i in range(whole + 4)]
            texts += [" ".join(words), " ".join(words[:-(-whole * percent // 100) + 4])]
        found = {r.doc_id: r.component_id for r in near_duplicates(texts_of(*texts), percent).collect()}
        assert found == {i: i - i % 2 for i in range(len(texts))}


def test_repeated_rows_and_empty_table(texts_of):
    twice = texts_of("a b c d e f", "a b c d e f", ids=[4, 4])
    assert [(r.component_id, r.kept) for r in near_duplicates(twice).collect()] == [(4, True)] * 2
    assert near_duplicates(twice.where("false")).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}
