"""Quality, language, probability and URL models on made-up texts with known answers."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cupstats.llm import katz
from cupstats.llm.katz import END, START, fit_katz, pair_keys, score_texts
from cupstats.llm.language import fit_languages, predict_language, suffix_automaton
from cupstats.llm.quality import fit_quality, good_texts, score_quality
from cupstats.llm.urls import judge_urls

LETTERS = {"xa": "abcde", "xb": "fghij"}


def sentence(rng, lang, n=60):
    return " ".join("".join(rng.choice(LETTERS[lang]) for _ in range(rng.randint(2, 4))) for _ in range(n))


def test_quality_separates_held_out_junk(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        good = i % 3 > 0
        text = sentence(rng, "xa")
        rows.append((i, text if good else " ".join(w.upper() + "!!" for w in text.split()), int(good)))
    table = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = fit_quality(table.drop("quality"), table.select("doc_id", "quality").where("doc_id < 200"))
    scores = {r.doc_id: r.score for r in score_quality(table, model).collect()}
    assert len(scores) == len(rows) + 2 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == bool(good) for i, _, good in rows if i >= 200)
    kept = good_texts(table.where("doc_id < 900"), model)
    assert kept.columns == table.columns and kept.where("quality = 0").count() == 0


def test_quality_without_labels(texts_of, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = score_quality(texts_of("a b", None), fit_quality(texts_of("a b", None), labels)).collect()
    assert [r.score for r in rows] == [0.5, 0.5]


def test_suffix_automaton_reads_exactly_the_substrings():
    text = b"abcbcabbca"
    moves = suffix_automaton(text)

    def reads(part):
        state = 0
        for c in part:
            state = moves[state].get(c)
            if state is None:
                return False
        return True

    rng = random.Random(1)
    for _ in range(500):
        part = bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 6)))
        assert reads(part) == (part in text)


def test_language_of_unseen_texts(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, lang), lang) for i in range(80) for lang in LETTERS]
    model = fit_languages(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    unseen = [(i, t, lang) for i, (_, t, lang) in enumerate(rows[80:])]
    unseen += [(500, None, "und"), (501, "", "und"), (502, "12 ...", "und"), (503, sentence(rng, "xb", 9000), "xb")]
    table = spark.createDataFrame(unseen, "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(table, model).collect()}
    assert {i: lang for i, _, lang in unseen} == {i: p for i, (p, _) in found.items()}
    assert all(0 <= s <= 1 for _, s in found.values())


def test_language_without_labels(texts_of):
    model = fit_languages(texts_of("abc").withColumn("lang", F.lit(None).cast("string")))
    assert [r.lang_pred for r in predict_language(texts_of("abc", None), model).collect()] == ["und", "und"]


def test_word_counts_and_plain_estimate(texts_of):
    texts = ["The cat the dog", "a cat", None, "", "the  cat\tsat", "Zebra zebra cat"]
    model, counts = fit_katz(texts_of(*texts[:5]))
    rows = {r.doc_id: r for r in score_texts(texts_of(*texts), model, counts).collect()}
    tokens = [(t or "").lower().split() + [None] for t in texts]
    seen = Counter(w for t in tokens[:5] for w in t)
    total = sum(seen.values())
    for i, words in enumerate(tokens):
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert rows[i].base_score == pytest.approx(base)
        assert rows[i].score < 0


def test_back_off_weights_are_normalised_and_help(texts_of):
    rng = random.Random(6)
    words = {lang: sentence(rng, lang, 12).split() for lang in LETTERS}
    texts = [" ".join(rng.choices(words[rng.choice(list(LETTERS))], k=80)) for _ in range(200)]
    model, counts = fit_katz(texts_of(*texts[:150]))
    table = counts.words.toPandas()
    gains = {r.key: r.gain for pairs in counts.pairs for r in pairs.collect()}
    word = table.word.to_numpy().view(np.uint64)
    before = [(w, b) for w, b in zip(word, table.weight) if w != END] + [(START, model.start)]
    for one, weight in before:
        gain = [gains.get(k, 0.0) for k in pair_keys(np.full(len(word), one), word).view(np.int64).tolist()]
        assert (10 ** (table.own + gain)).sum() + model.unknown == pytest.approx(10 ** -weight, rel=1e-4)
    rows = score_texts(texts_of(*texts[150:]), model, counts).collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


@pytest.mark.parametrize("part_tokens", [20_000_000, 1_000])
def test_pairs_of_rare_words_count(texts_of, monkeypatch, part_tokens):
    monkeypatch.setattr(katz, "PART_TOKENS", part_tokens)
    monkeypatch.setattr(katz, "COMMON", 100)
    # Every word is rare and ends alike, so only the pairs themselves tell the two orders apart.
    pairs = [(f"a{i}xx", f"b{i}xx") for i in range(400)]
    model, counts = fit_katz(texts_of(*[f"{a} {b}" for a, b in pairs for _ in range(3)]))
    assert sum(t.count() for t in counts.pairs) == 3 * len(pairs)
    seen, mixed = f"{pairs[0][0]} {pairs[0][1]}", f"{pairs[0][0]} {pairs[1][1]}"
    found = score_texts(texts_of(seen, mixed, seen, seen, ids=[1, 2, 3, 3]), model, counts).collect()
    scores = {r.doc_id: r.score for r in found}
    assert sorted(r.doc_id for r in found) == [1, 2, 3, 3]
    assert scores[1] == pytest.approx(scores[3]) and scores[1] > scores[2] + 2


def test_counts_leave_a_task_in_small_batches(monkeypatch):
    monkeypatch.setattr(katz, "BATCH_ROWS", 100)
    word = np.arange(1000, dtype=np.uint64)
    model = katz.Katz(1, 1, np.ones(6), 1.0, 0.1, 1, word[:10], np.full(10, 7))
    held = [(word + 5000, word + 2000, word)] * 2
    pairs = list(katz.merged_pairs(held, model))
    rows = [row for batch in pairs for row in batch.to_pylist()]
    assert rows == [{"place": i + 5000 if i < 10 else i, "key": i + 5000, "before": i + 2000,
                     "known": 7 if i < 10 else 0, "n": 2} for i in range(1000)]
    words = list(katz.summed(iter([word.view(np.int64)] * 3)))
    assert [row for batch in words for row in batch.to_pylist()] == [{"word": i, "n": 3} for i in range(1000)]
    assert not held and max(batch.num_rows for batch in pairs + words) == 100


def test_probability_without_training_texts(texts_of):
    model, counts = fit_katz(texts_of("a").where("false"))
    row = score_texts(texts_of("a b"), model, counts).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)


RULES = {"org/": "allow", "a.org/x/": "block", "com/": "block"}


def test_url_parts_rules_and_models(spark):
    cases = [  # url, host, path, rule
        ("http://B.A.Org/x/1?q#f", "b.a.org", "/x/1", "a.org/x/"), ("https://a.org/y", "a.org", "/y", "org/"),
        ("https://aorg/x/", "aorg", "/x/", None), ("x://org", "org", "", None), ("no scheme", "", "", None),
        (None, "", "", None), ("", "", "", None), ("http://z.com/?u=http://a.org/", "z.com", "/", "com/"),
        ("http://é.org/é/\n?x", "é.org", "/é/\n", "org/")]
    rows = [(i, url) for i, (url, *_) in enumerate(cases)]
    rows += [(100 + i, f"http://good-site{i}.org/page") for i in range(60)]
    rows += [(200 + i, f"http://win-cash{i}.com/bet") for i in range(60)]
    rows += [(300, "http://good-site.net/page"), (301, "http://win-cash.net/bet")]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    assert len(found) == len(rows)
    for i, (_, host, path, rule) in enumerate(cases):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert rule is None or found[i].verdict == RULES[rule]
    assert (found[300].verdict, found[301].verdict) == ("allow", "block")
