"""Encoding, personal data, benchmark leaks and code search against plain references, on made-up rows."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from cupstats.llm.contamination import AGREEING, SHORT, WINDOW, clean_texts, contaminated, masks_of
from cupstats.llm.encoding import default_vocabulary, encode_texts
from cupstats.llm.hamming import nearest_codes
from cupstats.llm.personal_data import find_personal_data, mask_personal_data


def test_encoding_equals_the_tokenizers_library(texts_of):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(default_vocabulary())
    rng = random.Random(3)
    parts = ["a", " ", "  ", "\n", "é", "'s", "'ll", "12", "...", "ß", "漢", "aaaaaaa", "\t", "the", " of", "🙂",
             "<|endoftext|>", "\u00a0", "----", "unbelievable"]
    texts = ["", "word " * 5000, "z" * 3000] + ["".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(400)]
    for row in encode_texts(texts_of(*texts)).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.decoded == texts[row.doc_id] == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(texts_of(None)).first().ids == b""


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def known_kinds(text):
    """What the four patterns and their checks find, searched one after another."""
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in re.sub("[^0-9]", "", m[0])]
            double = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits[::-1])]
            if {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and sum(double) % 10 == 0,
                    "phone": 10 <= len(digits) <= 15}[kind]:
                yield m.start(), m.end(), kind


def test_known_kinds_equal_plain_patterns(texts_of):
    # Addresses and numbers are made up for the test.
    texts = ["a@b.c@d.e", "x.@y.z_q@w.e", "1.2.3.4.5.6.7.8", "256.1.1.1 1.1.1.256 0001.2.3.4", None, "", "@",
             "+1 (555) 555-5555+1 (555) 555-5555", "4111-1111 1111--1111 4111 1111 1111 1111",
             "🙂 a@b.co 🙂 +12345678901", "1" * 30000, "a@" + "b." * 9000 + "c", "+1" + " " * 20000 + "1", "1." * 900]
    rows = find_personal_data(texts_of(*texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert sorted((s.start, s.stop, s.kind) for s in row.base) == sorted(known_kinds(texts[row.doc_id]))


def test_context_finds_further_identifiers_and_masking(texts_of):
    # Made-up addresses vouch for the wording around made-up secrets.
    texts = [f"write to user{i}@mail.example soon" for i in range(30)]
    texts += [f"write to 9f3a7c{i:04d}be21 soon" for i in range(10)] + ["nothing here", None, "room 12345678901234 free"]
    found = {r.doc_id: r for r in find_personal_data(texts_of(*texts)).collect()}
    assert all([s.kind for s in found[i].added] == ["identifier"] for i in range(30, 40))
    assert not any(found[i].added or found[i].base for i in range(40, 43))
    table = texts_of(*texts)
    masked = mask_personal_data(table)
    assert masked.columns == table.columns
    result = {r.doc_id: r.text for r in masked.collect()}
    assert result[0] == "write to <email> soon" and result[35] == "write to <identifier> soon"
    assert [result[i] for i in range(40, 43)] == texts[40:]


def test_context_finds_keys_in_few_texts(texts_of):
    # Made-up keys after one word vouch for each other; a lone digest and plain numbers are left alone.
    rng = random.Random(6)

    def key():
        return "".join(rng.choices("0123456789abcdef", k=40))
    texts = [f"{a} secret = \"{key()}\" {b}" for a, b in zip("abcdefgh", "ijklmnop")]
    texts += [f"commit {key()} fixes it", "call 4785380592391139 or 123456789 today", "on 2031-05-06 we met"]
    found = {r.doc_id: len(r.added) for r in find_personal_data(texts_of(*texts)).collect()}
    assert found == {i: int(i < 8) for i in range(len(texts))}
    # Numbers in groups and short codes are found where addresses vouch for the wording.
    texts = [f"write to user{i}@mail.example soon" for i in range(30)] + ["write to 078-05-1120 soon", "write to K12345X soon"]
    found = {r.doc_id: len(r.added) for r in find_personal_data(texts_of(*texts)).collect()}
    assert (found[30], found[31]) == (1, 1)


def test_masks_cover_every_allowed_substitution():
    for n in range(1, WINDOW + 1):
        others = n * (WINDOW - AGREEING) // WINDOW if n >= SHORT else 0
        for missing in itertools.combinations(range(n), others):
            assert any(all(mask[i] == "0" or start + i not in missing for i in range(len(mask)))
                       for mask in masks_of(n) for start in range(n - len(mask) + 1))


def test_leaks_equal_a_search_of_all_alignments(texts_of, spark):
    """Items of 1 to 30 words, some with substituted words, against comparing every alignment."""
    rng = random.Random(18)
    word = [f"w{i}" for i in range(300)]
    items = {n: rng.choices(word, k=n) for n in range(1, 31)} | {40: ["same"] * 20}
    texts = [rng.choices(word, k=30) for _ in range(10)] + [["same"] * 3000]
    for n, item in items.items():
        for changes in (0, 1, 2, 4):
            leaked = list(item)
            for i in rng.sample(range(len(item)), min(changes, len(item))):
                leaked[i] = "other"
            texts.append(rng.choices(word, k=rng.randint(0, 9)) + leaked + rng.choices(word, k=rng.randint(0, 9)))

    def leaked_into(item, text):
        window = min(WINDOW, len(item))
        share = AGREEING / WINDOW if len(item) >= SHORT else 1
        return any(sum(a == b for a, b in zip(item[i:i + window], text[j:j + window])) >= share * window
                   for i in range(len(item) - window + 1) for j in range(len(text) - window + 1))

    expected = {(d, n) for d, text in enumerate(texts) for n, item in items.items()
                if leaked_into(item, text if d != 10 else text[:40])}
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    documents = texts_of(*[" ".join(t) for t in texts])
    found = contaminated(documents.union(documents.limit(20)), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(expected)
    kept = {r.doc_id for r in clean_texts(documents, benchmark).collect()}
    assert kept == set(range(len(texts))) - {d for d, n in expected if n >= SHORT}


def test_leaks_with_substitutions(texts_of, spark):
    rng = random.Random(8)
    word = [f"w{i}" for i in range(2000)]
    item = [rng.choice(word) for _ in range(25)]
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    noise = " ".join(rng.choice(word) for _ in range(50))
    texts = [noise, " ".join([noise, *item, noise]), " ".join(changed).upper(), " ".join([noise, *item[:9], noise]),
             None, "", " ".join(item[:8])]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = contaminated(texts_of(*texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(1, 7, 50), (2, 7, 1)]
    clean = clean_texts(texts_of(*texts), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [0, 3, 4, 5, 6]
    assert contaminated(texts_of(*texts), benchmark.where("false")).count() == 0
    # The few leaked texts are looked up where the texts are, which are not moved.
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_nearest_codes_equal_a_full_scan(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(120, 32))
    vectors[40:60] = vectors[40]  # many equal codes
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(500, None), (501, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_codes(table, F.col("vec_id") % 20 == 0, k=3).orderBy("query_id", "rank").collect()
    signs = vectors > 0
    expected = []
    for q in range(0, 120, 20):
        near = sorted((int((signs[q] != signs[i]).sum()), i) for i in range(120) if i != q)[:3]
        expected += [(q, rank, i, d) for rank, (d, i) in enumerate(near, 1)]
    assert [tuple(r) for r in found] == expected
    assert nearest_codes(table.where("false"), F.lit(True)).count() == 0
