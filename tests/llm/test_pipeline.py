"""The corpus pipeline end to end, and the jobs' result columns, on a small made-up corpus."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from cupstats.llm import jobs
from cupstats.llm.encoding import default_vocabulary, encoder_of
from cupstats.llm.personal_data import mask_personal_data

WORDS = [f"{a}{b}" for a in ("river", "stone", "cloud", "light", "green", "small", "north", "early") for b in ("", "s", "ly", "er", "ing")]


def prose(rng, n=120):
    return " ".join(rng.choices(WORDS, k=n)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose, junk, copies, a leaked item and an email address, all made up."""
    rng = random.Random(12)
    item = " ".join(f"question{i}" for i in range(25))
    texts = {i: prose(rng) for i in range(60)}
    texts |= {i: " ".join("".join(rng.choices("#$%&!zqx09", k=6)) for _ in range(80)) for i in range(60, 120)}
    texts[200] = texts[3] + " one more word"
    texts[201] = texts[3]
    texts[202] = prose(rng) + " " + item + " " + prose(rng)
    texts[203] = prose(rng) + " write to ann.roe@example.com today"
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_every_stage_takes_effect(spark, corpus):
    folder, texts = corpus
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    # Junk, two copies of a text and the leaked item go; everything else stays.
    assert sorted(rows) == [*range(60), 203]
    encoder = encoder_of(open(default_vocabulary(), encoding="utf-8").read())
    assert encoder.decode(rows[5].ids) == texts[5]
    assert encoder.decode(rows[203].ids) == texts[203].replace("ann.roe@example.com", "<email>")
    assert all(r.n_tokens == len(np.frombuffer(r.ids, "<u4")) for r in rows.values())


def test_resampling_and_packing_jobs_cover_every_document(spark, corpus):
    folder, texts = corpus
    drawn = jobs.resampled_documents(spark, folder)
    assert drawn.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {t for _, t in drawn.dtypes} == {"bigint"}
    rows = drawn.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert sorted(r.rank for r in rows if r.rank) == [*range(1, sum(r.n_features >= 20 for r in rows) // 10 + 1)]
    assert {r.doc_id for r in jobs.packed_documents(spark, folder).collect()} == set(texts)


def test_masking_with_clashing_columns(spark):
    rows = [(1, "to a@b.org now", "kept", 7), (2, None, None, 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, masked_spans string, id_ int")
    assert sorted(map(tuple, mask_personal_data(df).collect())) == [(1, "to <email> now", "kept", 7), (2, None, None, 8)]
