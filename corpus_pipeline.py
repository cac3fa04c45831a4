"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on everything the one
before it kept.  All but the last return the columns of ``documents``; the last
returns the token ids to train on.  Null and empty texts are treated as texts
without words, which the first stage judges like any other.  ``doc_id`` is
expected to name one row; rows that repeat it go or stay together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cupstats.llm.contamination import clean_texts
from cupstats.llm.encoding import encode_texts
from cupstats.llm.near_duplicates import near_duplicates
from cupstats.llm.personal_data import mask_personal_data
from cupstats.llm.quality import fit_quality, good_texts
from cupstats.llm.tables import read_table, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that the quality classifier rejects."""
    return good_texts(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles are 80 % alike."""
    kept = near_duplicates(docs, percent=80).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_leaked_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return clean_texts(docs, read_table(spark, data_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    return encode_texts(docs).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaked_items),
    ("personal data", mask_people),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
