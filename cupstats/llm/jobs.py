"""Ready-to-run jobs over a folder of text tables.

Each function takes ``(spark, data_dir)``, reads the whole tables it names
from ``data_dir`` and returns one row per document or page.  Holding out a
fold by the crc32 of the id lets a model be judged on rows it never saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cupstats.llm.contamination import contaminated
from cupstats.llm.encoding import encode_texts
from cupstats.llm.hamming import nearest_codes
from cupstats.llm.katz import fit_katz, score_texts
from cupstats.llm.language import fit_languages, predict_language
from cupstats.llm.near_duplicates import near_duplicates
from cupstats.llm.packing import pack_texts
from cupstats.llm.periodic import periodic_runs
from cupstats.llm.personal_data import find_personal_data
from cupstats.llm.quality import fit_quality, score_quality
from cupstats.llm.repeats import remove_repeats
from cupstats.llm.resampling import resample
from cupstats.llm.tables import held_out, read_table
from cupstats.llm.urls import judge_urls


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels.

    ``predicted`` is 1 from a score of 0.3, so that only texts that are
    probably bad are rejected.
    """
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    fold = held_out("doc_id", 5)
    model = fit_quality(documents, labels.where(~fold))
    return score_quality(documents, model).select(
        "doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled texts."""
    documents = read_table(spark, data_dir, "documents")
    fold = held_out("doc_id", 4, 2)
    model = fit_languages(documents.select("doc_id", "text", "lang").where(~fold))
    return predict_language(documents, model).select("doc_id", fold.alias("held_out"), "lang_pred", "score")


def document_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a model learnt from nine tenths of them."""
    documents = read_table(spark, data_dir, "documents")
    fold = held_out("doc_id", 10)
    scored = score_texts(documents, *fit_katz(documents.where(~fold)))
    return scored.select("doc_id", fold.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they decode to."""
    encoded = encode_texts(read_table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


# Which addresses are wanted or unwanted outright; the rest is up to the models.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is wanted, by ``URL_RULES`` or by the models learnt from them."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that reappears in a document, with substituted words tolerated."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats strings of 100 bytes that start earlier, and what is left."""
    return remove_repeats(read_table(spark, data_dir, "documents"), 100).select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.stop - r.start).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the known kinds, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, ("email", "ip", "card", "phone")),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by sign code, of every fiftieth vector."""
    return nearest_codes(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=10)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents drawn to resemble the benchmark texts, and every document's score."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_texts(read_table(spark, data_dir, "documents"), 2048)


def document_runs(documents: DataFrame) -> DataFrame:
    """The longest run of each text that repeats itself at once, and digests of all runs and of what is left."""
    found = periodic_runs(documents)
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
