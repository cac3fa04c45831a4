"""Continuous workbook ingest: fact rows for every workbook file that lands.

Files are read with Structured Streaming's file source (``binaryFile``),
which logs the set of files of each micro-batch in the checkpoint before the
batch runs.  Each batch decodes its files and builds their fact rows (each
workbook independently, exactly as the batch build does) and publishes them
under ``batch_id=<n>``: written to a hidden staging folder, then renamed into
place.  A batch replayed after a stop rewrites the same folder with the same
files, so every file's rows appear exactly once; unreadable files are listed
once in a side output.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cupstats.plans.workbooks import workbook_fact_table
from cupstats.sinks.files import HadoopFiles
from cupstats.sources.workbook import decode_workbooks, unreadable_files

# The columns Spark's binary file source produces.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])

STREAM_FACT_COLUMNS = ["path", "player_row", "match_row", "home_away", "cup_row",
                       "team_initials", "year", "match_id", "match_winner",
                       "team_total_score", "team_outcome"]


def _publish_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    spark = df.sparkSession
    fs = HadoopFiles(spark, root)
    name = f"batch_id={batch_id}"
    staging_rel = f"_staging/{uuid.uuid4().hex[:12]}"
    df.write.parquet(fs.path(staging_rel, table, name).toString())
    final = fs.path(table, name)
    if fs.exists(final):
        # A replay of a batch that was already published: keep the earlier copy aside.
        fs.rename(final, fs.path("_superseded", uuid.uuid4().hex[:12], table, name))
    fs.rename(fs.path(staging_rel, table, name), final)
    fs.delete_own(fs.path(staging_rel))


def start_workbook_ingest(spark: SparkSession, source_dir: str, output_root: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the ingest of ``*.xlsx`` files under ``source_dir``.

    Output tables (Parquet, partitioned by ``batch_id``) are written under
    ``output_root``: ``facts`` and ``unreadable``.  Paths are stored relative
    to ``source_dir``.  With ``available_now`` the query processes every file
    present and stops; otherwise it keeps watching the folder.
    """
    fs = HadoopFiles(spark, source_dir)
    prefix = fs.fs.makeQualified(fs.root).toString().rstrip("/") + "/"
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.xlsx")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(source_dir)
    files = files.select(F.expr(f"substring(path, {len(prefix) + 1})").alias("path"), "content")

    def process(batch: DataFrame, batch_id: int) -> None:
        # Decoded once per batch and kept for the three sheet projections; a
        # lost executor's share is decoded again from the batch's files.
        decoded = decode_workbooks(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _publish_batch(workbook_fact_table(decoded).select(*STREAM_FACT_COLUMNS),
                           output_root, "facts", batch_id)
            _publish_batch(unreadable_files(decoded), output_root, "unreadable", batch_id)
        finally:
            decoded.unpersist()

    writer = (files.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, output_root: str, table: str = "facts") -> DataFrame:
    """The published rows of ``facts`` or ``unreadable``, every batch together."""
    return spark.read.parquet(os.path.join(output_root, table)).drop("batch_id")
