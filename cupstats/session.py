"""Session settings and shared-storage locations."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock semantics for TIMESTAMP_NTZ
# round trips, ANSI errors instead of silent wrap-around, and adaptive query
# execution so shuffles are coalesced and skewed join partitions are split.
# A join side is broadcast only when its size is known: after the shuffle
# stage that produces it has run (adaptive execution measures it), or when
# the code has counted a bounded table (or a smaller table that bounds it).
# Broadcasts decided from compressed file sizes are switched off, because a
# small file can hold a table far too large for executor memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (deduplicated match results kept without a watermark)
    # grows with the matches; RocksDB keeps it on local disk instead of the
    # executor heap, and changelog checkpointing uploads only what changed
    # per batch.  A restarted query keeps the provider its checkpoint names.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "cupstats",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it, so that
    every executor can read what another one wrote.  A local session (tests,
    a laptop) without the setting gets a folder below the system temporary
    folder; on a cluster the setting is required, because a machine-local
    folder would not be readable by the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder shared by all executors")
        configured = os.path.join(os.environ.get("TMPDIR", "/tmp"), "cupstats-checkpoints")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Jobs in this block delete their shuffle files as soon as they end, not when the driver collects its garbage."""
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str, *partitions: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This cuts lineage with files every executor can read, so a lost executor
    never sends a job further back than its last stored table.  The shuffle
    files of the write are freed as soon as it ends.  ``partitions`` names
    columns that become folders, so that reads can skip the others.  The tables stay until
    the shared folder is cleaned, since the returned frame reads them lazily.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with shuffles_freed(spark):
        df.write.option("compression", "zstd").partitionBy(*partitions).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
