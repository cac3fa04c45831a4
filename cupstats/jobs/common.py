"""Shared inputs of the ready-to-run jobs."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cupstats.plans.build import build_fact_table, read_fact_table, write_fact_table
from cupstats.session import apply_session_defaults, shared_dir
from cupstats.sources.tables import normalize_text, read_sheet

# Default parameters of the parameterised jobs: a cup year and a 0-based
# match index within it.
DEFAULT_YEAR = 1994
DEFAULT_INDEX = 2

SHEETS = ("players", "games", "cups")

# The fact table that reports share is written in a part for each so many lineup
# rows, up to ``BUILD_PARTS``, since every part reads the sheets again.
PART_ROWS = 30_000_000
BUILD_PARTS = 4


def sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(players, games, cups)`` as stored, with declared types."""
    apply_session_defaults(spark)
    return tuple(read_sheet(spark, data_dir, n) for n in SHEETS)


def clean_sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(players, games, cups)`` with text trimmed and blanks NULL."""
    return tuple(normalize_text(df) for df in sheets(spark, data_dir))


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table as a lazy plan over the three sheets in ``data_dir``."""
    return build_fact_table(*clean_sheets(spark, data_dir))


def write_fact(spark: SparkSession, data_dir: str, path: str) -> None:
    """Build the fact table of the sheets in ``data_dir`` and store it in ``path``."""
    players, games, cups = clean_sheets(spark, data_dir)
    parts = min(BUILD_PARTS, 1 + players.count() // PART_ROWS)
    write_fact_table(build_fact_table(players, games, cups, reused=parts > 1), path, parts)


def _code_signature() -> str:
    """Hash of the library source, so a new version never reads an old build."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha256()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as f:
                    digest.update(name.encode() + f.read())
    return digest.hexdigest()


def _input_signature(spark: SparkSession, data_dir: str) -> str:
    """Hash of the library source and of every input file's path, size and time."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [_code_signature()]
    for name in SHEETS:
        path = jvm.org.apache.hadoop.fs.Path(os.path.join(data_dir, f"{name}.parquet"))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:24]


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact table of the sheets in ``data_dir``, built once per input.

    Reports read the fact table the way the dashboard reads the exported
    files: the build runs once and every report scans only the columns it
    needs.  The table lives in the shared folder under a key made from the
    input files' paths, sizes and modification times and of the library
    source, so changed inputs or code get a new build.  A build is written to a unique folder and then renamed into
    place, so concurrent jobs never read a partial table.
    """
    apply_session_defaults(spark)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = os.path.join(shared_dir(spark), "fact-tables")
    final = jvm.org.apache.hadoop.fs.Path(os.path.join(root, _input_signature(spark, data_dir)))
    fs = final.getFileSystem(conf)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(final, "_SUCCESS")):
        staged = jvm.org.apache.hadoop.fs.Path(
            os.path.join(root, f"_building-{uuid.uuid4().hex[:12]}"))
        write_fact(spark, data_dir, staged.toString())
        if not fs.exists(final):
            fs.rename(staged, final)
        elif fs.exists(jvm.org.apache.hadoop.fs.Path(final, "_SUCCESS")):
            # Another job published the same table first: use it, drop ours.
            fs.delete(staged, True)
        else:
            # What lies there was never finished: leave it and read ours.
            final = staged
    return read_fact_table(spark, final.toString())
