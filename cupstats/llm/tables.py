"""Input tables, intermediate tables in the shared folder, and learning folds."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cupstats.session import stored

__all__ = ["held_out", "read_table", "stored"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def held_out(doc_id: Column | str, folds: int, fold: int = 0) -> Column:
    """True for the rows kept from learning: crc32 of the id's text modulo ``folds``."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
