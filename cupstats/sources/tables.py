"""The three workbook sheets stored as tables, with declared schemas.

``players``, ``games`` (the match sheet) and ``cups`` carry a ``src_row``
column: the row's position in its sheet, which breaks ties wherever the
results depend on sheet order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cupstats.functions.text import blank_to_null

PLAYERS_SCHEMA = T.StructType([
    T.StructField("src_row", T.LongType()),
    T.StructField("round_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("team_initials", T.StringType()),
    T.StructField("coach_name", T.StringType()),
    T.StructField("line_up", T.StringType()),
    T.StructField("shirt_number", T.IntegerType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("event", T.StringType()),
])

# Column order matters: the build drops three positional ranges of it.
GAMES_SCHEMA = T.StructType([
    T.StructField("src_row", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("stadium", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("home_team_name", T.StringType()),
    T.StructField("home_team_goals", T.IntegerType()),
    T.StructField("away_team_goals", T.IntegerType()),
    T.StructField("away_team_name", T.StringType()),
    T.StructField("win_conditions", T.StringType()),
    T.StructField("attendance", T.IntegerType()),
    T.StructField("half_time_home_goals", T.IntegerType()),
    T.StructField("half_time_away_goals", T.IntegerType()),
    T.StructField("referee", T.StringType()),
    T.StructField("assistant_1", T.StringType()),
    T.StructField("assistant_2", T.StringType()),
    T.StructField("round_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("home_team_initials", T.StringType()),
    T.StructField("away_team_initials", T.StringType()),
])

CUPS_SCHEMA = T.StructType([
    T.StructField("src_row", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("winner", T.StringType()),
    T.StructField("runners_up", T.StringType()),
    T.StructField("third", T.StringType()),
    T.StructField("fourth", T.StringType()),
    T.StructField("goals_scored", T.IntegerType()),
    T.StructField("qualified_teams", T.IntegerType()),
    T.StructField("matches_played", T.IntegerType()),
    T.StructField("attendance", T.StringType()),
])

SHEET_SCHEMAS = {"players": PLAYERS_SCHEMA, "games": GAMES_SCHEMA, "cups": CUPS_SCHEMA}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as stored (no cleaning)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_sheet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the three sheets with its declared column order and types."""
    schema = SHEET_SCHEMAS[name]
    df = read_table(spark, data_dir, name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def normalize_text(df: DataFrame) -> DataFrame:
    """Trim every text cell and turn empty cells into NULL, as a sheet reader does.

    Non-text columns are left alone and column order is kept.
    """
    return df.select(*[
        blank_to_null(df[f.name]).alias(f.name) if isinstance(f.dataType, T.StringType)
        else df[f.name]
        for f in df.schema.fields
    ])


def read_clean_sheets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(players, games, cups)`` with text trimmed and blanks NULL."""
    return tuple(normalize_text(read_sheet(spark, data_dir, n))
                 for n in ("players", "games", "cups"))
