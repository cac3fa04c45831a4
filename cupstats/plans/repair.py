"""Repairing the three sheets before a build: tidy text, one row per match, cup and lineup entry."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cupstats.functions.datetime import parse_dmy_hm
from cupstats.functions.logic import case_when
from cupstats.functions.text import regex_capture, single_spaced

# The longest text before one white-space character and "win", in any case.
BEFORE_WIN = r"(?isU)^(.+)\swin"


def tidy_text(sheet: DataFrame) -> DataFrame:
    """Single spaces inside every text, none around it, blanks as NULL and team codes in upper case."""
    def tidy(field: T.StructField):
        if not isinstance(field.dataType, T.StringType):
            return F.col(field.name)
        text = single_spaced(field.name)
        return (F.upper(text) if field.name.endswith("team_initials") else text).alias(field.name)

    return sheet.select(*map(tidy, sheet.schema.fields))


def merge_rows(sheet: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: each column's first known value in sheet order, and ``merged_rows``."""
    others = [c for c in sheet.columns if c not in (key, "src_row")]
    merged = sheet.groupBy(key).agg(
        F.min("src_row").alias("src_row"), F.count("*").alias("merged_rows"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("src_row"))).alias(c) for c in others])
    return merged.select(*sheet.columns, "merged_rows")


def settled_winner(games: DataFrame) -> DataFrame:
    """Add ``match_winner``: by goals, else by the team that the win text names in any case."""
    home, away = F.col("home_team_goals"), F.col("away_team_goals")
    named = F.lower(regex_capture("win_conditions", BEFORE_WIN))
    level = home == away
    return games.withColumn("match_winner", case_when([
        (home < away, F.col("away_team_initials")),
        (home > away, F.col("home_team_initials")),
        (level & (F.lower("home_team_name") == named), F.col("home_team_initials")),
        (level & (F.lower("away_team_name") == named), F.col("away_team_initials")),
        (level & F.col("win_conditions").isNull(), F.lit("Tie")),
    ]))


def tidy_lineups(players: DataFrame) -> DataFrame:
    """The tidied lineup rows, and as ``delivered`` the rows as they came where an earlier row equals them.

    Equal rows belong to one match, so the rows move once, by match, where those of a
    lineup stay together and their shared texts compress well.
    """
    entry = [c for c in players.columns if c not in ("match_id", "src_row")]
    rows = tidy_text(players.repartition("match_id").withColumn("delivered", F.struct(*players.columns)))
    # Sorted this way, equal rows of a match follow each other.
    sorted_match = Window.partitionBy("match_id").orderBy(*entry, F.asc_nulls_last("src_row"))
    repeated = F.lag(F.struct(*entry)).over(sorted_match).eqNullSafe(F.struct(*entry))
    return rows.withColumn("_repeated", repeated).select(
        *players.columns, F.when(F.col("_repeated"), F.col("delivered")).alias("delivered"))


def merged_away(sheet: DataFrame, repaired: DataFrame, key: Sequence[str]) -> DataFrame:
    """The delivered rows that another row of ``repaired`` now stands for, named by ``kept_row``."""
    kept = repaired.where("merged_rows > 1").select(*key, F.col("src_row").alias("kept_row"))
    return sheet.join(kept, key).where("src_row > kept_row")


def repair_sheets(players: DataFrame, games: DataFrame, cups: DataFrame, output_root: str) -> DataFrame:
    """Write repaired sheets and what was merged away; returns one row per match with its settled winner.

    Games rows of one match and cups rows of one year become one row that takes
    each column from the first row that knows it.  Lineup rows that are equal in
    everything but their place become one.  The sheets go to ``players``, ``games`` and
    ``cups`` below ``output_root`` and the rows merged away, as delivered, to folders of
    the same names below ``quarantine``; ``tidied`` holds both kinds of lineup rows.  Repairing repaired sheets changes nothing.
    """
    spark = games.sparkSession

    def stored(df: DataFrame, *place: str) -> DataFrame:
        path = os.path.join(output_root, *place)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    lineups = stored(tidy_lineups(players), "tidied", "players")
    stored(lineups.where("delivered IS NULL").drop("delivered"), "players")
    stored(lineups.where("delivered IS NOT NULL").select("delivered.*"), "quarantine", "players")
    merged = {}
    for name, sheet, key in (("games", games, "match_id"), ("cups", cups, "year")):
        merged[name] = stored(merge_rows(tidy_text(sheet), key), name)
        stored(merged_away(sheet, merged[name], [key]), "quarantine", name)
    return settled_winner(merged["games"]).select(
        "match_id", "src_row", "merged_rows", "year", parse_dmy_hm("datetime").alias("kickoff"), "stage",
        "home_team_name", "home_team_initials", "home_team_goals",
        "away_team_name", "away_team_initials", "away_team_goals", "match_winner")
