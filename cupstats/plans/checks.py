"""Input validation: list every sheet row the build would mishandle.

The checks read the cleaned sheets and never change them; the offending rows
can be written to a quarantine table for review.  Every rule is a filter, an
anti-join or a grouped minimum joined back, so no rule gathers a group into
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cupstats.functions.datetime import parse_dmy_hm
from cupstats.operators.joins import bounded_broadcast
from cupstats.plans.build import SIDE_KEYS, match_sides, match_winner

CHECK_COLUMNS = ["table_name", "src_row", "rule", "side"]

# Check rows are narrow; up to this many are broadcast to the quarantine join.
QUARANTINE_BROADCAST_ROWS = 1_000_000


def _flag(df: DataFrame, table: str, rule: str, side: F.Column | None = None) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("src_row"),
                     F.lit(rule).alias("rule"),
                     (side if side is not None else F.lit(None).cast(T.StringType())).alias("side"))


def _repeats(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` already occurs on an earlier ``src_row``."""
    first = df.groupBy(key).agg(F.min("src_row").alias("_first"))
    d = df.alias("d")
    f = first.alias("f")
    return (d.join(f, F.col(f"d.{key}").eqNullSafe(F.col(f"f.{key}")))
             .where(F.col("d.src_row") > F.col("f._first"))
             .select("d.src_row"))


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    l = left.alias("l")
    r = right.alias("r")
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    return l.join(r, cond, "left_anti")


def input_checks(players: DataFrame, games: DataFrame, cups: DataFrame) -> DataFrame:
    """``table_name, src_row, rule, side`` for every offending row and rule.

    Rules: ``bad_datetime``, ``missing_goals``, ``unresolved_winner``,
    ``repeated_match`` and ``side_without_players`` (games);
    ``orphan_player`` (players); ``repeated_cup`` (cups).  ``side`` is
    ``home`` or ``away`` for ``side_without_players`` and NULL otherwise.
    """
    results = match_winner(games)
    checks = [
        _flag(games.where(parse_dmy_hm("datetime").isNull()), "games", "bad_datetime"),
        _flag(games.where(F.col("home_team_goals").isNull() | F.col("away_team_goals").isNull()),
              "games", "missing_goals"),
        _flag(results.where(F.col("match_winner").isNull()), "games", "unresolved_winner"),
        _flag(_repeats(games, "match_id"), "games", "repeated_match"),
        _flag(_repeats(cups, "year"), "cups", "repeated_cup"),
    ]
    sides = match_sides(games).select(*SIDE_KEYS, F.col("match_row").alias("src_row"), "home_away")
    player_keys = players.select(*SIDE_KEYS).distinct()
    side_keys = sides.select(*SIDE_KEYS).distinct()
    checks.append(_flag(_null_safe_anti(players, side_keys, SIDE_KEYS).select("src_row"),
                        "players", "orphan_player"))
    lonely = _null_safe_anti(sides.where(F.col("team_initials").isNotNull()), player_keys,
                             SIDE_KEYS)
    checks.append(_flag(lonely, "games", "side_without_players", F.col("home_away")))
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def quarantine(checks: DataFrame, players: DataFrame, games: DataFrame, cups: DataFrame,
               path: str) -> DataFrame:
    """Store the check rows, and each with its full source row as JSON.

    ``<path>/checks`` holds the check rows (the checks run once) and
    ``<path>/rows`` adds the offending source row.  Returns the stored checks.
    """
    spark = checks.sparkSession
    checks.write.parquet(f"{path}/checks")
    stored = spark.read.parquet(f"{path}/checks")
    parts = []
    for name, table in (("players", players), ("games", games), ("cups", cups)):
        # The source table streams past the flagged rows, which are shipped to
        # every task when a count shows they are few; only matched rows are
        # turned into JSON.
        flagged = bounded_broadcast(stored.where(F.col("table_name") == name),
                                    QUARANTINE_BROADCAST_ROWS).alias("c")
        t = table.alias("t")
        joined = t.join(flagged, F.col("c.src_row") == F.col("t.src_row"), "inner")
        parts.append(joined.select(*[F.col(f"c.{c}").alias(c) for c in CHECK_COLUMNS],
                                   F.to_json(F.struct(*[F.col(f"t.{c}") for c in table.columns]))
                                   .alias("row")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    out.write.parquet(f"{path}/rows")
    return stored
