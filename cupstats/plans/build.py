"""The batch build: player, match and cup sheets to one fact table.

The fact table has one row per player row and matching match side and cup
row, carrying the match result, labels, the team's goal total for the cup
and its final placing.  Every step is a DataFrame transformation; the whole
build is one lazy plan that the final write triggers.

Data movement at scale:

* players join match sides on (round_id, match_id, team_initials) - the one
  large shuffle join; its key has one group per match side, so a team that
  owns a large share of the rows does not make a hot partition;
* cup rows are a bounded dimension and are broadcast after a row-count check;
* the goal totals (per cup and team name) and the last stage played (per cup
  and team initials) are partial aggregates joined back, so no group is
  gathered whole into one task; both tables have one row per cup and team,
  and are broadcast once that bound is counted (the totals directly, the
  last stages through the match sheet's keys), so neither the match sides
  nor the fact rows are ever shuffled by team.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cupstats.functions.datetime import parse_dmy_hm
from cupstats.functions.logic import case_when
from cupstats.functions.text import (
    concat_na,
    concat_strict,
    remove_paren_suffix,
    text_before_win,
    title_case,
)
from cupstats.operators.columns import drop_column_ranges
from cupstats.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, broadcast_within
from cupstats.operators.ordering import nulls_last, order_struct
from cupstats.operators.windows import attach_group_value, group_last, group_sum
from cupstats.session import shuffles_freed, stored

# Columns of the stored fact table, in order.
FACT_COLUMNS = [
    "player_row", "match_row", "home_away", "cup_row", "round_id", "match_id",
    "team_initials", "player_name", "coach_name", "shirt_number", "line_up",
    "position", "event", "year", "datetime", "stage", "team_name", "score",
    "team_total_score", "win_conditions", "match", "match_winner", "match_score",
    "cupname", "winner", "runners_up", "third", "fourth", "team_outcome",
]

# Types of the fact table's columns, in order.
FACT_SCHEMA = T.StructType([
    T.StructField("player_row", T.LongType()),
    T.StructField("match_row", T.LongType()),
    T.StructField("home_away", T.StringType()),
    T.StructField("cup_row", T.LongType()),
    T.StructField("round_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("team_initials", T.StringType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("coach_name", T.StringType()),
    T.StructField("shirt_number", T.IntegerType()),
    T.StructField("line_up", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("stage", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("team_total_score", T.LongType()),
    T.StructField("win_conditions", T.StringType()),
    T.StructField("match", T.StringType()),
    T.StructField("match_winner", T.StringType()),
    T.StructField("match_score", T.StringType()),
    T.StructField("cupname", T.StringType()),
    T.StructField("winner", T.StringType()),
    T.StructField("runners_up", T.StringType()),
    T.StructField("third", T.StringType()),
    T.StructField("fourth", T.StringType()),
    T.StructField("team_outcome", T.StringType()),
])

# Column ranges of the match sheet that the build drops before reshaping:
# the per-side fields (re-packed into one struct per side) and the officials.
MATCH_DROPPED_RANGES = [
    ("home_team_name", "away_team_name"),
    ("home_team_initials", "away_team_initials"),
    ("attendance", "assistant_2"),
]

# Display labels for stages, tried in order by case-sensitive prefix.  The
# spelling "Eigth-finals" is the label the dashboard shows.
OUTCOME_PREFIX_LABELS = [
    ("Group", "First round"),
    ("Preli", "First round"),
    ("Round", "Eigth-finals"),
]

SIDE_KEYS = ["round_id", "match_id", "team_initials"]


def fact_order() -> list[Column]:
    """Fact order: kick-off (NULL last), player row, home before away, match row, cup row."""
    return [*nulls_last("datetime"), F.col("player_row"), F.col("home_away") == F.lit("away"),
            F.col("match_row"), F.col("cup_row")]


def side_rows(fact: DataFrame, *columns: str) -> DataFrame:
    """One row per match side, cup row and ``columns``, with its lowest player row and the number of ``rows``.

    The first fact row of any group of these columns is among them.  Finding it
    here first costs no sort of the fact rows: the groups are counted in a hash
    table, and only one row per side is left to be ordered by its texts.
    """
    side = dict.fromkeys([*columns, "team_initials", "year", "datetime", "home_away", "match_row", "cup_row"])
    return fact.groupBy(*side).agg(F.min("player_row").alias("player_row"), F.count(F.lit(1)).alias("rows"))


# -- players ---------------------------------------------------------------

def clean_players(players: DataFrame) -> DataFrame:
    """Title-case player names; strip the coach's ``(...)`` suffix, then title-case."""
    return players.withColumns({
        "player_name": title_case("player_name"),
        "coach_name": title_case(remove_paren_suffix("coach_name")),
    })


# -- matches ---------------------------------------------------------------

def match_winner(games: DataFrame) -> DataFrame:
    """Add ``win_conditions2`` (team named before "win") and ``match_winner``.

    The winner is the first rule that holds: more away goals, more home goals,
    level with the home or the away name before "win", level with no win
    text (``Tie``).  Otherwise NULL.
    """
    games = games.withColumn("win_conditions2", text_before_win("win_conditions"))
    home, away = F.col("home_team_goals"), F.col("away_team_goals")
    level = home == away
    winner = case_when([
        (home < away, F.col("away_team_initials")),
        (home > away, F.col("home_team_initials")),
        (level & (F.col("home_team_name") == F.col("win_conditions2")), F.col("home_team_initials")),
        (level & (F.col("away_team_name") == F.col("win_conditions2")), F.col("away_team_initials")),
        (level & F.col("win_conditions").isNull(), F.lit("Tie")),
    ])
    return games.withColumn("match_winner", winner)


def match_labels(games: DataFrame) -> DataFrame:
    """Add ``match`` (``HOM-AWY``) and ``match_score`` (``2 - 1``), home side first."""
    return games.withColumns({
        "match": concat_strict("-", "home_team_initials", "away_team_initials"),
        "match_score": concat_strict(" - ", "home_team_goals", "away_team_goals"),
    })


def _side(prefix: str) -> Column:
    name, initials, goals = (F.col(f"{prefix}_team_name"), F.col(f"{prefix}_team_initials"),
                             F.col(f"{prefix}_team_goals"))
    complete = name.isNotNull() & initials.isNotNull() & goals.isNotNull()
    return F.when(complete, F.struct(name.alias("team_name"), initials.alias("team_initials"),
                                     goals.cast("long").alias("score")))


def match_sides(games: DataFrame) -> DataFrame:
    """One row per match side (``home_away`` = home or away).

    Each side carries its team name, initials and goals as ``team_name``,
    ``team_initials`` and ``score``; if any of the three is missing all three
    are NULL.  The per-side sheet columns and the officials are dropped, the
    sheet row becomes ``match_row`` and the other columns are kept.
    """
    packed = games.withColumns({"home": _side("home"), "away": _side("away")})
    kept = drop_column_ranges(packed, MATCH_DROPPED_RANGES)
    ids = [c for c in kept.columns if c not in ("home", "away")]
    long = kept.unpivot(ids, ["home", "away"], "home_away", "_side")
    others = [c for c in ids if c != "src_row"]
    return long.select(
        F.col("src_row").alias("match_row"), "home_away", *others,
        F.col("_side.team_name").alias("team_name"),
        F.col("_side.team_initials").alias("team_initials"),
        F.col("_side.score").alias("score"),
    )


def team_cup_totals(sides: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``team_total_score``: goals per cup year and team **name** on every side.

    NULL if any score in the group is NULL.  Computed from match sides before
    any join with players, so sides without players still count.  ``by``
    names columns (such as a source file) that separate independent builds.
    There is one total per cup and team name, a table that does not grow
    with the matches; it is broadcast after a row count.
    """
    return group_sum(sides, [*by, "year", "team_name"], F.col("score"), "team_total_score",
                     broadcast_rows=DEFAULT_BROADCAST_ROWS)


# -- cups ------------------------------------------------------------------

def cup_labels(cups: DataFrame) -> DataFrame:
    """Add ``cupname``: country, a space and the year, NULL parts written NA."""
    return cups.withColumn("cupname", concat_na(" ", "country", "year"))


# -- joins and classification -------------------------------------------------

def match_side_table(games: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Match sides with winner, labels, cup totals and parsed kick-off time.

    This is the right side of the player join.  Kick-off text is parsed here,
    once per side, rather than once per player row.
    """
    sides = team_cup_totals(match_sides(match_labels(match_winner(games))), by)
    return sides.withColumn("datetime", parse_dmy_hm("datetime"))


def player_match_fact(players: DataFrame, sides: DataFrame, cups: DataFrame,
                      by: Sequence[str] = (), broadcast_cup_rows: int = 100_000) -> DataFrame:
    """Join cleaned players to match sides, then to cups, and parse kick-off.

    Keys match NULL to NULL.  A player row without a side (or a side without
    a cup) is kept once with NULLs; a repeated side or cup row multiplies rows.
    """
    keys = [*by, *SIDE_KEYS]
    p = players.withColumnRenamed("src_row", "player_row").alias("p")
    s = sides.alias("s")
    cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    side_cols = [c for c in sides.columns if c not in keys]
    joined = p.join(s, cond, "left").select(
        "p.*", *[F.col(f"s.{c}").alias(c) for c in side_cols])

    c = cups.select(*[F.col(k).alias(f"_cup_{k}") for k in by],
                    F.col("src_row").alias("cup_row"), F.col("year").alias("_cup_year"),
                    "cupname", "winner", "runners_up", "third", "fourth")
    c = bounded_broadcast(c, broadcast_cup_rows)
    cond = [joined[k].eqNullSafe(c[f"_cup_{k}"]) for k in by]
    cond.append(joined["year"].eqNullSafe(c["_cup_year"]))
    fact = joined.join(c, cond, "left").drop("_cup_year", *[f"_cup_{k}" for k in by])
    if dict(fact.dtypes)["datetime"] == "string":
        fact = fact.withColumn("datetime", parse_dmy_hm("datetime"))
    return fact


def last_stages(players: DataFrame, sides: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Stage of the last fact row (in fact order) per year and team initials.

    Equal to taking the last row of the joined fact table, but computed from
    a per-key aggregate of the players and the match sides alone: the last
    row of a group comes from the side that is greatest in (kick-off, highest
    player row of that side, home before away, match row); repeated cup rows
    only duplicate a side and do not change its stage.  Player keys without a
    side belong to the group without a year, like those of a match without one.
    Groups that hold no side at all are left out, since a fact row that finds
    no group gets the same NULL stage; so every group is a (year, team
    initials) key of ``sides``.
    """
    keys = [*by, *SIDE_KEYS]
    per_key = players.groupBy(*keys).agg(F.max("src_row").alias("player_row")).alias("p")
    s = sides.alias("s")
    cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    candidates = per_key.join(s, cond, "left").select(
        *[F.col(f"p.{k}").alias(k) for k in by], F.col("s.year").alias("year"),
        F.col("p.team_initials").alias("team_initials"), F.col("s.datetime").alias("datetime"),
        F.col("p.player_row").alias("player_row"), F.col("s.home_away").alias("home_away"),
        F.col("s.match_row").alias("match_row"), F.col("s.stage").alias("stage"))
    order = [*nulls_last("datetime"), F.col("player_row"), F.col("home_away") == F.lit("away"),
             F.col("match_row")]
    return (candidates.groupBy(*by, "year", "team_initials")
            .agg(F.max_by("stage", order_struct(order)).alias("_last_stage"), F.count("match_row").alias("_sides"))
            .where("_sides > 0").drop("_sides"))


def team_outcome(fact: DataFrame, by: Sequence[str] = (),
                 stages: DataFrame | None = None) -> DataFrame:
    """Add the raw ``team_outcome``.

    A podium place when the team name equals the cup's winner, runner-up,
    third or fourth (tested in that order); otherwise the stage of the last
    row in fact order among all rows with the same year and team initials.
    ``stages`` may supply those last stages (see :func:`last_stages`);
    without it they are aggregated from ``fact`` itself.
    """
    group = [*by, "year", "team_initials"]
    if stages is None:
        with_last = group_last(fact, group, F.col("stage"), fact_order(), "_last_stage")
    else:
        with_last = attach_group_value(fact, stages, group, "_last_stage")
    name = F.col("team_name")
    outcome = case_when([
        (name == F.col("winner"), F.lit("Winner")),
        (name == F.col("runners_up"), F.lit("Runner up")),
        (name == F.col("third"), F.lit("Third")),
        (name == F.col("fourth"), F.lit("Fourth")),
    ], default=F.col("_last_stage"))
    return with_last.withColumn("team_outcome", outcome).drop("_last_stage")


def outcome_label(c: Column, rules: Sequence[tuple[str, str]] = OUTCOME_PREFIX_LABELS) -> Column:
    """Map a raw outcome to its display label by the first matching prefix."""
    return case_when([(c.startswith(prefix), F.lit(label)) for prefix, label in rules], default=c)


def normalize_outcome(fact: DataFrame,
                      rules: Sequence[tuple[str, str]] = OUTCOME_PREFIX_LABELS) -> DataFrame:
    """Replace ``team_outcome`` with its display label."""
    return fact.withColumn("team_outcome", outcome_label(F.col("team_outcome"), rules))


def build_fact_table(players: DataFrame, games: DataFrame, cups: DataFrame,
                     by: Sequence[str] = (), reused: bool = False) -> DataFrame:
    """The whole build over cleaned sheets (text trimmed, blanks NULL).

    ``by`` names columns present in all three sheets that separate
    independent deliveries (for example the source file): totals, joins,
    placings and order are then computed within each delivery only, and the
    ``by`` columns lead the output.  ``reused`` stores the last stages first, for
    a fact table that several jobs read.
    """
    sides = match_side_table(games, by)
    fact = player_match_fact(clean_players(players), sides, cup_labels(cups), by)
    # One last stage per cup and team: bounded by the match sheet's keys, so
    # it is broadcast once that bound is counted, and the fact rows are never
    # shuffled by team (a team holding a large share of the rows would
    # otherwise fill one partition).
    stages = last_stages(players, sides, by)
    stages = broadcast_within(stored(stages, "last-stages") if reused else stages,
                              sides.select(*by, "year", "team_initials").distinct())
    fact = normalize_outcome(team_outcome(fact, by, stages))
    return fact.select(*by, *FACT_COLUMNS)


def write_fact_table(fact: DataFrame, path: str, parts: int = 1) -> None:
    """Store the fact table as Parquet, each file sorted by team and year.

    The rows are already spread by match side by the build's join, so they
    are written without a further shuffle; the local sort clusters each
    team's rows, so Parquet row-group statistics let a one-team or one-cup
    filter skip the rest of a file.  (One folder per team would instead
    leave a file per team per task, far too many small files for small teams.)

    The match sides can be written in ``parts``, one after another, so that the
    shuffle files of only one part are on disk at a time.
    """
    part = F.pmod(F.xxhash64(*SIDE_KEYS), F.lit(parts))
    with shuffles_freed(fact.sparkSession):
        for i in range(parts):
            (fact.where(part == i if parts > 1 else F.lit(True)).select(*FACT_COLUMNS)
                 .sortWithinPartitions("team_initials", "year")
                 .write.mode("append" if i else "errorifexists").parquet(path))


def read_fact_table(spark, path: str) -> DataFrame:
    """The stored fact table with its declared types and column order."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)
