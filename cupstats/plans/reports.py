"""Dashboard reports over the fact table, for every team in one job.

Each report returns one row (or one series) per team; filter on
``team_initials`` for a single team and Catalyst pushes the predicate down to
the scan.  Reports that follow "first appearance" or "first row" semantics
use the fact order of :func:`cupstats.plans.build.fact_order`, expressed as
``min_by``/``min`` aggregates (partial aggregation, no per-team sort), and
number only the already-deduplicated rows.

Aggregates follow the NULL rules of a data-frame ``sum`` without NULL
removal: one unknown value makes a count unknown (see
:func:`cupstats.functions.logic.strict_sum`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupstats.functions.datetime import floor_to_day
from cupstats.functions.numeric import format_percent, ratio
from cupstats.functions.text import concat_na
from cupstats.operators.joins import bounded_broadcast
from cupstats.operators.ordering import (
    nth_distinct_value,
    nulls_last,
    number_within_groups,
    order_struct,
)
from cupstats.plans.build import fact_order, side_rows

ALL_CUPS_LABEL = "All cups"

TEAM = "team_initials"


def _teams(fact: DataFrame) -> DataFrame:
    return fact.where(F.col(TEAM).isNotNull())


def _ord() -> Column:
    return order_struct(fact_order())


# -- team selector --------------------------------------------------------------

def team_directory(games: DataFrame) -> DataFrame:
    """Every team name in the match sheet with the initials it appears under.

    Home pairs in sheet order come before away pairs in sheet order; each
    distinct (name, initials) pair is listed at its first occurrence, and a
    NULL initials value is kept as a NULL element.
    """
    pairs = games.select(
        "src_row",
        F.array(
            F.struct(F.lit(0).alias("side"), F.col("home_team_name").alias("name"),
                     F.col("home_team_initials").alias("initials")),
            F.struct(F.lit(1).alias("side"), F.col("away_team_name").alias("name"),
                     F.col("away_team_initials").alias("initials")),
        ).alias("pairs"),
    ).select("src_row", F.inline("pairs"))
    first_seen = (pairs.where(F.col("name").isNotNull())
                       .groupBy("name", "initials")
                       .agg(F.min(F.struct("side", "src_row")).alias("first")))
    listed = first_seen.groupBy("name").agg(
        F.array_sort(F.collect_list(F.struct("first", "initials"))).alias("items"))
    return listed.select(F.col("name").alias("team_name"),
                         F.transform("items", lambda s: s["initials"]).alias("initials"))


# -- title, cups and series -------------------------------------------------------

def team_title(fact: DataFrame) -> DataFrame:
    """Each team's display title: the team name on its earliest fact row."""
    return (side_rows(_teams(fact), "team_name").groupBy(TEAM)
            .agg(F.min_by("team_name", _ord()).alias("team_name")))


def cups_attended(fact: DataFrame) -> DataFrame:
    """Cup selector entries per team: ``All cups`` (year 0), then its cups by label."""
    teams = _teams(fact)
    cups = (teams.where(F.col("cupname").isNotNull())
                 .select(TEAM, "cupname", "year").distinct())
    numbered = number_within_groups(cups, [TEAM], [F.col("cupname"), F.col("year")], "_i")
    numbered = numbered.select(TEAM, (F.col("_i") + 1).cast("int").alias("point_index"),
                               "cupname", "year")
    first = teams.select(TEAM).distinct().select(
        TEAM, F.lit(0).cast("int").alias("point_index"),
        F.lit(ALL_CUPS_LABEL).alias("cupname"), F.lit(0).cast("int").alias("year"))
    return first.unionByName(numbered)


def goals_per_cup(fact: DataFrame) -> DataFrame:
    """Per team, distinct (cupname, team_total_score) points in order of first appearance."""
    points = (side_rows(_teams(fact), "cupname", "team_total_score").groupBy(TEAM, "cupname", "team_total_score")
              .agg(F.min(_ord()).alias("_first")))
    numbered = number_within_groups(points, [TEAM], [F.col("_first")])
    return numbered.select(TEAM, "point_index", "cupname", "team_total_score")


def _match_points(rows: DataFrame, keys: list[str]) -> DataFrame:
    points = (side_rows(rows, *keys, "match", "score", "cupname").groupBy(*keys, "datetime", "match", "score", "cupname")
                  .agg(F.min(_ord()).alias("_first")))
    # A team's points grow with its matches, their kick-off times do not.
    numbered = number_within_groups(points, keys, [F.col("_first")], steps=nulls_last("datetime"))
    return numbered.select(*keys, "point_index", "datetime", "match", "score", "cupname")


def goals_per_match(fact: DataFrame, year: int) -> DataFrame:
    """Per team, distinct (datetime, match, score, cupname) points of one cup year,
    in order of first appearance (which is kick-off order)."""
    rows = _teams(fact).where(F.col("year") == F.lit(year))
    return _match_points(rows, [TEAM])


def cup_drilldown(fact: DataFrame, cupname: str) -> DataFrame:
    """Resolve a clicked cup label to its year per team, then that cup's match series."""
    teams = _teams(fact)
    chosen = (teams.where(F.col("cupname") == F.lit(cupname))
                   .groupBy(TEAM).agg(F.min("year").alias("year")))
    rows = teams.join(bounded_broadcast(chosen), [TEAM, "year"], "left_semi")
    return _match_points(rows, [TEAM, "year"])


# -- match drill-down ---------------------------------------------------------------

def _picked_kickoffs(fact: DataFrame, year: int, index: int) -> DataFrame:
    """Per team, the ``index``-th distinct kick-off of ``year`` (NULL last), if not NULL.

    One row per team, sent to every task once that is counted, so that no fact
    row moves to find its team's.
    """
    rows = _teams(fact).where(F.col("year") == F.lit(year))
    picked = nth_distinct_value(rows, [TEAM], F.col("datetime"), index, name="datetime")
    return bounded_broadcast(picked.where(F.col("datetime").isNotNull()))


def _summary_columns(first: Column) -> list[Column]:
    return [
        concat_na(" ", first["cupname"], first["match"]).alias("title"),
        first["cupname"].alias("cupname"),
        first["match"].alias("match"),
        first["match_winner"].alias("match_winner"),
        first["match_score"].alias("match_score"),
        floor_to_day(first["datetime"]).alias("match_date"),
        first["coach_name"].alias("coach_name"),
    ]


_SUMMARY_FIELDS = ["cupname", "match", "match_winner", "match_score", "datetime", "coach_name"]


def match_summary(fact: DataFrame, year: int, index: int) -> DataFrame:
    """The card of a clicked match point: the team's first fact row at the chosen kick-off."""
    picked = _picked_kickoffs(fact, year, index)
    rows = _teams(fact).join(picked, [TEAM, "datetime"], "left_semi")
    first = (rows.groupBy(TEAM)
                 .agg(F.min_by(F.struct(*_SUMMARY_FIELDS), _ord()).alias("_f")))
    return first.select(TEAM, *_summary_columns(F.col("_f")))


LINEUP_COLUMNS = ["player_row", "match_row", "home_away", "cup_row", "player_name",
                  "shirt_number", "line_up", "position", "event"]


def match_lineup(fact: DataFrame, year: int, index: int) -> DataFrame:
    """Every fact row of the team at the chosen kick-off (any year), not deduplicated."""
    picked = _picked_kickoffs(fact, year, index)
    rows = _teams(fact).join(picked, [TEAM, "datetime"], "left_semi")
    return rows.select(TEAM, *LINEUP_COLUMNS)


def match_cards(fact: DataFrame) -> DataFrame:
    """Every drill-down card of every team: one per team, year and kick-off index.

    Kick-offs are numbered per team and year (NULL last; NULL kick-offs get no
    card).  A card shows the team's first fact row at that kick-off in any
    year, and ``lineup_rows`` counts the team's fact rows at that kick-off.
    """
    teams = _teams(fact)
    kickoffs = (teams.where(F.col("year").isNotNull())
                     .select(TEAM, "year", "datetime").distinct())
    # A cup has no more kick-off times than its calendar.
    numbered = number_within_groups(kickoffs, [TEAM, "year"], nulls_last("datetime"))
    numbered = numbered.where(F.col("datetime").isNotNull())
    per_kickoff = (side_rows(teams.where(F.col("datetime").isNotNull()), *_SUMMARY_FIELDS)
                        .groupBy(TEAM, "datetime")
                        .agg(F.min_by(F.struct(*_SUMMARY_FIELDS), _ord()).alias("_f"),
                             F.sum("rows").alias("lineup_rows")))
    cards = numbered.join(per_kickoff, [TEAM, "datetime"], "inner")
    return cards.select(TEAM, "year", "point_index", "datetime",
                        *_summary_columns(F.col("_f")), "lineup_rows")


# -- measures -------------------------------------------------------------------------

def _result_tuples(fact: DataFrame) -> DataFrame:
    """Distinct (team, year, match, winner) tuples: the grain of win and tie rates."""
    return _teams(fact).select(TEAM, "year", "match_id", "match_winner").distinct()


def _outcome_tuples(fact: DataFrame) -> DataFrame:
    """Distinct (team, year, winner, team_name, team_outcome) tuples: the grain of titles."""
    return _teams(fact).select(TEAM, "year", "winner", "team_name", "team_outcome").distinct()


def _strict_count_where(cond: Column, scope: Column) -> Column:
    """Rows in ``scope`` where ``cond`` holds; NULL if ``cond`` is unknown on any of them."""
    in_scope = F.when(scope, cond.cast("long"))
    return F.when(F.count(in_scope) == F.count(F.when(scope, F.lit(1))),
                  F.coalesce(F.sum(in_scope), F.lit(0)))


def _rate_measures(scope: Column) -> list[Column]:
    won = F.col("match_winner") == F.col(TEAM)
    tie = F.col("match_winner") == F.lit("Tie")
    return [
        _strict_count_where(won, scope).alias("matches_won"),
        F.count(F.when(scope, F.lit(1))).alias("matches_played"),
        _strict_count_where(tie, scope).alias("ties"),
    ]


def _rate_table(fact: DataFrame, year: int) -> DataFrame:
    scope = F.lit(True) if not year else (F.col("year") == F.lit(year))
    return _result_tuples(fact).groupBy(TEAM).agg(*_rate_measures(scope))


def win_rate(fact: DataFrame, year: int = 0) -> DataFrame:
    """Share of its matches each team won, over all cups (``year`` 0) or one cup."""
    t = _rate_table(fact, year)
    perc = ratio("matches_won", "matches_played")
    return t.select(TEAM, "matches_won", "matches_played", perc.alias("perc_win"),
                    format_percent(perc).alias("label"))


def tie_rate(fact: DataFrame, year: int = 0) -> DataFrame:
    """Share of each team's matches that ended as ties, over all cups or one cup."""
    t = _rate_table(fact, year)
    perc = ratio("ties", "matches_played")
    return t.select(TEAM, "ties", "matches_played", perc.alias("perc_ties"),
                    format_percent(perc).alias("label"))


def titles_won(fact: DataFrame) -> DataFrame:
    """How many cups each team won (winner equals its team name in the tuple)."""
    t = _outcome_tuples(fact)
    return t.groupBy(TEAM).agg(
        _strict_count_where(F.col("winner") == F.col("team_name"), F.lit(True)).alias("titles"))


def cup_position(fact: DataFrame, year: int) -> DataFrame:
    """Each team's final placing in one cup: the outcome on its first fact row of that year."""
    in_year = F.col("year") == F.lit(year)
    return side_rows(_teams(fact), "team_outcome").groupBy(TEAM).agg(
        F.min_by(F.when(in_year, F.col("team_outcome")),
                 F.when(in_year, _ord())).alias("position"))


# -- all selections at once -------------------------------------------------------------

def team_scorecard(fact: DataFrame) -> DataFrame:
    """Every dashboard measure for every team and selection (0 = all cups) in one job.

    Rates, titles and placings are computed with grouping sets over
    (team, year) and (team), so each deduplicated tuple table is scanned
    once for all selections.
    """
    rates = (_result_tuples(fact)
             .groupingSets([[TEAM, "year"], [TEAM]], TEAM, "year")
             .agg(*_rate_measures(F.lit(True)), F.grouping("year").alias("_all")))
    rates = rates.where((F.col("_all") == 1) | F.col("year").isNotNull()).select(
        TEAM, F.when(F.col("_all") == 1, F.lit(0)).otherwise(F.col("year")).cast("int").alias("year"),
        "matches_won", "matches_played", "ties")

    titles = titles_won(fact).withColumn("year", F.lit(0).cast("int"))
    positions = (side_rows(_teams(fact).where(F.col("year").isNotNull()), "team_outcome")
                 .groupBy(TEAM, "year")
                 .agg(F.min_by("team_outcome", _ord()).alias("position")))
    titles_col = titles.select(TEAM, "year", "titles")
    title = team_title(fact).withColumnRenamed("team_name", "team_title")

    out = (rates.join(titles_col, [TEAM, "year"], "left")
                .join(positions, [TEAM, "year"], "left")
                .join(title, [TEAM], "left"))
    return out.select(
        TEAM, "year", "team_title", "titles", "position",
        "matches_won", "matches_played",
        ratio("matches_won", "matches_played").alias("perc_win"),
        "ties", F.col("matches_played").alias("tie_matches"),
        ratio("ties", "matches_played").alias("perc_ties"),
    )


def team_season_table(fact: DataFrame) -> DataFrame:
    """One line per team and cup year: goals, placing, matches played, won and tied."""
    teams = _teams(fact).where(F.col("year").isNotNull())
    first = (side_rows(teams, "team_total_score", "team_outcome").groupBy(TEAM, "year")
             .agg(F.min_by(F.struct("team_total_score", "team_outcome"), _ord()).alias("_f")))
    rates = (_result_tuples(fact).where(F.col("year").isNotNull())
             .groupBy(TEAM, "year").agg(*_rate_measures(F.lit(True))))
    out = first.join(rates, [TEAM, "year"], "inner")
    return out.select(TEAM, "year", F.col("_f.team_total_score").alias("team_total_score"),
                      F.col("_f.team_outcome").alias("team_outcome"),
                      "matches_played", "matches_won", "ties")
