"""Jobs that exercise the general operators on the match, player and cup sheets.

Each job applies one operator from :mod:`cupstats.operators` or
:mod:`cupstats.functions` to a stored sheet, the way the build and the
dashboard use it.  Each ``*_SQL`` constant states the same result in plain SQL
(DuckDB dialect) over the stored tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupstats.functions.datetime import floor_to_day, format_ymd_hms, parse_dmy_hm, parse_ymd_hms
from cupstats.functions.logic import case_when, if_else, strict_count_if
from cupstats.functions.numeric import format_percent, ratio
from cupstats.functions.text import (
    BEFORE_WIN,
    concat_na,
    concat_strict,
    format_template,
    regex_capture,
    remove_paren_suffix,
    starts_with,
    title_case,
    to_number,
)
from cupstats.jobs.build import (
    CUPS_CLEAN_CTE,
    GAMES_CLEAN_CTE,
    PLAYERS_CLEAN_CTE,
    SIDES_CTE,
    _kickoff_parts_sql,
    _kickoff_sql,
    _title_sql,
)
from cupstats.jobs.common import DEFAULT_INDEX, DEFAULT_YEAR, clean_sheets, sheets
from cupstats.operators import (
    aggregate_ratio,
    conditional_count,
    derive_columns,
    distinct_rows_first_seen,
    distinct_values,
    drop_column_ranges,
    first_row_per_group,
    first_value,
    global_row_number,
    group_last,
    group_sum,
    group_to_lists,
    left_join_null_safe,
    nth_distinct_value,
    nulls_last,
    number_within_groups,
    prepend_row,
    project_derived,
    pull_column,
    row_count,
    separate_column,
    union_distinct,
    unpivot_all,
    unpivot_columns,
)
from cupstats.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from cupstats.plans import build
from cupstats.plans.reports import ALL_CUPS_LABEL

DEFAULT_TEAM = "ARU"
EXPORT_PATH_TEMPLATE = "output/data_%s.csv"

# -- projections and predicates ---------------------------------------------------


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    players, _, _ = sheets(spark, data_dir)
    return players.select("src_row", "player_name", "shirt_number", "line_up", "position", "event")


def project_derived_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    return project_derived(games, {
        "home": concat_na("/", "home_team_name", "home_team_initials"),
        "away": concat_na("/", "away_team_name", "away_team_initials"),
    }, keep=["src_row"])


def derive_goal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    derived = derive_columns(games, [
        {"total_goals": F.col("home_team_goals") + F.col("away_team_goals")},
        {"high_scoring": F.col("total_goals") >= 5},
    ])
    return derived.select("src_row", "total_goals", "high_scoring")


def pull_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    players, _, _ = sheets(spark, data_dir)
    return pull_column(players, "match_id", keep=["src_row"])


def compare_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = clean_sheets(spark, data_dir)
    g = build.match_winner(games)
    home_pens = ((F.col("home_team_goals") == F.col("away_team_goals"))
                 & (F.col("win_conditions2") == F.col("home_team_name")))
    return g.select("src_row", home_pens.alias("home_pens"))


def is_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = clean_sheets(spark, data_dir)
    return games.select("src_row", F.col("win_conditions").isNull().alias("no_conditions"))


def filter_equals(spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    players, _, _ = clean_sheets(spark, data_dir)
    return players.where(F.col("team_initials") == F.lit(team)).select("src_row", "team_initials")


def optional_filter(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    rows = games.select("src_row", "year")
    return rows if not year else rows.where(F.col("year") == F.lit(year))


def drop_match_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    return drop_column_ranges(games, build.MATCH_DROPPED_RANGES)


def starts_with_group(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = clean_sheets(spark, data_dir)
    return games.select("src_row", starts_with("stage", "Group").alias("is_group"))


def case_when_result(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    home, away = F.col("home_team_goals"), F.col("away_team_goals")
    result = case_when([(home > away, "win"), (home < away, "loss"), (home == away, "draw")])
    return games.select("src_row", result.alias("result"))


def if_else_home_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = _games_with_cups(spark, data_dir)
    flag = if_else(F.col("home_team_name") == F.col("winner"), F.lit(1), F.lit(0))
    return joined.select("match_row", "cup_row", flag.alias("home_is_winner"))


# -- scalar functions ----------------------------------------------------------------


def title_case_names(spark: SparkSession, data_dir: str) -> DataFrame:
    players, _, _ = sheets(spark, data_dir)
    return players.select("src_row", title_case("player_name").alias("player_name"))


def regex_remove_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    players, _, _ = sheets(spark, data_dir)
    return players.select("src_row", remove_paren_suffix("coach_name").alias("coach_name"))


def regex_capture_winner_text(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    return games.select("src_row", regex_capture("win_conditions", BEFORE_WIN).alias("captured"))


def concat_strict_home(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    home = concat_strict("/", "home_team_name", "home_team_initials", "home_team_goals")
    return games.select("src_row", home.alias("home"))


def concat_na_cup_label(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, cups = sheets(spark, data_dir)
    return cups.select("src_row", concat_na(" ", "country", "year").alias("label"))


def format_export_path(spark: SparkSession, data_dir: str) -> DataFrame:
    players, _, _ = clean_sheets(spark, data_dir)
    codes = distinct_values(players, "team_initials")
    return codes.select("team_initials",
                        format_template(EXPORT_PATH_TEMPLATE, "team_initials").alias("path"))


def to_number_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, cups = sheets(spark, data_dir)
    return cups.select("src_row", to_number("attendance").alias("attendance_num"))


def parse_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    return games.select("src_row", parse_dmy_hm("datetime").alias("kickoff"))


def parse_export_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kick-offs written as export text and parsed back."""
    _, games, _ = sheets(spark, data_dir)
    text = games.select("src_row", format_ymd_hms(parse_dmy_hm("datetime")).alias("text"))
    return text.select("src_row", "text", parse_ymd_hms("text").alias("parsed"))


def floor_kickoff_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    return games.select("src_row", floor_to_day(parse_dmy_hm("datetime")).alias("match_date"))


def format_home_win_share(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    per_year = aggregate_ratio(
        games, ["year"],
        strict_count_if(F.col("home_team_goals") > F.col("away_team_goals")),
        F.count(F.lit(1)), ("home_wins", "games", "share"))
    return per_year.select("year", "share", format_percent("share").alias("label"))


def arithmetic_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    numbered = _numbered_by_kickoff(games.select("src_row", "datetime", "home_team_goals", "away_team_goals", "attendance"))
    goals = F.col("home_team_goals") + F.col("away_team_goals")
    per_thousand = ratio(goals, F.col("attendance") / F.lit(1000.0))
    return numbered.select("src_row", (F.col("point_index") + 1).alias("position_1"),
                           per_thousand.alias("goals_per_thousand"))


# -- reshaping -----------------------------------------------------------------------


def unpivot_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    return unpivot_columns(games.select("src_row", "year", "home_team_name", "away_team_name"),
                           ["src_row", "year"], ["home_team_name", "away_team_name"])


def unpivot_all_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = clean_sheets(spark, data_dir)
    labels = games.select(
        concat_na("/", "home_team_name", "home_team_initials").alias("home"),
        concat_na("/", "away_team_name", "away_team_initials").alias("away"),
        "src_row")
    # Every label column becomes rows; src_row rides along to identify the source.
    return unpivot_all(labels, ids=["src_row"])


def separate_home_side(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = clean_sheets(spark, data_dir)
    packed = games.select(
        "src_row",
        concat_strict("/", "home_team_name", "home_team_initials", "home_team_goals").alias("packed"))
    return separate_column(packed, "packed", ["team_name", "team_initials", "score_text"], "/")


def group_winner_years(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, cups = clean_sheets(spark, data_dir)
    return group_to_lists(cups, "winner", "year", "src_row", lists="years")


def union_distinct_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = clean_sheets(spark, data_dir)
    home = games.select(F.col("home_team_name").alias("team_name"),
                        F.col("home_team_initials").alias("team_initials"))
    away = games.select(F.col("away_team_name").alias("team_name"),
                        F.col("away_team_initials").alias("team_initials"))
    return union_distinct(home, away)


# -- joins ------------------------------------------------------------------------------


def left_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    players, games, _ = clean_sheets(spark, data_dir)
    sides = build.match_sides(games).select("round_id", "match_id", "team_initials",
                                            "match_row", "home_away", "team_name", "score")
    p = players.select(F.col("src_row").alias("player_row"), "round_id", "match_id",
                       "team_initials")
    joined = left_join_null_safe(p, sides, ["round_id", "match_id", "team_initials"])
    return joined.select("player_row", "match_row", "home_away", "team_name", "score")


def _games_with_cups(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, cups = clean_sheets(spark, data_dir)
    g = games.select(F.col("src_row").alias("match_row"), "year", "home_team_name")
    c = build.cup_labels(cups).select(F.col("src_row").alias("cup_row"), "year", "cupname",
                                      "winner")
    return left_join_null_safe(g, bounded_broadcast(c), ["year"])


def left_join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _games_with_cups(spark, data_dir).select("match_row", "cup_row", "year", "cupname",
                                                    "winner")


# -- aggregates ----------------------------------------------------------------------------


def distinct_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    players, _, _ = clean_sheets(spark, data_dir)
    return distinct_values(players, "team_initials")


def distinct_year_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = clean_sheets(spark, data_dir)
    pairs = distinct_rows_first_seen(games, ["year", "stage"], [F.col("src_row")])
    # One row per distinct (year, stage): a bounded list, numbered in one window.
    return number_within_groups(pairs, [], [F.col("first_row")]).select(
        "year", "stage", "first_row", "point_index")


def conditional_home_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    return conditional_count(games, ["year"],
                             F.col("home_team_goals") > F.col("away_team_goals"), "home_wins")


def player_rows_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    players, _, _ = clean_sheets(spark, data_dir)
    return row_count(players, ["team_initials"], "rows")


def first_coach(spark: SparkSession, data_dir: str) -> DataFrame:
    players, _, _ = clean_sheets(spark, data_dir)
    return first_value(players, ["match_id", "team_initials"], "coach_name", [F.col("src_row")])


def level_share(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    return aggregate_ratio(
        games, ["year"],
        strict_count_if(F.col("home_team_goals") == F.col("away_team_goals")),
        F.count(F.lit(1)), ("level", "games", "share"))


# -- group values on rows, ordering ------------------------------------------------------


def year_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    goals = F.col("home_team_goals").cast("long") + F.col("away_team_goals").cast("long")
    return group_sum(games.select("src_row", "year", goals.alias("_goals")), ["year"],
                     F.col("_goals"), "year_goals", DEFAULT_BROADCAST_ROWS).select("src_row", "year", "year_goals")


def last_stage_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = clean_sheets(spark, data_dir)
    g = games.select("src_row", "year", "stage", parse_dmy_hm("datetime").alias("kickoff"))
    out = group_last(g, ["year"], F.col("stage"), [*nulls_last("kickoff"), F.col("src_row")],
                     "last_stage", DEFAULT_BROADCAST_ROWS)
    return out.select("src_row", "year", "last_stage")


def _numbered_by_kickoff(games: DataFrame) -> DataFrame:
    g = games.withColumn("kickoff", parse_dmy_hm("datetime"))
    return global_row_number(g, [*nulls_last("kickoff"), F.col("src_row")], "point_index")


def sort_by_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    return _numbered_by_kickoff(games.select("src_row", "datetime")).select(
        "src_row", "kickoff", "point_index")


def opening_match(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = clean_sheets(spark, data_dir)
    g = games.withColumn("kickoff", parse_dmy_hm("datetime"))
    firsts = first_row_per_group(g, ["year"], [*nulls_last("kickoff"), F.col("src_row")],
                                 ["src_row", "match_id", "stage", "kickoff"])
    return firsts.select("year", "src_row", "match_id", "stage", "kickoff")


def nth_kickoff(spark: SparkSession, data_dir: str, index: int = DEFAULT_INDEX) -> DataFrame:
    _, games, _ = sheets(spark, data_dir)
    return nth_distinct_value(games, ["year"], parse_dmy_hm("datetime"), index, name="kickoff")


def cup_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, cups = clean_sheets(spark, data_dir)
    listed = build.cup_labels(cups).select("cupname", "year").distinct()
    return prepend_row(listed, {"cupname": ALL_CUPS_LABEL, "year": 0},
                       [F.col("cupname"), F.col("year")])


# -- equivalent SQL ------------------------------------------------------------------------

SELECT_COLUMNS_SQL = ("SELECT src_row, player_name, shirt_number, line_up, position, event "
                      "FROM players")

PROJECT_DERIVED_SQL = """
SELECT src_row,
       coalesce(home_team_name, 'NA') || '/' || coalesce(home_team_initials, 'NA') AS home,
       coalesce(away_team_name, 'NA') || '/' || coalesce(away_team_initials, 'NA') AS away
FROM games"""

DERIVE_COLUMNS_SQL = """
SELECT src_row, home_team_goals + away_team_goals AS total_goals,
       home_team_goals + away_team_goals >= 5 AS high_scoring
FROM games"""

PULL_COLUMN_SQL = "SELECT src_row, match_id FROM players"

COMPARE_COLUMNS_SQL = (f"WITH {GAMES_CLEAN_CTE}\n"
                       "SELECT src_row, (home_team_goals = away_team_goals) "
                       "AND (win_conditions2 = home_team_name) AS home_pens FROM gr")

IS_MISSING_SQL = (f"WITH {GAMES_CLEAN_CTE}\n"
                  "SELECT src_row, win_conditions IS NULL AS no_conditions FROM g")

FILTER_EQUALS_SQL = (f"WITH {PLAYERS_CLEAN_CTE}\n"
                     f"SELECT src_row, team_initials FROM p WHERE team_initials = '{DEFAULT_TEAM}'")

OPTIONAL_FILTER_SQL = f"SELECT src_row, year FROM games WHERE year = {DEFAULT_YEAR}"

DROP_COLUMN_RANGES_SQL = ("SELECT src_row, year, datetime, stage, stadium, city, win_conditions, "
                          "round_id, match_id FROM games")

STARTS_WITH_SQL = (f"WITH {GAMES_CLEAN_CTE}\n"
                   "SELECT src_row, starts_with(stage, 'Group') AS is_group FROM g")

CASE_WHEN_SQL = """
SELECT src_row,
       CASE WHEN home_team_goals > away_team_goals THEN 'win'
            WHEN home_team_goals < away_team_goals THEN 'loss'
            WHEN home_team_goals = away_team_goals THEN 'draw' END AS result
FROM games"""

_GAMES_CUPS_SQL = f"""WITH {GAMES_CLEAN_CTE},{CUPS_CLEAN_CTE},
gc AS (SELECT g.src_row AS match_row, c.src_row AS cup_row, g.year, c.cupname, c.winner,
              g.home_team_name
       FROM g LEFT JOIN c ON g.year IS NOT DISTINCT FROM c.year)
"""

IF_ELSE_SQL = _GAMES_CUPS_SQL + """
SELECT match_row, cup_row,
       CASE WHEN home_team_name = winner THEN 1 WHEN NOT (home_team_name = winner) THEN 0 END
         AS home_is_winner
FROM gc"""

LEFT_JOIN_DIMENSION_SQL = _GAMES_CUPS_SQL + "SELECT match_row, cup_row, year, cupname, winner FROM gc"

TITLE_CASE_SQL = f"SELECT src_row, {_title_sql('player_name')} AS player_name FROM players"

REGEX_REMOVE_SQL = (r"SELECT src_row, regexp_replace(coach_name, '(?s)[\s\pZ]\(.+\)$', '') "
                    "AS coach_name FROM players")

REGEX_CAPTURE_SQL = r"""
SELECT src_row,
       CASE WHEN regexp_matches(win_conditions, '(?s)^(.+)[\s\pZ]win')
            THEN regexp_extract(win_conditions, '(?s)^(.+)[\s\pZ]win', 1) END AS captured
FROM games"""

CONCAT_STRICT_SQL = ("SELECT src_row, home_team_name || '/' || home_team_initials || '/' || "
                     "CAST(home_team_goals AS VARCHAR) AS home FROM games")

CONCAT_NA_TEXT_SQL = ("SELECT src_row, coalesce(country, 'NA') || ' ' || "
                      "coalesce(CAST(year AS VARCHAR), 'NA') AS label FROM cups")

FORMAT_TEMPLATE_SQL = (f"WITH {PLAYERS_CLEAN_CTE}\n"
                       "SELECT DISTINCT team_initials, "
                       "'output/data_' || coalesce(team_initials, 'NA') || '.csv' AS path FROM p")

TO_NUMBER_SQL = r"""
SELECT src_row,
       CASE WHEN regexp_full_match(trim(attendance),
                                   '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(attendance) AS DOUBLE) END AS attendance_num
FROM cups"""

_KICKOFF_SQL = _kickoff_sql(_kickoff_parts_sql("datetime"))

PARSE_DMY_HM_SQL = f"SELECT src_row, {_KICKOFF_SQL} AS kickoff FROM games"

PARSE_YMD_HMS_SQL = f"""
WITH k AS (SELECT src_row, {_KICKOFF_SQL} AS kickoff FROM games)
SELECT src_row, strftime(kickoff, '%Y-%m-%d %H:%M:%S') AS text, kickoff AS parsed FROM k"""

FLOOR_TO_DAY_SQL = f"SELECT src_row, CAST({_KICKOFF_SQL} AS DATE) AS match_date FROM games"

FORMAT_PERCENT_SQL = """
WITH y AS (
  SELECT year,
         CASE WHEN count(home_team_goals > away_team_goals) = count(*)
              THEN coalesce(sum(CAST(home_team_goals > away_team_goals AS BIGINT)), 0) END
           AS home_wins,
         count(*) AS n
  FROM games GROUP BY year),
s AS (SELECT year, home_wins / n AS share FROM y)
SELECT year, share,
       CASE WHEN share IS NOT NULL
            THEN format('{:.1f}', round_even(share * 100, 1)) || '%' END AS label
FROM s"""

ARITHMETIC_SQL = f"""
WITH k AS (SELECT *, {_KICKOFF_SQL} AS kickoff FROM games)
SELECT src_row,
       row_number() OVER (ORDER BY kickoff NULLS LAST, src_row) AS position_1,
       CASE WHEN attendance <> 0
            THEN (home_team_goals + away_team_goals) / (attendance / 1000.0) END
         AS goals_per_thousand
FROM k"""

UNPIVOT_COLUMNS_SQL = """
SELECT src_row, year, 'home_team_name' AS key, home_team_name AS value FROM games
UNION ALL
SELECT src_row, year, 'away_team_name' AS key, away_team_name AS value FROM games"""

UNPIVOT_ALL_SQL = f"""WITH {GAMES_CLEAN_CTE}
SELECT src_row, 'home' AS key,
       coalesce(home_team_name, 'NA') || '/' || coalesce(home_team_initials, 'NA') AS value FROM g
UNION ALL
SELECT src_row, 'away' AS key,
       coalesce(away_team_name, 'NA') || '/' || coalesce(away_team_initials, 'NA') AS value FROM g"""

SEPARATE_COLUMN_SQL = f"""WITH {GAMES_CLEAN_CTE},
pk AS (SELECT src_row, string_split(home_team_name || '/' || home_team_initials || '/'
                                    || CAST(home_team_goals AS VARCHAR), '/') AS parts FROM g)
SELECT src_row, parts[1] AS team_name, parts[2] AS team_initials, parts[3] AS score_text FROM pk"""

GROUP_TO_LISTS_SQL = f"""WITH {CUPS_CLEAN_CTE},
w AS (SELECT winner, list(year ORDER BY src_row) AS years FROM c
      WHERE winner IS NOT NULL GROUP BY winner)
SELECT CAST(row_number() OVER (ORDER BY winner) - 1 AS INTEGER) AS point_index, winner, years
FROM w"""

UNION_DISTINCT_SQL = f"""WITH {GAMES_CLEAN_CTE}
SELECT home_team_name AS team_name, home_team_initials AS team_initials FROM g
UNION
SELECT away_team_name AS team_name, away_team_initials AS team_initials FROM g"""

LEFT_JOIN_COMPOSITE_SQL = f"""WITH {PLAYERS_CLEAN_CTE},{GAMES_CLEAN_CTE},{SIDES_CTE}
SELECT p.src_row AS player_row, sd.match_row, sd.home_away, sd.team_name, sd.score
FROM p LEFT JOIN sd ON p.round_id IS NOT DISTINCT FROM sd.round_id
                   AND p.match_id IS NOT DISTINCT FROM sd.match_id
                   AND p.team_initials IS NOT DISTINCT FROM sd.team_initials"""

DISTINCT_VALUES_SQL = f"WITH {PLAYERS_CLEAN_CTE}\nSELECT DISTINCT team_initials FROM p"

DISTINCT_ROWS_SQL = f"""WITH {GAMES_CLEAN_CTE},
d AS (SELECT year, stage, min(src_row) AS first_row FROM g GROUP BY year, stage)
SELECT year, stage, first_row,
       CAST(row_number() OVER (ORDER BY first_row) - 1 AS INTEGER) AS point_index FROM d"""

CONDITIONAL_SUM_SQL = """
SELECT year,
       CAST(CASE WHEN count(home_team_goals > away_team_goals) = count(*)
                 THEN coalesce(sum(CAST(home_team_goals > away_team_goals AS BIGINT)), 0) END
            AS BIGINT) AS home_wins
FROM games GROUP BY year"""

ROW_COUNT_SQL = (f"WITH {PLAYERS_CLEAN_CTE}\n"
                 "SELECT team_initials, count(*) AS rows FROM p GROUP BY team_initials")

FIRST_VALUE_SQL = f"""WITH {PLAYERS_CLEAN_CTE}
SELECT match_id, team_initials, coach_name FROM p
QUALIFY row_number() OVER (PARTITION BY match_id, team_initials ORDER BY src_row) = 1"""

AGGREGATE_RATIO_SQL = """
WITH y AS (
  SELECT year,
         CAST(CASE WHEN count(home_team_goals = away_team_goals) = count(*)
                   THEN coalesce(sum(CAST(home_team_goals = away_team_goals AS BIGINT)), 0) END
              AS BIGINT) AS level,
         count(*) AS games
  FROM games GROUP BY year)
SELECT year, level, games, level / games AS share FROM y"""

WINDOW_SUM_SQL = """
WITH y AS (
  SELECT year,
         CAST(CASE WHEN count(home_team_goals + away_team_goals) = count(*)
                   THEN coalesce(sum(home_team_goals + away_team_goals), 0) END AS BIGINT)
           AS year_goals
  FROM games GROUP BY year)
SELECT g.src_row, g.year, y.year_goals FROM games g
LEFT JOIN y ON g.year IS NOT DISTINCT FROM y.year"""

WINDOW_LAST_SQL = f"""WITH {GAMES_CLEAN_CTE}
SELECT src_row, year,
       last_value(stage) OVER (PARTITION BY year ORDER BY kickoff NULLS LAST, src_row
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
         AS last_stage
FROM gr"""

SORT_STABLE_SQL = f"""
WITH k AS (SELECT src_row, {_KICKOFF_SQL} AS kickoff FROM games)
SELECT src_row, kickoff, row_number() OVER (ORDER BY kickoff NULLS LAST, src_row) - 1
         AS point_index
FROM k"""

FIRST_ROW_SQL = f"""WITH {GAMES_CLEAN_CTE}
SELECT year, src_row, match_id, stage, kickoff FROM gr
QUALIFY row_number() OVER (PARTITION BY year ORDER BY kickoff NULLS LAST, src_row) = 1"""

NTH_VALUE_SQL = f"""
WITH k AS (SELECT DISTINCT year, {_KICKOFF_SQL} AS kickoff FROM games)
SELECT year, kickoff FROM k
QUALIFY row_number() OVER (PARTITION BY year ORDER BY kickoff NULLS LAST) - 1 = {DEFAULT_INDEX}"""

PREPEND_ROW_SQL = f"""WITH {CUPS_CLEAN_CTE},
d AS (SELECT DISTINCT cupname, year FROM c)
SELECT CAST(0 AS INTEGER) AS point_index, 'All cups' AS cupname, CAST(0 AS INTEGER) AS year
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY cupname, year) AS INTEGER), cupname, year FROM d"""

SQL = {
    "select_columns": SELECT_COLUMNS_SQL,
    "project_derived_labels": PROJECT_DERIVED_SQL,
    "derive_goal_columns": DERIVE_COLUMNS_SQL,
    "pull_match_ids": PULL_COLUMN_SQL,
    "compare_columns": COMPARE_COLUMNS_SQL,
    "is_missing": IS_MISSING_SQL,
    "filter_equals": FILTER_EQUALS_SQL,
    "optional_filter": OPTIONAL_FILTER_SQL,
    "drop_match_ranges": DROP_COLUMN_RANGES_SQL,
    "starts_with_group": STARTS_WITH_SQL,
    "case_when_result": CASE_WHEN_SQL,
    "if_else_home_winner": IF_ELSE_SQL,
    "title_case_names": TITLE_CASE_SQL,
    "regex_remove_suffix": REGEX_REMOVE_SQL,
    "regex_capture_winner_text": REGEX_CAPTURE_SQL,
    "concat_strict_home": CONCAT_STRICT_SQL,
    "concat_na_cup_label": CONCAT_NA_TEXT_SQL,
    "format_export_path": FORMAT_TEMPLATE_SQL,
    "to_number_attendance": TO_NUMBER_SQL,
    "parse_kickoff": PARSE_DMY_HM_SQL,
    "parse_export_timestamps": PARSE_YMD_HMS_SQL,
    "floor_kickoff_to_day": FLOOR_TO_DAY_SQL,
    "format_home_win_share": FORMAT_PERCENT_SQL,
    "arithmetic_positions": ARITHMETIC_SQL,
    "unpivot_team_names": UNPIVOT_COLUMNS_SQL,
    "unpivot_all_labels": UNPIVOT_ALL_SQL,
    "separate_home_side": SEPARATE_COLUMN_SQL,
    "group_winner_years": GROUP_TO_LISTS_SQL,
    "union_distinct_teams": UNION_DISTINCT_SQL,
    "left_join_composite": LEFT_JOIN_COMPOSITE_SQL,
    "left_join_dimension": LEFT_JOIN_DIMENSION_SQL,
    "distinct_team_codes": DISTINCT_VALUES_SQL,
    "distinct_year_stages": DISTINCT_ROWS_SQL,
    "conditional_home_wins": CONDITIONAL_SUM_SQL,
    "player_rows_per_team": ROW_COUNT_SQL,
    "first_coach": FIRST_VALUE_SQL,
    "level_share": AGGREGATE_RATIO_SQL,
    "year_goals": WINDOW_SUM_SQL,
    "last_stage_per_year": WINDOW_LAST_SQL,
    "sort_by_kickoff": SORT_STABLE_SQL,
    "opening_match": FIRST_ROW_SQL,
    "nth_kickoff": NTH_VALUE_SQL,
    "cup_selector": PREPEND_ROW_SQL,
}
