"""Build jobs: the fact table and each of its steps, from the three sheets.

Each ``*_SQL`` constant states the same result in plain SQL over the stored
tables ``players``, ``games`` and ``cups`` (DuckDB dialect); the tests
compare the Spark job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupstats.functions.datetime import MONTHS
from cupstats.jobs.common import build_fact, clean_sheets
from cupstats.operators.joins import broadcast_within
from cupstats.session import scratch_path
from cupstats.plans import build

# -- Spark jobs -----------------------------------------------------------------


def clean_players(spark: SparkSession, data_dir: str) -> DataFrame:
    players, _, _ = clean_sheets(spark, data_dir)
    return build.clean_players(players).select("src_row", "player_name", "coach_name")


def match_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = clean_sheets(spark, data_dir)
    return build.match_winner(games).select("src_row", "win_conditions2", "match_winner")


def match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = clean_sheets(spark, data_dir)
    return build.match_labels(games).select("src_row", "match", "match_score")


def match_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = clean_sheets(spark, data_dir)
    return build.match_sides(games).select(
        "match_row", "home_away", "year", "round_id", "match_id",
        "team_name", "team_initials", "score")


def team_cup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = clean_sheets(spark, data_dir)
    return build.team_cup_totals(build.match_sides(games)).select(
        "match_row", "home_away", "year", "team_name", "team_total_score")


def cup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, cups = clean_sheets(spark, data_dir)
    return build.cup_labels(cups).select("src_row", "year", "cupname")


def _joined(spark: SparkSession, data_dir: str) -> DataFrame:
    players, games, cups = clean_sheets(spark, data_dir)
    return build.player_match_fact(build.clean_players(players), build.match_side_table(games),
                                   build.cup_labels(cups))


def player_match_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(spark, data_dir).select(
        "player_row", "match_row", "home_away", "cup_row", "team_initials", "year",
        "datetime", "team_name", "score", "team_total_score", "match_winner", "cupname",
        "winner")


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with their raw outcome; last stages come from the sheets, so that no joined row moves."""
    players, games, cups = clean_sheets(spark, data_dir)
    sides = build.match_side_table(games)
    stages = broadcast_within(build.last_stages(players, sides), sides.select("year", "team_initials").distinct())
    joined = build.player_match_fact(build.clean_players(players), sides, build.cup_labels(cups))
    return build.team_outcome(joined, stages=stages)


def team_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return _outcomes(spark, data_dir).select("player_row", "match_row", "home_away", "cup_row", "team_outcome")


def normalize_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return build.normalize_outcome(_outcomes(spark, data_dir)).select(
        "player_row", "match_row", "home_away", "cup_row", "team_outcome")


def build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the three sheets and store it as Parquet."""
    path = scratch_path(spark, "fact")
    build.write_fact_table(build_fact(spark, data_dir), path)
    return build.read_fact_table(spark, path)


# -- equivalent SQL ------------------------------------------------------------------

# Title case: words are runs of letters, digits and marks (an apostrophe
# between letters stays inside); the first character of each run is upper-cased
# and the rest lower-cased, separators are kept.
def _title_sql(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, "
            r"'[\pL\pN\pM]+(?:[''’]\pL[\pL\pN\pM]*)*|[^\pL\pN\pM]+'), "
            "lambda t: upper(t[1]) || lower(t[2:])), '')")


def _month_sql(x: str) -> str:
    cases = " ".join(f"WHEN '{name}' THEN {number}" for name, number in MONTHS.items())
    return (f"coalesce(CASE lower({x}) {cases} END, "
            f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}') THEN CAST({x} AS BIGINT) END)")


def _kickoff_sql(parts: str) -> str:
    return (f"CASE WHEN len({parts}) = 5 AND regexp_full_match({parts}[1], '[0-9]{{1,2}}') "
            f"AND regexp_full_match({parts}[3], '[0-9]{{4}}') "
            f"AND regexp_full_match({parts}[4], '[0-9]{{1,2}}') "
            f"AND regexp_full_match({parts}[5], '[0-9]{{1,2}}') "
            f"THEN try(make_timestamp(CAST({parts}[3] AS BIGINT), {_month_sql(parts + '[2]')}, "
            f"CAST({parts}[1] AS BIGINT), CAST({parts}[4] AS BIGINT), "
            f"CAST({parts}[5] AS BIGINT), 0)) END")


def _kickoff_parts_sql(x: str) -> str:
    return rf"string_split(trim(regexp_replace({x}, '[^\pL\pN]+', ' ', 'g')), ' ')"


def _blank(c: str) -> str:
    return f"nullif(trim({c}), '') AS {c}"


PLAYERS_CLEAN_CTE = f"""
p AS (
  SELECT src_row, round_id, match_id, {_blank('team_initials')}, {_blank('coach_name')},
         {_blank('line_up')}, shirt_number, {_blank('player_name')}, {_blank('position')},
         {_blank('event')}
  FROM players),
pc AS (
  SELECT src_row, round_id, match_id, team_initials,
         {_title_sql('player_name')} AS player_name,
         {_title_sql(r"regexp_replace(coach_name, '(?s)[\s\pZ]\(.+\)$', '')")} AS coach_name,
         line_up, shirt_number, position, event
  FROM p)"""

GAMES_CLEAN_CTE = rf"""
g AS (
  SELECT src_row, year, {_blank('datetime')}, {_blank('stage')}, {_blank('stadium')},
         {_blank('city')}, {_blank('home_team_name')}, home_team_goals, away_team_goals,
         {_blank('away_team_name')}, {_blank('win_conditions')}, attendance,
         round_id, match_id, {_blank('home_team_initials')}, {_blank('away_team_initials')}
  FROM games),
gw AS (
  SELECT *,
    CASE WHEN regexp_matches(win_conditions, '(?s)^(.+)[\s\pZ]win')
         THEN regexp_extract(win_conditions, '(?s)^(.+)[\s\pZ]win', 1) END AS win_conditions2
  FROM g),
gr AS (
  SELECT *,
    CASE WHEN home_team_goals < away_team_goals THEN away_team_initials
         WHEN home_team_goals > away_team_goals THEN home_team_initials
         WHEN home_team_goals = away_team_goals AND home_team_name = win_conditions2
              THEN home_team_initials
         WHEN home_team_goals = away_team_goals AND away_team_name = win_conditions2
              THEN away_team_initials
         WHEN home_team_goals = away_team_goals AND win_conditions IS NULL THEN 'Tie'
    END AS match_winner,
    home_team_initials || '-' || away_team_initials AS match,
    CAST(home_team_goals AS VARCHAR) || ' - ' || CAST(away_team_goals AS VARCHAR) AS match_score,
    {_kickoff_sql(_kickoff_parts_sql('datetime'))} AS kickoff
  FROM gw)"""


def _side_select(side: str) -> str:
    ok = (f"{side}_team_name IS NOT NULL AND {side}_team_initials IS NOT NULL "
          f"AND {side}_team_goals IS NOT NULL")
    return f"""
  SELECT src_row AS match_row, '{side}' AS home_away, year, kickoff, stage, win_conditions,
         round_id, match_id, match, match_winner, match_score,
         CASE WHEN {ok} THEN {side}_team_name END AS team_name,
         CASE WHEN {ok} THEN {side}_team_initials END AS team_initials,
         CASE WHEN {ok} THEN CAST({side}_team_goals AS BIGINT) END AS score
  FROM gr"""


SIDES_CTE = f"""
sd AS ({_side_select('home')}
  UNION ALL{_side_select('away')}),
tot AS (
  SELECT year, team_name,
         CAST(CASE WHEN count(score) = count(*) THEN coalesce(sum(score), 0) END AS BIGINT)
           AS team_total_score
  FROM sd GROUP BY year, team_name),
st AS (
  SELECT sd.*, tot.team_total_score
  FROM sd LEFT JOIN tot
    ON sd.year IS NOT DISTINCT FROM tot.year AND sd.team_name IS NOT DISTINCT FROM tot.team_name)"""

CUPS_CLEAN_CTE = """
c AS (
  SELECT src_row, year,
         coalesce(nullif(trim(country), ''), 'NA') || ' ' || coalesce(CAST(year AS VARCHAR), 'NA')
           AS cupname,
         nullif(trim(winner), '') AS winner, nullif(trim(runners_up), '') AS runners_up,
         nullif(trim(third), '') AS third, nullif(trim(fourth), '') AS fourth
  FROM cups)"""

FACT_ORDER_SQL = ("datetime NULLS LAST, player_row, home_away = 'away' NULLS FIRST, "
                  "match_row NULLS FIRST, cup_row NULLS FIRST")

# All CTEs up to ``fact``: the fact table with every column of FACT_COLUMNS.
FACT_CTES = f"""WITH {PLAYERS_CLEAN_CTE},{GAMES_CLEAN_CTE},{SIDES_CTE},{CUPS_CLEAN_CTE},
j AS (
  SELECT pc.src_row AS player_row, st.match_row, st.home_away, c.src_row AS cup_row,
         pc.round_id, pc.match_id, pc.team_initials, pc.player_name, pc.coach_name,
         pc.shirt_number, pc.line_up, pc.position, pc.event, st.year, st.kickoff AS datetime,
         st.stage, st.team_name, st.score, st.team_total_score, st.win_conditions, st.match,
         st.match_winner, st.match_score, c.cupname, c.winner, c.runners_up, c.third, c.fourth
  FROM pc
  LEFT JOIN st ON pc.round_id IS NOT DISTINCT FROM st.round_id
              AND pc.match_id IS NOT DISTINCT FROM st.match_id
              AND pc.team_initials IS NOT DISTINCT FROM st.team_initials
  LEFT JOIN c ON st.year IS NOT DISTINCT FROM c.year),
o AS (
  SELECT j.*,
    CASE WHEN team_name = winner THEN 'Winner'
         WHEN team_name = runners_up THEN 'Runner up'
         WHEN team_name = third THEN 'Third'
         WHEN team_name = fourth THEN 'Fourth'
         ELSE last_value(stage) OVER (
                PARTITION BY year, team_initials ORDER BY {FACT_ORDER_SQL}
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    END AS raw_outcome
  FROM j),
fact AS (
  SELECT * EXCLUDE (raw_outcome),
    CASE WHEN starts_with(raw_outcome, 'Group') THEN 'First round'
         WHEN starts_with(raw_outcome, 'Preli') THEN 'First round'
         WHEN starts_with(raw_outcome, 'Round') THEN 'Eigth-finals'
         ELSE raw_outcome END AS team_outcome
  FROM o)
"""

CLEAN_PLAYERS_SQL = f"WITH {PLAYERS_CLEAN_CTE}\nSELECT src_row, player_name, coach_name FROM pc"

MATCH_WINNER_SQL = (f"WITH {GAMES_CLEAN_CTE}\n"
                    "SELECT src_row, win_conditions2, match_winner FROM gr")

MATCH_LABELS_SQL = f"WITH {GAMES_CLEAN_CTE}\nSELECT src_row, match, match_score FROM gr"

MATCH_SIDES_SQL = (f"WITH {GAMES_CLEAN_CTE},{SIDES_CTE}\n"
                   "SELECT match_row, home_away, year, round_id, match_id, team_name, "
                   "team_initials, score FROM sd")

TEAM_CUP_TOTALS_SQL = (f"WITH {GAMES_CLEAN_CTE},{SIDES_CTE}\n"
                       "SELECT match_row, home_away, year, team_name, team_total_score FROM st")

CUP_LABELS_SQL = f"WITH {CUPS_CLEAN_CTE}\nSELECT src_row, year, cupname FROM c"

PLAYER_MATCH_FACT_SQL = (FACT_CTES +
                         "SELECT player_row, match_row, home_away, cup_row, team_initials, year, "
                         "datetime, team_name, score, team_total_score, match_winner, cupname, "
                         "winner FROM fact")

TEAM_OUTCOME_SQL = (FACT_CTES +
                    "SELECT player_row, match_row, home_away, cup_row, raw_outcome AS team_outcome "
                    "FROM o")

NORMALIZE_OUTCOME_SQL = (FACT_CTES +
                         "SELECT player_row, match_row, home_away, cup_row, team_outcome FROM fact")

BUILD_FACT_TABLE_SQL = FACT_CTES + "SELECT " + ", ".join(build.FACT_COLUMNS) + " FROM fact"

SQL = {
    "clean_players": CLEAN_PLAYERS_SQL,
    "match_winner": MATCH_WINNER_SQL,
    "match_labels": MATCH_LABELS_SQL,
    "match_sides": MATCH_SIDES_SQL,
    "team_cup_totals": TEAM_CUP_TOTALS_SQL,
    "cup_labels": CUP_LABELS_SQL,
    "player_match_fact": PLAYER_MATCH_FACT_SQL,
    "team_outcome": TEAM_OUTCOME_SQL,
    "normalize_outcome": NORMALIZE_OUTCOME_SQL,
}


