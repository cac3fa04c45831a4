"""Repairing the stored sheets before a build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupstats.jobs.build import _kickoff_parts_sql, _kickoff_sql
from cupstats.jobs.common import sheets
from cupstats.plans import repair
from cupstats.session import scratch_path


def repair_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per match after repair; sheets and quarantine go to a new ``repaired-sheets`` folder."""
    return repair.repair_sheets(*sheets(spark, data_dir), scratch_path(spark, "repaired-sheets"))


# -- equivalent SQL ------------------------------------------------------------------

def _first_known(c: str) -> str:
    return f"arg_min({c}, src_row) FILTER ({c} IS NOT NULL) AS {c}"


def _tidy(c: str) -> str:
    return rf"nullif(trim(regexp_replace({c}, '[\s\pZ]+', ' ', 'g')), '')"


REPAIR_SHEETS_SQL = rf"""WITH
t AS (SELECT src_row, match_id, year, home_team_goals, away_team_goals, {_tidy('datetime')} AS datetime,
             {_tidy('stage')} AS stage, {_tidy('home_team_name')} AS home_team_name, {_tidy('away_team_name')} AS away_team_name,
             {_tidy('win_conditions')} AS win_conditions, upper({_tidy('home_team_initials')}) AS home_team_initials,
             upper({_tidy('away_team_initials')}) AS away_team_initials FROM games),
m AS (SELECT match_id, min(src_row) AS src_row, count(*) AS merged_rows,
             {', '.join(map(_first_known, ('year', 'datetime', 'stage', 'home_team_name', 'home_team_initials', 'home_team_goals',
                                           'away_team_name', 'away_team_initials', 'away_team_goals', 'win_conditions')))}
      FROM t GROUP BY match_id),
n AS (SELECT *, CASE WHEN regexp_matches(win_conditions, '(?is)^.+\swin')
                     THEN lower(regexp_extract(win_conditions, '(?is)^(.+)\swin', 1)) END AS named FROM m)
SELECT match_id, src_row, merged_rows, year, {_kickoff_sql(_kickoff_parts_sql('datetime'))} AS kickoff, stage,
       home_team_name, home_team_initials, home_team_goals, away_team_name, away_team_initials, away_team_goals,
       CASE WHEN home_team_goals < away_team_goals THEN away_team_initials
            WHEN home_team_goals > away_team_goals THEN home_team_initials
            WHEN home_team_goals = away_team_goals AND lower(home_team_name) = named THEN home_team_initials
            WHEN home_team_goals = away_team_goals AND lower(away_team_name) = named THEN away_team_initials
            WHEN home_team_goals = away_team_goals AND win_conditions IS NULL THEN 'Tie' END AS match_winner
FROM n
"""

SQL = {"repair_sheets": REPAIR_SHEETS_SQL}
