"""Report jobs: the dashboard's questions for every team, from the three sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupstats.jobs.build import FACT_CTES, FACT_ORDER_SQL, GAMES_CLEAN_CTE
from cupstats.jobs.common import DEFAULT_INDEX, DEFAULT_YEAR, clean_sheets, fact_table
from cupstats.plans import reports


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    _, games, _ = clean_sheets(spark, data_dir)
    return reports.team_directory(games)


def team_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_title(fact_table(spark, data_dir))


def cups_attended(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cups_attended(fact_table(spark, data_dir))


def goals_per_cup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.goals_per_cup(fact_table(spark, data_dir))


def goals_per_match(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.goals_per_match(fact_table(spark, data_dir), year)


def default_cupname(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> str | None:
    """Label of the first cup row of ``year`` in sheet order (a one-value lookup)."""
    _, _, cups = clean_sheets(spark, data_dir)
    from cupstats.plans.build import cup_labels
    row = (cup_labels(cups).where(F.col("year") == year)
           .orderBy("src_row").select("cupname").limit(1).collect())
    return row[0][0] if row else None


def cup_drilldown(spark: SparkSession, data_dir: str, cupname: str | None = None) -> DataFrame:
    if cupname is None:
        cupname = default_cupname(spark, data_dir)
    return reports.cup_drilldown(fact_table(spark, data_dir), cupname)


def match_summary(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                  index: int = DEFAULT_INDEX) -> DataFrame:
    return reports.match_summary(fact_table(spark, data_dir), year, index)


def match_lineup(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR,
                 index: int = DEFAULT_INDEX) -> DataFrame:
    return reports.match_lineup(fact_table(spark, data_dir), year, index)


def titles_won(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.titles_won(fact_table(spark, data_dir))


def cup_position(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.cup_position(fact_table(spark, data_dir), year)


def win_rate(spark: SparkSession, data_dir: str, year: int = 0) -> DataFrame:
    return reports.win_rate(fact_table(spark, data_dir), year)


def tie_rate(spark: SparkSession, data_dir: str, year: int = 0) -> DataFrame:
    return reports.tie_rate(fact_table(spark, data_dir), year)


def team_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_scorecard(fact_table(spark, data_dir))


def team_season_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_season_table(fact_table(spark, data_dir))


def match_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.match_cards(fact_table(spark, data_dir))


# -- equivalent SQL ------------------------------------------------------------------
# Each constant states the job's result in plain SQL (DuckDB dialect) over the
# stored tables; the tests compare the Spark job with it.  ``fo`` numbers the
# fact rows in fact order (``ordk``), so "first appearance" is ``min(ordk)``.

FACT_ORDERED_CTES = FACT_CTES + f""",
fo AS (SELECT *, row_number() OVER (ORDER BY {FACT_ORDER_SQL}) AS ordk FROM fact)
"""

_SEL_CUP = (f"(SELECT cupname FROM c WHERE year = {DEFAULT_YEAR} "
            "ORDER BY src_row LIMIT 1)")


def _strict_count_sql(cond: str) -> str:
    return (f"CAST(CASE WHEN count({cond}) = count(*) "
            f"THEN coalesce(sum(CAST({cond} AS BIGINT)), 0) END AS BIGINT)")


def _label_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NOT NULL THEN format('{{:.1f}}', round_even({x} * 100, 1)) || '%' END"


TEAM_DIRECTORY_SQL = f"""WITH {GAMES_CLEAN_CTE},
pairs AS (
  SELECT 0 AS side, src_row, home_team_name AS name, home_team_initials AS initials FROM g
  UNION ALL
  SELECT 1 AS side, src_row, away_team_name AS name, away_team_initials AS initials FROM g),
firsts AS (
  SELECT name, initials, min(side) AS fs,
         min(src_row) FILTER (WHERE side = (SELECT min(side) FROM pairs p2
                                            WHERE p2.name = pairs.name
                                              AND p2.initials IS NOT DISTINCT FROM pairs.initials))
           AS fr
  FROM pairs WHERE name IS NOT NULL GROUP BY name, initials)
SELECT name AS team_name, list(initials ORDER BY fs, fr) AS initials FROM firsts GROUP BY name
"""

TEAM_TITLE_SQL = FACT_ORDERED_CTES + """
SELECT team_initials, team_name FROM fo WHERE team_initials IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team_initials ORDER BY ordk) = 1
"""

CUPS_ATTENDED_SQL = FACT_CTES + """,
t AS (SELECT DISTINCT team_initials FROM fact WHERE team_initials IS NOT NULL),
cu AS (SELECT DISTINCT team_initials, cupname, year FROM fact
       WHERE team_initials IS NOT NULL AND cupname IS NOT NULL)
SELECT team_initials, CAST(0 AS INTEGER) AS point_index, 'All cups' AS cupname,
       CAST(0 AS INTEGER) AS year FROM t
UNION ALL
SELECT team_initials,
       CAST(row_number() OVER (PARTITION BY team_initials ORDER BY cupname, year) AS INTEGER),
       cupname, year FROM cu
"""

GOALS_PER_CUP_SQL = FACT_ORDERED_CTES + """,
pts AS (SELECT team_initials, cupname, team_total_score, min(ordk) AS first FROM fo
        WHERE team_initials IS NOT NULL GROUP BY team_initials, cupname, team_total_score)
SELECT team_initials,
       CAST(row_number() OVER (PARTITION BY team_initials ORDER BY first) - 1 AS INTEGER)
         AS point_index,
       cupname, team_total_score FROM pts
"""

GOALS_PER_MATCH_SQL = FACT_ORDERED_CTES + f""",
pts AS (SELECT team_initials, datetime, match, score, cupname, min(ordk) AS first FROM fo
        WHERE team_initials IS NOT NULL AND year = {DEFAULT_YEAR}
        GROUP BY team_initials, datetime, match, score, cupname)
SELECT team_initials,
       CAST(row_number() OVER (PARTITION BY team_initials ORDER BY first) - 1 AS INTEGER)
         AS point_index,
       datetime, match, score, cupname FROM pts
"""

CUP_DRILLDOWN_SQL = FACT_ORDERED_CTES + f""",
ch AS (SELECT team_initials, min(year) AS year FROM fo
       WHERE team_initials IS NOT NULL AND cupname = {_SEL_CUP} GROUP BY team_initials),
pts AS (SELECT f.team_initials, f.year, f.datetime, f.match, f.score, f.cupname,
               min(f.ordk) AS first
        FROM fo f JOIN ch ON f.team_initials = ch.team_initials AND f.year = ch.year
        GROUP BY f.team_initials, f.year, f.datetime, f.match, f.score, f.cupname)
SELECT team_initials, year,
       CAST(row_number() OVER (PARTITION BY team_initials, year ORDER BY first) - 1 AS INTEGER)
         AS point_index,
       datetime, match, score, cupname FROM pts
"""

_PICKED_SQL = f""",
k AS (SELECT DISTINCT team_initials, datetime FROM fact
      WHERE team_initials IS NOT NULL AND year = {DEFAULT_YEAR}),
kn AS (SELECT team_initials, datetime FROM k
       QUALIFY row_number() OVER (PARTITION BY team_initials ORDER BY datetime NULLS LAST) - 1
               = {DEFAULT_INDEX}),
pick AS (SELECT * FROM kn WHERE datetime IS NOT NULL)"""

MATCH_SUMMARY_SQL = FACT_ORDERED_CTES + _PICKED_SQL + """,
fr AS (SELECT f.* FROM fo f JOIN pick ON f.team_initials = pick.team_initials
                                     AND f.datetime = pick.datetime
       QUALIFY row_number() OVER (PARTITION BY f.team_initials ORDER BY f.ordk) = 1)
SELECT team_initials, coalesce(cupname, 'NA') || ' ' || coalesce(match, 'NA') AS title,
       cupname, match, match_winner, match_score, CAST(datetime AS DATE) AS match_date,
       coach_name FROM fr
"""

MATCH_LINEUP_SQL = FACT_CTES + _PICKED_SQL + """
SELECT f.team_initials, f.player_row, f.match_row, f.home_away, f.cup_row, f.player_name,
       f.shirt_number, f.line_up, f.position, f.event
FROM fact f JOIN pick ON f.team_initials = pick.team_initials AND f.datetime = pick.datetime
"""

TITLES_WON_SQL = FACT_CTES + f""",
tu AS (SELECT DISTINCT team_initials, year, winner, team_name, team_outcome FROM fact
       WHERE team_initials IS NOT NULL)
SELECT team_initials, {_strict_count_sql('winner = team_name')} AS titles
FROM tu GROUP BY team_initials
"""

CUP_POSITION_SQL = FACT_ORDERED_CTES + f""",
t AS (SELECT DISTINCT team_initials FROM fact WHERE team_initials IS NOT NULL),
fp AS (SELECT team_initials, team_outcome FROM fo
       WHERE team_initials IS NOT NULL AND year = {DEFAULT_YEAR}
       QUALIFY row_number() OVER (PARTITION BY team_initials ORDER BY ordk) = 1)
SELECT t.team_initials, fp.team_outcome AS position
FROM t LEFT JOIN fp ON t.team_initials = fp.team_initials
"""

_RESULT_TUPLES_SQL = """,
tu AS (SELECT DISTINCT team_initials, year, match_id, match_winner FROM fact
       WHERE team_initials IS NOT NULL)"""

WIN_RATE_SQL = FACT_CTES + _RESULT_TUPLES_SQL + f""",
a AS (SELECT team_initials, {_strict_count_sql('match_winner = team_initials')} AS matches_won,
             count(*) AS matches_played
      FROM tu GROUP BY team_initials),
r AS (SELECT *, CASE WHEN matches_played > 0 THEN matches_won / matches_played END AS perc_win
      FROM a)
SELECT team_initials, matches_won, matches_played, perc_win, {_label_sql('perc_win')} AS label
FROM r
"""

TIE_RATE_SQL = FACT_CTES + _RESULT_TUPLES_SQL + f""",
a AS (SELECT team_initials, {_strict_count_sql("match_winner = 'Tie'")} AS ties,
             count(*) AS matches_played
      FROM tu GROUP BY team_initials),
r AS (SELECT *, CASE WHEN matches_played > 0 THEN ties / matches_played END AS perc_ties FROM a)
SELECT team_initials, ties, matches_played, perc_ties, {_label_sql('perc_ties')} AS label FROM r
"""

TEAM_SCORECARD_SQL = FACT_ORDERED_CTES + _RESULT_TUPLES_SQL + f""",
r AS (
  SELECT team_initials, CASE WHEN GROUPING(year) = 1 THEN 0 ELSE year END AS sel_year,
         {_strict_count_sql('match_winner = team_initials')} AS matches_won,
         count(*) AS matches_played,
         {_strict_count_sql("match_winner = 'Tie'")} AS ties
  FROM tu GROUP BY GROUPING SETS ((team_initials, year), (team_initials))
  HAVING GROUPING(year) = 1 OR year IS NOT NULL),
ot AS (SELECT DISTINCT team_initials, year, winner, team_name, team_outcome FROM fact
       WHERE team_initials IS NOT NULL),
ti AS (SELECT team_initials, {_strict_count_sql('winner = team_name')} AS titles
       FROM ot GROUP BY team_initials),
po AS (SELECT team_initials, year, team_outcome AS position FROM fo
       WHERE team_initials IS NOT NULL AND year IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY team_initials, year ORDER BY ordk) = 1),
tt AS (SELECT team_initials, team_name AS team_title FROM fo WHERE team_initials IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY team_initials ORDER BY ordk) = 1)
SELECT r.team_initials, CAST(r.sel_year AS INTEGER) AS year, tt.team_title,
       CASE WHEN r.sel_year = 0 THEN ti.titles END AS titles,
       po.position, r.matches_won, r.matches_played,
       CASE WHEN r.matches_played > 0 THEN r.matches_won / r.matches_played END AS perc_win,
       r.ties, r.matches_played AS tie_matches,
       CASE WHEN r.matches_played > 0 THEN r.ties / r.matches_played END AS perc_ties
FROM r
LEFT JOIN ti ON r.team_initials = ti.team_initials
LEFT JOIN po ON r.team_initials = po.team_initials AND r.sel_year = po.year
LEFT JOIN tt ON r.team_initials = tt.team_initials
"""

TEAM_SEASON_TABLE_SQL = FACT_ORDERED_CTES + _RESULT_TUPLES_SQL + f""",
fr AS (SELECT team_initials, year, team_total_score, team_outcome FROM fo
       WHERE team_initials IS NOT NULL AND year IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY team_initials, year ORDER BY ordk) = 1),
r AS (SELECT team_initials, year, count(*) AS matches_played,
             {_strict_count_sql('match_winner = team_initials')} AS matches_won,
             {_strict_count_sql("match_winner = 'Tie'")} AS ties
      FROM tu WHERE year IS NOT NULL GROUP BY team_initials, year)
SELECT fr.team_initials, fr.year, fr.team_total_score, fr.team_outcome,
       r.matches_played, r.matches_won, r.ties
FROM fr JOIN r ON fr.team_initials = r.team_initials AND fr.year = r.year
"""

MATCH_CARDS_SQL = FACT_ORDERED_CTES + """,
k AS (SELECT DISTINCT team_initials, year, datetime FROM fact
      WHERE team_initials IS NOT NULL AND year IS NOT NULL),
kn AS (SELECT *, CAST(row_number() OVER (PARTITION BY team_initials, year
                                         ORDER BY datetime NULLS LAST) - 1 AS INTEGER)
                   AS point_index FROM k),
fr AS (SELECT team_initials, datetime, cupname, match, match_winner, match_score, coach_name
       FROM fo WHERE team_initials IS NOT NULL AND datetime IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY team_initials, datetime ORDER BY ordk) = 1),
lc AS (SELECT team_initials, datetime, count(*) AS lineup_rows FROM fact
       WHERE team_initials IS NOT NULL AND datetime IS NOT NULL
       GROUP BY team_initials, datetime)
SELECT kn.team_initials, kn.year, kn.point_index, kn.datetime,
       coalesce(fr.cupname, 'NA') || ' ' || coalesce(fr.match, 'NA') AS title,
       fr.cupname, fr.match, fr.match_winner, fr.match_score,
       CAST(fr.datetime AS DATE) AS match_date, fr.coach_name, lc.lineup_rows
FROM kn
JOIN fr ON kn.team_initials = fr.team_initials AND kn.datetime = fr.datetime
JOIN lc ON kn.team_initials = lc.team_initials AND kn.datetime = lc.datetime
"""

SQL = {
    "team_title": TEAM_TITLE_SQL,
    "cups_attended": CUPS_ATTENDED_SQL,
    "goals_per_match": GOALS_PER_MATCH_SQL,
    "cup_drilldown": CUP_DRILLDOWN_SQL,
    "match_summary": MATCH_SUMMARY_SQL,
    "match_lineup": MATCH_LINEUP_SQL,
    "titles_won": TITLES_WON_SQL,
    "cup_position": CUP_POSITION_SQL,
}
