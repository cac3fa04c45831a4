"""Jobs on players and coaches: match timelines, careers, minutes, coaches' records, possible aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupstats.jobs.build import GAMES_CLEAN_CTE, PLAYERS_CLEAN_CTE, _title_sql
from cupstats.jobs.common import clean_sheets
from cupstats.jobs.standings import SINGLE_MATCHES_CTE
from cupstats.plans import lineups


def match_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    players, games, _ = clean_sheets(spark, data_dir)
    return lineups.match_timeline(players, games)


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    players, games, _ = clean_sheets(spark, data_dir)
    return lineups.player_careers(players, games)


def player_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    players, games, _ = clean_sheets(spark, data_dir)
    return lineups.player_minutes(players, games)


def coach_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineups.coach_records(*clean_sheets(spark, data_dir))


def player_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    players, games, _ = clean_sheets(spark, data_dir)
    return lineups.player_aliases(players, games)


# -- equivalent SQL ------------------------------------------------------------------

_CTES = f"WITH {PLAYERS_CLEAN_CTE},{GAMES_CLEAN_CTE},{SINGLE_MATCHES_CTE}"

MATCH_TIMELINE_SQL = rf"""{_CTES},
d AS (SELECT min(src_row) AS player_row, round_id, match_id, team_initials, player_name, event
      FROM p WHERE event IS NOT NULL
      GROUP BY round_id, match_id, team_initials, coach_name, line_up, shirt_number, player_name, position, event),
s AS (SELECT d.*, CASE WHEN d.team_initials = m1.home_team_initials THEN 'home'
                       WHEN d.team_initials = m1.away_team_initials THEN 'away' END AS home_away
      FROM d JOIN m1 USING (round_id, match_id)),
e AS (SELECT * EXCLUDE (event), unnest(regexp_extract_all(event, '\S+')) AS piece,
             generate_subscripts(regexp_extract_all(event, '\S+'), 1) AS event_index
      FROM s WHERE home_away IS NOT NULL),
v AS (SELECT *, regexp_extract(piece, '^[A-Za-z]+') AS code, CAST(regexp_extract(piece, '[0-9]+') AS INTEGER) AS minute
      FROM e WHERE regexp_full_match(piece, '[A-Za-z]+[0-9]+''')),
w AS (SELECT *, CASE WHEN code IN ('G', 'P') THEN home_away
                     WHEN code = 'OG' THEN CASE home_away WHEN 'home' THEN 'away' ELSE 'home' END END AS scorer FROM v)
SELECT player_row, CAST(event_index AS INTEGER) AS event_index, match_id, home_away, team_initials,
       {_title_sql('player_name')} AS player_name, minute, code,
       (SELECT count(*) FROM w x WHERE x.match_id = w.match_id AND x.minute <= w.minute AND x.scorer = 'home') AS home_goals,
       (SELECT count(*) FROM w x WHERE x.match_id = w.match_id AND x.minute <= w.minute AND x.scorer = 'away') AS away_goals
FROM w
"""

_LISTED_CTE = rf""",
n AS (SELECT *, trim(regexp_replace(nfc_normalize(player_name), '[\s\pZ]+', ' ', 'g')) AS spaced FROM p),
li AS (SELECT m1.year, n.match_id, upper(n.team_initials) AS team_initials, {_title_sql('spaced')} AS player_name,
              line_up, event, win_conditions
       FROM n JOIN m1 USING (round_id, match_id) WHERE n.team_initials IS NOT NULL AND spaced <> '')"""

PLAYER_CAREERS_SQL = f"""{_CTES}{_LISTED_CTE}
SELECT team_initials, player_name, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS cups,
       count(DISTINCT match_id) AS matches_listed, count(DISTINCT match_id) FILTER (line_up = 'S') AS matches_started
FROM li GROUP BY team_initials, player_name
"""

PLAYER_MINUTES_SQL = rf"""{_CTES}{_LISTED_CTE},
a AS (SELECT *, CASE WHEN regexp_matches(lower(win_conditions), 'extra time|penalties') THEN 120 ELSE 90 END AS last,
             regexp_extract_all(coalesce(event, ''), '\S+') AS pieces FROM li),
b AS (SELECT year, match_id, team_initials, player_name, last, bool_or(coalesce(line_up = 'S', false)) AS starts,
             flatten(list(pieces)) AS pieces FROM a GROUP BY ALL),
c AS (SELECT *, list_transform(list_filter(pieces, lambda x: regexp_full_match(x, 'I[0-9]+''')),
                               lambda x: least(last, CAST(regexp_extract(x, '[0-9]+') AS INTEGER))) AS ons,
             list_transform(list_filter(pieces, lambda x: regexp_full_match(x, '(O|R|RSY)[0-9]+''')),
                            lambda x: least(last, CAST(regexp_extract(x, '[0-9]+') AS INTEGER))) AS offs FROM b),
f AS (SELECT *, CASE WHEN starts THEN 0 ELSE list_min(ons) END AS came FROM c)
SELECT year, team_initials, player_name, count(came) AS matches_played,
       CAST(coalesce(sum(coalesce(list_min(list_filter(offs, lambda x: x >= came)), last) - came), 0) AS BIGINT) AS minutes
FROM f GROUP BY ALL
"""

COACH_RECORDS_SQL = f"""{_CTES},
k AS (SELECT *, nullif(trim(winner), '') AS champion FROM cups QUALIFY row_number() OVER (PARTITION BY year ORDER BY src_row) = 1),
o AS (SELECT round_id, match_id, team_initials, coach_name FROM pc WHERE coach_name IS NOT NULL AND team_initials IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY round_id, match_id, team_initials ORDER BY src_row) = 1),
s AS (SELECT o.coach_name, o.team_initials, m1.year, m1.match_winner, k.champion,
             CASE WHEN o.team_initials = m1.home_team_initials THEN home_team_name ELSE away_team_name END AS name
      FROM o JOIN m1 USING (round_id, match_id) LEFT JOIN k ON k.year = m1.year
      WHERE o.team_initials IN (m1.home_team_initials, m1.away_team_initials))
SELECT coach_name, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS cups,
       count(DISTINCT team_initials) AS teams, count(*) AS matches, count(*) FILTER (match_winner = team_initials) AS won,
       count(*) FILTER (match_winner = 'Tie') AS tied,
       count(*) FILTER (match_winner NOT IN (team_initials, 'Tie')) AS lost, count(*) FILTER (match_winner IS NULL) AS unsettled,
       count(DISTINCT year) FILTER (name = champion) AS titles
FROM s GROUP BY coach_name
"""

PLAYER_ALIASES_SQL = rf"""{_CTES}{_LISTED_CTE},
x AS (SELECT team_initials, player_name, count(DISTINCT match_id) AS matches, list(DISTINCT match_id) AS ids,
             list_distinct(regexp_extract_all(lower(strip_accents(player_name)), '[\pL\pN]+')) AS words
      FROM li GROUP BY team_initials, player_name)
SELECT a.team_initials, a.player_name, b.player_name AS other_name, a.matches AS player_matches, b.matches AS other_matches
FROM x a JOIN x b ON a.team_initials = b.team_initials AND len(a.words) > 0 AND list_has_all(b.words, a.words)
  AND (len(a.words) < len(b.words) OR len(a.words) = len(b.words) AND a.player_name < b.player_name)
  AND NOT list_has_any(a.ids, b.ids)
"""

SQL = {
    "match_timeline": MATCH_TIMELINE_SQL,
    "player_careers": PLAYER_CAREERS_SQL,
    "player_minutes": PLAYER_MINUTES_SQL,
    "coach_records": COACH_RECORDS_SQL,
    "player_aliases": PLAYER_ALIASES_SQL,
}
