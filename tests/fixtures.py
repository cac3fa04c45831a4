"""A nine-match, two-cup tournament built in memory, and one-change variants.

All names and rows are made up for the tests.  The fixture covers the five
winner rules, every outcome label, a renamed team (ARL is ``Old Arland`` in
2001 and ``Arland`` in 2005), a full month name and rows out of date order.
"""

from __future__ import annotations

import copy

from pyspark.sql import DataFrame, SparkSession

from cupstats.sources.tables import CUPS_SCHEMA, GAMES_SCHEMA, PLAYERS_SCHEMA

# src_row, year, datetime, stage, home name, home goals, away goals, away name,
# win conditions, round_id, match_id, home initials, away initials
MATCHES = [
    (1, 2001, "01 Jun 2001 - 15:00", "Group A", "Old Arland", 3, 0, "Elmia", None, 10, 101, "ARL", "ELM"),
    (2, 2001, "03 Jun 2001 - 15:00", "Group A", "Borvia", 1, 1, "Old Arland", None, 10, 102, "BOR", "ARL"),
    (3, 2001, "20 June 2001 - 18:00", "Final", "Old Arland", 2, 2, "Borvia",
     "Old Arland win on penalties (4 - 3)", 13, 105, "ARL", "BOR"),
    (4, 2001, "10 Jun 2001 - 15:00", "Round of 16", "Fenwick", 0, 1, "Cestia", None, 11, 103, "FEN", "CES"),
    (5, 2001, "19 Jun 2001 - 15:00", "Third place", "Dunmark", 0, 0, "Cestia",
     "Cestia win on penalties (2 - 4)", 12, 104, "DUN", "CES"),
    (6, 2005, "02 Jun 2005 - 15:00", "Preliminary round", "Arland", 2, 1, "Elmia",
     "Arland win after extra time", 20, 201, "ARL", "ELM"),
    (7, 2005, "09 Jun 2005 - 15:00", "Quarter-finals", "Cestia", 0, 2, "Borvia", None, 21, 202, "CES", "BOR"),
    (8, 2005, "15 Jun 2005 - 18:00", "Final", "Borvia", 1, 0, "Arland", None, 22, 203, "BOR", "ARL"),
    (9, 2001, "02 Jun 2001 - 15:00", "Group B", "Fenwick", 2, 0, "Dunmark", None, 10, 106, "FEN", "DUN"),
]

CUPS = [
    (1, 2001, "Zedland", "Old Arland", "Borvia", "Cestia", "Dunmark"),
    (2, 2005, "Borvia", "Borvia", "Arland", None, None),
]

# coach, player, shirt, line-up, position, event: two player rows per match side.
SIDE_PLAYERS = [
    ("VAN DAM Kim (ZED)", "JEAN-LUC MOREL", 1, "S", "GK", None),
    ("VAN DAM Kim (ZED)", "émile de SOUZA", 12, "N", None, "I46'"),
]


def match_rows(matches=None) -> list[dict]:
    out = []
    for m in (matches or MATCHES):
        (src, year, dt, stage, hn, hg, ag, an, wc, rid, mid, hi, ai) = m
        out.append(dict(src_row=src, year=year, datetime=dt, stage=stage, stadium=None, city=None,
                        home_team_name=hn, home_team_goals=hg, away_team_goals=ag,
                        away_team_name=an, win_conditions=wc, attendance=None,
                        half_time_home_goals=None, half_time_away_goals=None, referee=None,
                        assistant_1=None, assistant_2=None, round_id=rid, match_id=mid,
                        home_team_initials=hi, away_team_initials=ai))
    return out


def player_rows(matches: list[dict]) -> list[dict]:
    out = []
    for m in sorted(matches, key=lambda r: r["src_row"]):
        for side in ("home", "away"):
            for coach, name, shirt, line_up, position, event in SIDE_PLAYERS:
                out.append(dict(src_row=len(out) + 1, round_id=m["round_id"],
                                match_id=m["match_id"], team_initials=m[f"{side}_team_initials"],
                                coach_name=coach, line_up=line_up, shirt_number=shirt,
                                player_name=name, position=position, event=event))
    return out


def cup_rows() -> list[dict]:
    return [dict(src_row=s, year=y, country=c, winner=w, runners_up=r, third=t, fourth=f,
                 goals_scored=None, qualified_teams=None, matches_played=None, attendance=None)
            for s, y, c, w, r, t, f in CUPS]


class Tournament:
    """Mutable copies of the three sheets, turned into DataFrames on demand."""

    def __init__(self):
        self.games = match_rows()
        self.players = player_rows(self.games)
        self.cups = cup_rows()

    def game(self, match_id: int) -> dict:
        return next(g for g in self.games if g["match_id"] == match_id)

    def copy(self) -> "Tournament":
        return copy.deepcopy(self)

    def frames(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
        def df(rows, schema):
            return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows],
                                         schema)
        return df(self.players, PLAYERS_SCHEMA), df(self.games, GAMES_SCHEMA), df(self.cups, CUPS_SCHEMA)

    def write(self, spark: SparkSession, folder: str) -> str:
        """Store the sheets as ``players/games/cups.parquet`` under ``folder``."""
        import os
        players, games, cups = self.frames(spark)
        for name, frame in (("players", players), ("games", games), ("cups", cups)):
            frame.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
        return folder
