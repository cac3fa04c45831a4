"""Repairing sheets: what is merged, what is set apart, and that a second repair changes nothing."""

from __future__ import annotations

import os

from cupstats.plans import repair
from cupstats.sources.tables import CUPS_SCHEMA, GAMES_SCHEMA, PLAYERS_SCHEMA
from fixtures import Tournament


def dirty_tournament():
    t = Tournament()
    t.games.append(dict(t.game(101), src_row=50, stadium="Old  Park ", city=None, home_team_goals=7))
    t.game(101).update(city=" ", home_team_initials="arl ", home_team_name="Old  Arland")
    t.games.append(dict(t.game(101), src_row=51, city="Zed", stadium=None))
    t.game(105)["win_conditions"] = "OLD ARLAND Win on penalties (4 - 3)"
    t.game(104)["win_conditions"] = "win on penalties"
    t.cups.append(dict(t.cups[1], src_row=8, third="Cestia"))
    t.players.append(dict(t.players[0], src_row=900, player_name=" jean-luc MOREL"))
    t.players.append(dict(t.players[0], src_row=901, player_name=" JEAN-LUC  MOREL"))
    return t


def read(spark, *place):
    return spark.read.parquet(os.path.join(*place))


def test_repair_and_repair_again(spark, tmp_path):
    t, once, twice = dirty_tournament(), str(tmp_path / "once"), str(tmp_path / "twice")
    rows = {r.match_id: r for r in repair.repair_sheets(*t.frames(spark), once).collect()}
    assert len(rows) == 9 and sum(r.merged_rows for r in rows.values()) == len(t.games)
    first = rows[101]
    assert (first.src_row, first.merged_rows, first.home_team_initials, first.home_team_name, first.home_team_goals) == (
        1, 3, "ARL", "Old Arland", 3)
    assert str(first.kickoff) == "2001-06-01 15:00:00"
    assert (rows[105].match_winner, rows[104].match_winner, rows[102].match_winner) == ("ARL", None, "Tie")

    games = read(spark, once, "games").where("match_id = 101").first()
    assert (games.stadium, games.city) == ("Old Park", "Zed")  # each from the first row that knows it
    assert read(spark, once, "cups").where("year = 2005").first().third == "Cestia"
    set_apart = {name: sorted(r.src_row for r in read(spark, once, "quarantine", name).collect())
                 for name in ("players", "games", "cups")}
    assert set_apart == {"players": [901], "games": [50, 51], "cups": [8]}
    for name in ("players", "games", "cups"):
        kept, apart = read(spark, once, name).count(), len(set_apart[name])
        assert kept + apart == len(getattr(t, name))

    def repaired(root):
        return [read(spark, root, name).select(*schema.names) for name, schema in
                (("players", PLAYERS_SCHEMA), ("games", GAMES_SCHEMA), ("cups", CUPS_SCHEMA))]

    repair.repair_sheets(*repaired(once), twice)
    for before, after in zip(repaired(once), repaired(twice)):
        assert sorted(map(repr, before.collect())) == sorted(map(repr, after.collect()))
    assert all(read(spark, twice, "quarantine", name).isEmpty() for name in ("players", "games", "cups"))


def test_lineup_rows_move_once(spark, tmp_path):
    t = dirty_tournament()
    t.players.append(dict(t.players[0]))
    players = t.frames(spark)[0]
    rows = repair.tidy_lineups(players)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    apart = [r.delivered for r in rows.where("delivered IS NOT NULL").collect()]
    # A row delivered twice under one number is merged and set apart like any other.
    assert sorted((r.src_row, r.player_name) for r in apart) == sorted(
        [(t.players[0]["src_row"], t.players[0]["player_name"]), (901, " JEAN-LUC  MOREL")])
