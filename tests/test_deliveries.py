"""Folding a delivered workbook into stored sheets and team exports; input checks."""

from __future__ import annotations

import os

from cupstats.plans import checks
from cupstats.sources.tables import normalize_text
from fixtures import Tournament, match_rows, player_rows


def delivery_tournament() -> Tournament:
    """A made-up delivery: one new 2009 match between two existing teams."""
    t = Tournament()
    t.games = match_rows([(1, 2009, "05 Jul 2009 - 20:00", "Final", "Cestia", 1, 0, "Elmia",
                           None, 30, 301, "CES", "ELM")])
    t.players = player_rows(t.games)
    t.cups = [dict(t.cups[0], src_row=1, year=2009, country="Yland", winner="Cestia",
                   runners_up="Elmia", third=None, fourth=None)]
    return t


def test_input_checks_name_every_broken_row(spark):
    t = Tournament()
    t.game(101)["datetime"] = "TBD"                       # bad_datetime
    t.game(102)["home_team_goals"] = None                 # missing_goals, unresolved_winner
    t.games.append(dict(t.game(103), src_row=10))          # repeated_match
    t.cups.append(dict(t.cups[0], src_row=3))              # repeated_cup
    t.players.append(dict(t.players[0], src_row=99, match_id=999))    # orphan_player
    t.players = [p for p in t.players if not (p["match_id"] == 106 and p["team_initials"] == "DUN")]
    players, games, cups = (normalize_text(df) for df in t.frames(spark))
    got = {tuple(r) for r in checks.input_checks(players, games, cups).collect()}
    assert got == {
        ("games", 1, "bad_datetime", None),
        ("games", 2, "missing_goals", None),
        ("games", 2, "unresolved_winner", None),
        ("games", 10, "repeated_match", None),
        ("cups", 3, "repeated_cup", None),
        ("players", 99, "orphan_player", None),
        ("games", 9, "side_without_players", "away"),
        # match 102's home side lost its goals, so its players match no side
        ("players", 5, "orphan_player", None),
        ("players", 6, "orphan_player", None),
    }
