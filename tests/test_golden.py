"""The nine-match tournament: every build step and report against known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cupstats.plans import build, reports
from cupstats.sources.tables import normalize_text
from fixtures import Tournament


def fact_of(spark, t: Tournament):
    players, games, cups = (normalize_text(df) for df in t.frames(spark))
    return build.build_fact_table(players, games, cups)


@pytest.fixture(scope="module")
def fact(spark):
    return fact_of(spark, Tournament()).cache()


def by_team(df, *cols):
    return {r["team_initials"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_clean_players(spark):
    players, _, _ = Tournament().frames(spark)
    rows = build.clean_players(normalize_text(players)).select("player_name", "coach_name").distinct()
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("Jean-Luc Morel", "Van Dam Kim"), ("Émile De Souza", "Van Dam Kim")]


def test_match_winner(spark):
    _, games, _ = Tournament().frames(spark)
    got = {r.match_id: r.match_winner for r in build.match_winner(normalize_text(games)).collect()}
    assert got == {101: "ARL", 102: "Tie", 103: "CES", 104: "CES", 105: "ARL", 106: "FEN",
                   201: "ARL", 202: "BOR", 203: "BOR"}


def test_row_counts(spark, fact):
    _, games, _ = Tournament().frames(spark)
    assert build.match_sides(normalize_text(games)).count() == 18
    assert fact.count() == 36
    assert fact.columns == build.FACT_COLUMNS


EXPECTED_SEASONS = {
    ("ARL", 2001): (6, "Winner", 3, 2, 1),
    ("ARL", 2005): (2, "Runner up", 2, 1, 0),
    ("BOR", 2001): (3, "Runner up", 2, 0, 1),
    ("BOR", 2005): (3, "Winner", 2, 2, 0),
    ("CES", 2001): (1, "Third", 2, 2, 0),
    ("CES", 2005): (0, "Quarter-finals", 1, 0, 0),
    ("DUN", 2001): (0, "Fourth", 2, 0, 0),
    ("ELM", 2001): (0, "First round", 1, 0, 0),
    ("ELM", 2005): (1, "First round", 1, 0, 0),
    ("FEN", 2001): (2, "Eigth-finals", 2, 1, 0),
}


def test_team_season_table(fact):
    got = {(r.team_initials, r.year): (r.team_total_score, r.team_outcome, r.matches_played,
                                       r.matches_won, r.ties)
           for r in reports.team_season_table(fact).collect()}
    assert got == EXPECTED_SEASONS


def test_team_directory(spark):
    _, games, _ = Tournament().frames(spark)
    got = {r.team_name: r.initials for r in reports.team_directory(normalize_text(games)).collect()}
    assert len(got) == 7
    assert got["Arland"] == ["ARL"] and got["Old Arland"] == ["ARL"]


def test_title_and_selector(fact):
    assert by_team(reports.team_title(fact), "team_name")["ARL"] == ("Old Arland",)
    rows = reports.cups_attended(fact).where("team_initials = 'ARL'").orderBy("point_index")
    assert [(r.point_index, r.cupname, r.year) for r in rows.collect()] == [
        (0, "All cups", 0), (1, "Borvia 2005", 2005), (2, "Zedland 2001", 2001)]


def test_series(fact):
    cups = reports.goals_per_cup(fact).where("team_initials = 'ARL'").orderBy("point_index")
    assert [(r.cupname, r.team_total_score) for r in cups.collect()] == [
        ("Zedland 2001", 6), ("Borvia 2005", 2)]
    expected = [("ARL-ELM", 3), ("BOR-ARL", 1), ("ARL-BOR", 2)]
    matches = reports.goals_per_match(fact, 2001).where("team_initials = 'ARL'").orderBy("point_index")
    assert [(r.match, r.score) for r in matches.collect()] == expected
    drill = reports.cup_drilldown(fact, "Zedland 2001").where("team_initials = 'ARL'")
    assert [(r.match, r.score) for r in drill.orderBy("point_index").collect()] == expected


def test_match_card_and_lineup(fact):
    card = reports.match_summary(fact, 2001, 2).where("team_initials = 'ARL'").collect()
    assert len(card) == 1
    c = card[0]
    assert (c.title, c.match_winner, c.match_score, c.match_date, c.coach_name) == (
        "Zedland 2001 ARL-BOR", "ARL", "2 - 2", dt.date(2001, 6, 20), "Van Dam Kim")
    lineup = reports.match_lineup(fact, 2001, 2).where("team_initials = 'ARL'")
    assert sorted(r.player_name for r in lineup.collect()) == ["Jean-Luc Morel", "Émile De Souza"]


def test_measures(fact):
    assert by_team(reports.titles_won(fact), "titles")["ARL"] == (1,)
    assert by_team(reports.cup_position(fact, 2005), "position")["ARL"] == ("Runner up",)
    assert by_team(reports.win_rate(fact), "perc_win", "label")["ARL"] == (0.6, "60.0%")
    assert by_team(reports.tie_rate(fact), "perc_ties", "label")["ARL"] == (0.2, "20.0%")


def test_scorecard_agrees_with_single_reports(fact):
    card = {(r.team_initials, r.year): r for r in reports.team_scorecard(fact).collect()}
    for r in reports.win_rate(fact).collect():
        row = card[(r.team_initials, 0)]
        assert (row.matches_won, row.matches_played, row.perc_win) == (
            r.matches_won, r.matches_played, r.perc_win)
    assert card[("ARL", 0)].titles == 1 and card[("ARL", 0)].position is None
    assert card[("ARL", 2005)].position == "Runner up" and card[("ARL", 2005)].titles is None


def test_match_cards_cover_every_point(fact):
    cards = reports.match_cards(fact)
    arl = cards.where("team_initials = 'ARL' AND year = 2001").orderBy("point_index").collect()
    assert [c.match for c in arl] == ["ARL-ELM", "BOR-ARL", "ARL-BOR"]
    assert all(c.lineup_rows == 2 for c in arl)
    assert cards.where(F.col("datetime").isNull()).count() == 0
