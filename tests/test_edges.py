"""One-change variants of the nine-match tournament, each probing one rule."""

from __future__ import annotations

from pyspark.sql import functions as F

from cupstats.plans import build, reports
from cupstats.sources.tables import normalize_text
from fixtures import Tournament


def fact_of(spark, t: Tournament):
    players, games, cups = (normalize_text(df) for df in t.frames(spark))
    return build.build_fact_table(players, games, cups)


def rates(fact, year=0):
    return {r.team_initials: r for r in reports.win_rate(fact, year).collect()}


def season(fact):
    return {(r.team_initials, r.year): r for r in reports.team_season_table(fact).collect()}


def test_unresolved_winner_makes_rates_unknown(spark):
    t = Tournament()
    t.game(105)["win_conditions"] = "win on penalties (4 - 3)"
    fact = fact_of(spark, t)
    assert rates(fact)["ARL"].perc_win is None
    assert rates(fact, 2001)["ARL"].matches_won is None
    assert rates(fact, 2005)["ARL"].perc_win == 0.5


def test_repeated_match_row(spark):
    t = Tournament()
    copy = dict(t.game(101), src_row=10)
    t.games.append(copy)
    fact = fact_of(spark, t)
    assert fact.count() == 40
    assert season(fact)[("ARL", 2001)].team_total_score == 9
    assert season(fact)[("ARL", 2001)].matches_played == 3


def test_missing_goals(spark):
    t = Tournament()
    t.game(101)["home_team_goals"] = None
    fact = fact_of(spark, t)
    arl = fact.where("team_initials = 'ARL'")
    assert arl.where(F.col("year").isNull()).count() == 2
    assert season(fact)[("ARL", 2001)].team_total_score == 3
    assert {r.team_initials: r.titles for r in reports.titles_won(fact).collect()}["ARL"] is None


def test_side_without_players_still_counts_goals(spark):
    t = Tournament()
    t.players = [p for p in t.players if not (p["match_id"] == 101 and p["team_initials"] == "ARL")]
    fact = fact_of(spark, t)
    assert season(fact)[("ARL", 2001)].matches_played == 2
    assert season(fact)[("ARL", 2001)].team_total_score == 6


def test_slash_in_team_name_is_kept(spark):
    t = Tournament()
    t.game(101)["home_team_name"] = "Old/Arland"
    fact = fact_of(spark, t)
    side = fact.where("match_id = 101 AND home_away = 'home'").select(
        "team_name", "team_initials", "score").distinct().collect()
    assert [tuple(r) for r in side] == [("Old/Arland", "ARL", 3)]


def test_null_keys_match(spark):
    t = Tournament()
    t.game(101)["home_team_goals"] = None
    t.players.append(dict(src_row=37, round_id=10, match_id=101, team_initials=None,
                          coach_name=None, line_up="S", shirt_number=5, player_name="X",
                          position=None, event=None))
    fact = fact_of(spark, t)
    row = fact.where("player_row = 37").collect()
    assert len(row) == 1 and row[0].year == 2001


def test_unparseable_kickoff_sorts_last(spark):
    t = Tournament()
    t.game(106)["datetime"] = "unknown"
    fact = fact_of(spark, t)
    assert season(fact)[("FEN", 2001)].team_outcome == "First round"


def test_two_matches_at_one_time_share_a_card(spark):
    t = Tournament()
    t.game(102)["datetime"] = t.game(101)["datetime"]
    fact = fact_of(spark, t)
    assert reports.goals_per_match(fact, 2001).where("team_initials = 'ARL'").count() == 3
    assert reports.match_lineup(fact, 2001, 0).where("team_initials = 'ARL'").count() == 4
    assert reports.match_lineup(fact, 2001, 2).where("team_initials = 'ARL'").count() == 0
    assert reports.match_summary(fact, 2001, 2).where("team_initials = 'ARL'").count() == 0


def test_year_without_matches(spark):
    fact = fact_of(spark, Tournament())
    r = rates(fact, 1999)["ARL"]
    assert (r.matches_played, r.perc_win, r.label) == (0, None, None)
    ties = {x.team_initials: x for x in reports.tie_rate(fact, 1999).collect()}["ARL"]
    assert ties.perc_ties is None
    pos = {x.team_initials: x.position for x in reports.cup_position(fact, 1999).collect()}
    assert pos["ARL"] is None


def test_players_without_any_match_give_unknown_all_cups_rate(spark):
    t = Tournament()
    t.players.append(dict(src_row=99, round_id=99, match_id=999, team_initials="ARL",
                          coach_name=None, line_up="S", shirt_number=5, player_name="Y",
                          position=None, event=None))
    fact = fact_of(spark, t)
    r = rates(fact)["ARL"]
    assert (r.matches_played, r.matches_won) == (6, None)


def test_a_match_without_a_year_keeps_its_last_stage(spark):
    t = Tournament()
    t.game(105)["year"] = None
    stages = {(r.match_id, r.team_initials): r.team_outcome for r in fact_of(spark, t).collect()}
    assert stages[105, "ARL"] == stages[105, "BOR"] == "Final"
    # A lineup without a match belongs to the same group and, without a kick-off, comes last.
    t.players.append(dict(t.players[0], src_row=999, match_id=999))
    stages = {(r.match_id, r.team_initials): r.team_outcome for r in fact_of(spark, t).collect()}
    assert (stages[105, "ARL"], stages[105, "BOR"]) == (None, "Final")
