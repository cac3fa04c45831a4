"""Timelines, careers, minutes, coaches and aliases on lineups with known answers."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from cupstats.functions.text import composed, single_spaced
from cupstats.plans import lineups
from fixtures import Tournament


def with_players(*rows):
    """The small tournament with made-up lineup rows: match, code, name, line-up, event, coach."""
    t = Tournament()
    entries = []
    for i, (match_id, code, name, *rest) in enumerate(rows, 1):
        line_up, event, coach = [*rest, None, None, None][:3]
        entries.append(dict(src_row=i, round_id=next((g["round_id"] for g in t.games if g["match_id"] == match_id), 0),
                            match_id=match_id, team_initials=code, coach_name=coach, line_up=line_up, shirt_number=None,
                            player_name=name, position=None, event=event))
    t.players = entries
    return t


def test_timeline_with_own_goals_repeated_events_and_shared_minutes(spark):
    t = with_players(
        (101, "ARL", "JEAN-LUC MOREL", "S", "G10' Y10' foul G10'"),
        (101, "ARL", "ana", "S", "OG40'  MP41'"),
        (101, "ELM", "bo", "S", "P40' RSY90'"),
        (101, "ELM", "bo", "S", "P40' RSY90'"),  # a copy
        (101, "XXX", "no side", "S", "G1'"), (101, None, "no team", "S", "G1'"), (999, "ARL", "no match", "S", "G1'"),
        (102, "ARL", "other match", "S", "G5'"))
    players, games, _ = t.frames(spark)
    rows = sorted(map(tuple, lineups.match_timeline(players, games).collect()))
    assert rows == [
        (1, 1, 101, "home", "ARL", "Jean-Luc Morel", 10, "G", 2, 0),
        (1, 2, 101, "home", "ARL", "Jean-Luc Morel", 10, "Y", 2, 0),
        (1, 4, 101, "home", "ARL", "Jean-Luc Morel", 10, "G", 2, 0),
        (2, 1, 101, "home", "ARL", "Ana", 40, "OG", 2, 2),
        (2, 2, 101, "home", "ARL", "Ana", 41, "MP", 2, 2),
        (3, 1, 101, "away", "ELM", "Bo", 40, "P", 2, 2),
        (3, 2, 101, "away", "ELM", "Bo", 90, "RSY", 2, 2),
        (8, 1, 102, "away", "ARL", "Other Match", 5, "G", 0, 1)]


def test_careers_follow_a_name_in_every_spelling(spark):
    t = with_players(
        (101, "ARL", "Émile DE souza", "S"), (102, "arl", unicodedata.normalize("NFD", "émile de Souza"), "N"),
        (105, "ARL", "  Émile de   SOUZA ", "N"), (105, "ARL", "Émile de Souza", "S"), (201, "ARL", "émile de souza", None),
        (203, "ARL", "Émile Souza", "S"), (203, "ARL", "  ", "S"), (999, "ARL", "Émile de Souza", "S"))
    players, games, _ = t.frames(spark)
    games = games.union(games.where("match_id = 101").withColumn("src_row", F.lit(77).cast("long")))
    rows = sorted(map(tuple, lineups.player_careers(players, games).collect()))
    assert rows == [("ARL", "Émile De Souza", 2001, 2005, 2, 4, 2), ("ARL", "Émile Souza", 2005, 2005, 1, 1, 1)]


def test_minutes(spark):
    t = with_players(
        (101, "ARL", "whole match", "S"), (101, "ARL", "off", "S", "Y3' O60'"), (101, "ARL", "on", "N", "I60'"),
        (101, "ARL", "on and sent off", "N", "I60' RSY80'"), (101, "ARL", "bench", "N", "Y70'"),
        (101, "ARL", "late", "N", "I94'"), (101, "ARL", "off before on", "N", "O10' I50'"),
        (101, "ARL", "two rows", "N", "I30'"), (101, "ARL", "two rows", "N", "O40'"), (101, "ARL", "two rows", "N", "O40'"),
        (105, "ARL", "whole match", "S"), (105, "ARL", "off", "S", "R100'"))
    players, games, _ = t.frames(spark)
    rows = {r.player_name: (r.matches_played, r.minutes) for r in lineups.player_minutes(players, games).collect()}
    assert rows == {
        "Whole Match": (2, 210), "Off": (2, 160), "On": (1, 30), "On And Sent Off": (1, 20), "Bench": (0, 0),
        "Late": (1, 0), "Off Before On": (1, 40), "Two Rows": (1, 10)}


def test_minutes_are_summed_up_in_hash_tables(spark):
    found = lineups.player_minutes(*Tournament().frames(spark)[:2])
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Neither the join with the matches nor a group's minutes need the lineups sorted.
    assert "ObjectHashAggregate" not in plan and "SortMergeJoin" not in plan


def test_first_minute_in_bits(spark):
    minutes = [0, 1, 59, 60, 61, 62, 119, 120]
    rows = spark.createDataFrame([([m for m in minutes if m != left_out], start) for left_out in minutes for start in range(122)],
                                 "minutes array<int>, start int")
    found = rows.select("minutes", "start", F.coalesce(*[
        lineups.first_minute(lineups.minute_bits(F.col("minutes"), word), word, F.col("start")) for word in (0, 1)]).alias("first"))
    for r in found.collect():
        assert r.first == min((m for m in r.minutes if m >= r.start), default=None)


def test_coaches(spark):
    t = with_players(
        (101, "ARL", "a", "S", None, None), (101, "ARL", "b", "S", None, "VAN DAM Kim (ZED)"), (101, "ARL", "c", "S", None, "Other One"),
        (102, "ARL", "a", "S", None, "Van Dam KIM"), (105, "ARL", "a", "S", None, "van dam kim (ARL)"),
        (203, "BOR", "a", "S", None, "Van Dam Kim"), (202, "CES", "a", "S", None, "Ida Roe"), (104, "DUN", "a", "S", None, "Ida Roe"))
    t.game(104)["win_conditions"] = "win on penalties"
    t.cups.append(dict(t.cups[1], src_row=9, winner="Cestia"))
    rows = {r.coach_name: tuple(r)[1:] for r in lineups.coach_records(*t.frames(spark)).collect()}
    assert rows == {"Van Dam Kim": (2001, 2005, 2, 2, 4, 3, 1, 0, 0, 2), "Ida Roe": (2001, 2005, 2, 2, 2, 0, 0, 1, 1, 0)}


def test_aliases(spark):
    t = with_players(
        (101, "ARL", "Émile de Souza"), (102, "ARL", "SOUZA, emile"), (105, "ARL", "Souza Émile"), (201, "ARL", "Souza"),
        (101, "ARL", "Ana Souza"), (101, "ELM", "Souza"), (201, "ARL", "---"), (203, "ARL", "De-Souza"))
    players, games, _ = t.frames(spark)
    rows = {tuple(r)[1:3] for r in lineups.player_aliases(players, games).collect()}
    assert rows == {
        ("Souza, Emile", "Émile De Souza"), ("Souza Émile", "Émile De Souza"), ("Souza Émile", "Souza, Emile"),
        ("Souza", "Émile De Souza"), ("Souza", "Souza, Emile"), ("Souza", "Souza Émile"), ("Souza", "Ana Souza"),
        ("Souza", "De-Souza"), ("De-Souza", "Émile De Souza")}


@pytest.mark.parametrize("text", ["é", "é", "á̧", "한", "Å", "plain", None])
def test_composed(spark, text):
    found = spark.createDataFrame([(text,)], "a string").select(composed("a"), single_spaced("a")).first()
    assert found[0] == (text and unicodedata.normalize("NFC", text))


def test_aliases_clean_the_names_once(spark):
    found = lineups.player_aliases(*Tournament().frames(spark)[:2])
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The pairs and the listed names come from stored tables, not from the lineups again.
    assert "EvalPython" not in plan and plan.count("FileScan parquet") == 4
