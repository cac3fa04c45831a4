"""Plan properties that matter at scale, and results that must not depend on layout."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cupstats.jobs.common import clean_sheets, fact_table
from cupstats.operators.ordering import (
    global_row_number,
    nth_distinct_value,
    nulls_last,
    number_within_groups,
)
from cupstats.plans import build, reports
from cupstats.sources.tables import normalize_text
from fixtures import Tournament


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def same_rows(a, b) -> bool:
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_fact_build_runs_no_python(spark, small):
    plan = plan_of(build.build_fact_table(*clean_sheets(spark, small)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                 "FlatMapGroupsInPandas"):
        assert node not in plan


def test_fact_build_has_no_window_over_fact_rows(spark, small):
    # Group values (cup totals, last stages) are partial aggregates joined
    # back, never windows that would gather a team's rows in one task.
    plan = plan_of(build.build_fact_table(*clean_sheets(spark, small)))
    assert "Window " not in plan and "Window [" not in plan


def test_reports_prune_columns_and_push_filters(spark, small):
    fact = fact_table(spark, small)
    plan = plan_of(reports.win_rate(fact).where(F.col("team_initials") == "ARU"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    # Only the four columns the rate needs are read, and the team filter
    # reaches the Parquet reader (row groups of other teams are skipped).
    assert "ReadSchema: struct<match_id:bigint,team_initials:string,year:int,match_winner:string>" in scan
    assert "PushedFilters: [IsNotNull(team_initials), EqualTo(team_initials,ARU)]" in scan


def test_stepwise_numbering_equals_one_window(spark, small):
    fact = fact_table(spark, small)
    # One team holds most points, some without a kick-off.
    points = (fact.where("year IS NOT NULL").withColumn("team_initials", F.expr("if(player_row % 4 = 0, team_initials, 'HOT')"))
                  .select("team_initials", "year", "datetime", "player_row").distinct())
    order = [*nulls_last("datetime"), F.col("player_row"), F.col("year")]
    for keys in (["team_initials"], ["team_initials", "year"]):
        window = number_within_groups(points, keys, order)
        spread = number_within_groups(points, keys, order, steps=nulls_last("datetime"))
        assert same_rows(window, spread)
        # Whole rows are only brought together by group and step.
        assert all("_step" in line for line in plan_of(spread).splitlines()
                   if "row_number()" in line and "windowspecdefinition" in line)


def test_picked_matches_reach_the_facts_without_a_shuffle(spark, small):
    fact = fact_table(spark, small)
    for picked in (reports.match_lineup(fact, 1994, 2), reports.match_summary(fact, 1994, 2)):
        assert "BroadcastHashJoin" in plan_of(picked) and "SortMergeJoin" not in plan_of(picked)


def test_global_row_number_is_a_permutation(spark, small):
    games = clean_sheets(spark, small)[1]
    numbered = global_row_number(games, [F.col("year"), F.col("src_row")], partitions=5)
    got = [r.point_index for r in numbered.orderBy("year", "src_row").collect()]
    assert got == list(range(games.count()))


def test_nth_value_keeps_a_group_limit_before_the_shuffle(spark, small):
    fact = fact_table(spark, small)
    plan = plan_of(nth_distinct_value(fact, ["team_initials"], F.col("datetime"), 2))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_results_do_not_depend_on_partitioning(spark):
    players, games, cups = (normalize_text(df) for df in Tournament().frames(spark))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = build.build_fact_table(players.repartition(1), games.repartition(1), cups)
        single = [sorted(map(repr, f(one).collect())) for f in (reports.team_scorecard,
                                                                  reports.match_cards,
                                                                  reports.goals_per_cup)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = build.build_fact_table(players.repartition(7), games.repartition(5), cups.repartition(3))
    spread = [sorted(map(repr, f(many).collect())) for f in (reports.team_scorecard,
                                                               reports.match_cards,
                                                               reports.goals_per_cup)]
    assert single == spread


def test_one_team_equals_its_rows_of_the_all_team_report(spark, small):
    fact = fact_table(spark, small)
    every = reports.team_scorecard(fact)
    one = reports.team_scorecard(fact.where("team_initials = 'ARU'"))
    assert same_rows(one, every.where("team_initials = 'ARU'"))


def test_fact_build_never_shuffles_rows_by_team(spark, small):
    # Exchanges keyed by team (initials or name) may only move partial
    # aggregates; whole rows move once, keyed per match side (round, match,
    # team), and the per-cup-and-team tables are broadcast.
    plan = plan_of(build.build_fact_table(*clean_sheets(spark, small)))
    lines = plan.splitlines()
    keyed_by_team = [i for i, line in enumerate(lines)
                     if "Exchange hashpartitioning" in line and "team_" in line]
    assert keyed_by_team
    for i in keyed_by_team:
        if "round_id" in lines[i]:
            continue
        child = lines[i + 1]
        assert "partial_" in child or ("HashAggregate" in child and "functions=[]" in child), \
            f"rows shuffled by team: {lines[i]}"
    assert plan.count("BroadcastExchange") >= 3


def test_bounded_broadcasts_fall_back_to_a_shuffle_above_the_bound(spark):
    # Plans are read before running: adaptive execution may still broadcast
    # a side after measuring it, which is allowed; the bound only decides
    # the plan-time hint.
    from cupstats.operators.joins import broadcast_within
    from cupstats.operators.windows import attach_group_value, group_sum
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), (None, 4)], "k string, v int")
    small = group_sum(rows, ["k"], F.col("v"), "total", broadcast_rows=10)
    large = group_sum(rows, ["k"], F.col("v"), "total", broadcast_rows=1)
    assert "BroadcastExchange" in plan_of(small)
    assert "BroadcastExchange" not in plan_of(large)
    assert same_rows(small, large)
    per_key = rows.groupBy("k").agg(F.max("v").alias("top"))
    keys = rows.select("k").distinct()
    within = attach_group_value(rows, broadcast_within(per_key, keys, 3), ["k"], "top")
    beyond = attach_group_value(rows, broadcast_within(per_key, keys, 2), ["k"], "top")
    assert "BroadcastExchange" in plan_of(within)
    assert "BroadcastExchange" not in plan_of(beyond)
    assert same_rows(within, beyond)
