"""Trailing windows, head-to-head pairs, form trends and goal counts on small built rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from cupstats.operators.windows import trailing_counts


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def brute_trailing(rows, size):
    """Expected trailing counts: for each (group, index), look back ``size`` positions."""
    out = {}
    by_group = {}
    for g, i, flag in rows:
        by_group.setdefault(g, {})[i] = flag
    for g, items in by_group.items():
        for i in items:
            window = [items[j] for j in range(max(0, i - size + 1), i + 1)]
            hits = None if any(f is None for f in window) else sum(1 for f in window if f)
            out[(g, i)] = (len(window), hits)
    return out


@pytest.mark.parametrize("size", [1, 3, 5])
def test_trailing_counts_equal_brute_force(spark, size):
    # One hot group "A" with most rows, small groups, a NULL group key and
    # unknown flags, spread over many partitions.
    rows = [("A", i, None if i == 17 else (i % 3 == 0)) for i in range(60)]
    rows += [("B", 0, True), ("B", 1, False), (None, 0, True), (None, 1, None), ("C", 0, False)]
    df = spark.createDataFrame(rows, "g string, i int, flag boolean").repartition(7)
    got = trailing_counts(df, ["g"], "i", size, {"hits": F.col("flag")}, rows_name="n")
    result = {(r.g, r.i): (r.n, r.hits) for r in got.collect()}
    assert result == brute_trailing(rows, size)
    assert got.columns == ["g", "i", "flag", "n", "hits"]


def test_trailing_counts_aggregate_by_group_and_position(spark):
    df = spark.createDataFrame([("A", i, True) for i in range(10)], "g string, i int, flag boolean")
    plan = plan_of(trailing_counts(df, ["g"], "i", 4, {"hits": F.col("flag")}))
    # No window gathers a group into one task: the only exchange is keyed
    # by the group and the target position.
    assert "Window" not in plan
    assert "hashpartitioning(g#" in plan and "_target#" in plan


def _games(spark, rows):
    schema = ("src_row long, year int, datetime string, round_id long, match_id long, "
              "home_team_name string, home_team_initials string, home_team_goals int, "
              "away_team_goals int, away_team_name string, away_team_initials string, "
              "win_conditions string")
    return spark.createDataFrame(rows, schema)


# -- the nine-match tournament of the golden tests ----------------------------------

@pytest.fixture(scope="module")
def tournament(spark):
    from cupstats.plans import build
    from cupstats.sources.tables import normalize_text
    from fixtures import Tournament
    players, games, cups = (normalize_text(df) for df in Tournament().frames(spark))
    return games, build.build_fact_table(players, games, cups).cache()
