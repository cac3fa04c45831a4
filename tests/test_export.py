"""Team export: round trip, pruning, replacement, resume after a stop, upserts."""

from __future__ import annotations

import json
import os

import pytest
from cupstats.plans import build
from cupstats.sources.tables import normalize_text
from fixtures import Tournament


def stored_fact(spark, t: Tournament, path: str):
    players, games, cups = (normalize_text(df) for df in t.frames(spark))
    build.build_fact_table(players, games, cups).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rows(df):
    return sorted(tuple(r) for r in df.select(*build.FACT_COLUMNS).collect())


@pytest.fixture()
def awkward(spark, tmp_path):
    """The tournament with text that CSV must quote (made up for the test)."""
    t = Tournament()
    t.players[0]["player_name"] = 'a,"b"\nc'
    t.players[1]["event"] = "NA-ish, G12'"
    return stored_fact(spark, t, str(tmp_path / "fact"))


def test_fact_table_written_in_parts_is_whole(spark, awkward, tmp_path):
    build.write_fact_table(awkward, str(tmp_path / "parts"), 3)
    assert rows(build.read_fact_table(spark, str(tmp_path / "parts"))) == rows(awkward)


@pytest.fixture()
def sheets(spark, tmp_path):
    return Tournament().write(spark, str(tmp_path / "sheets"))


def stored_files(root):
    return [name for _, _, names in os.walk(root) for name in names if name.startswith("part-")]
