"""Streaming jobs reach the batch results, across stops, late and repeated rows."""

from __future__ import annotations

import os

from cupstats.plans import build, reports
from cupstats.sources.tables import GAMES_SCHEMA, normalize_text
from cupstats.streaming.scorecard import SCORECARD_COLUMNS, current_scorecard, start_team_scorecard
from cupstats.streaming.workbook_ingest import read_ingested
from fixtures import Tournament


def batch_scorecard(spark, t: Tournament):
    players, games, cups = (normalize_text(df) for df in t.frames(spark))
    fact = build.build_fact_table(players, games, cups)
    return sorted(tuple(r) for r in reports.team_scorecard(fact).select(*SCORECARD_COLUMNS).collect())


def test_scorecard_stream_matches_batch(spark, tmp_path):
    t = Tournament()
    # A repeated match row and a player side whose match never arrives.
    t.games.append(dict(t.game(103), src_row=10))
    t.players.append(dict(t.players[0], src_row=99, match_id=999))
    players, games, _ = t.frames(spark)
    landing, out, ck = (str(tmp_path / p) for p in ("landing", "out", "ck"))
    # Arrival order: the 2005 cup first, then the 2001 cup (late, older rows).
    chunks = [games.where("year = 2005"), games.where("year = 2001 AND src_row <= 4"),
              games.where("year = 2001 AND src_row > 4")]
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(os.path.join(landing, f"chunk{i}"))
        stream = (spark.readStream.schema(GAMES_SCHEMA).option("maxFilesPerTrigger", "1")
                  .option("recursiveFileLookup", "true").parquet(landing))
        for q in start_team_scorecard(stream, players, out, ck):
            q.awaitTermination()
    got = sorted(tuple(r) for r in current_scorecard(spark, players, out).collect())
    assert got == batch_scorecard(spark, t)


def test_scorecard_stream_reads_the_lineups_once(spark, tmp_path):
    t = Tournament()
    players, games, _ = t.frames(spark)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    landing, out, ck = (str(tmp_path / p) for p in ("landing", "out", "ck"))
    games.repartition(3).write.parquet(landing)
    stream = spark.readStream.schema(GAMES_SCHEMA).option("maxFilesPerTrigger", "1").parquet(landing)
    for q in start_team_scorecard(stream, players.mapInArrow(counted, players.schema), out, ck):
        q.awaitTermination()
    assert read.value == len(t.players)
