"""Win and tie rates kept current as match rows arrive.

The match sheet is a stream; the player and cup sheets are static.  Each
arriving match row becomes its two sides, and a side joins the static set of
player keys (round, match, team initials): a team plays a match when it has
player rows for that side.  The resulting (team, year, match, winner) tuples
are deduplicated in streaming state, so repeated match rows count once, and
aggregated per team and year in streaming state.  No watermark is used:
a late row for an old cup updates that cup's figures whenever it arrives.

Two queries share the stream, each with its own checkpoint:

* ``rates``: per (team, year) counts, published after every micro-batch as a
  complete snapshot (one row per team and year, a bounded table);
* ``matched_keys``: the player keys matched so far (exactly-once file sink).

:func:`current_scorecard` combines them: per-year rows straight from the
snapshot, and the all-cups row as their sum plus the player rows whose match
has not (or never) arrived, which the batch build counts as a match with an
unknown winner.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupstats.functions.numeric import ratio
from cupstats.plans.build import SIDE_KEYS, match_sides, match_winner
from cupstats.session import stored
from cupstats.sinks.files import HadoopFiles
from cupstats.sources.tables import normalize_text

TEAM = "team_initials"
SCORECARD_COLUMNS = ["team_initials", "year", "matches_won", "matches_played", "perc_win",
                     "ties", "tie_matches", "perc_ties"]


def player_side_keys(players: DataFrame) -> DataFrame:
    """Distinct (round_id, match_id, team_initials) of player rows with initials."""
    return players.where(F.col(TEAM).isNotNull()).select(*SIDE_KEYS).distinct()


def result_tuples(games: DataFrame, keys: DataFrame) -> DataFrame:
    """Per arriving match row: (team, year, match, winner) for each side with players."""
    sides = match_sides(match_winner(normalize_text(games)))
    sides = sides.where(F.col(TEAM).isNotNull()).select(*SIDE_KEYS, "year", "match_winner")
    return sides.join(keys, SIDE_KEYS, "inner")


def start_team_scorecard(games_stream: DataFrame, players: DataFrame, output_root: str,
                         checkpoint_root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the two streaming queries; returns them (``rates``, ``matched_keys``)."""
    # The lineups do not change while the stream runs: their keys are read once, not in every batch.
    keys = stored(player_side_keys(normalize_text(players)), "player-keys")
    tuples = result_tuples(games_stream, keys)

    deduped = tuples.dropDuplicates([TEAM, "year", "match_id", "match_winner"])
    counts = deduped.groupBy(TEAM, "year").agg(
        F.count(F.lit(1)).alias("played"),
        F.count("match_winner").alias("decided"),
        F.sum((F.col("match_winner") == F.col(TEAM)).cast("long")).alias("won"),
        F.sum((F.col("match_winner") == F.lit("Tie")).cast("long")).alias("tied"),
    )

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        spark = snapshot.sparkSession
        fs = HadoopFiles(spark, output_root)
        name = f"batch_id={batch_id}"
        staging_rel = f"_staging/{uuid.uuid4().hex[:12]}"
        snapshot.write.parquet(fs.path(staging_rel, name).toString())
        final = fs.path("rates", name)
        if fs.exists(final):
            fs.rename(final, fs.path("_superseded", uuid.uuid4().hex[:12], name))
        fs.rename(fs.path(staging_rel, name), final)
        fs.delete_own(fs.path(staging_rel))

    rates = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", os.path.join(checkpoint_root, "rates")))
    matched = (tuples.select(*SIDE_KEYS).dropDuplicates()
               .writeStream.format("parquet").outputMode("append")
               .option("path", os.path.join(output_root, "matched_keys"))
               .option("checkpointLocation", os.path.join(checkpoint_root, "matched_keys")))
    if available_now:
        rates = rates.trigger(availableNow=True)
        matched = matched.trigger(availableNow=True)
    return [rates.start(), matched.start()]


def _strict(total: F.Column, known: F.Column, hits: F.Column) -> F.Column:
    return F.when(known == total, F.coalesce(hits, F.lit(0)))


def current_scorecard(spark: SparkSession, players: DataFrame, output_root: str) -> DataFrame:
    """The scorecard as of the last published micro-batch.

    Rows: every team and cup year seen, plus year 0 (all cups) per team.
    """
    rates_root = os.path.join(output_root, "rates")
    fs = HadoopFiles(spark, rates_root)
    batches = [int(n.split("=", 1)[1]) for n in fs.list_dirs(fs.root) if n.startswith("batch_id=")]
    latest = spark.read.parquet(os.path.join(rates_root, f"batch_id={max(batches)}"))

    keys_path = os.path.join(output_root, "matched_keys")
    keys = player_side_keys(normalize_text(players))
    matched = spark.read.parquet(keys_path).select(*SIDE_KEYS)
    orphans = (keys.join(matched, SIDE_KEYS, "left_anti")
                   .groupBy(TEAM).agg(F.countDistinct("match_id").alias("orphan_matches")))

    per_year = latest.where(F.col("year").isNotNull()).select(
        TEAM, "year", "played", "decided", "won", "tied")
    totals = (latest.groupBy(TEAM)
                    .agg(F.sum("played").alias("played"), F.sum("decided").alias("decided"),
                         F.sum("won").alias("won"), F.sum("tied").alias("tied"))
                    .join(orphans, TEAM, "full")
                    .select(TEAM, F.lit(0).cast("int").alias("year"),
                            (F.coalesce("played", F.lit(0))
                             + F.coalesce("orphan_matches", F.lit(0))).alias("played"),
                            F.coalesce("decided", F.lit(0)).alias("decided"),
                            "won", "tied"))
    rows = per_year.unionByName(totals)
    won = _strict(F.col("played"), F.col("decided"), F.col("won"))
    tied = _strict(F.col("played"), F.col("decided"), F.col("tied"))
    out = rows.select(TEAM, F.col("year").cast("int").alias("year"),
                      won.cast("long").alias("matches_won"),
                      F.col("played").cast("long").alias("matches_played"),
                      tied.cast("long").alias("ties"))
    return out.select(
        TEAM, "year", "matches_won", "matches_played",
        ratio("matches_won", "matches_played").alias("perc_win"),
        "ties", F.col("matches_played").alias("tie_matches"),
        ratio("ties", "matches_played").alias("perc_ties"))
