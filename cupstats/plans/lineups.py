"""Reports on players and coaches from the lineups: timelines, careers, minutes, records, aliases.

A match repeated in the sheet counts once, at its first row, and so do copies
of a lineup row.  A lineup row belongs to the match with its round and match id,
so the one shuffle of the player sheet is keyed by match and no team or player
with a large share of the rows fills a task; everything after it is reduced per
player and match first.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cupstats.functions.text import composed, remove_paren_suffix, single_spaced, title_case
from cupstats.plans.build import match_winner
from cupstats.plans.standings import TEAM, single_cups, single_matches
from cupstats.session import stored

MATCH = ["round_id", "match_id"]

# An event: its code, a whole minute and an apostrophe, as in OG40'.
EVENT = r"^([A-Za-z]+)([0-9]+)'$"

# Codes that count for the player's own side, and for the other side.
GOALS = ("G", "P")
OWN_GOALS = ("OG",)
# Codes of a player coming on, and of one leaving: substituted or sent off.
COMES_ON = ("I",)
LEAVES = ("O", "R", "RSY")

REGULAR_MINUTES = 90
EXTENDED_MINUTES = 120
# Minutes that one number holds as bits.
WORD_MINUTES = 61


def event_pieces(event: Column) -> Column:
    """The pieces of a lineup event text, separated by white space."""
    return F.filter(F.split(event, r"(?U)\s+"), lambda piece: piece != "")


def side_of(code: Column) -> Column:
    """``home`` or ``away``, NULL for a code that the match does not name."""
    return F.when(code == F.col("home_team_initials"), "home").when(code == F.col("away_team_initials"), "away")


def match_timeline(players: DataFrame, games: DataFrame) -> DataFrame:
    """Every event of every match, with the score after that minute.

    One row per event of a lineup text; pieces that are no events are ignored.
    Events of one minute share one score.
    """
    described = players.where(F.col("event").isNotNull())
    others = [c for c in described.columns if c != "src_row"]
    events = (described.groupBy(*others).agg(F.min("src_row").alias("player_row"))
              .select(*MATCH, TEAM, "player_name", "player_row",
                      F.posexplode(event_pieces(F.col("event"))).alias("place", "piece"))
              .where(F.col("piece").rlike(EVENT))
              .withColumns({"code": F.regexp_extract("piece", EVENT, 1),
                            "minute": F.regexp_extract("piece", EVENT, 2).try_cast("int")})
              .where("minute is not null"))
    matches = single_matches(games, ["round_id", "home_team_initials", "away_team_initials"])
    placed = events.join(matches, MATCH).withColumn("home_away", side_of(F.col(TEAM))).where("home_away is not null")

    def goals(side: str) -> Column:
        own = F.col("home_away") == side
        scored = F.when(own, F.col("code").isin(*GOALS)).otherwise(F.col("code").isin(*OWN_GOALS))
        # Distinct lineup rows of two teams: a match has few events.
        until_now = Window.partitionBy(*MATCH).orderBy("minute").rangeBetween(Window.unboundedPreceding, 0)
        return F.count_if(scored).over(until_now).alias(f"{side}_goals")

    return placed.select("player_row", (F.col("place") + 1).alias("event_index"), "match_id", "home_away", TEAM,
                         title_case("player_name").alias("player_name"), "minute", "code", goals("home"), goals("away"))


def player_matches(players: DataFrame, games: DataFrame, keep: Sequence[str] = (), about: Sequence[str] = ()) -> DataFrame:
    """Lineup rows with ``year``, ``match_id``, the code in upper case and the name in one spelling.

    Names that differ in case, white space or in how accents are stored become
    equal.  ``keep`` names more lineup columns and ``about`` more match columns.
    Rows without a match, code or name are left out.
    """
    named = players.select(*MATCH, F.upper(TEAM).alias(TEAM), single_spaced(composed("player_name")).alias("player_name"), *keep)
    return (named.where(F.col(TEAM).isNotNull() & F.col("player_name").isNotNull())
            # Each match is there once, so its side fits in hash tables and the lineups need no sort.
            .join(single_matches(games, ["round_id", "year", *about]).hint("shuffle_hash"), MATCH)
            .select("year", "match_id", TEAM, title_case("player_name").alias("player_name"), *keep, *about))


def player_careers(players: DataFrame, games: DataFrame) -> DataFrame:
    """First and last cup, cups attended, and matches listed and started, per team code and player."""
    matches = player_matches(players, games, ["line_up"]).groupBy(TEAM, "player_name", "match_id").agg(
        F.min("year").alias("year"), F.coalesce(F.max(F.col("line_up") == "S"), F.lit(False)).alias("started"))
    return matches.groupBy(TEAM, "player_name").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.size(F.collect_set("year")).cast("long").alias("cups"),  # no longer than the list of cups
        F.count("*").alias("matches_listed"), F.count_if("started").alias("matches_started"))


def event_minutes(codes: Sequence[str], last: Column) -> Column:
    """Minutes of the events with one of ``codes``; those after the end count as the last minute.

    NULL for a row without events: most rows have none, and their text is not taken apart.
    """
    pattern = f"^({'|'.join(codes)})([0-9]+)'$"
    return F.when(F.col("event").isNotNull(), F.transform(
        F.filter(event_pieces(F.col("event")), lambda piece: piece.rlike(pattern)),
        lambda piece: F.least(last, F.regexp_extract(piece, pattern, 2).try_cast("int"))))


def minute_bits(minutes: Column, word: int) -> Column:
    """The minutes from ``word * WORD_MINUTES`` on, as bits of one number; those of the next word are left out."""
    first = word * WORD_MINUTES
    return F.aggregate(minutes, F.lit(0).cast("long"), lambda bits, minute: F.when(
        (minute >= first) & (minute < first + WORD_MINUTES),
        bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), minute - first))).otherwise(bits))


def first_minute(bits: Column, word: int, start: Column) -> Column:
    """The earliest minute in ``bits`` that is not before ``start``, NULL without one."""
    first = word * WORD_MINUTES
    skipped = F.least(F.greatest(start - first, F.lit(0)), F.lit(WORD_MINUTES))
    rest = bits.bitwiseAND(F.call_function("shiftleft", F.lit(-1).cast("long"), skipped))
    # The bits below the lowest one are as many as its number.
    return F.when(rest != 0, F.bit_count(rest.bitwiseAND(-rest) - 1) + first)


def player_minutes(players: DataFrame, games: DataFrame) -> DataFrame:
    """Matches played and minutes on the pitch, per cup, team code and player.

    A match lasts 120 minutes if its win text tells of extra time or penalties,
    otherwise 90.  Starters come on at minute 0 and others when the events say so.
    """
    rows = player_matches(players, games, ["line_up", "event"], ["win_conditions"]).withColumn(
        "last", F.when(F.lower("win_conditions").rlike("extra time|penalties"), EXTENDED_MINUTES).otherwise(REGULAR_MINUTES))
    words = range(EXTENDED_MINUTES // WORD_MINUTES + 1)
    matches = rows.withColumns({"on": event_minutes(COMES_ON, F.col("last")), "off": event_minutes(LEAVES, F.col("last"))}) \
        .groupBy("year", TEAM, "player_name", "match_id", "last").agg(
            F.when(F.max(F.col("line_up") == "S"), 0).otherwise(F.min(F.array_min("on"))).alias("came"),
            # As bits, copies of a row add nothing and no group needs a list of its own.
            *[F.bit_or(minute_bits(F.col("off"), word)).alias(f"off_{word}") for word in words])
    left = F.coalesce(*[first_minute(F.col(f"off_{word}"), word, F.col("came")) for word in words], F.col("last"))
    return matches.withColumn("minutes", left - F.col("came")).groupBy("year", TEAM, "player_name").agg(
        F.count("came").alias("matches_played"), F.coalesce(F.sum("minutes"), F.lit(0)).alias("minutes"))


def coach_records(players: DataFrame, games: DataFrame, cups: DataFrame) -> DataFrame:
    """Matches won, tied, lost and unsettled, teams, cups and titles of every coach.

    A side's coach is the first one its lineup rows name.
    """
    named = players.where(F.col("coach_name").isNotNull() & F.col(TEAM).isNotNull()).groupBy(*MATCH, TEAM).agg(
        F.min_by("coach_name", "src_row").alias("coach_name"))
    results = match_winner(single_matches(games, [
        "round_id", "year", "home_team_name", "away_team_name", "home_team_initials", "away_team_initials",
        "home_team_goals", "away_team_goals", "win_conditions"]))
    winners = single_cups(cups, ["winner"])  # one row per cup
    sides = (named.join(results, MATCH).withColumn("side", side_of(F.col(TEAM))).where("side is not null")
             .join(F.broadcast(winners), "year", "left"))
    name = F.when(F.col("side") == "home", F.col("home_team_name")).otherwise(F.col("away_team_name"))
    winner, own = F.col("match_winner"), F.col("match_winner") == F.col(TEAM)
    return sides.groupBy(title_case(remove_paren_suffix("coach_name")).alias("coach_name")).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.size(F.collect_set("year")).cast("long").alias("cups"),
        F.size(F.collect_set(TEAM)).cast("long").alias("teams"),
        F.count("*").alias("matches"), F.count_if(own).alias("won"),
        F.count_if(~own & (winner == "Tie")).alias("tied"), F.count_if(~own & (winner != "Tie")).alias("lost"),
        F.count_if(winner.isNull()).alias("unsettled"),
        F.size(F.collect_set(F.when(name == F.col("winner"), F.col("year")))).cast("long").alias("titles"))


@F.pandas_udf(T.ArrayType(T.StringType()))
def name_words(names: pd.Series) -> pd.Series:
    """The different words of a name in lower case, without accents, sorted."""
    def words(name: str) -> list[str]:
        plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.category(c).startswith("M"))
        return sorted(set(re.findall(r"[^\W_]+", plain)))

    return names.map(words)


def player_aliases(players: DataFrame, games: DataFrame) -> DataFrame:
    """Pairs of names in one team that may be one player, with the matches that list each.

    All words of the one name are words of the other, and no match lists both.
    Each name looks up the word that the fewest names of its team hold, so
    what is compared is little more than what is found.  The lineups are read and
    their names cleaned once.
    """
    listed = stored(player_matches(players, games).select(TEAM, "player_name", "match_id").distinct(), "listed-names")
    names = stored(listed.groupBy(TEAM, "player_name").agg(F.count("*").alias("matches"))
                   .withColumn("words", name_words("player_name")), "names")
    held = names.select(TEAM, "player_name", "matches", "words", F.explode("words").alias("word"))
    common = held.groupBy(TEAM, "word").agg(F.count("*").alias("names"))
    rarest = held.join(common, [TEAM, "word"]).groupBy(TEAM, "player_name").agg(
        F.min_by(F.struct("word", "matches", "words"), F.struct("names", "word")).alias("rarest")).select(
        TEAM, "player_name", F.col("rarest.matches").alias("player_matches"), F.col("rarest.words").alias("own_words"), "rarest.word")
    others = held.select(TEAM, F.col("player_name").alias("other_name"), F.col("matches").alias("other_matches"), "words", "word")
    own, other = F.size("own_words"), F.size("words")
    pairs = stored(rarest.join(others, [TEAM, "word"]).where(
        ((own < other) | ((own == other) & (F.col("player_name") < F.col("other_name"))))
        & (F.size(F.array_except("own_words", "words")) == 0)).select(
        TEAM, "player_name", "other_name", "player_matches", "other_matches"), "name-pairs")
    # The matches of the name with fewer of them are looked up among those of the other.
    fewer = F.col("player_matches") <= F.col("other_matches")
    lookups = pairs.select(TEAM, "player_name", "other_name",
                           F.when(fewer, F.col("player_name")).otherwise(F.col("other_name")).alias("rarer"),
                           F.when(fewer, F.col("other_name")).otherwise(F.col("player_name")).alias("commoner"))
    together = lookups.join(listed.withColumnRenamed("player_name", "rarer"), [TEAM, "rarer"]).join(
        listed.withColumnRenamed("player_name", "commoner"), [TEAM, "commoner", "match_id"], "left_semi")
    return pairs.join(together, [TEAM, "player_name", "other_name"], "left_anti")
