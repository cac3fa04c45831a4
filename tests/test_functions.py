"""Column functions on hand-picked values, including awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cupstats.functions import (
    blank_to_null,
    concat_na,
    concat_strict,
    format_percent,
    parse_dmy_hm,
    parse_ymd_hms,
    regex_capture,
    remove_paren_suffix,
    strict_sum,
    text_before_win,
    title_case,
    to_number,
)
from cupstats.functions.text import BEFORE_WIN
from cupstats.operators import clean_name, clean_names


def values(spark, exprs, data, schema="s string"):
    df = spark.createDataFrame([(d,) for d in data], schema)
    return [r[0] for r in df.select(exprs(F.col(df.columns[0]))).collect()]


def test_title_case(spark):
    data = ["JEAN-LUC MOREL", "émile de SOUZA", "O'HARA", "jean\u00a0luc", "a.b c:d x_y",
            "éMILE", "  padded  ", None, ""]
    assert values(spark, title_case, data) == [
        "Jean-Luc Morel", "Émile De Souza", "O'hara", "Jean\u00a0Luc", "A.B C:D X_Y",
        "Émile", "  Padded  ", None, ""]
    again = values(spark, lambda c: title_case(title_case(c)), data)
    assert again == values(spark, title_case, data)


def test_paren_suffix(spark):
    data = ["VAN DAM Kim (ZED)", "A (x) B (y)", "A (x) ", "No suffix", "A (x)", "A ()", None]
    assert values(spark, remove_paren_suffix, data) == [
        "VAN DAM Kim", "A", "A (x) ", "No suffix", "A", "A ()", None]


def test_text_before_win(spark):
    data = ["A win after extra time", "A win B win on pens", "win on penalties (4 - 3)",
            "Old Arland win on penalties (4 - 3)", None]
    assert values(spark, text_before_win, data) == ["A", "A win B", None, "Old Arland", None]
    assert values(spark, lambda c: regex_capture(c, BEFORE_WIN), ["x"]) == [None]


def test_concatenation(spark):
    df = spark.createDataFrame([("A", "B", 2), (None, "B", 1)], "a string, b string, n int")
    rows = df.select(concat_strict("/", "a", "b", "n").alias("s"),
                     concat_na(" ", "a", "n").alias("na")).collect()
    assert [tuple(r) for r in rows] == [("A/B/2", "A 2"), (None, "NA 1")]


def test_blank_to_null(spark):
    assert values(spark, blank_to_null, [" A ", "", "   ", None, "A B"]) == ["A", None, None, None, "A B"]


def test_to_number(spark):
    data = ["845.120", "1.045.246", " 12 ", "-3e2", "abc", None, ".5", "1,000"]
    assert values(spark, to_number, data) == [845.12, None, 12.0, -300.0, None, None, 0.5, None]


def test_parse_dmy_hm(spark):
    same = dt.datetime(2001, 6, 1, 15, 0)
    data = ["01 Jun 2001 - 15:00", "1 June 2001 15:00", "01/06/2001 15.00", "01 JUN 2001 - 15:00 ",
            "31 Jun 1994 - 15:00", "unknown", "TBD", None, "01 Jun 01 - 15:00", "01 Jun 2001 15:00:30"]
    assert values(spark, parse_dmy_hm, data) == [same, same, same, same, None, None, None, None,
                                                 None, None]


def test_parse_ymd_hms(spark):
    assert values(spark, parse_ymd_hms, ["2001-06-01 15:00:00", "2001-06-01", None]) == [
        dt.datetime(2001, 6, 1, 15, 0), None, None]


def test_format_percent(spark):
    got = values(spark, format_percent, [0.6, 0.0625, 1.0, 0.0, None], "x double")
    assert got == ["60.0%", "6.2%", "100.0%", "0.0%", None]


def test_strict_sum(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (2, 3)], "k int, v int")
    got = {r.k: r.s for r in df.groupBy("k").agg(strict_sum("v").alias("s")).collect()}
    assert got == {1: None, 2: 3}
    empty = spark.createDataFrame([], T.StructType([T.StructField("v", T.IntegerType())]))
    assert empty.agg(strict_sum("v")).first()[0] == 0


def test_clean_names():
    assert clean_name("RoundID") == "round_id"
    assert clean_name("Runners-Up") == "runners_up"
    assert clean_name("Half-time Home Goals") == "half_time_home_goals"
    assert clean_name("Team  initials ") == "team_initials"
    assert clean_name("GoalsScored") == "goals_scored"
    assert clean_name("Ça Été") == "ca_ete"
    assert clean_name("") == "x" and clean_name(None) == "x"
    assert clean_names(["Year", "year", "YEAR", "x"]) == ["year", "year_2", "year_3", "x"]
