"""Scalar column functions on small hand-made values, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wahlstrom.functions import columns as C
from wahlstrom.functions import sqltext


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_no_value_tokens(spark):
    df = one_column(spark, ["", " - ", "x", "7", " 12 ", "k.A.", None, "1.5"])
    got = [r[0] for r in df.select(F.expr(sqltext.no_value_to_bigint("v"))).collect()]
    assert got == [None, None, None, 7, 12, None, None, None]


def test_grouped_integer(spark):
    df = one_column(spark, ["1.234", "1 234", "abc", "-", "12.345.678", None])
    got = [r[0] for r in df.select(F.expr(sqltext.grouped_integer("v", r"[.\s]"))).collect()]
    assert got == [1234, 1234, None, None, 12345678, None]


def test_vote_separators_drop_commas(spark):
    df = one_column(spark, ["1,5", "2.000"])
    got = [r[0] for r in df.select(F.expr(sqltext.grouped_integer("v", r"[.,\s]"))).collect()]
    assert got == [15, 2000]


def test_decimal_percent(spark):
    df = one_column(spark, ["12,5%", "-", "0,0%", " 7% ", "x"])
    got = [r[0] for r in df.select(F.expr(sqltext.decimal_percent("v"))).collect()]
    assert got == [12.5, None, 0.0, 7.0, None]


def test_guarded_ratio(spark):
    df = spark.createDataFrame([(10, None, 200), (1, 1, 0), (1, 1, None), (None, None, 5)], "l long, c long, v long")
    got = [r[0] for r in df.select(C.guarded_ratio(["l", "c"], "v")).collect()]
    assert got == [0.05, None, None, 0.0]


def test_classify_change(spark):
    df = one_column(spark, [5.0, 4.999, 0.0, -0.001, -5.0, None], "double")
    got = [r[0] for r in df.select(C.classify_change("v")).collect()]
    assert got == ["Starker Gewinn", "Leichter Gewinn", "Unverändert", "Leichter Verlust", "Starker Verlust", "Unverändert"]


def test_percentage_guards_zero(spark):
    df = spark.createDataFrame([(700, 1000), (1, 0), (None, 5), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(C.percentage("n", "d")).collect()]
    assert got == [70.0, None, None, 33.33]


def test_round_half_away_from_zero(spark):
    df = one_column(spark, [0.125, -0.125, 2.675, 1.005], "double")
    got = [r[0] for r in df.select(C.round_half_away("v")).collect()]
    assert got == [0.13, -0.13, 2.68, 1.01]


@pytest.mark.parametrize("text", ["  a  ", " a\t", "a"])
def test_strip_handles_unicode_spaces(spark, text):
    assert one_column(spark, [text]).select(F.expr(sqltext.strip("v"))).first()[0] == "a"
