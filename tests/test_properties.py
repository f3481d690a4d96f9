"""Property tests: the Spark parsers agree with a plain-Python reading on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wahlstrom.functions import columns as C
from wahlstrom.functions import sqltext

PIECES = st.sampled_from(["1", "23", "456", "7.890", "1.234.567", "-", "x", "", " ", ".", ",", "%", "k.A.", "+", "12,5", "0", " "])
CELLS = st.lists(PIECES, min_size=0, max_size=4).map("".join)
LIMIT = 2**63


def py_grouped(cell, strip_chars):
    if cell is None:
        return None
    s = cell.strip()
    if s in ("", "-", "x"):
        return None
    s = re.sub(strip_chars, "", s, flags=re.ASCII)
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -LIMIT <= v < LIMIT else None


def py_percent(cell):
    s = cell.strip()
    if s in ("", "-", "x"):
        return None
    s = s.replace("%", "").replace(",", ".").strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    return float(s)


@settings(max_examples=15, deadline=None)
@given(st.lists(CELLS, min_size=1, max_size=30))
def test_grouped_integer_matches_python(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    counts = [r[0] for r in df.select(F.expr(sqltext.grouped_integer("v", r"[.\s]"))).collect()]
    votes = [r[0] for r in df.select(F.expr(sqltext.grouped_integer("v", r"[.,\s]"))).collect()]
    assert counts == [py_grouped(c, r"[.\s]") for c in cells]
    assert votes == [py_grouped(c, r"[.,\s]") for c in cells]


@settings(max_examples=15, deadline=None)
@given(st.lists(CELLS, min_size=1, max_size=30))
def test_decimal_percent_matches_python(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    got = [r[0] for r in df.select(F.expr(sqltext.decimal_percent("v"))).collect()]
    assert got == [py_percent(c) for c in cells]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-20, 20, allow_nan=False)), min_size=1, max_size=30))
def test_classify_change_first_match(spark, changes):
    df = spark.createDataFrame([(c,) for c in changes], "v double")
    got = [r[0] for r in df.select(C.classify_change("v")).collect()]

    def py(c):
        if c is None:
            return "Unverändert"
        if c >= 5:
            return "Starker Gewinn"
        if c > 0:
            return "Leichter Gewinn"
        if c <= -5:
            return "Starker Verlust"
        if c < 0:
            return "Leichter Verlust"
        return "Unverändert"

    assert got == [py(c) for c in changes]
