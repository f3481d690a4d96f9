"""Choosing rows by key without shuffling the texts of all others.

Wanted keys are marked by hash in a table of bits, 64 to a row, which is broadcast. A key marked by
chance is let through, so whoever needs an exact answer compares the few rows left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of the table of marks. It has 16 million marks in about 10 MB, at any number of keys.
MARK_ROWS = 1 << 18


def _mark(keys: tuple[Column, ...]) -> tuple[Column, Column]:
    """Place and bit of a key's mark."""
    hashed = F.xxhash64(*keys)
    return F.pmod(hashed, F.lit(MARK_ROWS)).cast("int"), F.shiftrightunsigned(hashed, 58).cast("int")


def marks_of(rows: DataFrame, *keys: Column) -> DataFrame:
    """Marks of the keys that ``rows`` has, for ``marked``."""
    row, bit = _mark(keys)
    powers = F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    return rows.groupBy(row.alias("__marks")).agg(F.bit_or(F.get(powers, bit)).alias("__bits"))


def marked(docs: DataFrame, marks: DataFrame, *keys: Column, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose key has a mark; with ``how="left_anti"`` all others."""
    row, bit = _mark(keys)
    return docs.join(F.broadcast(marks), (row == F.col("__marks")) & (F.getbit("__bits", bit) == 1), how)


def with_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is in ``ids`` (column ``id``). Only rows with a marked id are shuffled."""
    found = marked(docs, marks_of(ids, F.col("id")), F.col(id_col))
    wanted = ids.select(F.col("id").alias("__id"))
    return found.join(wanted, F.col(id_col) == F.col("__id"), "left_semi")


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is not in ``ids`` (column ``id``); rows with a NULL id stay."""
    marks = marks_of(ids, F.col("id"))
    in_doubt = marked(docs, marks, F.col(id_col))
    wanted = ids.select(F.col("id").alias("__id"))
    stay = in_doubt.join(wanted, F.col(id_col) == F.col("__id"), "left_anti")
    return marked(docs, marks, F.col(id_col), how="left_anti").unionByName(stay)
