"""Delimited text held in a column: numbered lines, header lookup, fields.

Landed files arrive as a ``body`` string per file. Lines are split and
numbered inside Spark (``posexplode``), so no file passes through Spark's driver.
After the explode, one file's lines are ordinary rows and later operators can
spread them over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wahlstrom.functions import sqltext

# CRLF and LF line ends are equivalent.
LINE_BREAK = r"\r?\n"


def numbered_lines(
    df: DataFrame,
    body: str,
    keep: Sequence[str],
    header_line: int | None = None,
    sep: str = ";",
    positions_of: Sequence[str] | str | None = None,
) -> DataFrame:
    """One row per line: ``line_no`` from 1, ``line`` text; optionally header information.

    With ``header_line`` (1-based), each row carries ``header`` = that line
    split at ``sep``. With ``positions_of`` it also carries ``positions``:
    the 1-based header position of each listed name (0 when absent),
    resolved once per file before the lines are exploded, so data lines are
    read by position instead of searching the header on every line. The
    names are a fixed list, or SQL text giving an array of names per file
    (for files whose layout decides the names). A final empty line after the
    last terminator gives no row.
    """
    kept = [sqltext.ident(k) for k in keep]
    split = f"split({sqltext.ident(body)}, {sqltext.lit(LINE_BREAK)}, -1)"
    trimmed = (
        f"CASE WHEN size(__all) > 0 AND element_at(__all, -1) = '' "
        f"THEN slice(__all, 1, greatest(size(__all) - 1, 0)) ELSE __all END"
    )
    lines = sqltext.project(sqltext.project(df, [*kept, f"{split} AS __all"]), [*kept, f"{trimmed} AS __lines"])
    extra = []
    if header_line is not None:
        lines = sqltext.project(
            lines, [*kept, "__lines", f"split(try_element_at(__lines, {header_line}), {sqltext.lit(sep)}, -1) AS header"]
        )
        extra.append("header")
        if positions_of is not None:
            names = positions_of if isinstance(positions_of, str) else "array(" + ", ".join(sqltext.lit(n) for n in positions_of) + ")"
            lines = sqltext.project(
                lines,
                [*kept, "__lines", "header", f"transform({names}, n -> coalesce(CAST(array_position(header, n) AS INT), 0)) AS positions"],
            )
            extra.append("positions")
    exploded = sqltext.project(lines, [*kept, *extra, "posexplode(__lines) AS (__pos, line)"])
    return sqltext.project(exploded, [*kept, *extra, "CAST(__pos + 1 AS INT) AS line_no", "line"])


def landed_lines(spark: SparkSession, path: str, folders: Sequence[str]) -> DataFrame:
    """Lines written by ``writers.text_lines_write``, numbered from 1, with the columns its folders stand for."""
    schema = ", ".join(["value STRING", *[f"{sqltext.ident(name)} STRING" for name in folders]])
    files = spark.read.schema(schema).text(path, wholetext=True)
    lines = files.select(*folders, F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("at", "value"))
    return lines.select(*folders, (F.col("at") + 1).alias("line_no"), "value")


def at_position(values: str, positions: str, index: int, offset: int = 0) -> str:
    """SQL: the value at the ``index``-th resolved header position (NULL when the column is absent)."""
    pos = f"{positions}[{index}]"
    return f"CASE WHEN {pos} > 0 THEN try_element_at({values}, {pos} + {offset}) END"


def field(values: Column, header: Column, name: str) -> Column:
    """The value under column ``name`` of a split line, by header position; NULL if absent."""
    idx = F.array_position(header, F.lit(name))
    return F.when(idx > 0, F.try_element_at(values, idx.cast("int")))


def csv_preamble_scan(spark: SparkSession, path: str, skip_rows: int, sep: str = ";") -> DataFrame:
    """Files with title lines above the header, as ``path, header, line_no, line`` rows.

    Each file is read whole (one file per task), lines are numbered, and the
    header is the line after the ``skip_rows`` title lines.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value"))
    lines = numbered_lines(files, "value", ["path"], header_line=skip_rows + 1, sep=sep)
    return lines.where(F.col("line_no") > skip_rows + 1)
