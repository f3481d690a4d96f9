"""Column types of landed CSV files, found from their cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wahlstrom import session
from wahlstrom.functions import sqltext as sql
from wahlstrom.plans.elections import SHEET_TITLE_LINES
from wahlstrom.sources.files import read_table
from wahlstrom.sources.text import numbered_lines

#: From narrow to wide.
TYPES = ("integer", "decimal", "text")
NO_VALUES = ("", "-", "x")


def file_column_types(files: DataFrame, header_line: int = 1) -> DataFrame:
    """Per file (``layout``, ``file_path``, ``body``) and column: its widest type, values and text values.

    ``widest`` is a position in ``TYPES``, NULL for a column without values. Cells are combined where they
    are read, so a file sends one row per column and task.
    """
    keep = ["layout", "file_path"]
    lines = numbered_lines(files, "body", keep, header_line=header_line)
    # The header line stands for its columns, so that a file without data has them as well.
    cells = sql.project(
        lines,
        [*keep, f"CASE WHEN line_no > {header_line} THEN split(line, ';', -1) ELSE array() END AS v", "posexplode(header) AS (at, column_name)"],
        where=f"line_no >= {header_line}",
    )
    values = sql.project(cells, [*keep, "column_name", f"{sql.strip('try_element_at(v, at + 1)')} AS value"])
    whole = "regexp_extract(value, '^(-?(?:0|[1-9][0-9]*))(?:[.,][0-9]+)?$', 1)"
    wide = f"CASE WHEN try_cast({whole} AS BIGINT) IS NULL THEN 2 WHEN value RLIKE '[.,]' THEN 1 ELSE 0 END"
    blank = ", ".join(map(sql.lit, NO_VALUES))
    typed = sql.project(values, [*keep, "column_name", f"CASE WHEN value NOT IN ({blank}) THEN {wide} END AS type"])
    return typed.groupBy(*keep, "column_name").agg(
        F.max("type").alias("widest"), F.count("type").alias("n_values"), F.count_if(F.col("type") == TYPES.index("text")).alias("n_text")
    )


def landed_column_types(per_file: DataFrame) -> DataFrame:
    """The type that fits each column of a layout, and the types that single files would have by themselves."""
    name = F.element_at(F.array(*map(F.lit, TYPES)), F.col("widest") + 1)
    types = F.transform(F.array_sort(F.collect_set("widest")), lambda x: F.element_at(F.array(*map(F.lit, TYPES)), x + 1))
    return per_file.groupBy("layout", "column_name").agg(
        F.max_by(name, "widest").alias("column_type"),
        types.alias("file_types"),
        F.count("*").alias("n_files"),
        F.sum("n_values").alias("n_values"),
        F.sum("n_text").alias("n_text"),
    )


def run_landed_column_types(spark: SparkSession, tables_root: str) -> DataFrame:
    """Types of all columns of election sheets and turnout files, files that landed again included."""
    session.prepare(spark)
    sheets = read_table(spark, tables_root, "constituency_sheets").withColumn("layout", F.lit("sheet"))
    per_file = file_column_types(sheets, SHEET_TITLE_LINES + 1)
    for name in ("turnout_files", "turnout_exports"):
        per_file = per_file.union(file_column_types(read_table(spark, tables_root, name)))
    return landed_column_types(per_file)
