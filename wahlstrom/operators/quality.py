"""Data-quality checks that return report DataFrames.

Each check is one aggregation pass with partial (map-side) aggregation, so a
heavily repeated row or key collapses before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from wahlstrom.functions import sqltext
from wahlstrom.operators.relational import rcol


def null_profile(df: DataFrame, dataset: str | None = None) -> DataFrame:
    """NULL count of every column, one row per column, with the table's row count.

    One aggregation pass; an empty array is a value, not NULL.
    """
    counts = sqltext.project(
        df,
        ["count(1) AS __rows", *[f"count_if({sqltext.ident(c)} IS NULL) AS __n{i}" for i, c in enumerate(df.columns)]],
    )
    entries = ", ".join(
        f"named_struct('column_name', {sqltext.lit(c)}, 'null_count', __n{i})" for i, c in enumerate(df.columns)
    )
    head = [f"{sqltext.lit(dataset)} AS dataset"] if dataset is not None else []
    out = sqltext.project(counts, ["__rows", f"inline(array({entries}))"])
    return sqltext.project(
        out, [*head, "column_name", "CAST(null_count AS BIGINT) AS null_count", "CAST(__rows AS BIGINT) AS row_count"]
    )


def duplicate_row_stats(df: DataFrame, dataset: str | None = None) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL, arrays element-wise) and their difference.

    Rows are counted by a digest. Only those whose digest repeats are compared in full, so single rows
    send eight bytes each.
    """
    columns = [rcol(c) for c in df.columns]
    digests = df.groupBy(F.xxhash64(*columns).alias("__digest")).agg(F.count(F.lit(1)).alias("__n"))
    repeated = digests.where("__n > 1").select("__digest")
    suspects = df.withColumn("__digest", F.xxhash64(*columns)).join(repeated, "__digest", "left_semi")
    different = suspects.groupBy("__digest", *columns).agg(F.lit(0).alias("__rows")).select("__rows", F.lit(1).alias("__distinct"))
    single = F.when(F.col("__n") == 1, 1).otherwise(0)
    stats = digests.select(F.col("__n").alias("__rows"), single.alias("__distinct")).union(different).agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("__distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))
    if dataset is not None:
        stats = stats.select(F.lit(dataset).alias("dataset"), "rows", "distinct_rows", "duplicate_rows")
    return stats


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Business keys occurring more than once (NULL is its own key value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def version_conflicts(df: DataFrame, key: str, ignore: Sequence[str], month_col: str) -> DataFrame:
    """Per repeated key: rows, distinct content versions and the sorted load months.

    Content versions compare every column except ``ignore`` exactly (NULL
    equal to NULL), via a grouped distinct rather than a text fingerprint.
    Repeated keys are found first, so rows of the others are never shuffled.
    """
    content = [c for c in df.columns if c not in ignore]
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
    keyed = df.join(repeated, key, "left_semi")
    per_version = keyed.groupBy(*[rcol(c) for c in content]).agg(
        F.count(F.lit(1)).alias("__n"), F.collect_set(month_col).alias("__months")
    )
    return (
        per_version.groupBy(key)
        .agg(
            F.sum("__n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("different_versions"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("__months")))).alias("months"),
        )
        .where(F.col("rows") > 1)
    )


def multi_valued_keys(df: DataFrame, keys: Sequence[str], attribute: str, name: str = "n_values", rows: str | None = None) -> DataFrame:
    """Keys with more than one distinct non-NULL value of an attribute."""
    aggs = [F.count_distinct(F.col(attribute)).cast("bigint").alias(name)]
    if rows:
        aggs.append(F.count(F.lit(1)).cast("bigint").alias(rows))
    return df.groupBy(*keys).agg(*aggs).where(F.col(name) > 1)


def balance_check(df: DataFrame, keys: Sequence[str], total: str, parts_by_name: Mapping[str, Sequence[str]], count_name: str = "n_rows") -> DataFrame:
    """Histogram of ``total - sum(parts)`` per named balance; NULL when any operand is NULL."""
    checks = {}
    for name, parts in parts_by_name.items():
        expr = F.col(total)
        for p in parts:
            expr = expr - F.col(p)
        checks[name] = expr.cast("bigint")
    return df.withColumns(checks).groupBy(*keys, *checks).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))


def orphan_count(df: DataFrame, cols: Sequence[str], label: str, label_name: str = "child") -> DataFrame:
    """Row count and rows with a NULL in any of ``cols`` (children without a dated parent)."""
    missing = None
    for c in cols:
        missing = F.col(c).isNull() if missing is None else (missing | F.col(c).isNull())
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(missing).cast("bigint").alias("n_orphans"),
    ).select(F.lit(label).alias(label_name), "n_rows", "n_orphans")


def quality_gate(df: DataFrame, items: str, id_field: str, count_field: str) -> DataFrame:
    """Per-row gate over an array of items (one row per landed file), without a shuffle.

    Adds ``n_rows`` (items; 0 for a NULL or empty array), ``null_ids``
    (items whose ``id_field`` is NULL), ``negative_views`` (items whose
    ``count_field`` holds an integer below 0; NULL or non-integer counts
    pass) and ``passed``. Field names may be dotted paths inside an item.
    Outside ANSI mode the size of a NULL array is -1, which counts as 0.
    """
    arr = sqltext.ident(items)
    count = f"try_cast(x.{count_field} AS BIGINT)"
    return sqltext.project(
        df,
        [
            "*",
            f"CAST(greatest(coalesce(size({arr}), 0), 0) AS BIGINT) AS n_rows",
            f"CAST(greatest(coalesce(size(filter({arr}, x -> x.{id_field} IS NULL)), 0), 0) AS BIGINT) AS null_ids",
            f"CAST(greatest(coalesce(size(filter({arr}, x -> coalesce({count} < 0, false))), 0), 0) AS BIGINT) AS negative_views",
        ],
    ).withColumn("passed", (F.col("n_rows") > 0) & (F.col("null_ids") == 0) & (F.col("negative_views") == 0))


DESCRIBE_SCHEMA = StructType(
    [
        StructField("pos", IntegerType()),
        StructField("col_name", StringType()),
        StructField("data_type", StringType()),
    ]
)


def describe_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column names and SQL type names as rows, in column order (metadata only)."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)
