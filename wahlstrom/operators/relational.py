"""Generic relational operators: projection, filters, joins, aggregation, sorting, unions.

All operators take and return DataFrames and only compose built-in Spark
expressions, so Catalyst can push filters and column pruning into the scan and
keep whole-stage code generation intact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType



def quote(name: str) -> str:
    """Backtick-quote a raw column name (dots, spaces, slashes, umlauts)."""
    return "`" + name.replace("`", "``") + "`"


def rcol(name: str) -> Column:
    """Column reference for a raw name that may contain dots or spaces."""
    return F.col(quote(name))


# --- projections -----------------------------------------------------------


def conform_schema(
    df: DataFrame,
    target: StructType,
    mapping: Mapping[str, str] | None = None,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Map a feed onto a canonical schema in one ``select``.

    ``mapping`` is canonical name to source name, ``constants`` canonical name
    to a literal. Canonical columns with neither, and not present in ``df``
    under their own name, become typed NULLs. Values are cast leniently.
    """
    mapping = dict(mapping or {})
    constants = dict(constants or {})
    out = []
    for field in target.fields:
        name, dtype = field.name, field.dataType
        if name in constants:
            expr = F.lit(constants[name])
        elif name in mapping:
            expr = rcol(mapping[name])
        elif name in df.columns:
            expr = rcol(name)
        else:
            expr = F.lit(None)
        out.append(expr.try_cast(dtype).alias(name) if name not in constants else expr.cast(dtype).alias(name))
    return df.select(*out)


# --- filters ---------------------------------------------------------------


def exclude_rows(df: DataFrame, rules: Sequence[Mapping[str, object]], keep_unknown: bool = False) -> DataFrame:
    """Remove rows matching any rule; a rule is a conjunction of equalities.

    SQL's ``NOT (a = x AND b = y)`` also drops rows where the comparison is
    unknown (a NULL operand). ``keep_unknown`` keeps those rows instead.
    """
    out = df
    for rule in rules:
        match = reduce(lambda a, b: a & b, [rcol(k) == F.lit(v) for k, v in rule.items()])
        out = out.where(~F.coalesce(match, F.lit(False))) if keep_unknown else out.where(~match)
    return out


# --- joins -----------------------------------------------------------------


def inherit_parent_columns(child: DataFrame, parent: DataFrame, key: str, cols: Sequence[str], parent_key: str | None = None) -> DataFrame:
    """Replace a child's columns by its parent's; orphans get NULL.

    ``parent`` must be unique on its key. The join is a shuffle join on the
    key (adaptive execution turns it into a broadcast when the parent is
    small at run time). Children with a NULL key cannot match and are routed
    around the join, so they never pile up in the one partition NULL hashes to.
    """
    pk = parent_key or key
    p = parent.select(F.col(pk).alias("__parent_key"), *[F.col(c) for c in cols])
    types = dict(child.dtypes)
    keyed = child.where(F.col(key).isNotNull()).drop(*cols).join(p, F.col(key) == F.col("__parent_key"), "left")
    unkeyed = child.where(F.col(key).isNull()).withColumns({c: F.lit(None).cast(types[c]) for c in cols})
    return keyed.select(*child.columns).unionByName(unkeyed.select(*child.columns))


# --- aggregation -----------------------------------------------------------


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove exact duplicates (NULL equals NULL), optionally after a projection."""
    return (df.select(*cols) if cols else df).distinct()


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], id_col: str) -> DataFrame:
    """Rows whose ``id_col`` is the latest per key under ``order`` (descending), payload not shuffled.

    Only the key, order and id columns are aggregated (``max_by``); the rows
    are then picked with a semi join on the id. Large payload columns, such
    as whole landed files, stay in place unless the list of ids is too large
    to broadcast.
    """
    ranking = F.struct(*[F.col(c) for c in order])
    latest = df.groupBy(*keys).agg(F.max_by(F.col(id_col), ranking).alias(id_col))
    return df.join(latest.select(id_col), id_col, "left_semi")


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order_by``.

    ``order_by`` should be a total order so the survivor is deterministic.
    Rows are shuffled once by key; a hot key stays in one task but the
    window keeps only a running row number, so memory does not grow with it.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


# --- sorting ---------------------------------------------------------------


def top_k(df: DataFrame, order: Sequence[Column], k: int, pos: str | None = None) -> DataFrame:
    """Global top ``k`` rows under a total order; optionally number them 1..k.

    The limit is the feature here (a top-k report). Spark plans it as a
    per-partition top-k followed by one merge of at most ``k`` rows per task.
    """
    top = df.orderBy(*order).limit(k)
    if pos is None:
        return top
    w = Window.orderBy(*order)
    return top.withColumn(pos, F.row_number().over(w))


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, pos: str = "rn") -> DataFrame:
    """At most ``n`` rows per group, numbered from 1 under ``order``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= n)


# --- unions ----------------------------------------------------------------


def union_by_name(dfs: Sequence[DataFrame], allow_missing: bool = False) -> DataFrame:
    """N-way ``UNION ALL`` matched by column name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), dfs)
