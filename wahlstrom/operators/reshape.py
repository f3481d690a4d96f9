"""Reshaping operators: explode nested arrays, unpivot wide sheets, pivot long rows.

Wide-to-long steps are expressed as a single generator (``inline`` of an
array of structs), so the source is scanned once whatever the number of
column families, instead of one scan per union branch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wahlstrom.operators.relational import rcol


def explode_child_table(df: DataFrame, key: Column, array_col: str, fields: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Child table of an array of structs, carrying the parent key.

    ``fields`` maps output name to the struct field name. NULL or empty
    arrays give no rows; repeated elements stay.
    """
    exploded = df.select(key.alias("__key"), *keep, F.explode(F.col(array_col)).alias("__child"))
    return exploded.select(
        F.col("__key"),
        *[F.col("__child").getField(f).alias(n) for n, f in fields.items()],
        *keep,
    )


def unpivot_mapped(
    df: DataFrame,
    ids: Sequence[str],
    families: Mapping[str, str],
    codes: Sequence[int],
    value_name: str = "value",
    family_name: str = "family",
    code_name: str = "code",
) -> DataFrame:
    """Coded columns (``D1``, ``F1``, ...) to rows of (family label, code, raw value).

    ``families`` maps a column prefix to the label written in ``family_name``.
    Codes whose column is absent are skipped. NULL values are kept.
    """
    entries = []
    for prefix, label in families.items():
        for code in codes:
            name = f"{prefix}{code}"
            if name in df.columns:
                entries.append(
                    F.struct(
                        F.lit(label).alias(family_name),
                        F.lit(code).alias(code_name),
                        rcol(name).alias(value_name),
                    )
                )
    return df.select(*[rcol(i) for i in ids], F.inline(F.array(*entries)))


def unpivot_groups(df: DataFrame, ids: Sequence[str], prefixes: Mapping[str, str]) -> DataFrame:
    """Repeating column groups (``Partei1, Anzahl Stimmen1, Prozentzahl1``, ...) to rows.

    ``prefixes`` maps a column prefix to its output name. Groups are paired by
    their number; families of unequal length raise instead of truncating.
    """
    numbered: dict[str, dict[int, str]] = {}
    for prefix in prefixes:
        found = {}
        for c in df.columns:
            if c.startswith(prefix) and c[len(prefix):].isdigit():
                found[int(c[len(prefix):])] = c
        numbered[prefix] = found
    numbers = [set(v) for v in numbered.values()]
    if any(n != numbers[0] for n in numbers):
        raise ValueError(f"column families are uneven: {[sorted(n) for n in numbers]}")
    entries = [
        F.struct(*[rcol(numbered[p][i]).alias(out) for p, out in prefixes.items()])
        for i in sorted(numbers[0])
    ]
    return df.select(*[rcol(i) for i in ids], F.inline(F.array(*entries)))


def pivot_conditional(
    df: DataFrame, keys: Sequence[str], on: str, measures: Mapping[str, tuple[object, str]], repeated: Sequence[str] = ()
) -> DataFrame:
    """Rows to columns: ``measures`` maps output name to (value of ``on``, source column).

    Uses ``max``, because the source repeats each total on every row. ``repeated`` columns stand on
    every row of a key too, but may be blank on some; they keep a value that is not NULL.
    """
    return df.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in repeated],
        *[F.max(F.when(F.col(on) == F.lit(v), F.col(src))).alias(name) for name, (v, src) in measures.items()]
    )


def repair_column_shift(df: DataFrame, shifted: Mapping[str, str], when: Column, flag: str = "shift_repaired") -> DataFrame:
    """Take the shifted reading of some columns in rows where ``when`` holds, and flag those rows.

    ``shifted`` maps each column to the column holding its value read one
    position over. Other rows keep their own values; the shifted-reading
    columns are dropped.
    """
    cols = []
    for c in df.columns:
        if c in shifted.values():
            continue
        cols.append(F.when(when, F.col(shifted[c])).otherwise(F.col(c)).alias(c) if c in shifted else F.col(c))
    return df.select(*cols, F.coalesce(when, F.lit(False)).alias(flag))
