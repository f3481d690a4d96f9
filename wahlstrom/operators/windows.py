"""Window operators over ordered groups.

An unpartitioned window runs in a single task. The series operators here
accept ``by`` columns and are only used unpartitioned on already aggregated,
small series (one row per month).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(by: Sequence[str], order: Sequence[Column]):
    return Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)


def lag_by_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], col: str, name: str) -> DataFrame:
    """Previous value of ``col`` within each group (by row, not by calendar)."""
    return df.withColumn(name, F.lag(col).over(_window(by, order)))


def lag_series(df: DataFrame, order: Sequence[Column], cols: Sequence[str], suffix: str = "_prev", by: Sequence[str] = ()) -> DataFrame:
    """Previous value of several measures in one series."""
    w = _window(by, order)
    return df.withColumns({f"{c}{suffix}": F.lag(c).over(w) for c in cols})


def rank_by_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Rank with ties sharing a rank and leaving gaps (30, 30, 20 give 1, 1, 3)."""
    return df.withColumn(name, F.rank().over(_window(by, order)))


def moving_average(df: DataFrame, order: Sequence[Column], cols: Sequence[str], n: int = 3, by: Sequence[str] = (), suffix: str = "_avg") -> DataFrame:
    """Trailing mean over this row and the ``n - 1`` rows before it; the first frames are shorter."""
    w = _window(by, order).rowsBetween(1 - n, 0)
    return df.withColumns({f"{c}{suffix}": F.avg(c).over(w) for c in cols})
