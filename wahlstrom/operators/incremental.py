"""Operators for incremental pulls: which rows a poll at a given time should fetch.

``as_of`` replaces the wall clock, so a run can be replayed for any moment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookback_filter(df: DataFrame, ts: str, as_of: dt.datetime, minutes: int = 35) -> DataFrame:
    """Rows whose ``ts`` lies at or after ``as_of`` minus the look-back (and not after ``as_of``)."""
    now = F.lit(as_of).cast("timestamp")
    since = now - F.make_dt_interval(mins=F.lit(minutes))
    return df.where((F.col(ts) >= since) & (F.col(ts) <= now))


def bootstrap_or_increment(
    df: DataFrame,
    landed: DataFrame,
    landed_ts: str,
    ts: str,
    as_of: dt.datetime,
    n: int = 50,
    minutes: int = 35,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """The ``n`` newest rows when nothing has landed before ``as_of``, otherwise the look-back.

    The branch is decided by one existence check on ``landed``; the top-n
    branch is a top-k report (the limit is the feature).
    """
    now = F.lit(as_of).cast("timestamp")
    if landed.where(F.col(landed_ts) < now).select(landed_ts).isEmpty():
        upto = df.where(F.col(ts) <= now)
        return upto.orderBy(F.col(ts).desc(), *[F.col(c).asc() for c in tie_break]).limit(n)
    return lookback_filter(df, ts, as_of, minutes)
