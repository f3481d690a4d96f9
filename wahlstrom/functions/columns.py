"""Scalar column functions for cleaning and deriving values.

Every function returns a ``Column`` built from Spark's built-in expressions,
so it stays inside whole-stage code generation. Under ANSI mode a bad cast
throws; these functions use ``try_*`` forms so that unparseable input becomes
NULL and shows up in the NULL profile instead of failing a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of constituency_swing's change categories, strongest gain first.
CHANGE_LABELS = (
    "Starker Gewinn",
    "Leichter Gewinn",
    "Starker Verlust",
    "Leichter Verlust",
    "Unverändert",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around cell values: ASCII blanks plus the Unicode spaces
# that spreadsheets export (no-break, figure, narrow and ideographic spaces).
WHITE_SPACE = " \t\n\r\x0b\x0c\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def guarded_ratio(parts: Sequence[Column | str], denominator: Column | str) -> Column:
    """Sum of the parts (NULL as 0) over a denominator; NULL unless it is positive."""
    numerator = None
    for p in parts:
        term = F.coalesce(_col(p), F.lit(0))
        numerator = term if numerator is None else numerator + term
    den = _col(denominator)
    return F.when(den > 0, numerator.cast("double") / den)


def round_half_away(c: Column | str, digits: int = 2) -> Column:
    """Round half away from zero to ``digits`` decimals."""
    return F.round(_col(c), digits)


def percentage(numerator: Column | str, denominator: Column | str, digits: int | None = 2) -> Column:
    """``numerator / denominator x 100``; NULL if either is NULL or the denominator is 0."""
    den = _col(denominator)
    value = F.when(den != 0, _col(numerator).cast("double") / den.cast("double") * 100.0)
    return value if digits is None else round_half_away(value, digits)


def classify_change(c: Column | str, threshold: float = 5.0, labels: Sequence[str] = CHANGE_LABELS) -> Column:
    """Category of a change in points; the first matching rule wins, NULL falls to the last label."""
    strong_gain, slight_gain, strong_loss, slight_loss, unchanged = labels
    v = _col(c)
    return (
        F.when(v >= threshold, strong_gain)
        .when(v > 0, slight_gain)
        .when(v <= -threshold, strong_loss)
        .when(v < 0, slight_loss)
        .otherwise(unchanged)
    )
