"""Column expressions shared by the reports.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Java regular expressions in Unicode mode: \s then matches every Unicode
# white-space character, including tabs, newlines and the no-break space.
_ANY_SPACE = r"(?U)\s"
_SPACE_RUN = r"(?U)\s+"
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A plain decimal number: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all_space(c: ColumnLike) -> Column:
    """Remove every white-space character, wherever it is."""
    return F.regexp_replace(col(c), _ANY_SPACE, "")


def trim_space(c: ColumnLike) -> Column:
    """Trim Unicode white space at both ends (``trim`` only removes blanks)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def collapse_space(c: ColumnLike) -> Column:
    """Reduce inner white-space runs to one blank and trim both ends."""
    return trim_space(F.regexp_replace(col(c), _SPACE_RUN, " "))


def normalize_label(c: ColumnLike) -> Column:
    """Lower-cased text with all white space removed, for matching labels."""
    return F.lower(strip_all_space(c))


def is_blank(c: ColumnLike) -> Column:
    """True for null or white-space-only text."""
    return col(c).isNull() | (trim_space(c) == "")


def parse_number(c: ColumnLike) -> Column:
    """Text to double when, trimmed, it is a plain decimal number; else null.

    Thousands separators, words and dashes give null rather than an error.
    """
    t = trim_space(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def month_key(date: ColumnLike) -> Column:
    """A date as ``YYYY-MM`` text."""
    return F.date_format(col(date), "yyyy-MM")


def month_number(date: ColumnLike) -> Column:
    """``year * 12 + month``; differences count calendar months."""
    d = col(date)
    return F.year(d) * 12 + F.month(d)


def clip(c: ColumnLike, lo: float, hi: float) -> Column:
    """Cap to ``[lo, hi]``; null stays null."""
    x = col(c)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def bin_right_closed(
    c: ColumnLike, edges: Sequence[float], labels: Sequence[str], closed: str = "right"
) -> Column:
    """Label the interval ``(edges[i], edges[i+1]]`` with ``labels[i]``.

    With ``closed="left"`` the intervals are ``[edges[i], edges[i+1])``.
    Values outside every interval, and nulls, get null.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per interval")
    x = col(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > lo) & (x <= hi) if closed == "right" else (x >= lo) & (x < hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def threshold_score(c: ColumnLike, cuts: Sequence[float], higher_is_better: bool) -> Column:
    """Score ``len(cuts) + 1`` down to 1 on the first threshold met.

    ``cuts`` are checked in order; the first gives the top score. Higher is
    better means ``value >= cut``; otherwise ``value <= cut``. Null scores 1.
    """
    x = col(c)
    top = len(cuts) + 1
    out = None
    for i, cut in enumerate(cuts):
        cond = x >= cut if higher_is_better else x <= cut
        out = F.when(cond, top - i) if out is None else out.when(cond, top - i)
    return out.otherwise(1)


def map_values(c: ColumnLike, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Dictionary lookup as a simple ``CASE``; unmatched values get ``default``."""
    x = col(c)
    out = None
    for k, v in mapping.items():
        out = F.when(x == k, F.lit(v)) if out is None else out.when(x == k, F.lit(v))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def keyed_uniform(seed: int, *keys: ColumnLike) -> Column:
    """A repeatable uniform value in ``[0, 1)`` from a seed and row keys.

    The first 52 bits of the MD5 digest of ``seed|key...`` divided by 2**52.
    It depends only on the values, never on partitioning or row order.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[col(k).cast("string") for k in keys])
    bits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return bits / F.lit(float(2**52))


def exact_sum(c: ColumnLike) -> Column:
    """Sum of doubles carried out in decimal, then returned as a double.

    Each value enters as its shortest decimal text, so the total does not
    depend on the order in which tasks add it up; reports that round money
    use it so the rounding is repeatable.
    """
    return F.sum(col(c).cast("decimal(38,18)")).cast("double")


def exact_mean_rounded(c: ColumnLike, digits: int) -> Column:
    """Mean of doubles computed in decimal and rounded half away from zero."""
    return F.round(F.avg(col(c).cast("decimal(38,18)")), digits).cast("double")
