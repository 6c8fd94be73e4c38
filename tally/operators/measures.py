"""Measures over groups: shares of a total, rates per capita, two-way tables.

Whole-table totals are scalar subqueries: Spark computes them once and uses
the value in the row expression, with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(
    df: DataFrame, columns: Sequence[str], suffix: str = "_share", scale: float = 1.0,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Divide each value by its column total (per group when ``partition_by`` is given).

    The total skips nulls; a zero or null total gives a null share.
    Without groups the total is a scalar subquery; with groups it is a
    window sum, meant for groups of bounded size (one workbook).
    """
    out = df
    for c in columns:
        if partition_by:
            total = F.sum(c).over(Window.partitionBy(*partition_by))
        else:
            total = df.select(F.sum(c)).scalar()
        share = F.try_divide(F.col(c), total)
        if scale != 1.0:
            share = share * F.lit(scale)
        out = out.withColumn(f"{c}{suffix}", share)
    return out


def rate_per_capita(value: Column | str, population: Column, per: float = 100000.0) -> Column:
    """``value / population * per``, in that order; a null or zero population gives null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.try_divide(v, population) * F.lit(per)


def pivot_mean(
    df: DataFrame, index: str, columns: str, value: str, levels: Sequence[str]
) -> DataFrame:
    """Two-way table of means: one row per ``index`` value, one column per level.

    The levels are given, so the schema is fixed and no discovery job runs;
    empty cells are null.
    """
    return df.groupBy(index).pivot(columns, list(levels)).agg(F.avg(value))
