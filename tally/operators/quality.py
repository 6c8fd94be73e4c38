"""Data-quality audits that report violations instead of rejecting rows.

Each audit is one aggregation pass (plus an anti join for parent links);
results are small tables of ``(rule, count)`` that a job can store or check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_profile(df: DataFrame, name_col: str = "column_name", count_col: str = "missing") -> DataFrame:
    """Missing values per column: nulls, and NaN for floating-point columns."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f.name))
    wide = df.agg(*aggs)
    return wide.unpivot([], [f.name for f in df.schema.fields], name_col, count_col).select(
        name_col, F.col(count_col).cast("long").alias(count_col)
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts, one row per named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("long"),
            F.lit(len(df.columns)).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by more than one row, plus the null key if present.

    ``(table_name, key_value, row_count)``; clean keys give no rows.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
        F.lit(table).alias("table_name"),
        F.col(key).alias("key_value"),
        F.col("row_count").cast("long"),
    )


def audit_row_rules(df: DataFrame, table: str, violations: Mapping[str, Column]) -> DataFrame:
    """Rows breaking each rule; ``violations`` maps a rule name to "row breaks it".

    A rule whose test is null (unknown) counts as passed, like a SQL ``CHECK``.
    """
    wide = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, cond in enumerate(violations.values())])
    names = list(violations)
    stacked = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").alias("violations")) for i, n in enumerate(names)])
        ).alias("r")
    )
    return stacked.select(
        F.lit(table).alias("table_name"),
        F.col("r.rule").alias("rule"),
        F.col("r.violations").cast("long").alias("violations"),
    )


def not_null_rules(columns: list[str]) -> dict[str, Column]:
    return {f"not_null:{c}": F.col(c).isNull() for c in columns}


def audit_foreign_key(
    child: DataFrame, key: str, parent: DataFrame, parent_key: str, link: str
) -> DataFrame:
    """Child rows whose non-null key has no parent: ``(link, orphan_rows, orphan_keys)``.

    Child keys are first counted per value (partial aggregation absorbs hot
    keys), then anti-joined with the distinct parent keys.
    """
    per_key = (
        child.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__rows"))
    )
    parents = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    orphans = per_key.join(parents, key, "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).cast("long").alias("orphan_keys"),
    ).select(F.lit(link).alias("link"), "orphan_rows", "orphan_keys")
