"""Delimited-file scans and the first-available-source fallback."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options that keep values byte for byte: quotes are escaped by doubling
# them and surrounding whitespace is kept.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV files with a header row, with a declared schema or inferred types."""
    reader = spark.read.options(**CSV_OPTIONS, multiLine="true")  # quoted values may hold line breaks
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def csv_text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with the columns that their header row names, all as unchanged text.

    Leading zeros, outer spaces, quotes and line breaks survive; empty cells are null.
    """
    return spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path)


def first_available_scan(
    spark: SparkSession,
    paths: Sequence[str],
    reader: Callable[[SparkSession, str], DataFrame] | None = None,
) -> DataFrame:
    """Load the first source in ``paths`` that can be read; raise the last error if none can.

    ``reader`` defaults to CSV for paths that end in ``.csv`` and to Parquet
    for others. One row is read from each source tried, so a missing or
    damaged one fails here rather than later.
    """
    if not paths:
        raise ValueError("no source paths given")
    read = reader or (lambda s, p: csv_scan(s, p) if p.lower().endswith(".csv") else s.read.parquet(p))
    last: Exception | None = None
    for path in paths:
        try:
            df = read(spark, path)
            df.head(1)
            return df
        except Exception as err:  # each failure moves on to the next source
            last = err
    assert last is not None
    raise last
