"""Scans of the stored input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tally.schemas import TABLES


#: Tables whose estimate columns follow the release's years.
GROWING = {"population_estimates"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    Tables in :data:`GROWING` gain columns from one release to the next and
    are read with the columns they store.

    Column pruning and filters of the calling report reach the Parquet scan.
    """
    if schema is None and name in GROWING:
        return spark.read.parquet(table_path(folder, name))
    return spark.read.schema(schema or TABLES[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]
