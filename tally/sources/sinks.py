"""Result sinks: replaced tables, appended rows, CSV exports and clustered layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tally.session import finished_folders
from tally.sources.files import CSV_OPTIONS

#: Rows that were appended once lie in folders named by this and their run.
RUN = "run"


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Replace the Parquet table at ``path`` with ``df`` and return its row count.

    The count is read back from the written files, so it describes what is
    stored, not a second evaluation of the plan.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``."""
    df.write.mode("append").parquet(path)


def append_once(df: DataFrame, path: str, run: str) -> bool:
    """Add ``df`` to the table at ``path`` as the rows of ``run``, unless that run is stored already.

    What a run left that broke off doesn't count: readers skip it
    (:func:`appended`), and the next attempt replaces it. Returns whether rows
    were added.
    """
    if run in finished_folders(df.sparkSession, path, RUN):
        return False
    df.write.mode("overwrite").parquet(f"{path}/{RUN}={run}")
    return True


def appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all finished runs of :func:`append_once`."""
    folders = finished_folders(spark, path, RUN).values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def csv_sink(df: DataFrame, path: str) -> None:
    """Replace a CSV export at ``path``: a folder of part files, each with a header row."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def clustered_write(
    df: DataFrame, table: str, path: str, keys: Sequence[str], buckets: int,
    sort_by: Sequence[str] = (),
) -> None:
    """Store ``df`` bucketed (and sorted) by its join keys as an external table.

    Later joins and aggregations on ``keys`` between tables bucketed the same
    way read co-located buckets and skip the shuffle. Rows are dealt out like
    the buckets first, so that each bucket is one file.
    """
    writer = df.repartition(buckets, *keys).write.mode("overwrite").format("parquet").option("path", path)
    writer = writer.bucketBy(buckets, *keys)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(table)
