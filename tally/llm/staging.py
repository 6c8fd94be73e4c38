"""Intermediate tables in the shared work folder.

Writing a table and reading it back cuts lineage with data that every
executor can reach, so a lost executor costs a re-read instead of a
recomputation of everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.session import run_folder


class Stage:
    """Parquet tables of one operator run, below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = run_folder(spark, "llm", name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the stored table."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run saved and no longer reads."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        for name in names:
            path = hadoop.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
