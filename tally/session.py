"""Session helpers: where jobs keep durable intermediate data."""

from __future__ import annotations

import uuid
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

#: Stored bytes of the input that one partition is meant to hold; a few hundred thousand rows of a compressed table.
PARTITION_BYTES = 4 << 20


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reports that cut lineage, keep streaming state or store result tables
    write below this folder, so it must be reachable from every executor
    (for example an object-store or HDFS path on a cluster).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run of a job, below :func:`work_root`."""
    return "/".join([work_root(spark), "tally", *parts, uuid.uuid4().hex])


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a job's stored tables; reruns replace its contents."""
    return "/".join([work_root(spark), "tally", *parts])


def _listing(spark: SparkSession, path: str):
    """Hadoop statuses of the files at ``path``, or None if nothing is there; other errors are raised."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.listStatus(target) if system.exists(target) else None


def finished_folders(spark: SparkSession, path: str, prefix: str) -> dict[str, str]:
    """Folders named ``<prefix>=<value>`` below ``path`` whose writing was completed, by value."""
    found = {}
    for status in _listing(spark, path) or []:
        folder = status.getPath()
        name, _, value = folder.getName().partition("=")
        if name == prefix and path_exists(spark, f"{folder}/_SUCCESS"):
            found[value] = str(folder)
    return found


def stored_rows(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below :func:`work_root` and read back from there.

    Later steps neither recompute the rows nor read columns that they don't use.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _listing(spark, path) is not None


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has written in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def path_version(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of the files at ``path``, on any storage Spark reads."""
    files = _listing(spark, path) or []
    return "\n".join(sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in files))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle parallelism, used to size range partitioning."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` is read from; 0 if it comes from no files. Starts no job."""
    files = {tuple(unquote(f).rsplit("/", 1)) for f in df.inputFiles()}
    return sum(
        status.getLen()
        for folder in {folder for folder, _ in files}
        for status in _listing(df.sparkSession, folder) or []
        if (folder, status.getPath().getName()) in files
    )


def partitions_for(df: DataFrame) -> int:
    """Partitions for a shuffle of ``df``, so that one task's share stays the same however large its tables are.

    At least the session's shuffle parallelism.
    """
    return max(shuffle_partitions(df.sparkSession), ceil(stored_bytes(df) / PARTITION_BYTES))
