"""Streaming building blocks: file sources and restart-safe keyed tables.

Micro-batch sinks here write each batch into its own ``batch=<id>`` folder
with overwrite. When a query restarts, Spark replays the last unfinished
batch with the same id and data, so the replay replaces its own earlier
partial output and nothing is counted twice.

* :class:`UpsertTable` stores the changed rows of a keyed table per batch
  (the update-mode output of a streaming aggregation); readers see the
  newest row of each key.
* :class:`DeltaTable` stores additive contributions per batch; readers see
  their per-key sums.
* :class:`BatchRows` stores plain rows per batch; readers see all of them.

Both keyed tables merge their batches into snapshots from time to time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tally.session import finished_folders, path_exists, remove_folder

BATCH, UP_TO = "batch", "up_to"
#: Batches between two snapshots of a keyed table.
COMPACT_EVERY = 10


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1
) -> DataFrame:
    """A stream of Parquet files arriving under ``path`` (glob patterns allowed).

    Files are taken in arrival (modification-time) order, ``files_per_batch``
    per micro-batch.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def run_until_caught_up(
    df: DataFrame,
    checkpoint: str,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    path: str | None = None,
    partition_by: Sequence[str] = (),
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop.

    With ``foreach_batch`` each micro-batch goes to that function; otherwise
    rows are appended to a Parquet file sink at ``path`` (exactly once,
    through the sink's own commit log).
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


class _BatchFolders:
    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema = path.rstrip("/"), schema
        self.stored = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def read_all(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, self.path):  # no batch has been written yet
            return spark.createDataFrame([], self.stored)
        return spark.read.schema(self.stored).parquet(self.path)


class _KeyedTable(_BatchFolders):
    """Batches of changes, merged into a snapshot of the whole table from time to time.

    After every :data:`COMPACT_EVERY` batches, the last snapshot and the
    batches since then are merged into a new one. Readers take the last
    finished snapshot and the batches after it, so the files that they read
    don't pile up. A replayed batch rewrites its own folder and, if one is
    due, its own snapshot, from the same earlier data. Snapshots of this run
    that two newer ones have replaced are removed.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType):
        super().__init__(f"{path.rstrip('/')}/changes", schema)
        self.snapshots = f"{path.rstrip('/')}/snapshots"
        self.keys = list(keys)
        self.values = [c for c in schema.fieldNames() if c not in self.keys]
        self.made: list[str] = []

    def merged(self, rows: DataFrame) -> DataFrame:
        """One row per key with all stored columns."""
        raise NotImplementedError

    def rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The last snapshot and the changes after it, from batches below ``before`` if given."""
        known = lambda path, prefix: {
            int(n): f for n, f in finished_folders(spark, path, prefix).items() if before is None or int(n) < before
        }
        snapshots, changes = known(self.snapshots, UP_TO), known(self.path, BATCH)
        last = max(snapshots, default=-1)
        new = [folder for n, folder in sorted(changes.items()) if n > last]
        out = spark.read.schema(self.stored).parquet(snapshots[last]) if snapshots else spark.createDataFrame([], self.stored)
        if new:
            out = out.union(spark.read.schema(self.stored).option("basePath", self.path).parquet(*new))
        return out

    def put(self, batch: DataFrame, batch_id: int) -> None:
        self.write(batch, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            spark = batch.sparkSession
            # The snapshot that a replayed batch has left is no input of its successor.
            earlier = self.rows(spark, before=batch_id)
            own = spark.read.schema(self.stored).option("basePath", self.path).parquet(f"{self.path}/{BATCH}={batch_id}")
            target = f"{self.snapshots}/{UP_TO}={batch_id}"
            self.merged(earlier.union(own)).select(*self.stored.fieldNames()).write.mode("overwrite").parquet(target)
            self.made.append(target)
            while len(self.made) > 2:
                remove_folder(spark, self.made.pop(0))

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per key."""
        return self.merged(self.rows(spark)).select(*self.schema.fieldNames())


class UpsertTable(_KeyedTable):
    """A keyed table kept current by per-batch upserts of changed rows; the newest row of a key counts."""

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        self.put(batch, batch_id)

    def merged(self, rows: DataFrame) -> DataFrame:
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*self.values, BATCH), F.col(BATCH)).alias("__v"))
        return newest.select(*self.keys, "__v.*")


class DeltaTable(_KeyedTable):
    """A keyed table of sums, fed with additive per-batch contributions (null when all are null)."""

    def add(self, batch: DataFrame, batch_id: int) -> None:
        self.put(batch, batch_id)

    def merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.values], F.max(BATCH).alias(BATCH))


class BatchRows(_BatchFolders):
    """Rows appended per batch, each batch replacing its own earlier output."""

    def append(self, batch: DataFrame, batch_id: int) -> None:
        self.write(batch, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_all(spark).select(*self.schema.fieldNames())
