"""Repeatable sampling, stratified splits and surrogate keys.

Membership is decided by a hash of the seed and the row key, never by
``rand()``, whose values change with partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.columns import keyed_uniform
from tally.operators.ordering import consecutive_positions
from tally.session import shuffle_partitions, stored_rows, work_root

#: Bins of a split's keyed uniform values; sorting is left to the rows of one bin per class.
BINS = 1 << 16


def bernoulli_sample(df: DataFrame, keys: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision depends only on the seed and the key values, so the same
    input gives the same sample however it is split or ordered.
    """
    return df.where(keyed_uniform(seed, *keys) < F.lit(float(fraction)))


def quotas_of_counts(counts: DataFrame, label: str, test_size: float) -> DataFrame:
    """Test rows per class from class sizes ``__n``: ``ceil(test_size * n)`` shared out by class size.

    Each class gets the floor or the ceiling of its proportional share; the
    remaining rows go to the classes with the largest remainders (largest
    remainder method, exact for any sizes that fit a long). One row per class
    with ``__n`` and ``__quota``.
    """
    everything = Window.partitionBy()
    n = F.sum("__n").over(everything)
    total = F.ceil(F.lit(Decimal(str(test_size))) * n.cast("decimal(19,0)")).cast("long")
    wide = lambda c: c.cast("decimal(19,0)")
    shares = counts.select(
        label,
        "__n",
        (wide(total) * wide(F.col("__n"))).alias("__num"),
        n.alias("__total_n"),
        total.alias("__test"),
    )
    shares = shares.select(
        "*",
        F.expr("__num div __total_n").cast("long").alias("__base"),
        F.pmod(F.col("__num"), F.col("__total_n").cast("decimal(38,0)")).alias("__rem"),
    )
    deficit = F.col("__test") - F.sum("__base").over(everything)
    order = Window.orderBy(F.col("__rem").desc(), F.col(label).asc())
    return shares.select(
        label,
        "__n",
        (F.col("__base") + F.when(F.row_number().over(order) <= deficit, 1).otherwise(0)).alias("__quota"),
    )


def stratified_split(
    df: DataFrame, label: str, key: str, test_size: float = 0.25, seed: int = 1337,
    split: str = "split",
) -> DataFrame:
    """Add ``split`` = ``'test'`` or ``'train'``, keeping class proportions exactly.

    Rows are ordered within their class by a keyed uniform value (ties by
    ``key``) and the first quota of each class is the test set. The values are
    counted in :data:`BINS` equal bins: a class's quota ends within one of them,
    and only that bin's rows have to be sorted.
    """
    work_root(df.sparkSession)
    uniform = keyed_uniform(seed, key)
    # Stored, so that every pass sees the same rows and the input isn't recomputed.
    rows = stored_rows(df.withColumn("__bin", F.floor(uniform * BINS).cast("int")), "split")
    counts = rows.groupBy(label, "__bin").agg(F.count(F.lit(1)).alias("__in_bin"))
    quotas = quotas_of_counts(counts.groupBy(label).agg(F.sum("__in_bin").alias("__n")), label, test_size)
    up_to = F.sum("__in_bin").over(Window.partitionBy(label).orderBy("__bin"))
    missing = F.col("__quota") - F.col("__up_to") + F.col("__in_bin")
    last = (
        counts.withColumn("__up_to", up_to).join(F.broadcast(quotas.select(label, "__quota")), label)
        .where(F.col("__up_to") >= F.col("__quota"))
        .groupBy(label).agg(F.min(F.struct("__bin", missing.alias("missing"))).alias("__last"))
        .checkpoint()
    )
    placed = rows.join(F.broadcast(last), label)
    chosen = lambda in_test: [*df.columns, F.when(in_test, "test").otherwise("train").alias(split)]

    shared = placed.where(F.col("__bin") == F.col("__last.__bin")).withColumn("__u", uniform)
    ordered = consecutive_positions(
        shared, [F.col(label), F.col("__u"), F.col(key)], "__seq", shuffle_partitions(df.sparkSession)
    )
    first = ordered.groupBy(label).agg(F.min("__seq").alias("__first"))
    in_test = F.col("__seq") - F.col("__first") < F.col("__last.missing")
    shared = ordered.join(F.broadcast(first), label).select(*chosen(in_test)).checkpoint()
    whole = placed.where(F.col("__bin") != F.col("__last.__bin"))
    return whole.select(*chosen(F.col("__bin") < F.col("__last.__bin"))).union(shared)


def surrogate_key(
    df: DataFrame, order_by: Sequence[str], out: str = "seq"
) -> DataFrame:
    """Consecutive ids 1..n over the whole table in ``order_by`` order (a unique key)."""
    return consecutive_positions(df, list(order_by), out=out)
