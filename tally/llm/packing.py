"""Packing pieces of documents into as few training sequences as possible.

Pieces of equal length are interchangeable. So the plan is made from the
number of pieces of each length, a table with at most ``capacity`` rows at any
scale (:mod:`tally.llm.bin_completion`). Then the pieces of each length are
numbered, and the plan says where number ``r`` of a length goes.

A length can hold a large part of all pieces. They are numbered in slices:
each slice counts its own, and starts where the slices before it end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.bin_completion import Plan, pack
from tally.llm.staging import Stage
from tally.session import shuffle_partitions

#: A length and a number within it share one long: this many bits are the number's.
NUMBER_BITS = 48


class Places:
    """Where the plan puts the pieces of each length, by their numbers from 0."""

    def __init__(self, plan: Plan) -> None:
        spans, given, sequence = [], Counter(), 0
        for filling, bins in plan:
            offset = 0
            for length, each in filling:
                spans.append((length << NUMBER_BITS | given[length], sequence, each, offset))
                given[length] += bins * each
                offset += length * each
            sequence += bins
        self.first, self.sequence, self.each, self.offset = np.array(sorted(spans), np.int64).reshape(-1, 4).T.copy()

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = length << NUMBER_BITS | number
        span = np.searchsorted(self.first, wanted, "right") - 1
        beyond = wanted - self.first[span]
        each = self.each[span]
        return self.sequence[span] + beyond // each, self.offset[span] + beyond % each * length


def pack_pieces(pieces: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the sequence of every piece and its place there.

    ``pieces`` has a whole-number column ``length``. A sequence holds at most
    ``capacity`` tokens, without gaps from offset 0. ``keys`` spread and order
    the pieces, so that a repeated run places them alike; pieces with equal or
    null keys are placed like others. Pieces with a null length, or one that
    is not from 1 to ``capacity``, get a null sequence and offset. Input
    columns named like the two new ones are replaced.
    """
    spark = pieces.sparkSession
    stage = Stage(spark, "packing")
    slices = shuffle_partitions(spark)
    kept = pieces.drop("sequence_id", "offset")
    fits = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    rows = stage.save(
        kept.withColumns({"__length": fits, "__slice": F.pmod(F.xxhash64(*keys), F.lit(slices)).cast("int")}), "pieces"
    )
    sizes = stage.save(rows.groupBy("__length", "__slice").agg(F.count(F.lit(1)).alias("n")), "sizes")
    # At most one row for each length.
    totals = sizes.where("__length is not null").groupBy("__length").agg(F.sum("n").alias("n")).collect()
    places = spark.sparkContext.broadcast(Places(pack({r["__length"]: r["n"] for r in totals}, capacity)))

    before = Window.partitionBy("__length").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__length", "__slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy("__length", "__slice").orderBy(*keys)
    numbered = rows.withColumn("__number", F.row_number().over(within) - 1).join(starts, ["__length", "__slice"], "left")

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.value.find(length.to_numpy(np.int64), number.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = numbered.where("__length is not null").withColumn(
        "__place", place("__length", F.col("__start") + F.col("__number"))
    )
    unplaced = rows.where("__length is null").select(
        *kept.columns, F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset")
    )
    return placed.select(*kept.columns, "__place.sequence_id", "__place.offset").union(unplaced)
