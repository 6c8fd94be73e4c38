"""Connected components of an edge table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.staging import Stage


def components(edges: DataFrame, stage: Stage, name: str) -> DataFrame:
    """Map every node of ``edges`` (columns ``a`` and ``b``, longs) to the smallest node it is connected to.

    Each round points every node to the smallest among itself and its
    neighbours and rewrites the edges between these; edges inside a merged
    group vanish. Node numbers should be hashes, so that long chains shrink by
    a constant factor a round. Returns ``node`` and ``label``.
    """
    labels, turn = None, 0
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        parents = stage.save(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("label")),
            f"{name}_parents_{turn}",
        )
        if labels is None:
            labels = parents
        else:
            nxt = parents.select(F.col("node").alias("label"), F.col("label").alias("__next"))
            labels = stage.save(
                labels.join(nxt, "label", "left").select("node", F.coalesce("__next", "label").alias("label")),
                f"{name}_labels_{turn}",
            )
        left = parents.select(F.col("node").alias("a"), F.col("label").alias("__a"))
        right = parents.select(F.col("node").alias("b"), F.col("label").alias("__b"))
        moved = edges.join(left, "a").join(right, "b").where(F.col("__a") != F.col("__b"))
        edges = stage.save(
            moved.select(F.least("__a", "__b").alias("a"), F.greatest("__a", "__b").alias("b")).distinct(),
            f"{name}_edges_{turn}",
        )
        if turn:
            old = turn - 1
            stage.drop(f"{name}_edges_{old}", f"{name}_labels_{old}" if old else f"{name}_parents_0")
            stage.drop(f"{name}_parents_{turn}")
        if edges.isEmpty():
            stage.drop(f"{name}_edges_{turn}")
            return labels
        turn += 1
