"""Exact top-k search by inner product over an impact-ordered index.

Vectors have whole-number components. Within a block of rows, every component
is stored as its distance from the block's smallest value in that dimension,
split into powers of two. A posting segment holds the rows and dimensions that
have a given power; segments are processed from the greatest impact down, for
a block of queries at once. After each segment, what the remaining ones can
still add is known exactly. A query stops when that proves all but a few rows
out of its best k; those few are scored exactly.

Queries and rows meet in blocks, so no task holds more than one block of
either, and each query leaves k rows per block.

Defined cases: vectors that are null or hold null or non-finite components
take no part; only vectors of equal length are compared; ties go to the
smaller id; rows with the query's id are not its candidates; repeated rows
are candidates of their own; queries with the same id are one query, the one
with the smallest vector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries that one task compares at a time.
ROWS, QUERIES = 4096, 512
#: A query is rescored once at most this many times k rows may still belong to its best.
FEW = 8


def quantised(vector: Column, scale: int) -> Column:
    """Whole-number components ``floor(scale * x)``; null for vectors that take no part."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


class ImpactIndex:
    """Posting segments of one block of rows, greatest impact first."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows
        self.least = rows.min(0)
        above = rows - self.least
        self.powers = range(int(above.max(initial=0)).bit_length() - 1, -1, -1)
        self.above = above

    def best(self, queries: np.ndarray, k: int, own: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of every row that can be among the best ``k`` of each query.

        ``own`` marks the rows that are not candidates of a query.
        """
        q = queries.astype(float)
        known = np.where(own, -np.inf, (q @ self.least)[:, None])
        more, less = np.maximum(q, 0).sum(1), np.minimum(q, 0).sum(1)
        waiting, members = np.arange(len(q)), [np.flatnonzero(~o) for o in own]
        if known.shape[1] <= k:
            waiting = waiting[:0]
        for power in self.powers:
            if not len(waiting):
                break
            segment = (self.above >> power & 1).astype(float)
            known[waiting] += (1 << power) * (q[waiting] @ segment.T)
            rest = (1 << power) - 1
            now = known[waiting]
            kth = -np.partition(-now, k - 1, axis=1)[:, k - 1]
            possible = now + (rest * more[waiting])[:, None] >= (kth + rest * less[waiting])[:, None]
            possible &= np.isfinite(now)
            done = (possible.sum(1) <= FEW * k) | (power == 0)
            for i in np.flatnonzero(done):
                members[waiting[i]] = np.flatnonzero(possible[i])
            waiting = waiting[~done]
        return [(at, self.rows[at] @ queries[i]) for i, at in enumerate(members)]


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Both tables have ``key`` and the whole-number ``vector``. Returns
    ``query_id``, ``rank`` from 1, ``key`` and ``score``.
    """

    def usable(df: DataFrame) -> DataFrame:
        return df.select(df[key].cast("long").alias("id"), df[vector].alias("v")).where("v is not null").withColumn(
            "size", F.size("v")
        )

    rows = usable(vectors)
    asked = usable(queries).groupBy("id").agg(F.min("v").alias("v")).withColumn("size", F.size("v"))
    blocks, groups = -(-rows.count() // ROWS) or 1, -(-asked.count() // QUERIES) or 1
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    rows = rows.withColumn("block", part(blocks)).withColumn("group", spread(groups))
    asked = asked.withColumn("group", part(groups)).withColumn("block", spread(blocks))

    def search(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "id", "score"]
        if not len(found) or not len(wanted):
            return pd.DataFrame(columns=names).astype("int64")
        ids, asking = found["id"].to_numpy(), wanted["id"].to_numpy()
        index = ImpactIndex(np.stack(found["v"].to_numpy()).astype(np.int64))
        own = asking[:, None] == ids[None, :]
        out = []
        for query, (at, scores) in zip(asking, index.best(np.stack(wanted["v"].to_numpy()).astype(np.int64), k, own)):
            order = np.lexsort((ids[at], -scores))[:k]
            out.append(pd.DataFrame({"query_id": query, "id": ids[at][order], "score": scores[order]}))
        return pd.concat(out)[names].astype("int64")

    keys = ["block", "group", "size"]
    near = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score"
    )
