"""Short codes for vectors, with codebooks searched along sorted neighbour lists.

A vector of whole numbers is cut into parts, and each part is replaced by the
nearest entry of its position's codebook. Every entry has a list of all
entries, nearest first. A search walks along the list of the best entry so far
and jumps to another list as soon as that list's entry is nearer. Entries seen
before are skipped. An entry further from the present one than twice the
present distance can't be nearer, so the walk stops there, and the result is
exact.

Codebooks have a fixed size, so the driver holds only them. Their entries move
to the mean of their parts in each round, from sums that the tasks make.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.staging import Stage

#: A search starts at the nearest of every so many entries, and looks at so many neighbours at a time.
APART, STEP = 16, 16
#: Vectors searched at once.
ROWS = 4096


class Codebook:
    """The entries for one part of the vectors, with every entry's sorted neighbours."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        gaps = np.array([((entries - e) ** 2).sum(1) for e in entries]).reshape(len(entries), len(entries))
        self.near = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.near, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part (the first one on ties) and its squared distance."""
        n = len(self.entries)
        starts = np.arange(0, n, APART)
        # One number orders entries by distance, then by place.
        ranks = np.stack([((parts - self.entries[s]) ** 2).sum(1) * n + s for s in starts], axis=1)
        best = ranks.min(1)
        visited = np.zeros((len(parts), n), bool)
        visited[:, starts] = True
        walking, at = np.arange(len(parts)), np.zeros(len(parts), np.int64)
        while len(walking):
            now = best[walking]
            entry = (now % n)[:, None]
            places = at[walking][:, None] + np.arange(STEP)
            inside = places < n
            places = np.minimum(places, n - 1)
            inside &= self.gaps[entry, places] <= 4 * (now // n)[:, None]
            ahead = inside[:, -1]
            found = self.near[entry, places]
            new = inside & ~visited[walking[:, None], found]
            row, column = np.nonzero(new)
            seen = found[row, column]
            visited[walking[row], seen] = True
            rank = np.full(new.shape, np.iinfo(np.int64).max)
            rank[row, column] = ((parts[walking[row]] - self.entries[seen]) ** 2).sum(1) * n + seen
            least = rank.min(1)
            nearer = least < now
            best[walking[nearer]] = least[nearer]
            at[walking] = np.where(nearer, 0, at[walking] + STEP)
            walking = walking[nearer | ahead]
        return best % n, best // n


def cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.array_split(vectors, parts, axis=1)


def assign(books: list[Codebook], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all vectors, one column per part, and their summed squared distances."""
    found = [[book.nearest(p[i : i + ROWS]) for i in range(0, len(p), ROWS)] for book, p in zip(books, cut(vectors, len(books)), strict=True)]
    codes = np.stack([np.concatenate([c for c, _ in f]) for f in found], axis=1)
    return codes, sum(np.concatenate([d for _, d in f]) for f in found)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def means(vectors: DataFrame, books: list[Codebook], width: int) -> list[np.ndarray]:
    """New entries: the mean of each entry's parts, rounded down; unused entries stay."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)
    widest = max(b.entries.shape[1] for b in books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        sums = [np.zeros(b.entries.shape, np.int64) for b in books]
        uses = [np.zeros(len(b.entries), np.int64) for b in books]
        for batch in batches:
            rows = matrix(batch.column(0), width)
            codes, _ = assign(books, rows)
            for i, part in enumerate(cut(rows, len(books))):
                order = np.argsort(codes[:, i], kind="stable")
                used, first, n = np.unique(codes[order, i], return_index=True, return_counts=True)
                if len(used):
                    sums[i][used] += np.add.reduceat(part[order], first, axis=0)
                    uses[i][used] += n
        for i, (total, n) in enumerate(zip(sums, uses, strict=True)):
            used = np.flatnonzero(n)
            padded = np.pad(total[used], ((0, 0), (0, widest - total.shape[1])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), i, np.int32)), pa.array(used.astype(np.int32)), pa.array(n[used]),
                 *[pa.array(c) for c in padded.T]],
                names=["part", "entry", "n", *totals])

    totals = [f"t{i}" for i in range(widest)]
    schema = "part int, entry int, n long, " + ", ".join(f"{t} long" for t in totals)
    summed = vectors.select("__whole").mapInArrow(run, schema).groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *totals)])
    entries = [b.entries.copy() for b in books]
    for row in summed.collect():  # at most one row per entry
        size = entries[row.part].shape[1]
        entries[row.part][row.entry] = np.array(row[3 : 3 + size], np.int64) // row.n
    shared.unpersist()
    return entries


def compress(
    rows: DataFrame, vector: str = "vector", key: str = "vec_id", parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, list[np.ndarray]]:
    """Add ``code``, a byte per part, and ``error``, the squared distance between vector and code.

    ``vector`` holds arrays of whole numbers. The codebooks start as the parts
    of the ``entries`` (at most 256) vectors with the smallest ``key`` and move
    ``rounds`` times. Returns the coded rows and the codebooks, one array per
    part.

    Defined cases: rows with a null vector or a null component are left out,
    and so are vectors of another length than most; parts differ in length by
    one at most if they can't be equal; rows without a key come last in the
    choice of first entries; repeated rows count as often as they occur; with
    fewer rows than ``entries``, codebooks are smaller; an empty table gives no
    rows and empty codebooks. Components stay below 2**24 in size, so that
    squared distances fit into a long. Input columns named ``code`` or
    ``error`` are replaced.
    """
    spark = rows.sparkSession
    stage = Stage(spark, "vector_codes")
    whole = F.when(F.forall(vector, lambda x: x.isNotNull()), F.col(vector).cast("array<long>"))
    kept = rows.withColumn("__whole", whole).drop("code", "error").where("__whole is not null")
    kept = stage.save(kept, "vectors")
    lengths = kept.groupBy(F.size("__whole").alias("width")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    kept = kept.where(F.size("__whole") == width)
    first = kept.orderBy(F.col(key).asc_nulls_last(), "__whole").limit(entries).select("__whole").collect()
    books = cut(np.array([r[0] for r in first], np.int64).reshape(len(first), width), parts)
    if first:
        for _ in range(rounds):
            books = means(kept, [Codebook(b) for b in books], width)
    shared = spark.sparkContext.broadcast([Codebook(b) for b in books])
    names = [c for c in kept.columns if c != "__whole"]
    schema = T.StructType([*kept.select(names).schema.fields, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = assign(shared.value, matrix(batch.column(batch.schema.get_field_index("__whole")), width))
            coded = [bytes(c) for c in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(names).columns, pa.array(coded, pa.binary()), pa.array(errors, pa.int64())], names=schema.names)

    return kept.mapInArrow(run, schema), books
