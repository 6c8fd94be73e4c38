"""A random forest for rows of few categorical levels and numbers.

Every column is divided into places: one for each level, or one for each range
of a number. A row is kept as its places, a few bytes, and all trees grow by one
level in each pass: tasks count the classes by leaf and place, the counts of a
tree are added up in one task, and this task chooses the tree's next splits. What
moves between tasks depends on the trees and places only, not on the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that are counted at once; what a task holds beside its counts is bounded by this.
BLOCK = 1 << 17


class Tree:
    """The places that each leaf admits (``admits[leaf, place]``) and the leaves' shares of class 1.

    A row is in the only leaf that admits all of its places.
    """

    def __init__(self, admits: np.ndarray, shares: np.ndarray):
        self.leaves, self.shares = len(admits), shares
        bits = np.packbits(admits, axis=0, bitorder="little").T
        padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))
        self.words = np.ascontiguousarray(np.ascontiguousarray(padded).view("<u8").T)

    def admits(self) -> np.ndarray:
        bits = np.unpackbits(np.ascontiguousarray(self.words.T).view(np.uint8), axis=1, bitorder="little")
        return bits[:, :self.leaves].T.astype(bool)

    def leaf(self, places: np.ndarray) -> np.ndarray:
        """The leaf of each row, from one line of places per column."""
        leaf = np.zeros(places.shape[1], np.int64)
        for number, word in enumerate(self.words):
            left = word[places[0]]
            for place in places[1:]:
                left &= word[place]
            leaf += np.where(left != 0, np.bitwise_count(left - np.uint64(1)) + np.int64(64 * number), 0)
        return leaf


class Places:
    """Where the places of every column begin, and the values at which numbers are cut."""

    def __init__(self, sizes: Sequence[int], cuts: Sequence[np.ndarray]):
        self.levels, self.cuts = len(sizes), list(cuts)
        self.starts = np.concatenate([[0], np.cumsum([*sizes, *[len(c) + 1 for c in self.cuts]])]).astype(np.int64)

    def of(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        found = [*columns[:self.levels], *map(np.searchsorted, self.cuts, columns[self.levels:])]
        return np.stack([start + place.astype(np.int64) for start, place in zip(self.starts, found)])


class ForestModel(Model):
    """Fitted trees. ``transform`` adds the vector ``probability``: the mean of the trees' shares."""

    def __init__(self, indexed: Sequence[str], numeric: Sequence[str], places: Places, trees: Sequence[Tree]):
        super().__init__()
        self.indexed, self.numeric, self.places, self.trees = list(indexed), list(numeric), places, list(trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        places, trees = self.places, self.trees

        @F.pandas_udf("double")
        def share(*columns: pd.Series) -> pd.Series:
            at = places.of([c.to_numpy() for c in columns])
            return pd.Series(sum(tree.shares[tree.leaf(at)] for tree in trees) / len(trees))

        chance = share(*[F.col(c).cast("int") for c in self.indexed], *[F.col(c).cast("double") for c in self.numeric])
        return dataset.withColumn("probability", array_to_vector(F.array(1 - chance, chance)))


class LevelsForest(Estimator):
    """Binary classification by trees that learn from a bootstrap sample of all rows each.

    Every leaf is split by the best of a few columns drawn at random, as many as
    the root of their number. The levels come from the metadata that
    ``StringIndexer`` leaves on the columns; numbers are cut into at most
    ``bins`` ranges with about equally many rows.
    """

    def __init__(self, indexed: Sequence[str], numeric: Sequence[str], label: str,
                 trees: int, depth: int, bins: int, seed: int):
        super().__init__()
        self.indexed, self.numeric, self.label = list(indexed), list(numeric), label
        self.trees, self.depth, self.bins, self.seed = trees, depth, bins, seed

    def _fit(self, dataset: DataFrame) -> ForestModel:
        steps = [i / self.bins for i in range(1, self.bins)]
        cuts = dataset.approxQuantile(self.numeric, steps, 0.25 / self.bins) if self.numeric else []
        # The last place of an indexed column is that of unseen levels.
        places = Places([len(dataset.schema[c].metadata["ml_attr"]["vals"]) for c in self.indexed], map(np.unique, cuts))
        rows = dataset.select(
            *[F.col(c).cast("int") for c in self.indexed], *[F.col(c).cast("double") for c in self.numeric],
            F.col(self.label).cast("int"),
        )
        packed = rows.mapInArrow(lambda batches: pack(batches, places), "places binary").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            trees = [Tree(np.ones((1, places.starts[-1]), bool), np.zeros(1))] * self.trees
            for level in range(self.depth):
                trees = self._grown(packed, places, trees, level)
            return ForestModel(self.indexed, self.numeric, places, trees)
        finally:
            packed.unpersist()

    def _grown(self, packed: DataFrame, places: Places, trees: list[Tree], level: int) -> list[Tree]:
        seed = self.seed
        counts = packed.rdd.mapPartitionsWithIndex(
            lambda part, rows: class_counts((row[0] for row in rows), places, trees, (seed, part))
        )
        summed = counts.reduceByKey(np.add, min(len(trees), packed.sparkSession.sparkContext.defaultParallelism))
        grown = dict(summed.map(lambda kv: (kv[0], split(trees[kv[0]], kv[1], places, (seed, level, kv[0])))).collect())
        if not grown:
            raise ValueError("there are no rows to learn from")
        return [grown[number] for number in range(len(trees))]


def pack(batches: Iterator[pa.RecordBatch], places: Places) -> Iterator[pa.RecordBatch]:
    """Blocks of rows as binary values: a line of places for each column, then the labels."""
    kind, held = np.min_scalar_type(int(places.starts[-1])), []

    def block() -> pa.RecordBatch:
        return pa.record_batch([pa.array([np.concatenate(held, axis=1).tobytes()], pa.binary())], ["places"])

    for batch in batches:
        *columns, label = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        held.append(np.vstack([places.of(columns), label]).astype(kind))
        if sum(part.shape[1] for part in held) >= BLOCK:
            yield block()
            held.clear()
    if held:
        yield block()


def class_counts(
    blocks: Iterator[bytes], places: Places, trees: Sequence[Tree], seed: tuple[int, ...]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each tree, how many rows of its sample have each leaf and class (lines) and place (columns)."""
    kind, sizes = np.min_scalar_type(int(places.starts[-1])), np.diff(places.starts)
    sums: list[list[np.ndarray]] = []
    for number, block in enumerate(blocks):
        *at, label = np.frombuffer(block, kind).reshape(len(sizes) + 1, -1).astype(np.int64)
        at, n = np.stack(at), len(label)
        within = at - places.starts[:-1, None]
        for t, tree in enumerate(trees):
            # The same sample in every pass.
            drawn = np.random.default_rng((*seed, number, t)).integers(n, size=n, dtype=np.int32)
            weight = np.bincount(drawn, minlength=n).astype(float)
            line = 2 * tree.leaf(at) + label
            found = [np.bincount(line * size + place, weight, 2 * tree.leaves * size) for size, place in zip(sizes, within)]
            if number:
                for total, more in zip(sums[t], found):
                    total += more
            else:
                sums.append(found)
    for t, found in enumerate(sums):
        yield t, np.hstack([counts.reshape(-1, size) for counts, size in zip(found, sizes)])


def split(tree: Tree, counts: np.ndarray, places: Places, seed: tuple[int, ...]) -> Tree:
    """The tree with two leaves for each one; where no split helps, the second stays empty."""
    leaves, columns = tree.leaves, len(places.starts) - 1
    every = np.arange(leaves)
    drawn = np.random.default_rng(seed).random((leaves, columns)).argsort(axis=1) < ceil(sqrt(columns))
    classes = counts.reshape(leaves, 2, -1)
    whole = classes[:, :, :places.starts[1]].sum(axis=2)
    share = lambda pair: pair[:, 1] / np.maximum(pair.sum(axis=1), 1)
    purity = lambda pair: (pair**2).sum(axis=1) / np.maximum(pair.sum(axis=1), 1)

    best = purity(whole) * (1 + 1e-12)
    first, second = np.ones((leaves, classes.shape[2]), bool), np.zeros((leaves, classes.shape[2]), bool)
    shares = np.stack([share(whole), share(whole)], axis=1)
    for column, (start, end) in enumerate(zip(places.starts, places.starts[1:])):
        if end - start < 2:
            continue
        here = classes[:, :, start:end]
        order = np.broadcast_to(np.arange(end - start), (leaves, end - start))
        if column < places.levels:
            # Of all ways to part the levels, the best one parts them in the order of their shares.
            order = np.where(here.sum(axis=1) > 0, share(here), share(whole)[:, None]).argsort(axis=1, kind="stable")
        left = np.take_along_axis(here, order[:, None, :], axis=2).cumsum(axis=2)[:, :, :-1]
        right = whole[:, :, None] - left
        gain = np.where(drawn[:, column, None], purity(left) + purity(right), -np.inf)
        cut = gain.argmax(axis=1)
        better = gain[every, cut] > best
        best = np.where(better, gain[every, cut], best)
        goes_left = np.ones_like(first)
        goes_left[:, start:end] = order.argsort(axis=1) <= cut[:, None]
        goes_right = np.ones_like(first)
        goes_right[:, start:end] = ~goes_left[:, start:end]
        first[better], second[better] = goes_left[better], goes_right[better]
        sides = np.stack([share(left[every, :, cut]), share(right[every, :, cut])], axis=1)
        shares[better] = sides[better]
    admits = np.repeat(tree.admits(), 2, axis=0) & np.stack([first, second], axis=1).reshape(2 * leaves, -1)
    return Tree(admits, shares.ravel())
