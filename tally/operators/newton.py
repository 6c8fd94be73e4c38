"""Logistic regression by Newton's method, for rows with few non-zero features.

A row has one level per categorical column and a few numbers, so its share of
the gradient and of the matrix of second derivatives has few entries. Tasks
add these up for their own rows; the sums, whose size depends on the number of
features only, are merged in a tree. About ten passes over the rows reach the
optimum, however differently the numbers are scaled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LevelsLogisticModel(Model):
    """Fitted weights: one per level of each indexed column, then one per number.

    ``transform`` adds the vector ``probability``; an index beyond a column's
    levels contributes nothing.
    """

    def __init__(self, indexed: Sequence[str], sizes: Sequence[int], numeric: Sequence[str],
                 coefficients: DenseVector, intercept: float, passes: int):
        super().__init__()
        self.indexed, self.sizes, self.numeric = list(indexed), list(sizes), list(numeric)
        self.coefficients, self.intercept, self.passes = coefficients, intercept, passes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights = [float(w) for w in self.coefficients.toArray()]
        margin, start = F.lit(float(self.intercept)), 0
        for column, size in zip(self.indexed, self.sizes, strict=True):
            levels = F.lit([*weights[start:start + size], 0.0])
            margin, start = margin + F.get(levels, F.col(column).cast("int")), start + size
        for column, weight in zip(self.numeric, weights[start:], strict=True):
            margin = margin + F.col(column) * weight
        chance = 1 / (1 + F.exp(-margin))
        return dataset.withColumn("probability", array_to_vector(F.array(1 - chance, chance)))


class LevelsLogistic(Estimator):
    """Binary logistic regression on indexed columns and numbers, with an intercept that isn't penalized.

    Minimizes the summed log loss plus half of ``penalty + reg_param * rows``
    times the squared norm of the weights. The number of levels comes from the
    metadata that ``StringIndexer`` leaves on the columns.
    """

    def __init__(self, indexed: Sequence[str], numeric: Sequence[str], label: str,
                 reg_param: float = 0.0, penalty: float = 0.0, max_iter: int = 1000, tol: float = 1e-9):
        super().__init__()
        self.indexed, self.numeric, self.label = list(indexed), list(numeric), label
        self.reg_param, self.penalty, self.max_iter, self.tol = reg_param, penalty, max_iter, tol

    def _fit(self, dataset: DataFrame) -> LevelsLogisticModel:
        # The indexer lists a column's levels, and last the slot of unseen ones.
        sizes = [len(dataset.schema[c].metadata["ml_attr"]["vals"]) - 1 for c in self.indexed]
        rows = dataset.select(
            *[F.col(c).cast("int") for c in self.indexed], *[F.col(c).cast("double") for c in self.numeric],
            F.col(self.label).cast("double"),
        )
        packed = rows.mapInArrow(pack, "n long, ones double, rows binary").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self._newton(packed, sizes)
        finally:
            packed.unpersist()

    def _newton(self, rows: DataFrame, sizes: list[int]) -> LevelsLogisticModel:
        n, ones = rows.agg(F.sum("n"), F.sum("ones")).first()
        if not n:
            raise ValueError("there are no rows to learn from")
        made = lambda w, passes: LevelsLogisticModel(
            self.indexed, sizes, self.numeric, Vectors.dense(w[:-1]), float(w[-1]), passes
        )
        best = np.zeros(sum(sizes) + len(self.numeric) + 1)
        if ones in (0, n):
            best[-1] = np.inf if ones else -np.inf
            return made(best, 0)
        best[-1] = np.log(ones / (n - ones))
        penalty = np.full(len(best), self.penalty + self.reg_param * n)
        penalty[-1] = 0.0
        lowest, step = np.inf, np.zeros(len(best))
        for passes in range(1, self.max_iter + 1):
            weights = best + step
            loss, slope, curve = derivatives(rows, sizes, len(self.numeric), weights)
            loss += penalty @ weights**2 / 2
            if not np.isfinite(loss) and lowest == np.inf:
                raise ValueError("a label or a number is missing or not finite")
            if not loss <= lowest + 1e-12 * abs(lowest):
                step = step / 2  # too far: the loss has risen
                continue
            best, lowest = weights, loss
            slope, curve = slope + penalty * weights, curve + np.diag(penalty)
            scale = 1 / np.sqrt(np.maximum(np.diag(curve), 1e-300))
            step = -scale * np.linalg.lstsq(curve * np.outer(scale, scale), slope * scale, rcond=None)[0]
            # Twice what the next step can still gain; after it, the error is of the order of its square.
            if -slope @ step <= self.tol:
                break
        return made(best + step, passes)


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as one binary value, which later passes take over as it is, with its rows and the sum of its labels."""
    for batch in batches:
        if batch.num_rows:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as stream:
                stream.write_batch(batch)
            ones = pc.sum(batch.column(batch.num_columns - 1)).as_py()
            yield pa.record_batch(
                [pa.array([batch.num_rows]), pa.array([ones], pa.float64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                ["n", "ones", "rows"],
            )


def derivatives(rows: DataFrame, sizes: Sequence[int], numbers: int, weights: np.ndarray) -> tuple:
    """Summed log loss of rows from :func:`pack`, its gradient and its second derivatives at ``weights`` (intercept last)."""
    width, columns = len(weights), len(sizes)
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place takes what belongs to levels outside the model.
        loss, slope, curve = 0.0, np.zeros(width + 1), np.zeros((width + 1) * (width + 1))
        known = np.append(weights, 0.0)
        for batch in (b for packed in batches for value in packed.column(0) for b in pa.ipc.open_stream(value.as_buffer())):
            values = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            label = values[-1]
            places = [np.where(v < size, v + start, width).astype(np.int64)
                      for v, size, start in zip(values, sizes, starts)]
            dense = np.column_stack([*values[columns:-1], np.ones(len(label))])
            margin = dense @ weights[starts[-1]:]
            for place in places:
                margin += known[place]
            chance = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
            error, spread = chance - label, chance * (1 - chance)
            loss += float(np.sum(np.logaddexp(0, margin) - label * margin))
            slope[starts[-1]:width] += error @ dense
            spread_dense = dense * spread[:, None]
            square = curve.reshape(width + 1, width + 1)
            square[starts[-1]:width, starts[-1]:width] += dense.T @ spread_dense
            for i, place in enumerate(places):
                np.add.at(slope, place, error)
                for j in range(numbers + 1):
                    np.add.at(curve, place * (width + 1) + (starts[-1] + j), spread_dense[:, j])
                for other in places[i:]:
                    np.add.at(curve, place * (width + 1) + other, spread)
        out = np.concatenate([[loss], slope, curve])
        yield pa.record_batch([pa.array([out.tobytes()], pa.binary())], ["sums"])

    parts = rows.select("rows").mapInArrow(sums, "sums binary").rdd.map(lambda r: np.frombuffer(r[0]))
    total = parts.treeReduce(lambda a, b: a + b)
    curve = np.triu(total[width + 2:].reshape(width + 1, width + 1)[:width, :width])
    return total[0], total[1:width + 1], curve + np.triu(curve, 1).T
