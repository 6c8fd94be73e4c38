"""Logistic regression by Newton's method on indexed levels and numbers."""

import numpy as np
import pyarrow as pa
import pytest

from tally.operators import modeling, newton


def made_rows(n: int = 2000):
    rng = np.random.default_rng(5)
    level, miles = rng.integers(0, 40, n), rng.normal(size=n) * 900 + 5000
    late = rng.random(n) < 1 / (1 + np.exp(-(0.1 * (level - 20) + 0.001 * (miles - 5000))))
    return [(str(a), float(m), int(y)) for a, m, y in zip(level, miles, late)]


def test_few_passes_reach_the_optimum(spark):
    rows = made_rows()
    fitted = modeling.fit_logistic(spark.createDataFrame(rows, "k string, v double, y int"), ["k"], ["v"], "y")
    model = fitted.stages[-1]
    assert model.passes <= 12
    levels = list(fitted.stages[0].labelsArray[0])
    design = np.array([[*(float(k == level) for level in levels), v, 1.0] for k, v, _ in rows])
    weights = np.append(model.coefficients.toArray(), model.intercept)
    error = 1 / (1 + np.exp(-design @ weights)) - np.array([y for *_, y in rows])
    slope = design.T @ error + np.append(weights[:-1], 0.0)
    assert np.all(np.abs(slope) < 1e-5 * np.abs(design).sum(axis=0))


def test_unseen_levels_count_as_nothing(spark):
    fitted = modeling.fit_logistic(spark.createDataFrame(made_rows(), "k string, v double, y int"), ["k"], ["v"], "y")
    model = fitted.stages[-1]
    test = spark.createDataFrame([("new", 5000.0), (None, 5000.0)], "k string, v double")
    want = 1 / (1 + np.exp(-(model.intercept + 5000.0 * model.coefficients[-1])))
    got = [r.probability for r in modeling.score_rows(fitted, test, ["k"]).collect()]
    assert got == pytest.approx([want, want], rel=1e-9)


def test_a_single_class_is_certain(spark):
    one = spark.createDataFrame([("a", 1.0, 1), ("b", 2.0, 1)], "k string, v double, y int")
    fitted = modeling.fit_logistic(one, ["k"], ["v"], "y")
    assert [r.probability for r in modeling.score_rows(fitted, one, ["k"]).collect()] == [1.0, 1.0]


def test_packed_rows_are_kept_as_they_are():
    batches = [pa.record_batch([pa.array([0, 1]), pa.array([1.0, y])], ["k", "y"]) for y in (0.0, 1.0)]
    packed = list(newton.pack(iter(batches)))
    assert [(p["n"][0].as_py(), p["ones"][0].as_py()) for p in packed] == [(2, 1.0), (2, 2.0)]
    assert [pa.ipc.open_stream(p["rows"][0].as_buffer()).read_next_batch() for p in packed] == batches
