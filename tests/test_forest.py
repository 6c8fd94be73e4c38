"""Decision trees that are grown from counts of levels and ranges."""

import numpy as np
import pyarrow as pa
import pytest

from tally.operators import forest, modeling


def test_a_row_is_in_the_leaf_that_admits_its_places():
    places = forest.Places([3], [np.array([10.0, 20.0])])
    # Leaf 0: levels 0 and 1. Leaves 1 and 2: level 2, with numbers up to 10 and above.
    admits = np.array([[1, 1, 0, 1, 1, 1], [0, 0, 1, 1, 0, 0], [0, 0, 1, 0, 1, 1]], bool)
    tree = forest.Tree(admits, np.zeros(3))
    rows = places.of([np.array([0, 1, 2, 2, 2]), np.array([5.0, 25.0, 10.0, 10.5, 99.0])])
    assert tree.leaf(rows).tolist() == [0, 0, 1, 2, 2]
    assert np.array_equal(tree.admits(), admits)


def test_more_leaves_than_bits_of_a_word():
    tree = forest.Tree(np.eye(200, dtype=bool), np.zeros(200))
    assert tree.leaf(np.arange(200)[None, :]).tolist() == list(range(200))


def test_best_split_parts_levels_by_their_shares():
    places = forest.Places([4], [])
    counts = np.array([[9.0, 1.0, 8.0, 0.0], [1.0, 9.0, 2.0, 0.0]])  # of class 0 and of class 1, by level
    grown = forest.split(forest.Tree(np.ones((1, 4), bool), np.zeros(1)), counts, places, (1,))
    assert grown.admits()[:, :3].tolist() == [[True, False, True], [False, True, False]]
    assert grown.shares == pytest.approx([3 / 20, 9 / 10])


def test_rows_are_kept_in_a_few_bytes():
    places = forest.Places([3, 300], [np.array([1.0, 2.0])])
    n = 50_000
    batch = pa.record_batch([pa.array(np.zeros(n, np.int32))] * 2 + [pa.array(np.ones(n)), pa.array(np.ones(n, np.int32))], list("abcd"))
    (block,) = forest.pack(iter([batch, batch]), places)
    assert block.nbytes <= 2 * n * 8 + 64


def test_trees_find_an_interaction_that_no_single_column_shows(spark):
    rng = np.random.default_rng(3)
    level, miles = rng.integers(0, 6, 6000), rng.random(6000) * 100
    late = ((level % 2 == 1) ^ (miles > 40)).astype(int)
    rows = spark.createDataFrame([(str(a), float(m), int(y)) for a, m, y in zip(level, miles, late)], "k string, v double, y int")
    model = modeling.fit_trees(rows, ["k"], ["v"], "y", trees=10, depth=5)
    scored = modeling.score_rows(model, rows, ["y"])
    assert scored.where("y = prediction").count() > 0.97 * 6000
    unseen = spark.createDataFrame([("new", 5.0), (None, 500.0)], "k string, v double")
    assert all(0 <= r.probability <= 1 for r in modeling.score_rows(model, unseen, ["k"]).collect())
