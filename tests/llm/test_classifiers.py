"""Both text classifiers on made-up documents, judged on rows they didn't learn from."""

import itertools
import random

import numpy as np

from tally.llm.labels import training_sample
from tally.llm.line_crf import LineField, line_quality
from tally.llm.toxicity import label_model, toxicity


def corpus(rows=300):
    rng, out = random.Random(2), []
    for i in range(rows):
        words = [f"{rng.choice('bcdfglmn')}a{rng.choice('lmnrst')}o{rng.randrange(40)}" for _ in range(80)]
        bad, toxic = i % 4 == 0, i % 5 == 0
        if toxic:  # insults, and an invented family of words that only labels can teach
            words[10], words[50] = rng.choice([("moron", "idiot"), (f"grunz{i % 7}", f"grunzel{i % 3}")])
        text = [" ".join(words[k : k + 20]) + "." for k in range(0, 80, 20)]
        if bad:
            text[1:] = [x.replace(" ", " $%# ") for x in text[1:]]
        out.append((i, "\n".join(text), int(not bad), int(toxic)))
    return out


def test_held_out_accuracy_and_odd_rows(spark):
    rows = corpus()
    docs = spark.createDataFrame(
        [(i, t, "x") for i, t, _, _ in rows] + [(900, None, None), (901, "", "x"), (902, "so " * 40_000, "x"), (902, "so " * 40_000, "x")],
        "doc_id long, text string, label string",
    )
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows if i % 3] + [(None, 1, 1), (5000, None, None)],
                                   "doc_id long, quality int, toxic int")
    for score, column in ((toxicity, 3), (line_quality, 2)):
        got = score(docs, labels, out="score").collect()
        assert len(got) == len(rows) + 4
        assert all(0 <= r.score <= 1 for r in got)
        by_id = {r.doc_id: r.score for r in got}
        held_out = [r for r in rows if r[0] % 3 == 0]
        right = sum((by_id[r[0]] >= 0.5) == bool(r[column]) for r in held_out)
        assert right >= 0.97 * len(held_out)
        assert score(docs.limit(0), labels.limit(0), out="score").collect() == []


def test_sample_is_bounded(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "'a' text")
    labels = spark.range(4000).selectExpr("id doc_id", "1 toxic")
    assert 700 < training_sample(docs, labels, "toxic", 1000).count() < 1300


def test_repeated_votes_count_less_than_independent_ones():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.2
    vote = lambda: np.where(truth, rng.random(4000) < 0.5, rng.random(4000) < 0.02)
    a, b, c = vote(), vote(), vote()
    posterior = label_model(np.stack([a, a, a, b, c], 1).astype(float))
    assert posterior[b & c & ~a].mean() > posterior[a & ~b & ~c].mean() - 0.05
    assert posterior[truth & (a | b | c)].mean() > 0.8 and posterior[~(a | b | c)].mean() < 0.3


def test_line_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    field = LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    rows, bounds = rng.normal(size=(9, 3)), [(0, 4), (4, 5), (5, 9)]
    good, pairs = field.marginals(rows, np.array([b[0] for b in bounds]), np.array([b[1] for b in bounds]))
    want, want_pairs = np.zeros(9), np.zeros((2, 2))
    for a, b in bounds:
        total, marks, steps = 0.0, np.zeros(b - a), np.zeros((2, 2))
        for y in itertools.product((0, 1), repeat=b - a):
            score = sum(rows[a + k] @ field.weights * v for k, v in enumerate(y)) + sum(field.pairs[u, v] for u, v in zip(y, y[1:]))
            total += np.exp(score)
            marks += np.exp(score) * np.array(y)
            for u, v in zip(y, y[1:]):
                steps[u, v] += np.exp(score)
        want[a:b], want_pairs = marks / total, want_pairs + steps / total
    assert np.allclose(good, want) and np.allclose(pairs, want_pairs)
