"""Document quality from a linear-chain conditional random field over lines.

Every line with a word is good or bad. The field scores a line by its own
shape and that of its neighbours, and pairs of adjacent labels by how often
they follow each other. Forward-backward sums give each line's probability of
being good; weighted by line length they average to the document, and a
logistic curve turns the average into the probability of the label.

Defined cases: null texts and texts without words score 0; texts are read
whole; copies score alike; without labelled rows of both kinds every text
with words scores 0.5.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.labels import training_sample

#: Labelled documents to learn from, and gradient steps.
TRAIN_ROWS, STEPS = 4_000, 300
SYMBOLS = b"#*$%&|<>{}[]=~^_\\@+!/"
DIGITS, CAPITALS, LETTERS = b"0123456789", bytes(range(65, 91)), bytes(range(97, 123))
SENTENCE_END = re.compile(r"[.!?…»\"')]$")


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line with a word, its neighbours' included, and the lines' lengths."""
    own, sizes, seen = [], [], set()
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        raw, count = line.encode(), len(words)
        size = len(raw)
        capitals = size - len(raw.translate(None, CAPITALS))
        small = size - len(raw.translate(None, LETTERS))
        own.append((
            min(1.0, 8 * (size - len(raw.translate(None, SYMBOLS))) / size),
            capitals / (capitals + small + 1),
            min(1.0, 4 * (size - len(raw.translate(None, DIGITS))) / size),
            1 - len(set(words)) / count,
            float(line in seen),
            float(count < 4),
            min(2.0, len(line) / count / 10),
            float(bool(SENTENCE_END.search(words[-1]))),
        ))
        sizes.append(len(line))
        seen.add(line)
    if not own:
        return np.zeros((0, 25)), np.zeros(0)
    rows = np.array(own)
    edge = np.zeros((1, rows.shape[1]))
    around = [np.vstack([edge, rows[:-1]]), rows, np.vstack([rows[1:], edge]), np.ones((len(rows), 1))]
    return np.hstack(around), np.array(sizes, float)


@dataclass
class LineField:
    """Weights of the good label per feature, scores of adjacent labels, and the document's curve."""

    weights: np.ndarray
    pairs: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def marginals(self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of good per line, and expected adjacent label pairs summed over all lines.

        ``starts`` and ``ends`` bound the lines of each document. All documents
        advance together, one line a step.
        """
        score = np.stack([np.zeros(len(rows)), rows @ self.weights], 1)
        score -= score.max(1, keepdims=True)
        local, move = np.exp(score), np.exp(self.pairs)
        ahead, behind = np.empty_like(local), np.ones_like(local)
        order = np.argsort(starts - ends, kind="stable")
        starts, ends = starts[order], ends[order]
        longest, lengths = int((ends - starts).max(initial=0)), ends - starts
        alive = [int(np.searchsorted(-lengths, -k, side="left")) for k in range(longest + 1)]
        for k in range(longest):
            at = starts[: alive[k]] + k
            now = local[at] if k == 0 else (ahead[at - 1] @ move) * local[at]
            ahead[at] = now / now.sum(1, keepdims=True)
        for k in range(1, longest):
            at = ends[: alive[k]] - 1 - k
            now = (local[at + 1] * behind[at + 1]) @ move.T
            behind[at] = now / now.sum(1, keepdims=True)
        both = ahead * behind
        good = both[:, 1] / both.sum(1)
        inner = np.ones(len(rows), bool)
        inner[starts] = False
        at = np.flatnonzero(inner)
        joint = ahead[at - 1][:, :, None] * move * (local[at] * behind[at])[:, None, :]
        return good, (joint / joint.sum((1, 2), keepdims=True)).sum(0)

    def document(self, rows: np.ndarray, sizes: np.ndarray) -> float:
        """Length-weighted share of good lines."""
        good, _ = self.marginals(rows, np.array([0]), np.array([len(rows)]))
        return float(good @ sizes / sizes.sum())

    def probability(self, share: np.ndarray | float) -> np.ndarray | float:
        return 1 / (1 + np.exp(-(self.curve[0] * (np.asarray(share) - 0.5) + self.curve[1])))


def fit_lines(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = STEPS) -> LineField:
    """Fit by gradient ascent on the likelihood that every line has its document's label."""
    rows = np.vstack([r for r, _ in documents])
    ends = np.cumsum([len(r) for r, _ in documents])
    starts = ends - [len(r) for r, _ in documents]
    truth = np.repeat(labels, ends - starts).astype(float)
    # Each document counts once, whatever its number of lines, and both labels count alike.
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    weight = np.repeat(share / (ends - starts), ends - starts)
    inner = np.ones(len(rows), bool)
    inner[starts] = False
    same = np.array([[(1 - truth)[inner].sum(), 0], [0, truth[inner].sum()]])
    field = LineField(np.zeros(rows.shape[1]), np.zeros((2, 2)))
    first, second = np.zeros(rows.shape[1] + 4), np.zeros(rows.shape[1] + 4)
    for step in range(1, steps + 1):
        good, joint = field.marginals(rows, starts, ends)
        slope = np.concatenate([
            rows.T @ (weight * (truth - good)) - 1e-4 * field.weights,
            ((same - joint) / max(1, inner.sum())).ravel() - 1e-2 * field.pairs.ravel(),
        ])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        field.weights = field.weights + move[:-4]
        field.pairs = field.pairs + move[-4:].reshape(2, 2)
    shares = np.array([field.document(*d) for d in documents])
    field.curve = fit_curve(shares, labels)
    return field


def fit_curve(shares: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and intercept of the logistic curve from share of good lines to label."""
    x = np.stack([shares - 0.5, np.ones(len(shares))], 1)
    w = np.array([4.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + 0.02 * w
        w = w - np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.02 * np.eye(2), slope), -3, 3)
    return max(0.0, float(w[0])), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAIN_ROWS) -> LineField | None:
    sample = training_sample(docs, labels, label, rows)

    @F.arrow_udf("rows array<double>, sizes array<double>")
    def features(texts: pa.Array) -> pa.Array:
        found = [line_features(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays(
            [pa.array([r.ravel() for r, _ in found], pa.list_(pa.float64())),
             pa.array([s for _, s in found], pa.list_(pa.float64()))], ["rows", "sizes"])

    found = sample.select("label", features("text").alias("f")).select("label", "f.rows", "f.sizes").toPandas()
    found = found[found["sizes"].map(len) > 0]
    if found["label"].nunique() < 2:
        return None
    documents = [(np.asarray(r).reshape(len(s), -1), np.asarray(s)) for r, s in zip(found["rows"], found["sizes"])]
    return fit_lines(documents, found["label"].to_numpy())


def line_quality(
    docs: DataFrame, labels: DataFrame, text: str = "text", out: str = "quality", rows: int = TRAIN_ROWS
) -> DataFrame:
    """Add ``out``, the probability that a document is of good quality, to every row of ``docs``."""
    field = fit_quality(docs.withColumn("text", docs[text]), labels, rows=rows)

    def score(text: str | None) -> float:
        rows, sizes = line_features(text or "")
        if not len(sizes):
            return 0.0
        return 0.5 if field is None else float(field.probability(field.document(rows, sizes)))

    @F.arrow_udf(T.DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([score(x.as_py()) for x in texts], pa.float64())

    return docs.withColumn(out, scores(docs[text]))
