"""Toxicity scores by weak supervision.

Many simple voters look for one word or one word beginning each: a built-in
lexicon of insults, plus words and beginnings that labelled toxic documents
have and clean ones lack. A generative label model estimates from the votes
alone how accurate every voter is and how strongly voters repeat each other,
and gives each training document a posterior probability. A linear classifier
learns from these posteriors and scores every document.

Defined cases: null and empty texts get the score of a text without any vote;
texts are read whole; copies get equal scores; without labelled rows only the
built-in lexicon votes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.labels import training_sample

#: Common English insults; each is a voter of its own.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass filth freak idiot imbecile jerk "
    "loser lunatic moron pathetic pig retard scum stupid trash vermin worthless"
).split()
#: Labelled documents to learn from, candidate terms to weigh, voters to keep.
TRAIN_ROWS, CANDIDATES, VOTERS = 16_000, 3_000, 400
#: Word beginnings that can vote, in characters.
STEMS = (4, 5, 6, 8)
EDGES = ".,;:!?\"'()[]{}*#$%&|<>-_"


def terms(text: str) -> set[str]:
    """The distinct words of ``text`` and, marked with a final ``*``, their beginnings."""
    words = {w.strip(EDGES) for w in set(text.lower().split())}
    found = set(words)
    for size in STEMS:
        found.update([w[:size] + "*" for w in words if len(w) > size])
    return found


def candidate_terms(sample: DataFrame, limit: int = CANDIDATES) -> list[str]:
    """Terms that occur in toxic documents and rarely elsewhere, most frequent first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(*[c.to_pylist() for c in batch.columns]):
                (toxic if label else clean).update(terms(text))
        if toxic or clean:
            names = list(toxic | clean)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array([toxic[n] for n in names], pa.int64()),
                 pa.array([clean[n] for n in names], pa.int64())],
                names=["term", "toxic", "clean"],
            )

    totals = sample.select("text", "label").mapInArrow(count, "term string, toxic long, clean long")
    totals = totals.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    good = totals.where((F.col("toxic") >= 3) & (F.col("toxic") >= 9 * F.col("clean")))
    return [r.term for r in good.orderBy(F.desc("toxic"), "term").limit(limit).collect()]


def votes(sample: DataFrame, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Label and 0/1 vote matrix of the sampled documents, one column per term."""
    place = {n: i for i, n in enumerate(names)}

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = batch.columns
            hits = [[place[t] for t in terms(x) if t in place] for x in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays([labels, pa.array(hits, pa.list_(pa.int32()))], names=["label", "hits"])

    found = sample.select("text", "label").mapInArrow(look, "label int, hits array<int>").toArrow()
    matrix = np.zeros((found.num_rows, len(names)), np.float32)
    for row, hits in enumerate(found.column("hits").to_pylist()):
        matrix[row, hits] = 1
    return np.array(found.column("label").to_pylist(), np.int8), matrix


def choose_voters(labels: np.ndarray, matrix: np.ndarray, fixed: int, limit: int = VOTERS) -> list[int]:
    """Columns to keep: the first ``fixed``, then those that reach toxic documents with fewer than two voters.

    Words that merely share a document with an insult reach nothing new.
    """
    toxic, clean = matrix[labels == 1], matrix[labels == 0].sum(0)
    chosen = [j for j in range(fixed) if clean[j] <= 0.1 * (1 + toxic[:, j].sum())]
    need = np.clip(2 - toxic[:, chosen].sum(1), 0, 2)
    while len(chosen) < limit and need.any():
        gain = np.minimum(need[:, None], toxic).sum(0) - 2 * clean
        gain[chosen] = 0
        best = int(np.argmax(gain))
        if gain[best] < 3:
            break
        chosen.append(best)
        need = np.clip(need - toxic[:, best], 0, 2)
    return chosen


def label_model(matrix: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability of toxicity per row, estimated from votes alone.

    Expectation maximisation over each voter's rate of votes in either class. A
    voter that finds nothing abstains; silence of all voters is a vote of its own.
    Voters that agree beyond what the class explains repeat each other: the
    evidence of a row's votes shrinks to that of as many independent voters.
    """
    silent = ~matrix.any(1)
    matrix = np.hstack([matrix, silent[:, None]]).astype(float)
    posterior = np.where(silent, 0.02, 0.9)
    for _ in range(rounds):
        mass = posterior.sum(), (1 - posterior).sum()
        hit = (posterior @ matrix + 0.05) / (mass[0] + 1)
        miss = ((1 - posterior) @ matrix + 0.005) / (mass[1] + 1)
        rest = matrix - posterior[:, None] * hit - (1 - posterior)[:, None] * miss
        spread = np.sqrt((rest**2).mean(0)) + 1e-6
        repeats = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(repeats, 1)
        voices = matrix.sum(1) / ((matrix @ repeats) * matrix).sum(1)
        odds = np.log((mass[0] + 1) / (mass[1] + 1)) + voices * (matrix @ np.log(hit / miss))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(matrix: np.ndarray, target: np.ndarray, ridge: float = 0.05, rounds: int = 30) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; the last weight is the intercept."""
    x = np.hstack([matrix, np.ones((len(matrix), 1))]).astype(float)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + penalty * weights
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty), slope)
        weights -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAIN_ROWS
) -> tuple[dict[str, float], float]:
    """Weight of every voter's term, and the intercept, learned from ``labels``."""
    sample = training_sample(docs, labels, label, rows)
    names = list(dict.fromkeys([*INSULTS, *candidate_terms(sample)]))
    known, matrix = votes(sample, names)
    if not len(known):
        return dict.fromkeys(INSULTS, 4.0), -4.0
    chosen = choose_voters(known, matrix, len(INSULTS))
    matrix = matrix[:, chosen]
    weights = fit_linear(matrix, label_model(matrix))
    return {names[j]: float(w) for j, w in zip(chosen, weights)}, float(weights[-1])


def toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", out: str = "toxicity", rows: int = TRAIN_ROWS
) -> DataFrame:
    """Add ``out``, the probability that a document is toxic, to every row of ``docs``."""
    weights, start = fit_toxicity(docs.withColumn("text", docs[text]), labels, rows=rows)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        sums = np.array([
            start + sum([weights[t] for t in terms(x.as_py() or "") if t in weights]) for x in texts
        ])
        return pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))), pa.float64())

    return docs.withColumn(out, score(docs[text]))
