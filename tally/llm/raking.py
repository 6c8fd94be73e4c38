"""Mix sources to target weights by iterative proportional fitting.

Documents are summed into cells of source, language and topic. The cells'
token weights are raked to one target per source, language and topic in turn
until all three hold; the ratio of raked to present tokens is a cell's
sampling probability, and a document stays when its hashed uniform number
falls below it.

No cell can give more tokens than it has. Scarce cells are taken whole and the
others share what is missing, so a rare category never shrinks the sample.

Built from DataFrame functions only. Cell sums combine map-side, and every
later step but the last touches cells, not documents.

Defined cases: null texts weigh one token; null sources and languages are
categories of their own; copies of a row draw the same number, so they stay
or go together; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.staging import Stage

DIMENSIONS = ("source", "lang", "topic")
#: Patterns of the topics, first match wins; texts without one are ``general``.
TOPICS = {
    "legal": r"(?i)licen[cs]e|copyright|warrant",
    "contact": r"[A-Za-z0-9._-]+@[A-Za-z0-9-]+\.[a-z]",
}
#: Each category's share is raised to this power before it becomes a target: small ones gain.
TEMPER = 0.7
#: Share of all tokens to keep.
KEEP = 0.7
ROUNDS, PER_TABLE, TOLERANCE = 24, 4, 0.001


def topic_of(text: Column) -> Column:
    found = None
    for name, pattern in TOPICS.items():
        found = (F.when if found is None else found.when)(text.rlike(pattern), name)
    return found.otherwise("general")


def token_weight(text: Column) -> Column:
    """Estimated tokens: one per four characters, at least one."""
    return F.greatest(F.coalesce(F.length(text), F.lit(0)) / 4.0, F.lit(1.0))


def tempered_targets(cells: DataFrame, dimension: str, power: float = TEMPER) -> DataFrame:
    """Target share of every category of ``dimension``: its present share, tempered and normalised."""
    sums = cells.groupBy(dimension).agg(F.sum("tokens").alias("__t"))
    raised = F.pow(F.col("__t"), F.lit(power))
    return sums.select(dimension, (raised / sums.agg(F.sum(raised)).scalar()).alias("share"))


def filled(rows: DataFrame, want: str, goal: Column, by: str | None = None) -> DataFrame:
    """Scale ``want`` to sum to ``goal`` in every group of ``by``, with no row above its ``tokens``.

    Rows that would need more than they have give all, and the others of the
    group make up for it. Rows without ``want`` stay at 0.
    """
    group = Window.partitionBy(by if by else F.lit(0))
    asks = F.col(want) > 0
    plenty = F.when(asks, F.col("tokens") / F.when(asks, F.col(want)))
    onward = group.orderBy(F.desc_nulls_last("__plenty")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # With the scarcer rows taken whole, the others reach the goal at this scale; the largest such scale is the true one.
    scarcer = F.sum(F.when(asks, F.col("tokens"))).over(group) - F.sum("tokens").over(onward)
    scale = F.when(asks, (goal - scarcer) / F.sum(F.when(asks, F.col(want))).over(onward))
    return (
        rows.withColumn("__plenty", plenty)
        .withColumn("__scale", scale)
        .withColumn("__scale", F.greatest(F.max("__scale").over(group), F.lit(0.0)))
        .withColumn(want, F.when(asks, F.least("tokens", F.col(want) * F.col("__scale"))).otherwise(0.0))
        .drop("__plenty", "__scale")
    )


def goals(cells: DataFrame, dimension: str, target: DataFrame, total: Column) -> DataFrame:
    """Tokens to take of every category of ``dimension``: its target share of ``total``, at most all it has."""
    other = target.select(F.col(dimension).alias("__k"), F.col("share").cast("double").alias("goal"))
    sums = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens"))
    known = sums.join(other, sums[dimension].eqNullSafe(other["__k"]), "left").fillna(0.0, ["goal"])
    return filled(known, "goal", total).select(dimension, "goal")


def most_tokens(cells: DataFrame, dimension: str, target: DataFrame) -> float:
    """Size of the largest sample in which the present categories of ``dimension`` have exactly their target shares."""
    other = target.where("share > 0").select(F.col(dimension).alias("__k"), "share")
    sums = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens"))
    known = sums.join(other, sums[dimension].eqNullSafe(other["__k"]))
    return known.agg(F.min(F.col("tokens") / F.col("share")) * F.sum("share")).first()[0] or 0.0


def rake(cells: DataFrame, wanted: Mapping[str, DataFrame], stage: Stage) -> DataFrame:
    """Fit ``weight``, the tokens to take of every cell, to the goals of every dimension.

    ``cells`` has ``tokens`` per combination of the dimensions; each table of
    ``wanted`` has the dimension and its ``goal`` in tokens. Where the cells
    can't meet all goals, those of the last dimension hold.
    """
    joined = cells.withColumn("weight", F.col("tokens"))
    for name, table in wanted.items():
        other = table.select(F.col(name).alias("__k"), F.col("goal").alias(f"__goal_{name}"))
        joined = joined.join(other, joined[name].eqNullSafe(other["__k"]), "left").drop("__k")
    fitted = stage.save(joined, "cells_0")
    for done in range(PER_TABLE, ROUNDS + 1, PER_TABLE):
        step = fitted
        for _ in range(PER_TABLE):
            step = step.withColumn("__before", F.col("weight"))
            for name in wanted:
                step = filled(step, "weight", F.col(f"__goal_{name}"), name)
        fitted = stage.save(step, f"cells_{done}")
        moved = fitted.agg(F.sum(F.abs(F.col("weight") - F.col("__before"))), F.sum("weight")).first()
        if not moved[1] or moved[0] < TOLERANCE * moved[1]:
            break
    return fitted.drop("__before", *[f"__goal_{n}" for n in wanted])


def mix(
    docs: DataFrame, key: str = "doc_id", text: str = "text", keep: float = KEEP, seed: int = 7,
    targets: Mapping[str, DataFrame] | None = None, topic: Column | None = None,
) -> DataFrame:
    """Sample ``docs`` so that the kept tokens follow the target shares.

    Adds ``topic``, ``probability`` (of the document's cell) and ``weight``
    (its inverse), and returns the kept documents. ``targets`` gives tables of
    shares by dimension; those not given are tempered present shares. The
    kept tokens come to the share ``keep`` of all. Tempered shares give way
    where a category or cell has too few tokens for that; given shares hold,
    and the sample is smaller if one of their categories has too few.
    """
    stage = Stage(docs.sparkSession, "raking")
    labelled = docs.drop("topic").withColumn("topic", topic if topic is not None else topic_of(docs[text]))
    cells = stage.save(
        labelled.groupBy(*DIMENSIONS).agg(F.sum(token_weight(F.col(text))).alias("tokens")), "present"
    )
    given = {d: t for d, t in (targets or {}).items() if t is not None}
    size = keep * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    for name, target in given.items():
        size = min(size, most_tokens(cells, name, target))
    free = {d: tempered_targets(cells, d) for d in DIMENSIONS if d not in given}
    wanted = {
        d: stage.save(goals(cells, d, t, F.lit(size)), f"goals_{d}") for d, t in (free | given).items()
    }
    chances = stage.save(
        rake(cells, wanted, stage).select(
            *[F.col(d).alias(f"__{d}") for d in DIMENSIONS], (F.col("weight") / F.col("tokens")).alias("probability")
        ),
        "probabilities",
    )
    rows = labelled.drop("probability", "weight")
    same = [rows[d].eqNullSafe(chances[f"__{d}"]) for d in DIMENSIONS]
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), rows[key], rows[text]), 11)) / float(1 << 53)
    return (
        rows.withColumn("__uniform", uniform)
        .join(chances, same)
        .where(F.col("__uniform") < F.col("probability"))
        .withColumn("weight", 1 / F.col("probability"))
        .drop("__uniform", *[f"__{d}" for d in DIMENSIONS])
    )
