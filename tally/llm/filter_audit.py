"""How quality filters interact: what each one removes, in every order.

Each document gets a mask of the filters that it fails. The masks of a part of
the corpus form a decision diagram with one level per filter: a node stands
for the documents that agree on the filters above it, its two children for
those that pass and those that fail its own filter, and equal nodes are
shared. Nodes hold counts of documents. Along the path on which all filters
are passed, the failing children are what each filter removes in that order.
Exchanging two neighbouring levels rebuilds only these two, and such exchanges
lead through all orders.

A diagram is built from at most 32 counts, whatever the size of its part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.staging import Stage

#: The filters by what makes a document fail. Bit i of a mask belongs to letter i.
FILTERS = {
    "A": "fewer than 50 words",
    "B": "fewer than 65 distinct words per 100 words",
    "C": "more than 5 capitals A to Z per 100 characters",
    "D": "any of the characters # $ % & * |",
    "E": "the same text as a document with a smaller id",
}
LETTERS = "".join(FILTERS)
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"

COUNTED = ["documents", "good", "toxic"]
Counts = tuple[int, int, int]


def own_failures(text: str) -> int:
    """Mask of the filters A to D that a text fails."""
    raw = text.encode()
    words = raw.split()
    failed = len(words) < 50
    failed |= (100 * len(set(words)) < 65 * len(words)) << 1
    failed |= (100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 5 * len(text)) << 2
    return failed | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3


def own_masks(docs: DataFrame, stage: Stage) -> DataFrame:
    """``doc_id``, ``part``, ``digest`` of the text and ``mask`` of the filters A to D, for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:2],
                pa.array([own_failures(t) for t in texts], pa.int32()),
                pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary()),
            ], names=["doc_id", "part", "mask", "digest"])

    source = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return stage.save(source.mapInArrow(run, f"doc_id {kind}, part string, mask int, digest binary"), "texts")


def mask_counts(rows: DataFrame, marks: DataFrame, stage: Stage) -> DataFrame:
    """Documents, good and toxic ones of every part and mask of the filters A to E.

    A text can belong to very many documents. They are summed for each part
    first, with the one of the smallest id kept apart, so that only these sums
    meet when the first document of each text is sought.
    """
    sums = [F.sum(c).alias(c) for c in COUNTED]
    known = rows.join(marks, "doc_id", "left").groupBy("doc_id", "part", "mask", "digest").agg(
        F.count(F.lit(1)).alias("documents"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTED[1:]]
    )
    # Rows without an id are no copies of others, so they always pass.
    always = known.where("doc_id is null").groupBy("part", "mask").agg(*sums)
    texts = stage.save(
        known.where("doc_id is not null").groupBy("digest", "part", "mask").agg(
            *sums, F.min(F.struct("doc_id", *COUNTED)).alias("first")
        ),
        "counted",
    )
    earliest = texts.groupBy("digest").agg(F.min("first.doc_id").alias("earliest"))
    one = F.col("first.doc_id") == F.col("earliest")
    passed = [F.when(one, F.col(f"first.{c}")).otherwise(0).alias(c) for c in COUNTED]
    failed = [(F.col(c) - F.when(one, F.col(f"first.{c}")).otherwise(0)).alias(c) for c in COUNTED]
    split = texts.join(earliest, "digest").select(
        "part", F.explode(F.array(F.struct("mask", *passed), F.struct((F.col("mask") + 16).alias("mask"), *failed))).alias("s")
    )
    return split.select("part", "s.*").union(always).groupBy("part", "mask").agg(*sums)


class Node:
    """Documents that agree on all filters above; leaves have no children."""

    __slots__ = ("failed", "passed", "weight")

    def __init__(self, passed: Node | None, failed: Node | None, weight: Counts | None = None) -> None:
        self.passed, self.failed = passed, failed
        self.weight = weight or tuple(a + b for a, b in zip(passed.weight, failed.weight, strict=True))


class Diagram:
    """A decision diagram over failure masks, with the filters' order from the root down."""

    def __init__(self, masks: dict[int, Counts], letters: str) -> None:
        self.order = list(letters)
        shared: dict[Counts, Node] = {}
        below = [masks.get(m, (0, 0, 0)) for m in range(1 << len(letters))]
        nodes = [shared.setdefault(w, Node(None, None, w)) for w in below]
        self.levels: list[list[Node]] = []
        # Level by level from the last filter up: masks that differ in its bit only meet in one node.
        for _ in letters:
            half = len(nodes) // 2
            nodes, level = self.joined(zip(nodes[:half], nodes[half:], strict=True))
            self.levels.insert(0, level)
        self.root = nodes[0]

    @staticmethod
    def joined(children) -> tuple[list[Node], list[Node]]:
        """A node for each pair of children, and the different ones among them."""
        unique: dict[tuple[int, int], Node] = {}
        nodes = []
        for passed, failed in children:
            key = id(passed), id(failed)
            if key not in unique:
                unique[key] = Node(passed, failed)
            nodes.append(unique[key])
        return nodes, list(unique.values())

    def swap(self, at: int) -> None:
        """Exchange the filters of level ``at`` and the one below it; all other levels stay."""
        pairs = []
        for node in self.levels[at]:
            pairs += [(node.passed.passed, node.failed.passed), (node.passed.failed, node.failed.failed)]
        nodes, self.levels[at + 1] = self.joined(pairs)
        for node, passed, failed in zip(self.levels[at], nodes[::2], nodes[1::2], strict=True):
            node.passed, node.failed = passed, failed
        self.order[at : at + 2] = self.order[at + 1], self.order[at]

    def steps(self) -> Iterator[tuple[str, Counts, Counts]]:
        """Each filter with the documents that it keeps and removes, in the present order."""
        node = self.root
        for letter in self.order:
            yield letter, node.passed.weight, node.failed.weight
            node = node.passed


def exchanges(n: int) -> list[int]:
    """Places whose exchanges with their right neighbours lead through all orders of ``n`` things."""
    if n < 2:
        return []
    sweep = list(range(n - 2, -1, -1))  # takes the last thing to the front
    places = list(sweep)
    for turn, place in enumerate(exchanges(n - 1)):
        in_front = turn % 2 == 0
        places += [place + in_front, *(reversed(sweep) if in_front else sweep)]
    return places


def all_orders(masks: dict[int, Counts], letters: str) -> list[tuple[int | str, ...]]:
    """Rows ``filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley``."""
    diagram = Diagram(masks, letters)
    found = [("".join(diagram.order), list(diagram.steps()))]
    for place in exchanges(len(letters)):
        diagram.swap(place)
        found.append(("".join(diagram.order), list(diagram.steps())))
    fails, alone, everywhere = {}, {}, dict.fromkeys(letters, 0)
    for _, steps in found:
        fails[steps[0][0]] = steps[0][2][0]  # the first filter meets all documents
        alone[steps[-1][0]] = steps[-1][2][0]  # the last one those that pass all others
        for letter, _, removed in steps:
            everywhere[letter] += removed[0]
    return [
        (order, step, kept[0], gone[0], fails[x] - gone[0], alone[x], gone[1], gone[2], everywhere[x])
        for order, steps in found
        for step, (x, kept, gone) in enumerate(steps, 1)
    ]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at each step of all orders, for each source.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``. Returns for each ``part`` (a
    source), ``filter_order`` and ``step``: documents ``kept`` and
    ``removed``, ``redundant`` (removed earlier though they fail this filter
    too), ``unique_fails`` (fail no other), ``good_lost`` and ``toxic_lost``
    (removed here, by their labels) and ``shapley`` (removed by this filter,
    summed over all orders).

    Defined cases: null texts are empty, null sources are the part with the
    empty name; a document without an id is no copy of another, nor are rows
    that share id and text; several labels of one document count together; an
    empty table gives no rows. Equal texts are told apart from others by their
    SHA-256 digests.
    """
    stage = Stage(docs.sparkSession, "filter_audit")
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    counted = mask_counts(own_masks(docs, stage), marks, stage)
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTED)).alias("masks"))
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, masks in zip(batch["part"], batch["masks"], strict=True):
                rows = all_orders({m["mask"]: (m["documents"], m["good"], m["toxic"]) for m in masks}, LETTERS)
                out = pd.DataFrame(rows, columns=["filter_order", "step", *names])
                out.insert(0, "part", part)
                yield out

    longs = ", ".join(f"{n} long" for n in names)
    return parts.mapInPandas(run, f"part string, filter_order string, step int, {longs}")
