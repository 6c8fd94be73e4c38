"""Groups of near-duplicate documents by an exact Jaccard join over word shingles.

A document is its set of distinct shingles. Sets are ordered rare shingles
first; two sets that reach the threshold must share a shingle among the first
few, their prefixes. Documents with the same prefix and size form one group.
Prefix shingles that only one group has are dropped, groups that share one are
expanded to their members, and members are compared.

Groups of copies can hold a large part of all rows, so pairs within a group
are never all listed. Equal sets collapse to one row. Then every set is
compared with the hubs of a few of its shared shingles and linked to the one
most like it. Sets that still share a prefix shingle with a larger component
are compared with new hubs from there, in rounds, until hardly any of them
finds a partner. What remains of these is compared with all others. Comparing
starts with a 512-bit parity signature, which bounds the sets' difference from
below, goes on with a finer one and ends with the exact intersection. No link
between different components is lost.

Defined cases: letters A to Z are lower-cased and words end at ASCII white
space; a text with fewer words than a shingle is one shingle; null texts and
texts without words have no shingles and link with nothing; repeated rows are
copies. Sets and shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.cells import count_cells, place
from tally.llm.components import components
from tally.llm.staging import Stage

#: Bits of the counters for shingle frequencies and for chosen documents.
FREQUENCY_BITS, MEMBER_BITS = 20, 22
#: Shared shingles per group whose hubs its members are compared with first.
HUB_KEYS = 6
#: Rounds of new hubs go on while at least one of so many compared sets finds a partner.
WORTH = 10
SIGNATURE = [f"s{i}" for i in range(8)]
#: Bits of the finer signature, which only compared sets get.
FINE_BITS = 4096


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    width = min(width, len(words))
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = (out ^ hashed[i : i + len(out)]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def digest(values: np.ndarray, seed: int) -> int:
    """Signed 64-bit hash of an array."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(values.tobytes(), seed)).astype(np.int64))


def signature(tokens: np.ndarray, bits: int = 512) -> np.ndarray:
    """Parity of the number of tokens that fall on each of ``bits`` bits, as longs.

    Signatures differ in at most as many bits as the sets differ in tokens.
    """
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def describe(docs: DataFrame, width: int, percent: int, frequencies) -> DataFrame:
    """One row per document: ``n`` shingles, hash of the set, of its group, prefix and signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        for batch in batches:
            sizes, sets, groups, prefixes, marks = [], [], [], [], []
            for text in batch.column(1):
                tokens = shingles(text.as_py(), width)
                n = len(tokens)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                order = np.lexsort((tokens, counts[place(tokens, FREQUENCY_BITS)]))
                prefix = np.sort(tokens[order[:keep]])
                sizes.append(n)
                sets.append(digest(tokens, 1) if n else None)
                groups.append(digest(prefix, n) if n else None)
                prefixes.append(prefix.view(np.int64))
                marks.append(signature(tokens))
            marks = np.array(marks, np.int64).reshape(-1, 8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(groups, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), *[pa.array(marks[:, i]) for i in range(8)]],
                names=["id", "n", "set_id", "group_id", "prefix", *SIGNATURE],
            )

    longs = ", ".join(f"{s} long" for s in SIGNATURE)
    return docs.mapInArrow(run, f"id long, n long, set_id long, group_id long, prefix array<long>, {longs}")


def most_apart(m: Column, n: Column, percent: int) -> Column:
    """Tokens in which sets of ``m`` and ``n`` tokens differ at most if they reach the threshold."""
    return m + n - 2 * F.ceil(percent * (m + n) / F.lit(100 + percent))


def bits_apart(a: str, b: str) -> Column:
    """Bits in which the signatures of the rows aliased ``a`` and ``b`` differ."""
    return sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SIGNATURE), F.lit(0))


def may_match(a: str, b: str, percent: int) -> Column:
    """Whether sizes and signatures of the rows aliased ``a`` and ``b`` allow the threshold."""
    m, n = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (100 * F.least(m, n) >= percent * F.greatest(m, n)) & (bits_apart(a, b) <= most_apart(m, n, percent))


def first_hubs(rows: DataFrame, turn: int) -> DataFrame:
    """One of the sets of every ``key``, another one in each ``turn``."""
    hub = F.min(F.struct(F.xxhash64(F.lit(turn), "key", "set_id").alias("rank"), "set_id", "n", *SIGNATURE))
    return rows.groupBy("key").agg(hub.alias("h")).select("key", "h.*").drop("rank")


class JaccardJoin:
    """One run of the join over documents with the columns ``id`` and ``text``."""

    def __init__(self, docs: DataFrame, width: int, percent: int) -> None:
        self.docs, self.width, self.percent = docs, width, percent
        self.spark = docs.sparkSession
        self.stage = Stage(self.spark, "jaccard_join")

    def shared_keys(self, rows: DataFrame, members: DataFrame) -> DataFrame:
        """Groups by the prefix shingles that they share with others, and by a ``key`` of their own if crowded."""
        tokens = rows.select("group_id", F.explode("prefix").alias("key"))
        span = tokens.groupBy("key").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high"))
        shared = self.stage.save(span.where("low != high").select("key"), "shared")
        between = tokens.join(shared, "key", "left_semi").distinct()
        crowded = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("c")).where("c > 1")
        within = crowded.select("group_id", F.xxhash64("group_id").alias("key"))
        return self.stage.save(between.select("group_id", "key").union(within), "groups")

    def hub_pairs(self, groups: DataFrame, members: DataFrame) -> DataFrame:
        """Every set with one hub; each key has a hub of its own.

        Groups take the keys with the smallest hashes, so similar groups mostly take the same.
        """
        picks = groups.groupBy("group_id").agg(
            *[F.min(F.xxhash64(F.lit(i), "key")).alias(f"k{i}") for i in range(HUB_KEYS)]
        )
        keys = picks.select("group_id", F.explode(F.array_distinct(F.array(*[f"k{i}" for i in range(HUB_KEYS)]))).alias("key"))
        rows = self.stage.save(self.stage.save(keys, "picks").join(members, "group_id"), "picked")
        return self.closest(rows, self.stage.save(first_hubs(rows, 0), "hubs"))

    def closest(self, rows: DataFrame, hubs: DataFrame) -> DataFrame:
        """Every set of ``rows`` with the hub most like it, among the hubs of its keys that it may match."""
        met = rows.alias("a").join(hubs.alias("b"), F.col("a.key") == F.col("b.key")).where(
            (F.col("a.set_id") != F.col("b.set_id")) & may_match("a", "b", self.percent)
        )
        best = met.groupBy(F.col("a.set_id").alias("a")).agg(F.min(F.struct(bits_apart("a", "b").alias("d"), "b.set_id")).alias("b"))
        return best.select("a", F.col("b.set_id").alias("b"))

    def unsettled(self, groups: DataFrame, members: DataFrame, labels: DataFrame) -> DataFrame:
        """The sets of every key that sets of different components share, with the key's largest component."""
        known = labels.select(F.col("node").alias("set_id"), "label")
        placed = self.stage.save(
            members.join(known, "set_id", "left").withColumn("label", F.coalesce("label", "set_id")), "placed"
        )
        spans = self.stage.save(
            placed.groupBy("group_id").agg(F.min("label").alias("low"), F.max("label").alias("high")), "spans"
        )
        reach = groups.join(spans, "group_id").groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high"))
        mixed = self.stage.save(reach.where("low != high").select("key"), "mixed")
        left = self.stage.save(groups.join(mixed, "key", "left_semi"), "left")
        inside = self.with_main(left.join(placed, "group_id").drop("group_id"), 0)
        self.stage.drop("placed", "spans", "mixed", "left")
        return inside

    def with_main(self, placed: DataFrame, turn: int) -> DataFrame:
        """Add the largest component of each key as ``main``; keys of one component go."""
        placed = self.stage.save(placed, f"placed_{turn}")
        parts = placed.groupBy("key", "label").agg(F.count(F.lit(1)).alias("c"))
        main = parts.groupBy("key").agg(F.max(F.struct("c", "label")).alias("top"), F.count(F.lit(1)).alias("parts"))
        main = self.stage.save(main.where("parts > 1").select("key", F.col("top.label").alias("main")), f"main_{turn}")
        inside = self.stage.save(placed.join(main, "key"), f"inside_{turn}")
        self.stage.drop(f"placed_{turn}", f"main_{turn}")
        return inside

    def settle(self, inside: DataFrame, edges: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Link sets outside the largest components to new hubs from there, in rounds.

        Returns all edges and the sets that are still in mixed keys.
        """
        turn, tried, found = 1, 1, 1
        while WORTH * found >= tried > 0:
            outside, main = inside.where("label != main"), inside.where("label = main")
            more, tried = self.verified(self.closest(outside, first_hubs(main, turn)), f"turn_{turn}")
            found = more.count()
            if found:
                edges = edges.union(more)
                labels = components(edges, self.stage, f"turn_{turn}")
                known = labels.select(F.col("node").alias("set_id"), F.col("label").alias("__label"))
                moved = inside.drop("main").join(known, "set_id", "left").withColumn("label", F.coalesce("__label", "label"))
                inside = self.with_main(moved.drop("__label"), turn)
                self.stage.drop(f"inside_{turn - 1}")
            turn += 1
        return edges, inside

    def open_pairs(self, inside: DataFrame) -> DataFrame:
        """All pairs of different components that share a key and may match.

        In each key, the rows outside its largest component meet all others.
        """
        a, b = inside.where("label != main").alias("a"), inside.alias("b")
        met = a.join(b, F.col("a.key") == F.col("b.key")).where(
            (F.col("a.label") != F.col("b.label"))
            & ((F.col("b.label") == F.col("b.main")) | (F.col("a.set_id") < F.col("b.set_id")))
            & may_match("a", "b", self.percent)
        )
        return met.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()

    def verified(self, pairs: DataFrame, name: str) -> tuple[DataFrame, int]:
        """The pairs whose exact intersection reaches the threshold, and how many were compared.

        Each set is stored once, from the first document that has it. Finer
        signatures drop most pairs just below the threshold before any whole
        set is shuffled.
        """
        pairs = self.stage.save(pairs, f"{name}_pairs")
        compared = pairs.count()
        ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
        first = self.stage.save(self.first.join(ends, "set_id", "left_semi"), f"{name}_first")
        width = self.width

        def ids(batch: pa.RecordBatch) -> np.ndarray:
            return batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)

        needed = count_cells(first.select("id"), ids, MEMBER_BITS) > 0
        chosen = self.spark.sparkContext.broadcast(np.packbits(needed))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = place(ids(batch), MEMBER_BITS)
                wanted = np.flatnonzero((chosen.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1)
                found = [shingles(batch.column(1)[i].as_py(), width) for i in wanted.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(wanted)), pa.array([digest(t, 1) for t in found], pa.int64()),
                     pa.array([len(t) for t in found], pa.int64()),
                     pa.array([signature(t, FINE_BITS) for t in found], pa.list_(pa.int64())),
                     pa.array([t.view(np.int64) for t in found], pa.list_(pa.int64()))],
                    names=["id", "set_id", "n", "fine", "tokens"])

        sets = self.stage.save(
            self.docs.mapInArrow(read, "id long, set_id long, n long, fine array<long>, tokens array<long>"), f"{name}_sets"
        )
        ids_of = lambda end: first.select(F.col("set_id").alias(end), F.col("id").alias(f"{end}_id"))
        pairs = pairs.join(ids_of("a"), "a").join(ids_of("b"), "b")

        def with_sets(pairs: DataFrame, column: str) -> DataFrame:
            """Size and ``column`` of both sets of every pair, as the structs ``x`` and ``y``."""
            for end, out in (("a", "x"), ("b", "y")):
                side = sets.select(F.col("set_id").alias(end), F.col("id").alias("__id"), F.struct("n", F.col(column).alias("v")).alias(out))
                pairs = pairs.join(side, [end]).where(F.col("__id").eqNullSafe(F.col(f"{end}_id"))).drop("__id")
            return pairs

        bits = F.aggregate(
            F.zip_with("x.v", "y.v", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
        )
        near = with_sets(pairs, "fine").where(bits <= most_apart(F.col("x.n"), F.col("y.n"), self.percent))
        near = self.stage.save(near.select("a", "b", "a_id", "b_id").distinct(), f"{name}_near")
        common = with_sets(near, "tokens").select(
            "a", "b", F.size(F.array_intersect("x.v", "y.v")).alias("i"), (F.col("x.n") + F.col("y.n")).alias("n")
        )
        edges = self.stage.save(
            common.where(100 * F.col("i") >= self.percent * (F.col("n") - F.col("i"))).select("a", "b").distinct(), f"{name}_edges"
        )
        self.stage.drop(*[f"{name}_{part}" for part in ("pairs", "first", "sets", "near")])
        return edges, compared

    def run(self) -> DataFrame:
        width = self.width

        def all_shingles(batch: pa.RecordBatch) -> np.ndarray:
            found = [shingles(t.as_py(), width) for t in batch.column(1)]
            return np.concatenate(found) if found else np.zeros(0, np.uint64)

        counts = count_cells(self.docs, all_shingles, FREQUENCY_BITS)
        frequencies = self.spark.sparkContext.broadcast(counts)
        rows = self.stage.save(describe(self.docs, width, self.percent, frequencies), "rows")
        members = self.stage.save(
            rows.where("n > 0").groupBy("set_id").agg(*[F.min(c).alias(c) for c in ("group_id", "n", *SIGNATURE)]),
            "members",
        )
        self.first = rows.where("n > 0").groupBy("set_id").agg(F.min("id").alias("id"))
        groups = self.shared_keys(rows, members)
        edges, _ = self.verified(self.hub_pairs(groups, members), "hub")
        self.stage.drop("picks", "picked", "hubs")
        labels = components(edges, self.stage, "first")
        inside = self.unsettled(groups, members, labels)
        self.stage.drop("shared", "groups", "members")
        edges, inside = self.settle(inside, edges, labels)
        more, _ = self.verified(self.open_pairs(inside), "open")
        labels = components(edges.union(more), self.stage, "last")
        known = labels.select(F.col("node").alias("set_id"), "label")
        placed = self.stage.save(
            rows.select("id", "n", "set_id").join(known, "set_id", "left").select(
                "id", "n", F.coalesce("label", "set_id").alias("label")
            ),
            "labelled",
        )
        first = self.stage.save(
            placed.where("label is not null").groupBy("label").agg(F.min("id").alias("component_id")), "components"
        )
        return placed.join(first, "label", "left").select(
            "id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
        )


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Component of every document under links of at least ``percent`` Jaccard similarity.

    Returns one row per input row: ``key``, ``n_shingles`` and
    ``component_id``, the smallest key that links reach.
    """
    source = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    return JaccardJoin(source, width, percent).run().withColumnRenamed("id", key)
