"""Order-dependent operators that stay distributed.

A window without ``partitionBy`` (or with a few huge partitions) sorts its
whole input in one task. The operators here avoid that: they range-partition
the rows on the ordering key, let every task work on its own slice, and
stitch the slices together with a small table of per-slice totals. The
totals table has at most one row per (slice, group) and the part that is
broadcast back has fewer rows than there are slices. Larger tables get more
slices, so that a slice stays small enough for one task.

Range-partitioned slices are saved with a reliable ``checkpoint``: the slice
numbers then come from stored data, so both passes agree even if an
executor is lost and a stage is recomputed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import partitions_for, work_root

_SLICE = "__slice"
_LOCAL = "__local"


def _order_exprs(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _slices(df: DataFrame, order_by: list[Column], partitions: int | None) -> DataFrame:
    n = partitions or partitions_for(df)
    return df.repartitionByRange(n, *order_by).withColumn(_SLICE, F.spark_partition_id())


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol].eqNullSafe(right[rcol])
        cond = c if cond is None else cond & c
    return cond


def consecutive_positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    out: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows 1, 2, 3, ... in the order ``order_by``.

    ``order_by`` must be a total order (end it with a unique key), so the
    numbering is the same however the input is partitioned.
    """
    order = _order_exprs(order_by)
    work_root(df.sparkSession)
    ranged = (
        _slices(df, order, partitions)
        .sortWithinPartitions(*order)
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_SLICE).cast("long"), 33),
        )
        .checkpoint(eager=True)
    )
    before = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(_SLICE)
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(_SLICE, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    )
    return ranged.join(F.broadcast(offsets), _SLICE).select(
        *[F.col(c) for c in df.columns],
        (F.col("__offset") + F.col(_LOCAL) + 1).alias(out),
    )


def prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weights: Mapping[str, Column | str],
    partition_by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add, per row, each weight summed over earlier rows of its group.

    "Earlier" means strictly before the row under ``order_by`` within the same
    ``partition_by`` group (nulls in group columns form their own group).
    ``order_by`` must be a total order within each group. A group that
    holds a third of all rows is spread over many slices, so no task ever
    sorts more than its slice.
    """
    order = _order_exprs(order_by)
    groups = list(partition_by)
    wcols = {name: F.coalesce((F.col(w) if isinstance(w, str) else w), F.lit(0)) for name, w in weights.items()}
    work_root(df.sparkSession)
    ranged = _slices(df.select("*", *[c.alias(f"__w_{n}") for n, c in wcols.items()]),
                     [F.col(g) for g in groups] + order, partitions)
    local_w = Window.partitionBy(_SLICE, *groups).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.select(
        "*",
        *[F.coalesce(F.sum(f"__w_{n}").over(local_w), F.lit(0)).alias(f"__loc_{n}") for n in wcols],
    ).checkpoint(eager=True)

    totals = local.groupBy(_SLICE, *groups).agg(*[F.sum(f"__w_{n}").alias(f"__tot_{n}") for n in wcols])
    earlier = (Window.partitionBy(*groups) if groups else Window).orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first = next(iter(wcols))
    prior = (
        totals.select(
            F.col(_SLICE).alias("__p_slice"),
            *[F.col(g).alias(f"__p_{i}") for i, g in enumerate(groups)],
            *[F.sum(f"__tot_{n}").over(earlier).alias(f"__pri_{n}") for n in wcols],
        )
        # Only a group continuing from an earlier slice has a prior total, so
        # fewer rows than slices remain here.
        .where(F.col(f"__pri_{first}").isNotNull())
    )
    pairs = [(_SLICE, "__p_slice")] + [(g, f"__p_{i}") for i, g in enumerate(groups)]
    joined = local.join(F.broadcast(prior), _null_safe_on(local, prior, pairs), "left")
    return joined.select(
        *[local[c] for c in df.columns],
        *[(local[f"__loc_{n}"] + F.coalesce(prior[f"__pri_{n}"], F.lit(0))).alias(n) for n in wcols],
    )


def rank_desc_within(
    df: DataFrame, partition_by: Sequence[str], measure: str, out: str = "rank"
) -> DataFrame:
    """``1 +`` the number of rows of the same group with a strictly larger measure.

    Ties share a rank and leave a gap, as SQL ``RANK()`` over a descending
    order. Equal values are first collapsed into one counted row (a partial
    aggregation), then ranked with :func:`prefix_sums`, and the ranks are
    joined back, so hot groups and hot values stay spread over many tasks.
    """
    groups = list(partition_by)
    ties = df.groupBy(*groups, measure).agg(F.count(F.lit(1)).alias("__ties"))
    ranked = prefix_sums(
        ties, [F.col(measure).desc_nulls_last()], {"__larger": "__ties"}, groups
    ).select(
        *[F.col(g).alias(f"__r_{i}") for i, g in enumerate(groups)],
        F.col(measure).alias("__r_m"),
        (F.col("__larger") + 1).cast("int").alias(out),
    )
    pairs = [(g, f"__r_{i}") for i, g in enumerate(groups)] + [(measure, "__r_m")]
    return df.join(ranked, _null_safe_on(df, ranked, pairs), "inner").select(
        *[df[c] for c in df.columns], ranked[out]
    )


def exact_auc(
    scored: DataFrame, label: str, score: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Exact area under the ROC curve, overall or per group.

    Equal to the share of (positive, negative) pairs in which the positive
    scores higher, ties counting one half; computed as a Mann-Whitney sum over
    distinct scores, so no pair is ever formed. Returns the group columns,
    ``positives``, ``negatives`` and ``auc`` (null when a class is absent).
    """
    groups = list(partition_by)
    per_score = (
        scored.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(*groups, score)
        .agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("__pos"),
            F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("__neg"),
        )
    )
    below = prefix_sums(per_score, [F.col(score).asc()], {"__neg_below": "__neg"}, groups)
    agg = [
        F.sum(F.col("__pos").cast("double") * (F.col("__neg_below") + F.col("__neg") * 0.5)).alias("__u"),
        F.sum("__pos").alias("positives"),
        F.sum("__neg").alias("negatives"),
    ]
    per = below.groupBy(*groups).agg(*agg) if groups else below.agg(*agg)
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("__u") / (F.col("positives").cast("double") * F.col("negatives")),
    )
    return per.select(*groups, "positives", "negatives", auc.alias("auc"))


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, position: str = "position"
) -> DataFrame:
    """The first ``k`` rows under ``order_by`` with their 1-based position.

    Planned as a single top-k (``TakeOrderedAndProject``); only ``k`` rows
    ever leave the tasks. ``order_by`` should end with a unique key.
    """
    order = _order_exprs(order_by)
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(position), *df.columns)


def top_rows_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    position: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each group with their position in the group.

    For groups of bounded size (one workbook, one day); Spark plans the rank
    filter as a per-task group limit before the shuffle.
    """
    w = Window.partitionBy(*partition_by).orderBy(*_order_exprs(order_by))
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
