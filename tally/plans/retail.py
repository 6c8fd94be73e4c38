"""Retail analyses: finance, cohorts, retention, RFM scores and channel reports.

Inputs are the ``products``, ``customers``, ``retail_orders`` and
``retail_order_items`` tables. Order items may be re-sent (identical copies
with the same ``order_item_id``); every report counts an item once.

Shuffle plan: items are clustered by ``order_id`` once, which serves the
copy removal, the per-order sums and the join with orders. ``products`` is
a small dimension, so Spark broadcasts it when its measured size is under
the broadcast threshold and sort-merges otherwise; the product that holds a
tenth of all items never becomes one hot task either way.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.columns import (
    exact_sum,
    month_key,
    month_number,
    normalize_label,
    threshold_score,
)
from tally.operators import modeling, quality
from tally.operators.ordering import top_rows
from tally.operators.sampling import bernoulli_sample, surrogate_key
from tally.session import partitions_for, work_root

RECENCY_DAYS = (30, 90, 180, 365)
FREQUENCY_ORDERS = (12, 8, 5, 2)
MONETARY_REVENUE = (2000, 1200, 600, 200)
# The acquisition channels the customers schema allows.
CHANNELS = ("ads", "organic", "referral", "partner")

ITEM_FINANCE_COLUMNS = [
    "order_item_id", "order_id", "product_id", "quantity", "category", "name",
    "unit_cost", "unit_price", "revenue", "cost", "margin",
]


def distinct_items(items: DataFrame, cluster_by_order: bool = False, bucketed: bool = False) -> DataFrame:
    """One row per ``order_item_id``; re-sent copies are identical rows.

    With ``cluster_by_order`` the rows are hash-partitioned by ``order_id``
    first. Copies share their order, so the copy removal then needs no
    shuffle of its own and the partitioning carries on to per-order sums.
    Larger tables get more partitions, so that a task's hash tables stay small.
    Items ``bucketed`` by order are partitioned that way as they are stored.
    """
    if bucketed:
        return items.dropDuplicates(["order_id", "order_item_id"])
    if cluster_by_order:
        return items.repartition(partitions_for(items), "order_id").dropDuplicates(["order_id", "order_item_id"])
    return items.dropDuplicates(["order_item_id"])


def item_finance(
    items: DataFrame, products: DataFrame, cluster_by_order: bool = False, bucketed: bool = False
) -> DataFrame:
    """Every distinct item with a product row, with revenue, cost and margin."""
    prices = products.select("product_id", "category", "name", "unit_cost", "unit_price")
    joined = distinct_items(items, cluster_by_order, bucketed).join(prices, "product_id", "inner")
    revenue = F.col("quantity") * F.col("unit_price")
    cost = F.col("quantity") * F.col("unit_cost")
    return joined.select(
        "order_item_id", "order_id", "product_id", "quantity", "category", "name",
        "unit_cost", "unit_price",
        revenue.alias("revenue"), cost.alias("cost"), (revenue - cost).alias("margin"),
    )


def order_finance(orders: DataFrame, items: DataFrame, products: DataFrame, bucketed: bool = False) -> DataFrame:
    """Revenue, cost and margin per order that has priced items.

    Items are summed per order before the join with orders, so the join
    sees one row per order on both sides. Items stored ``bucketed`` by order
    are summed without a shuffle.
    """
    per_order = item_finance(items, products, cluster_by_order=True, bucketed=bucketed).groupBy("order_id").agg(
        F.sum("revenue").alias("order_revenue"),
        F.sum("cost").alias("order_cost"),
        F.sum("margin").alias("order_margin"),
    )
    return orders.select("order_id", "customer_id", "order_date").join(per_order, "order_id", "inner")


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Each ordering customer's cohort: the month of the first dated order."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("__first"))
        .select("customer_id", month_key("__first").alias("cohort_month"))
    )


def cohort_sizes(orders: DataFrame) -> DataFrame:
    """Customers per first-order cohort month."""
    return customer_cohorts(orders).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customers")
    )


def customer_order_months(orders: DataFrame) -> DataFrame:
    """Order month of every dated order, duplicates kept."""
    return orders.where(F.col("order_date").isNotNull()).select(
        "customer_id", month_key("order_date").alias("order_month")
    )


def cohort_retention(orders: DataFrame, months: int = 12) -> DataFrame:
    """Share of each first-order cohort with an order in each of its first months.

    One shuffle gathers each customer's set of active months (bounded by the
    calendar, whatever the customer's order count); the cohort is the
    earliest of them. Months without activity have no row.
    """
    active = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(F.trunc("order_date", "month")).alias("__months"))
        .select(F.array_min("__months").alias("__cohort"), F.explode("__months").alias("__month"))
    )
    index = (month_number("__month") - month_number("__cohort")).cast("int")
    counts = (
        active.select("__cohort", index.alias("month_index"))
        .where(F.col("month_index") < months)
        .groupBy("__cohort", "month_index")
        .agg(F.count(F.lit(1)).alias("__active"))
    )
    size = F.max(F.when(F.col("month_index") == 0, F.col("__active"))).over(
        Window.partitionBy("__cohort")
    )
    return counts.select(
        month_key("__cohort").alias("cohort_month"),
        "month_index",
        F.round(F.col("__active") / size, 4).alias("retention_rate"),
    )


def cohort_lifetime_value(orders: DataFrame, order_fin: DataFrame, months: int = 12) -> DataFrame:
    """Revenue per customer that each first-order cohort has brought in by each of its first months.

    Months after the latest order of the table have no row; months without
    orders do. The running total covers at most ``months`` rows per cohort.
    """
    month = F.trunc("order_date", "month")
    first = orders.where(F.col("order_date").isNotNull()).groupBy("customer_id").agg(
        F.trunc(F.min("order_date"), "month").alias("__cohort")
    )
    latest = orders.select(F.max("order_date")).scalar()
    final = F.least(F.lit(months - 1), month_number(latest) - month_number("__cohort"))
    spine = first.groupBy("__cohort").agg(F.count(F.lit(1)).alias("customers")).select(
        "__cohort", "customers", F.explode(F.sequence(F.lit(0), final)).alias("month_index")
    )
    dated = order_fin.where(F.col("order_date").isNotNull()).join(first, "customer_id")
    spent = dated.groupBy("__cohort", (month_number(month) - month_number("__cohort")).alias("month_index")).agg(
        F.sum("order_revenue").alias("revenue")
    )
    rows = spine.join(spent, ["__cohort", "month_index"], "left").fillna(0.0, ["revenue"])
    running = F.sum("revenue").over(Window.partitionBy("__cohort").orderBy("month_index"))
    return rows.withColumn("cumulative_revenue", running).select(
        month_key("__cohort").alias("cohort_month"), "month_index", "customers", "revenue", "cumulative_revenue",
        (F.col("cumulative_revenue") / F.col("customers")).alias("value_per_customer"),
    )


def rfm_scores(
    orders: DataFrame,
    order_fin: DataFrame,
    recency_days: Sequence[int] = RECENCY_DAYS,
    frequency_orders: Sequence[int] = FREQUENCY_ORDERS,
    monetary_revenue: Sequence[float] = MONETARY_REVENUE,
) -> DataFrame:
    """Recency, frequency and monetary scores for each customer with priced orders.

    The reference date is the latest order date of all orders, with or
    without items; the measures use priced orders only. Scores use the
    unrounded revenue; ``total_revenue`` is rounded last.
    """
    reference = orders.select(F.max("order_date")).scalar()
    per = order_fin.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count("order_id").alias("order_count"),
        exact_sum("order_revenue").alias("__revenue"),
    )
    measured = per.select(
        "*", F.datediff(reference, F.col("last_order_date")).alias("recency_days")
    )
    return measured.select(
        "customer_id", "first_order_date", "last_order_date", "order_count",
        F.round("__revenue", 2).alias("total_revenue"),
        "recency_days",
        threshold_score("recency_days", recency_days, higher_is_better=False).alias("r_score"),
        threshold_score("order_count", frequency_orders, higher_is_better=True).alias("f_score"),
        threshold_score("__revenue", monetary_revenue, higher_is_better=True).alias("m_score"),
    )


def month_end_scores(orders: DataFrame, order_fin: DataFrame, after: str | None = None) -> DataFrame:
    """Recency, frequency and monetary scores at the end of every complete month after ``after`` (``YYYY-MM``).

    A month is complete once an order has its last day or a later one. Each
    customer's orders are summed per month; the running sums hold until the
    month before the next order, so months without orders get rows as well.
    The window covers one customer's months, a number that the calendar bounds.
    """
    latest = orders.select(F.max("order_date")).scalar()
    this_month = F.trunc(latest, "month")
    last_month = F.when(F.last_day(latest) == latest, this_month).otherwise(F.add_months(this_month, -1)).cast("date")
    sums = order_fin.where(F.col("order_date").isNotNull()).groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.max("order_date").alias("last"), F.count("order_id").alias("orders"), exact_sum("order_revenue").alias("revenue")
    )
    own = Window.partitionBy("customer_id").orderBy("month")
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_order = F.lead("month").over(own)
    first = F.col("month") if after is None else F.greatest("month", F.add_months(F.lit(f"{after}-01").cast("date"), 1))
    held = sums.select(
        "customer_id", "last", F.sum("orders").over(so_far).alias("order_count"), F.sum("revenue").over(so_far).alias("__revenue"),
        first.alias("__from"), F.least(F.add_months(next_order, -1), last_month).alias("__to"),
    ).where(F.col("__from") <= F.col("__to"))
    months = held.withColumn("__month", F.explode(F.sequence("__from", "__to", F.expr("interval 1 month"))))
    return months.withColumn("recency_days", F.date_diff(F.last_day("__month"), "last")).select(
        month_key("__month").alias("month"), "customer_id", "order_count", F.round("__revenue", 2).alias("total_revenue"), "recency_days",
        threshold_score("recency_days", RECENCY_DAYS, higher_is_better=False).alias("r_score"),
        threshold_score("order_count", FREQUENCY_ORDERS, higher_is_better=True).alias("f_score"),
        threshold_score("__revenue", MONETARY_REVENUE, higher_is_better=True).alias("m_score"),
    )


def rfm_score_counts(rfm: DataFrame) -> DataFrame:
    """Customers per score (1 to 5) of each RFM dimension; all 15 rows, zeros kept."""
    long = rfm.select(
        F.explode(
            F.array(
                F.struct(F.lit("r").alias("dimension"), F.col("r_score").alias("score")),
                F.struct(F.lit("f").alias("dimension"), F.col("f_score").alias("score")),
                F.struct(F.lit("m").alias("dimension"), F.col("m_score").alias("score")),
            )
        ).alias("s")
    ).select("s.dimension", "s.score")
    counts = long.groupBy("dimension", "score").agg(F.count(F.lit(1)).alias("customers"))
    spine = rfm.sparkSession.createDataFrame(
        [(d, s) for d in ("r", "f", "m") for s in range(1, 6)], "dimension string, score int"
    )
    return spine.join(counts, ["dimension", "score"], "left").select(
        "dimension", "score", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")
    )


def rfm_top_customers(rfm: DataFrame, k: int = 20) -> DataFrame:
    """The best ``k`` customers by recency, then frequency, then monetary score."""
    order = [
        F.col("r_score").desc(), F.col("f_score").desc(), F.col("m_score").desc(),
        F.col("customer_id").asc(),
    ]
    return top_rows(rfm, order, k)


def rfm_segments(rfm: DataFrame) -> DataFrame:
    """Named customer groups from the three scores.

    champions: recent, frequent and high-spending (r >= 4, f >= 4, m >= 4);
    loyal: frequent buyers still active (f >= 4, r >= 3); high_value: big
    spenders (m >= 4); new: recent first-time buyers (r >= 4, f = 1);
    at_risk: once good, now lapsed (r <= 2, f >= 3 or m >= 3);
    hibernating: lapsed and low (r <= 2); others: everyone else.
    The first matching rule wins.
    """
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "champions")
        .when((f >= 4) & (r >= 3), "loyal")
        .when(m >= 4, "high_value")
        .when((r >= 4) & (f == 1), "new")
        .when((r <= 2) & ((f >= 3) | (m >= 3)), "at_risk")
        .when(r <= 2, "hibernating")
        .otherwise("others")
    )
    return rfm.select("customer_id", "r_score", "f_score", "m_score", "total_revenue", segment.alias("segment"))


def category_margin(finance: DataFrame) -> DataFrame:
    """Revenue, cost and margin per category, with the share of total margin in percent."""
    per = finance.groupBy("category").agg(
        exact_sum("revenue").alias("__revenue"),
        exact_sum("cost").alias("__cost"),
        exact_sum("margin").alias("__margin"),
    )
    # One row per category: the window over all of them stays small.
    total = F.sum("__margin").over(Window.partitionBy())
    return per.select(
        "category",
        F.round("__revenue", 2).alias("revenue"),
        F.round("__cost", 2).alias("cost"),
        F.round("__margin", 2).alias("margin"),
        F.round(F.try_divide(F.col("__margin"), total) * 100, 2).alias("pct_of_total_margin"),
    )


def product_revenue_leaderboard(finance: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the largest revenue, with units and margin.

    The per-product sums use partial aggregation, so the product holding a
    large share of all items is summed in every task before the shuffle.
    """
    per = finance.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("margin").alias("margin"),
    )
    named = per.join(products.select("product_id", "category", "name"), "product_id", "inner")
    top = top_rows(
        named.select("product_id", "category", "name", "units", "revenue", "margin"),
        [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()],
        k,
        position="revenue_rank",
    )
    return top


def product_pair_affinity(items: DataFrame) -> DataFrame:
    """How often two products are in the same order, and how much more often than by chance.

    Items are clustered by order once, which serves the copy removal and both
    sides of the pairing; pairs are counted in every task before the shuffle.
    An order has few products, so it adds few pairs.
    """
    held = items.select("order_id", "product_id").repartition(partitions_for(items), "order_id").distinct()
    a, b = (held.select("order_id", F.col("product_id").alias(n)) for n in ("product_a", "product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b")).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together")
    )
    per = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    orders = items.select(F.count_distinct("order_id")).scalar()
    together, n_a, n_b = F.col("orders_together"), F.col("__a"), F.col("__b")
    return (
        pairs.join(per.select(F.col("product_id").alias("product_a"), F.col("n").alias("__a")), "product_a")
        .join(per.select(F.col("product_id").alias("product_b"), F.col("n").alias("__b")), "product_b")
        .select(
            "product_a", "product_b", "orders_together",
            (together / orders).alias("support"),
            (together / n_a).alias("confidence_ab"),
            (together / n_b).alias("confidence_ba"),
            ((together / orders) / ((n_a / orders) * (n_b / orders))).alias("lift"),
        )
    )


def channel_key(c: Column | str) -> Column:
    """Acquisition channel with all white space removed, lower-cased."""
    return normalize_label(c)


def channel_revenue_summary(
    customers: DataFrame, orders: DataFrame, order_fin: DataFrame
) -> DataFrame:
    """Customers, buyers, orders, revenue and days to first order per channel.

    All three inputs are reduced to one row per customer first, then joined
    on ``customer_id``; order ids whose customer has no customers row fall
    into the null channel.
    """
    cust = customers.select(
        "customer_id", channel_key("acquisition_channel").alias("channel"), "signup_date",
        F.lit(1).alias("__is_customer"),
    )
    per_orders = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("__orders"), F.min("order_date").alias("__first_order")
    )
    per_revenue = order_fin.groupBy("customer_id").agg(F.sum("order_revenue").alias("__revenue"))
    joined = cust.join(per_orders, "customer_id", "full_outer").join(per_revenue, "customer_id", "full_outer")
    return joined.groupBy("channel").agg(
        F.count("__is_customer").alias("customers"),
        F.count("__orders").alias("buyers"),
        F.coalesce(F.sum("__orders"), F.lit(0)).cast("long").alias("orders"),
        F.sum("__revenue").alias("revenue"),
        F.avg(F.datediff("__first_order", "signup_date").cast("double")).alias("avg_days_to_first_order"),
    )


def order_finance_monthly(order_fin: DataFrame) -> DataFrame:
    """Orders, revenue, cost and margin per order month, with margin as a share of revenue.

    One grouped aggregation over the per-order table, combined map-side, so
    a month holding most orders is pre-summed in every task.
    """
    months = (
        order_fin.where(F.col("order_date").isNotNull())
        .groupBy(month_key("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_revenue").alias("revenue"),
            F.sum("order_cost").alias("cost"),
            F.sum("order_margin").alias("margin"),
        )
    )
    return months.select(
        "order_month", "orders", "revenue", "cost", "margin",
        F.try_divide(F.col("margin"), F.when(F.col("revenue") != 0, F.col("revenue"))).alias("margin_rate"),
    )


def daily_revenue_trend(order_fin: DataFrame) -> DataFrame:
    """Orders, revenue and margin per order day, with a trailing seven-day revenue.

    The trailing sum is a range window over the day numbers; it runs over
    the per-day table, whose size is bounded by the calendar.
    """
    days = (
        order_fin.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_revenue").alias("revenue"),
            F.sum("order_margin").alias("margin"),
        )
    )
    day_no = F.unix_date("order_date")
    trailing = Window.orderBy(day_no).rangeBetween(-6, 0)
    return days.select(
        "order_date", "orders", "revenue", "margin",
        F.sum("revenue").over(trailing).alias("trailing_7d_revenue"),
    )


def active_customers_approx(orders: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct ordering customers per month (HyperLogLog++), exact order counts."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(month_key("order_date").alias("order_month"))
        .agg(
            F.approx_count_distinct("customer_id", relative_error).alias("active_customers"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Mean and longest days between consecutive orders of each repeat customer.

    Orders are first counted per (customer, day): the gap sequence only needs
    distinct days, whose number per customer is bounded by the calendar, so
    the per-customer window never holds more than that.
    """
    days = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    prev = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.select("customer_id", "order_date", "__n", F.datediff("order_date", prev).alias("__gap"))
    per = gaps.groupBy("customer_id").agg(
        F.sum("__n").alias("orders"),
        F.min("order_date").alias("__first"),
        F.max("order_date").alias("last_order_date"),
        F.max("__gap").alias("__max_gap"),
    )
    return per.where(F.col("orders") >= 2).select(
        "customer_id",
        "orders",
        (F.datediff("last_order_date", "__first") / (F.col("orders") - 1)).alias("avg_gap_days"),
        F.coalesce("__max_gap", F.lit(0)).cast("int").alias("max_gap_days"),
        "last_order_date",
    )


def item_surrogate_keys(items: DataFrame) -> DataFrame:
    """Consecutive numbers 1..n for distinct items, by order then item id."""
    distinct = distinct_items(items).select("order_item_id", "order_id")
    return surrogate_key(distinct, ["order_id", "order_item_id"], out="seq")


def order_sample(orders: DataFrame, fraction: float = 0.6, seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample of orders, decided by order id and seed."""
    return bernoulli_sample(orders, ["order_id"], fraction, seed).select(
        "order_id", "customer_id", "order_date"
    )


# Audits -------------------------------------------------------------------

def key_audit(products, customers, orders, items) -> DataFrame:
    """Repeated or missing primary keys in the four retail tables."""
    parts = [
        quality.audit_primary_key(products, "products", "product_id"),
        quality.audit_primary_key(customers, "customers", "customer_id"),
        quality.audit_primary_key(orders, "retail_orders", "order_id"),
        quality.audit_primary_key(items, "retail_order_items", "order_item_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_rules() -> dict[str, dict[str, Column]]:
    """The schema's rules per table; a rule's column is true for rows that break it."""
    return {
        "products": quality.not_null_rules(["category", "name", "unit_cost", "unit_price"]),
        "customers": {
            **quality.not_null_rules(["signup_date", "acquisition_channel"]),
            "channel_allowed": ~F.col("acquisition_channel").isin(*CHANNELS),
        },
        "retail_orders": quality.not_null_rules(["customer_id", "order_date"]),
        "retail_order_items": {
            **quality.not_null_rules(["order_id", "product_id", "quantity"]),
            "quantity_positive": ~(F.col("quantity") > 0),
        },
    }


def row_rule_audit(products, customers, orders, items) -> DataFrame:
    """Not-null, allowed-channel and positive-quantity rule violations (13 rows)."""
    tables = zip((products, customers, orders, items), row_rules().items())
    return reduce(DataFrame.unionByName, [quality.audit_row_rules(df, name, rules) for df, (name, rules) in tables])


def checked_rows(rows: DataFrame, rules: Mapping[str, Column], parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that each row breaks.

    ``parents`` maps a link column to the table, with a column of the same
    name, that must hold its values; a missing one breaks ``parent:<column>``.
    """
    tests = dict(rules)
    for key, parent in parents.items():
        known = parent.select(F.col(key).alias(f"__{key}")).distinct()
        rows = rows.join(known, F.col(key) == F.col(f"__{key}"), "left")
        tests[f"parent:{key}"] = F.col(key).isNotNull() & F.col(f"__{key}").isNull()
    broken = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]))
    return rows.withColumn("broken_rules", broken).drop(*[f"__{key}" for key in parents])


def orphan_audit(customers, orders, items, products) -> DataFrame:
    """Child rows whose foreign key has no parent, per retail link (3 rows)."""
    parts = [
        quality.audit_foreign_key(orders, "customer_id", customers, "customer_id",
                                  "retail_orders.customer_id -> customers"),
        quality.audit_foreign_key(items, "order_id", orders, "order_id",
                                  "retail_order_items.order_id -> retail_orders"),
        quality.audit_foreign_key(items, "product_id", products, "product_id",
                                  "retail_order_items.product_id -> products"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_shapes(products, customers, orders, items) -> DataFrame:
    """Row and column counts of the four retail tables."""
    return quality.table_shapes(
        {"products": products, "customers": customers, "retail_orders": orders, "retail_order_items": items}
    )


# Repeat orders ------------------------------------------------------------

REPEAT_DAYS = 90


def order_history(orders: DataFrame, finance: DataFrame, cuts: Mapping[str, dt.date]) -> DataFrame:
    """What is known of every customer on each of several days, all from one pass over the orders.

    For each name in ``cuts`` a struct with ``recency_days``, ``order_count``,
    ``revenue`` up to that day, and ``ordered_again``: whether an order follows
    within :data:`REPEAT_DAYS`. Customers without an earlier order have a null struct.
    """
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "customer_id", "order_date")
    priced = dated.join(finance.select("order_id", "order_revenue"), "order_id", "left")
    aggregates, columns = [], []
    for name, day in cuts.items():
        past = F.col("order_date") <= F.lit(day)
        later = ~past & (F.col("order_date") <= F.lit(day + dt.timedelta(days=REPEAT_DAYS)))
        aggregates += [
            F.max(F.when(past, F.col("order_date"))).alias(f"__last_{name}"), F.count_if(past).alias(f"__count_{name}"),
            F.sum(F.when(past, F.col("order_revenue"))).alias(f"__revenue_{name}"), F.max(later).alias(f"__again_{name}"),
        ]
        columns.append(F.when(F.col(f"__count_{name}") > 0, F.struct(
            F.date_diff(F.lit(day), f"__last_{name}").alias("recency_days"), F.col(f"__count_{name}").alias("order_count"),
            F.coalesce(f"__revenue_{name}", F.lit(0.0)).alias("revenue"), F.col(f"__again_{name}").cast("int").alias("ordered_again"),
        )).alias(name))
    return priced.groupBy("customer_id").agg(*aggregates).select("customer_id", *columns)


def repeat_order_prediction(orders: DataFrame, finance: DataFrame) -> DataFrame:
    """Every customer's chance of another order in the last :data:`REPEAT_DAYS` days of the table.

    The model learns from the same measures taken that many days earlier, with
    the orders since then as outcome, so no order of the predicted period is
    used. If there was no customer yet to learn from, each chance is 0.5.
    """
    work_root(orders.sparkSession)
    last = orders.agg(F.max("order_date")).first()[0] or dt.date(1970, 1, 1)
    now = last - dt.timedelta(days=REPEAT_DAYS)
    history = order_history(orders, finance, {"now": now, "before": now - dt.timedelta(days=REPEAT_DAYS)}).checkpoint()
    inputs = [F.log1p("recency_days").alias("__recency"), F.log1p("order_count").alias("__orders"), F.asinh("revenue").alias("__revenue")]
    known = history.where("before is not null").select("before.*").select("ordered_again", *inputs)
    rows = history.where("now is not null").select("customer_id", "now.*")
    names = ["customer_id", "recency_days", "order_count", "revenue", "ordered_again"]
    if known.isEmpty():
        return rows.select(*names, F.lit(0.5).alias("probability"))
    model = modeling.fit_numeric(known, ["__recency", "__orders", "__revenue"], "ordered_again")
    return modeling.score_rows(model, rows.select("*", *inputs), names).drop("prediction")
