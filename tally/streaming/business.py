"""Retail, workforce and offense streams kept equal to their batch reports.

* Order finance: order items arrive; per-order revenue, cost and margin are
  kept current. Products are a static lookup joined to each batch; orders
  are joined once, when the table is read.
* Employee sales: sales rows arrive; net monthly sales per employee are kept
  current as additive per-batch sums and malformed months are appended to a
  quarantine. Whether an employee is known is looked up when the table is read.
* Offense workbooks: spreadsheet rows arrive in any order and a workbook's
  rows may span batches. Data rows wait in the workbook's own state until its
  title and header rows have arrived; then they are parsed with the same
  functions as the batch report and added to per-area totals.

Copies are dropped by the row key, with state that lives in the query
checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tally.plans import incidents, workforce
from tally.schemas import EMPLOYEE_SALES, RETAIL_ORDER_ITEMS, SHEET_ROWS
from tally.streaming.tables import BatchRows, DeltaTable, file_stream, run_until_caught_up

# Order finance -------------------------------------------------------------

ORDER_STATE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_revenue", T.DoubleType()),
    T.StructField("order_cost", T.DoubleType()),
    T.StructField("order_margin", T.DoubleType()),
])


def run_order_finance(
    spark: SparkSession, source: str, products: DataFrame, out: str, files_per_batch: int = 1
) -> None:
    """Keep per-order sums of priced items current as order items arrive.

    Only the item keys are held as state: each batch's sums per order are
    additive contributions to a ``DeltaTable``.
    """
    items = file_stream(spark, source, RETAIL_ORDER_ITEMS, files_per_batch).dropDuplicates(["order_item_id"])
    prices = products.select("product_id", "unit_cost", "unit_price")
    revenue = F.col("quantity") * F.col("unit_price")
    cost = F.col("quantity") * F.col("unit_cost")
    priced = items.join(prices, "product_id", "inner").select(
        "order_id", revenue.alias("revenue"), cost.alias("cost"), (revenue - cost).alias("margin")
    )
    table = DeltaTable(f"{out}/order_totals", ["order_id"], ORDER_STATE)

    def add(batch: DataFrame, batch_id: int) -> None:
        table.add(batch.groupBy("order_id").agg(*[
            F.sum(c).alias(f"order_{c}") for c in ("revenue", "cost", "margin")
        ]), batch_id)

    run_until_caught_up(priced, f"{out}/_checkpoint", add)


def order_finance_table(spark: SparkSession, out: str, orders: DataFrame) -> DataFrame:
    totals = DeltaTable(f"{out}/order_totals", ["order_id"], ORDER_STATE).read(spark)
    return orders.select("order_id", "customer_id", "order_date").join(totals, "order_id", "inner")


# Employee sales ------------------------------------------------------------

SALES_SUMS = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("sales_amount", T.DoubleType()),
    T.StructField("entries", T.LongType()),
])

QUARANTINE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("raw_month", T.StringType()),
    T.StructField("sales_amount", T.DoubleType()),
])


class EmployeeSales:
    """Per-batch step of the employee sales stream.

    Batches arrive deduplicated on the sales row id, so each batch's sums
    per employee and valid month are additive contributions to a
    ``DeltaTable``; its malformed-month rows are appended to the quarantine.
    Both are written per batch, so a replayed batch replaces its own output.
    """

    def __init__(self, out: str):
        self.monthly = DeltaTable(f"{out}/monthly", ["employee_id", "month"], SALES_SUMS)
        self.quarantine = BatchRows(f"{out}/quarantine", QUARANTINE)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        sums = (
            rows.select("employee_id", workforce.valid_month("month").alias("month"), "sales_amount")
            .where(F.col("month").isNotNull())
            .groupBy("employee_id", "month")
            .agg(F.sum("sales_amount").alias("sales_amount"), F.count(F.lit(1)).alias("entries"))
        )
        self.monthly.add(sums, batch_id)
        self.quarantine.append(workforce.sales_quarantine(rows), batch_id)
        rows.unpersist()


def run_employee_sales(spark: SparkSession, source: str, out: str, files_per_batch: int = 1) -> None:
    """Keep net sales per employee and month current; quarantine malformed months.

    One query reads the arriving sales rows once, drops re-sent copies by
    ``id`` and hands each batch to :class:`EmployeeSales`.
    """
    rows = file_stream(spark, source, EMPLOYEE_SALES, files_per_batch).dropDuplicates(["id"])
    run_until_caught_up(rows, f"{out}/_checkpoint", EmployeeSales(out))


def employee_sales_table(spark: SparkSession, out: str, employees: DataFrame) -> DataFrame:
    """Net sales per employee and month so far, flagged by whether the employee is known."""
    sums = DeltaTable(f"{out}/monthly", ["employee_id", "month"], SALES_SUMS).read(spark)
    known = employees.select("employee_id", F.lit(True).alias("__known")).dropDuplicates(["employee_id"])
    return sums.join(known, "employee_id", "left").select(
        "employee_id", "month", "sales_amount", "entries",
        F.coalesce("__known", F.lit(False)).alias("known_employee"),
    )


def sales_quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    return BatchRows(f"{out}/quarantine", QUARANTINE).read(spark)


# Offense workbooks ---------------------------------------------------------

AREA_STATE = T.StructType([
    T.StructField("area", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("incidents", T.DoubleType()),
    T.StructField("offenses", T.DoubleType()),
    T.StructField("victims", T.DoubleType()),
])
LAYOUT_ROWS = (incidents.TITLE_ROW, incidents.HEADER_ROW)


def held_rows(held: dict, arrived: Iterable[tuple[int, list]]) -> list[tuple[int, list]]:
    """Rows of one workbook that can be parsed now; ``held`` is what it keeps and is changed in place.

    ``held`` has the numbers of all rows ``seen``, the ``layout`` rows (title
    and header) and the ``waiting`` ones. Nothing is released before the
    layout is complete; from then on, each release starts with the layout
    rows. Rows that were seen before are copies.
    """
    before = len(held["layout"])
    for number, cells in arrived:
        if number not in held["seen"]:
            held["seen"].append(number)
            held["layout" if number in LAYOUT_ROWS else "waiting"].append((number, cells))
    complete = len(held["layout"]) == len(LAYOUT_ROWS)
    if not complete or (before == len(held["layout"]) and not held["waiting"]):
        return []
    ready, held["waiting"] = [*held["layout"], *held["waiting"]], []
    return ready


def release_rows(
    key: tuple[str], arrived: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """:func:`held_rows` with the workbook's rows kept in the stream's own state."""
    held = json.loads(state.get[0]) if state.exists else {"seen": [], "layout": [], "waiting": []}
    rows = ((int(n), list(c)) for part in arrived for n, c in zip(part["row_index"], part["cells"], strict=True))
    ready = held_rows(held, rows)
    state.update((json.dumps(held),))
    out = pd.DataFrame(ready, columns=["row_index", "cells"])
    out.insert(0, "sheet_index", 0)
    out.insert(0, "file_name", key[0])
    yield out


def run_offense_workbooks(spark: SparkSession, source: str, out: str, files_per_batch: int = 1) -> None:
    """Keep area and year offense totals current as workbook rows arrive.

    Each workbook's title and header, and the rows that wait for them, are
    keyed state: a batch only touches the workbooks that it has rows of,
    however many came before. Released rows are parsed with the functions of
    the batch reports and added to the totals of their area and year.
    """
    rows = file_stream(spark, source, SHEET_ROWS, files_per_batch).where(F.col("sheet_index") == 0)
    released = rows.groupBy("file_name").applyInPandasWithState(
        release_rows, SHEET_ROWS, "held string", "append", GroupStateTimeout.NoTimeout
    )
    totals = DeltaTable(f"{out}/totals", ["area", "year"], AREA_STATE)

    def add(batch: DataFrame, batch_id: int) -> None:
        ready = batch.persist()
        layout = ready.where(F.col("row_index").isin(*LAYOUT_ROWS))
        clean = incidents.detail_rows(incidents.offense_clean(ready))
        per_file = clean.groupBy("file_name").agg(*[F.sum(c).alias(c) for c in incidents.SHARED])
        # A workbook counts for its area and year even while it has no rows yet.
        titled = incidents.workbook_area_year(layout).join(per_file, "file_name", "left")
        totals.add(titled.groupBy("area", "year").agg(*[F.sum(c).alias(c) for c in incidents.SHARED]), batch_id)
        ready.unpersist()

    run_until_caught_up(released, f"{out}/_checkpoint", add)


def offense_rates_table(spark: SparkSession, out: str, population: DataFrame) -> DataFrame:
    """Area and year counts with rates per 100,000, from the maintained totals."""
    totals = DeltaTable(f"{out}/totals", ["area", "year"], AREA_STATE).read(spark)
    pop = incidents.population_by_area_year(population)
    joined = totals.join(pop, ["area", "year"], "left")
    return joined.select(
        "area", "year", "population", *incidents.SHARED,
        *[incidents.rate_per_capita(c, F.col("population")).alias(f"{c}_per_100k") for c in incidents.SHARED],
    )
