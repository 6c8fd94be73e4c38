"""Whole runs: validate inputs, build the reports and store them.

Each job writes below ``<spark.checkpoint.dir>/tally/<job name>/`` unless an
output folder is given, replaces what an earlier run stored there, and
returns one ``(output, row_count)`` row per stored table, counted from the
stored files. Intermediate tables that several reports share are stored
first and read back, which cuts their lineage: a lost executor then costs a
re-read, not a recomputation of the whole run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import modeling
from tally.plans import flights, incidents, retail, workforce
from tally.session import finished_folders, job_folder, partitions_for
from tally.sources.files import first_available_scan
from tally.sources.sinks import RUN, append_once, appended, clustered_write, csv_sink, materialize
from tally.sources.tables import read_table, table_path


def _counts(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "output string, row_count long")


def retail_analytics_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate the retail tables, then store finance, cohort, RFM and category reports.

    Stored: the three audits under ``audit/``, the five reports, and layouts of
    order items bucketed by ``order_id`` and orders bucketed by ``customer_id``
    (``layout/``), which the reports read without shuffling them again.
    """
    out = out or job_folder(spark, "retail_analytics_job")
    products, customers, orders, items = (
        read_table(spark, folder, n) for n in ("products", "customers", "retail_orders", "retail_order_items")
    )
    materialize(retail.key_audit(products, customers, orders, items), f"{out}/audit/keys")
    materialize(retail.row_rule_audit(products, customers, orders, items), f"{out}/audit/row_rules")
    materialize(retail.orphan_audit(customers, orders, items, products), f"{out}/audit/orphans")

    clustered_write(items, "tally_retail_order_items", f"{out}/layout/retail_order_items",
                    ["order_id"], partitions_for(items), ["order_id", "order_item_id"])
    clustered_write(orders, "tally_retail_orders", f"{out}/layout/retail_orders",
                    ["customer_id"], partitions_for(orders), ["customer_id", "order_date"])

    # From here on items are read clustered by order, and orders by customer.
    items, orders = spark.table("tally_retail_order_items"), spark.table("tally_retail_orders")
    counts = []
    n = materialize(retail.item_finance(items, products, bucketed=True), f"{out}/retail_item_finance")
    counts.append(("retail_item_finance", n))
    n = materialize(retail.order_finance(orders, items, products, bucketed=True), f"{out}/retail_order_finance")
    counts.append(("retail_order_finance", n))
    order_fin = spark.read.parquet(f"{out}/retail_order_finance")
    counts.append(("cohort_retention", materialize(retail.cohort_retention(orders), f"{out}/cohort_retention")))
    counts.append(("rfm_scores", materialize(retail.rfm_scores(orders, order_fin), f"{out}/rfm_scores")))
    finance = spark.read.parquet(f"{out}/retail_item_finance")
    counts.append(("category_margin", materialize(retail.category_margin(finance), f"{out}/category_margin")))
    return _counts(spark, counts)


def rfm_history_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Add the customer scores of every month that has ended since the last run to a stored history.

    Each input folder has its own history, which is returned. A month is added
    once: a repeated run adds nothing, and what a broken run left is ignored.
    """
    out = out or job_folder(spark, "rfm_history_job", hashlib.sha256(folder.encode()).hexdigest()[:16])
    products, orders, items = (read_table(spark, folder, n) for n in ("products", "retail_orders", "retail_order_items"))
    runs = finished_folders(spark, out, RUN)
    after = max((run.partition("_")[2] for run in runs), default=None)
    latest = orders.agg(F.max("order_date")).first()[0]
    scores = retail.month_end_scores(orders, retail.order_finance(orders, items, products), after)
    if latest is not None:
        # The day after the latest order lies in the first month that isn't complete.
        last = (latest + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1)
        if after is None or f"{last:%Y-%m}" > after:
            append_once(scores, out, f"{after or 'start'}_{last:%Y-%m}")
    return appended(spark, out, scores.schema)


def retail_load_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the retail rows that meet every rule, and quarantine the others with the rules they break.

    A row also needs its parent rows to have been loaded, so the tables load
    in order. Stored per table: ``loaded/`` and ``quarantine/`` (all columns
    and ``broken_rules``), replacing earlier runs. Returns one row per
    rejected row and broken rule.
    """
    out = out or job_folder(spark, "retail_load_job", hashlib.sha256(folder.encode()).hexdigest()[:16])
    links = {
        "products": {}, "customers": {}, "retail_orders": {"customer_id": "customers"},
        "retail_order_items": {"order_id": "retail_orders", "product_id": "products"},
    }
    loaded, rejected = {}, []
    for name, rules in retail.row_rules().items():
        rows = read_table(spark, folder, name)
        if name == "retail_order_items":
            rows = retail.distinct_items(rows)
        parents = {key: loaded[parent] for key, parent in links[name].items()}
        materialize(retail.checked_rows(rows, rules, parents), f"{out}/checked/{name}")
        checked, passed = spark.read.parquet(f"{out}/checked/{name}"), F.size("broken_rules") == 0
        materialize(checked.where(passed).drop("broken_rules"), f"{out}/loaded/{name}")
        materialize(checked.where(~passed), f"{out}/quarantine/{name}")
        loaded[name] = spark.read.parquet(f"{out}/loaded/{name}")
        rejected.append(spark.read.parquet(f"{out}/quarantine/{name}").select(
            F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("row_key"), F.explode("broken_rules").alias("rule")
        ))
    return reduce(DataFrame.unionByName, rejected)


def workforce_analytics_job(
    spark: SparkSession, folder: str, out: str | None = None, as_of: dt.date | str = workforce.AS_OF
) -> DataFrame:
    """Validate employees and sales, then store tenure, department and leaderboard reports.

    ``as_of`` stands in for today, so reruns give identical tables.
    """
    out = out or job_folder(spark, "workforce_analytics_job")
    employees = read_table(spark, folder, "employees")
    sales = read_table(spark, folder, "employee_sales")
    materialize(workforce.data_audit(employees, sales), f"{out}/audit")
    counts = []
    tenure = workforce.employee_tenure(employees, as_of)
    counts.append(("employee_tenure", materialize(tenure, f"{out}/employee_tenure")))
    stored_tenure = spark.read.parquet(f"{out}/employee_tenure")
    counts.append(("department_tenure", materialize(workforce.department_tenure(stored_tenure), f"{out}/department_tenure")))
    counts.append(("sales_leaderboard", materialize(workforce.sales_leaderboard(sales, employees), f"{out}/sales_leaderboard")))
    board = spark.read.parquet(f"{out}/sales_leaderboard")
    counts.append(("top_performers", materialize(workforce.top_performers(board), f"{out}/top_performers")))
    return _counts(spark, counts)


def employee_sales_monthly(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store net sales per employee and month, quarantining malformed months.

    Each input folder has its own output folder. The monthly table and the quarantine (``id``, ``employee_id``,
    ``raw_month``, ``sales_amount``) replace earlier runs; the stored monthly
    table is returned.
    """
    out = out or job_folder(spark, "employee_sales_monthly", hashlib.sha256(folder.encode()).hexdigest()[:16])
    employees = read_table(spark, folder, "employees")
    sales = read_table(spark, folder, "employee_sales")
    materialize(workforce.sales_quarantine(sales), f"{out}/quarantine")
    materialize(workforce.employee_sales_monthly(sales, employees), f"{out}/monthly")
    return spark.read.parquet(f"{out}/monthly")


def flight_delay_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean flights, summarize delays, fit and evaluate the delay model, export results.

    The cleaned table is stored once and every later step reads it back.
    CSV exports (with a header row): cleaned flights, origin summary and
    coefficients. Also stored: the null profile, carrier rates, the delay
    matrix, the class report and the AUC of the held-out rows.
    """
    out = out or job_folder(spark, "flight_delay_job")
    raw = read_table(spark, folder, "flights")
    counts = []
    counts.append(("flights_clean", materialize(flights.flights_clean(raw), f"{out}/flights_clean")))
    clean = spark.read.parquet(f"{out}/flights_clean")
    csv_sink(clean, f"{out}/export/flights_clean_csv")
    materialize(flights.null_counts(clean), f"{out}/flights_null_profile")
    counts.append(("delay_rate_by_carrier", materialize(flights.delay_rate_by_carrier(clean), f"{out}/delay_rate_by_carrier")))
    counts.append(("delay_rate_matrix", materialize(flights.delay_rate_matrix(clean), f"{out}/delay_rate_matrix")))
    counts.append(("origin_summary", materialize(flights.origin_summary(clean), f"{out}/origin_summary")))
    csv_sink(spark.read.parquet(f"{out}/origin_summary"), f"{out}/export/origin_summary_csv")

    fitted = flights.fit_delay_model(clean)
    coefs = flights.coefficients(fitted)
    counts.append(("delay_model_coefficients", materialize(coefs, f"{out}/delay_model_coefficients")))
    csv_sink(spark.read.parquet(f"{out}/delay_model_coefficients"), f"{out}/export/delay_model_coefficients_csv")
    materialize(flights.predictions(fitted), f"{out}/delay_model_predictions")
    preds = spark.read.parquet(f"{out}/delay_model_predictions")
    counts.append(("delay_class_report", materialize(modeling.class_report(preds), f"{out}/delay_class_report")))
    counts.append(("delay_model_auc", materialize(flights.model_auc(preds), f"{out}/delay_model_auc")))
    return _counts(spark, counts)


def flight_cancellation_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Join flights to their status, summarize the causes, fit and evaluate the cancellation model.

    CSV exports (with a header row): the model's strongest drivers and the
    reasons per month. Also stored: the split rows, the held-out
    probabilities, the class report at the 0.5 cut and the returned summary.
    """
    out = out or job_folder(spark, "flight_cancellation_job", hashlib.sha256(folder.encode()).hexdigest()[:16])
    raw, status = read_table(spark, folder, "flights"), read_table(spark, folder, "flight_cancellations")
    csv_sink(flights.cancellation_reasons(raw, status), f"{out}/export/cancellation_reasons_csv")
    materialize(flights.split_cancellations(flights.model_columns(raw), status), f"{out}/split")
    split = spark.read.parquet(f"{out}/split")
    model = flights.fit_cancellation_model(split)
    csv_sink(flights.cancellation_drivers(spark, model), f"{out}/export/cancellation_drivers_csv")
    scored = modeling.score_rows(model, split.where(F.col("split") == "test"), ["flight_id", "cancelled"])
    materialize(scored, f"{out}/predictions")
    scored = spark.read.parquet(f"{out}/predictions")
    materialize(modeling.class_report(scored, "cancelled"), f"{out}/class_report")
    materialize(flights.cancellation_summary(split, scored), f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def offense_workbook_job(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    population_sources: Sequence[str] | None = None,
) -> DataFrame:
    """Clean every workbook's first sheet, compute shares, long form and national rates.

    The population comes from the first of ``population_sources`` that loads
    (by default the folder's ``population_estimates``). Nothing is written
    unless exactly one population row is named ``United States``.
    Stored: ``offense_detail``, ``offense_totals``, ``offense_long`` and
    ``offense_rates_national`` (with the shares); the last two are also
    exported as CSV with a header row.
    """
    out = out or job_folder(spark, "offense_workbook_job")
    sources = list(population_sources or [table_path(folder, "population_estimates")])
    population = first_available_scan(spark, sources)
    # Fails here, before any output is written, unless the nation row is unique.
    incidents.latest_estimate(population).collect()

    rows = read_table(spark, folder, "sheet_rows")
    counts = []
    clean_path = f"{out}/_offense_clean"
    materialize(incidents.offense_clean(rows), clean_path)
    clean = spark.read.parquet(clean_path)
    counts.append(("offense_detail", materialize(clean.where(~F.col("is_total")), f"{out}/offense_detail")))
    counts.append(("offense_totals", materialize(clean.where(F.col("is_total")), f"{out}/offense_totals")))
    counts.append(("offense_long", materialize(incidents.offense_long(clean), f"{out}/offense_long")))
    shares = incidents.offense_shares(clean).select("file_name", "row_index", "incident_share", "offense_share", "victim_share")
    rates = incidents.rates_national(clean, population).join(shares, ["file_name", "row_index"], "left")
    counts.append(("offense_rates_national", materialize(rates, f"{out}/offense_rates_national")))
    csv_sink(spark.read.parquet(f"{out}/offense_rates_national"), f"{out}/export/offense_rates_national_csv")
    csv_sink(spark.read.parquet(f"{out}/offense_long"), f"{out}/export/offense_long_csv")
    return _counts(spark, counts)
