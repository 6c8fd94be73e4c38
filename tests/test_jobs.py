"""Whole runs: stored tables match the reports, reruns replace, exports round-trip."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tally.plans import jobs
from tally.plans import retail as retail_plans
from tally.reports import flights, incidents, retail, workforce
from tally.sources.files import CSV_OPTIONS
from tally.sources.sinks import append_once, appended
from tests.conftest import data_root


def _folder():
    return os.path.join(data_root(), "sf0.01")


def _counts(df):
    return {r.output: r.row_count for r in df.collect()}


def test_retail_job_replaces_and_matches(spark):
    out = tempfile.mkdtemp(prefix="tally-job-")
    first = _counts(jobs.retail_analytics_job(spark, _folder(), out))
    second = _counts(jobs.retail_analytics_job(spark, _folder(), out))
    assert first == second
    assert first["rfm_scores"] == retail.rfm_scores(spark, _folder()).count()
    stored = spark.read.parquet(f"{out}/cohort_retention")
    assert sorted(stored.collect()) == sorted(retail.cohort_retention(spark, _folder()).collect())
    layout = spark.table("tally_retail_order_items")
    plan = layout.groupBy("order_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    folders = [f for f in os.listdir(f"{out}/layout/retail_order_items") if f.startswith("part-")]
    assert len(folders) <= 8  # one file for each bucket


def test_bucketed_items_are_summed_per_order_without_a_shuffle(spark):
    jobs.retail_analytics_job(spark, _folder(), tempfile.mkdtemp(prefix="tally-job-"))
    products = spark.read.parquet(os.path.join(_folder(), "products.parquet"))
    items = retail_plans.item_finance(spark.table("tally_retail_order_items"), products, bucketed=True)
    plan = items.groupBy("order_id").sum("revenue")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_score_history_grows_by_whole_months(spark):
    out, folder = tempfile.mkdtemp(prefix="tally-history-"), os.path.join(data_root(), "odd")
    history = jobs.rfm_history_job(spark, folder, out)
    rows = sorted(map(tuple, history.collect()))
    assert sorted(map(tuple, jobs.rfm_history_job(spark, folder, out).collect())) == rows
    orders = spark.read.parquet(os.path.join(folder, "retail_orders.parquet"))
    finance = retail.retail_order_finance(spark, folder).where("order_date is not null").persist()
    months = sorted({r[0] for r in rows})
    latest = orders.agg(F.max("order_date")).first()[0]
    assert months[-1] == f"{(latest + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1):%Y-%m}"
    for month in (months[0], months[len(months) // 2], months[-1]):
        # The scores as of the month's last day, from the orders up to then.
        day = (dt.date.fromisoformat(f"{month}-28") + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        end = spark.createDataFrame([(day,)], "order_date date")
        want = retail_plans.rfm_scores(end, finance.where(F.col("order_date") <= F.lit(day)))
        columns = ["customer_id", "order_count", "total_revenue", "recency_days", "r_score", "f_score", "m_score"]
        assert sorted(r[1:] for r in rows if r[0] == month) == sorted(map(tuple, want.select(*columns).collect()))


def test_rows_of_a_run_are_added_once(spark):
    path = f"{tempfile.mkdtemp(prefix='tally-once-')}/t"
    rows = spark.range(3)
    assert appended(spark, path, rows.schema).count() == 0
    assert append_once(rows, path, "a") and not append_once(rows, path, "a") and append_once(rows, path, "b")
    rows.write.parquet(f"{path}/run=c")
    os.remove(f"{path}/run=c/_SUCCESS")  # a run that broke off
    assert appended(spark, path, rows.schema).count() == 6
    assert append_once(rows, path, "c") and appended(spark, path, rows.schema).count() == 9


def test_workforce_job(spark):
    out = tempfile.mkdtemp(prefix="tally-job-")
    got = _counts(jobs.workforce_analytics_job(spark, _folder(), out))
    assert got["sales_leaderboard"] == workforce.sales_leaderboard(spark, _folder()).count()
    assert got["top_performers"] == workforce.top_performers(spark, _folder()).count()
    audit = spark.read.parquet(f"{out}/audit")
    assert audit.count() == 10


def test_sales_monthly_quarantine(spark):
    out = tempfile.mkdtemp(prefix="tally-job-")
    monthly = jobs.employee_sales_monthly(spark, _folder(), out)
    assert monthly.count() == workforce.employee_sales_monthly_report(spark, _folder()).count()
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.where("raw_month RLIKE '^[0-9]{4}-(0[1-9]|1[0-2])$'").count() == 0
    sales = spark.read.parquet(os.path.join(_folder(), "employee_sales.parquet"))
    assert monthly.agg({"entries": "sum"}).collect()[0][0] + bad.count() == sales.count()


def test_flight_job_exports(spark):
    out = tempfile.mkdtemp(prefix="tally-job-")
    got = _counts(jobs.flight_delay_job(spark, _folder(), out))
    assert got["flights_clean"] == flights.flights_clean(spark, _folder()).count()
    assert got["delay_class_report"] == 5 and got["delay_model_auc"] == 1
    stored = spark.read.parquet(f"{out}/origin_summary")
    exported = spark.read.options(**CSV_OPTIONS).schema(stored.schema).csv(f"{out}/export/origin_summary_csv")
    assert sorted(exported.collect()) == sorted(stored.collect())


def test_offense_job(spark):
    out = tempfile.mkdtemp(prefix="tally-job-")
    got = _counts(jobs.offense_workbook_job(spark, _folder(), out))
    assert got["offense_long"] == incidents.offense_long(spark, _folder()).count()
    rates = spark.read.parquet(f"{out}/offense_rates_national")
    assert {"incident_share", "incidents_per_100k"} <= set(rates.columns)


def test_offense_job_falls_back_and_refuses_bad_population(spark):
    out = tempfile.mkdtemp(prefix="tally-job-")
    missing = os.path.join(out, "no-such-source.parquet")
    good = os.path.join(_folder(), "population_estimates.parquet")
    got = _counts(jobs.offense_workbook_job(spark, _folder(), out, [missing, good]))
    assert got["offense_detail"] > 0
    dup = os.path.join(out, "dup_population")
    pop = spark.read.parquet(good)
    pop.unionByName(pop.where("trim(NAME) = 'United States'")).write.parquet(dup)
    fresh = tempfile.mkdtemp(prefix="tally-job-")
    with pytest.raises(Exception):
        jobs.offense_workbook_job(spark, _folder(), fresh, [dup])
    assert os.listdir(fresh) == []
