"""Model comparison, cancellation model, repeat-order prediction and CSV population releases."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from tally.operators import modeling
from tally.plans import incidents, retail
from tally.plans.jobs import flight_cancellation_job
from tally.reports import flights as flight_reports
from tally.session import run_folder
from tally.sources.sinks import csv_sink
from tests.conftest import data_root


def pair_auc(rows):
    """Share of (positive, negative) pairs in which the positive scores higher, ties counting one half."""
    ones, zeros = ([p for y, p in rows if y == label] for label in (1, 0))
    return sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_log_loss_limits_probabilities(spark):
    rows = [(1, 0.8), (0, 0.8), (1, 0.0), (0, 0.0), (1, 1.0)]
    got = spark.createDataFrame(rows, "y int, p double").agg(modeling.log_loss("y", "p")).first()[0]
    limited = [min(max(p if y else 1 - p, 1e-15), 1 - 1e-15) for y, p in rows]
    assert math.isclose(got, sum(-math.log(p) for p in limited) / len(rows), rel_tol=1e-9)


def test_three_models_are_judged_on_the_same_rows(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = {r.model: r for r in flight_reports.delay_model_comparison(spark, folder).collect()}
    fitted = flight_reports.delay_model(spark, folder)
    assert set(rows) == {"base_rate", "logistic", "trees"}
    assert {r.test_rows for r in rows.values()} == {fitted.test.count()}
    rate = fitted.train.agg(F.avg("delayed_15min")).first()[0]
    late = [r[0] for r in fitted.test.select("delayed_15min").collect()]
    want = -sum(math.log(rate if y else 1 - rate) for y in late) / len(late)
    assert rows["base_rate"].roc_auc == 0.5 and math.isclose(rows["base_rate"].log_loss, want, rel_tol=1e-9)
    assert rows["logistic"].roc_auc == flight_reports.delay_model_auc(spark, folder).first().roc_auc


def test_cancellation_run_can_be_repeated(spark):
    folder, out = os.path.join(data_root(), "sf0.001"), run_folder(spark, "tests", "cancellations")
    first = flight_cancellation_job(spark, folder, out).collect()
    assert flight_cancellation_job(spark, folder, out).collect() == first
    (row,) = first
    split = spark.read.parquet(f"{out}/split")
    assert row.modelling_rows == split.count() and row.test_rows == math.ceil(0.25 * row.modelling_rows)
    assert abs(row.test_cancelled - 0.25 * row.cancelled_rows) <= 1
    scored = [tuple(r) for r in spark.read.parquet(f"{out}/predictions").select("cancelled", "probability").collect()]
    assert math.isclose(row.roc_auc, pair_auc(scored), rel_tol=1e-9)
    assert spark.read.csv(f"{out}/export/cancellation_drivers_csv", header=True).columns == ["side", "position", "feature", "coef"]


def test_later_orders_do_not_change_the_predicted_chance(spark):
    last, rows = dt.date(2025, 12, 31), []
    for c in range(300):  # loyal customers order every month, others stopped at different times
        for k in range(2 + c % 9):
            rows.append((len(rows), c, last - dt.timedelta(days=(30 if c % 3 else 75 + c % 50) * k + c % 29)))
    rows += [(len(rows), 7, last), (len(rows) + 1, 8, None), (len(rows) + 2, 999, last)]
    cut = last - dt.timedelta(days=90)
    finance = spark.createDataFrame([(i, 10.0 + i % 50) for i, _, _ in rows if i % 4], "order_id long, order_revenue double")
    table = spark.createDataFrame(rows, "order_id long, customer_id long, order_date date")
    got = {r.customer_id: r for r in retail.repeat_order_prediction(table, finance).collect()}
    for c in range(300):
        past = [(i, d) for i, own, d in rows if own == c and d and d <= cut]
        assert (c in got) == bool(past)
        if past:
            assert got[c].recency_days == (cut - max(d for _, d in past)).days and got[c].order_count == len(past)
            assert math.isclose(got[c].revenue, sum(10.0 + i % 50 for i, _ in past if i % 4))
            assert got[c].ordered_again == any(own == c and d and d > cut for _, own, d in rows)
    assert 999 not in got and all(0 <= r.probability <= 1 for r in got.values())
    fewer = table.where((F.col("order_date") <= F.lit(cut)) | (F.col("order_date") == F.lit(last)))
    again = {r.customer_id: r.probability for r in retail.repeat_order_prediction(fewer, finance).collect()}
    assert again == pytest.approx({c: r.probability for c, r in got.items()})
    assert retail.repeat_order_prediction(table.limit(0), finance).collect() == []


def test_first_readable_release_is_loaded_as_text(spark):
    out = run_folder(spark, "tests", "releases")
    names = ["Plain", " Outer spaces ", 'Said "so", twice', "Two\nlines", "Twin", "Twin"]
    rows = spark.createDataFrame([("010", n, 5, None if n == "Plain" else i) for i, n in enumerate(names)],
                                 "SUMLEV string, NAME string, POPESTIMATE2022 long, POPESTIMATE2023 long")
    csv_sink(rows, f"{out}/2023.csv")
    got = incidents.load_population(spark, [(2024, f"{out}/2024.csv"), (2023, f"{out}/2023.csv")]).collect()
    want = [(2023, "010", n, "POPESTIMATE2023", None if n == "Plain" else i) for i, n in enumerate(names)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    with pytest.raises(Exception, match="older.csv"):
        incidents.load_population(spark, [(2024, f"{out}/2024.csv"), (2022, f"{out}/older.csv")])
