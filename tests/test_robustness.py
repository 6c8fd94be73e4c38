"""Changed, damaged and unusually large inputs give right results or an error, never silently wrong ones."""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.operators.sampling import quotas_of_counts
from tally.plans import jobs, workforce
from tally.reports import flights, incidents, retail
from tally.sources.files import csv_scan, first_available_scan
from tally.sources.sinks import csv_sink
from tally.streaming.tables import BatchRows
from tests.conftest import data_root


def small():
    return os.path.join(data_root(), "sf0.001")


def test_unreadable_stream_table_raises_and_missing_one_is_empty(spark):
    root = tempfile.mkdtemp()
    table = BatchRows(f"{root}/rows", T.StructType([T.StructField("x", T.LongType())]))
    assert table.read(spark).count() == 0
    table.append(spark.range(3).withColumnRenamed("id", "x"), 0)
    assert table.read(spark).count() == 3
    spark.range(3).write.parquet(f"{root}/rows/stray/inner=1")
    with pytest.raises(PySparkException):
        table.read(spark).count()


@pytest.mark.parametrize("year", [2023, 2025])
def test_population_follows_the_stored_years(spark, year):
    folder = tempfile.mkdtemp()
    people = spark.read.parquet(f"{small()}/population_estimates.parquet")
    last = people.withColumn(f"POPESTIMATE{year}", F.lit(1000) + F.col("POPESTIMATE2022") * 0)
    last.drop("POPESTIMATE2024").write.parquet(f"{folder}/population_estimates.parquet")
    row = incidents.population_latest_estimate(spark, folder).first()
    assert (row.estimate_column, row.population) == (f"POPESTIMATE{year}", 1000.0)


def test_overwritten_flights_get_a_new_model(spark):
    folder = "file:" + tempfile.mkdtemp()
    rows = spark.read.parquet(f"{small()}/flights.parquet")
    rows.where("flight_id % 2 = 0").write.parquet(f"{folder}/flights.parquet")
    first = flights.delay_model(spark, folder)
    assert flights.delay_model(spark, folder) is first
    rows.write.mode("overwrite").parquet(f"{folder}/flights.parquet")
    assert flights.delay_model(spark, folder) is not first


def test_quotas_are_exact_for_billions_of_rows(spark):
    sizes = {0: 30_000_000_001, 1: 10_000_000_002}
    counts = spark.createDataFrame(list(sizes.items()), "label int, __n long")
    got = {r.label: r["__quota"] for r in quotas_of_counts(counts, "label", 0.25).collect()}
    test = -(-sum(sizes.values()) // 4)
    base = {k: test * n // sum(sizes.values()) for k, n in sizes.items()}
    most = max(sizes, key=lambda k: test * sizes[k] % sum(sizes.values()))
    assert got == base | {most: base[most] + test - sum(base.values())}


def test_damaged_first_source_is_skipped_and_csv_is_read(spark):
    root = tempfile.mkdtemp()
    with open(f"{root}/bad.parquet", "w") as bad:
        bad.write("not a table")
    csv_sink(spark.createDataFrame([("two\nlines", 1), ('a "b", c', 2)], "name string, n int"), f"{root}/people.csv")
    got = first_available_scan(spark, [f"{root}/bad.parquet", f"{root}/missing.parquet", f"{root}/people.csv"])
    assert sorted(map(tuple, got.collect())) == [('a "b", c', 2), ("two\nlines", 1)]
    assert csv_scan(spark, f"{root}/people.csv").count() == 2


def test_shapes_count_stored_columns(spark):
    folder = tempfile.mkdtemp()
    for name in ("products", "customers", "retail_orders", "retail_order_items"):
        spark.read.parquet(f"{small()}/{name}.parquet").withColumn("extra", F.lit(1)).write.parquet(f"{folder}/{name}.parquet")
    shapes = {r.table_name: r.column_count for r in retail.retail_table_shapes(spark, folder).collect()}
    assert shapes["products"] == 6 and shapes["customers"] == 4


def test_month_with_a_trailing_line_break_is_malformed(spark):
    rows = spark.createDataFrame([("2024-03",), ("2024-03\n",)], "month string")
    assert [r.ok for r in rows.select(F.col("month").rlike(workforce.MONTH_PATTERN).alias("ok")).collect()] == [True, False]


def test_monthly_sales_of_two_folders_stay_apart(spark):
    first = jobs.employee_sales_monthly(spark, small())
    rows = first.count()
    jobs.employee_sales_monthly(spark, os.path.join(data_root(), "odd"))
    assert first.count() == rows
