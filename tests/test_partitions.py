"""Shuffles of large tables get more partitions, so that one task's share stays the same."""

import pytest
from pyspark.sql import functions as F

from tally import session
from tally.operators.ordering import consecutive_positions
from tally.plans import retail


@pytest.fixture
def tables(spark, tmp_path, monkeypatch):
    """Orders, items and products in a folder with a space in its name, counted as large tables."""
    made = {
        "orders": spark.range(300).select(F.col("id").alias("order_id"), (F.col("id") % 50).alias("customer_id"),
                                          F.lit("2025-01-01").cast("date").alias("order_date")),
        "items": spark.range(900).select(F.col("id").alias("order_item_id"), (F.col("id") % 300).alias("order_id"),
                                         (F.col("id") % 7).alias("product_id"), F.lit(1).cast("long").alias("quantity")),
        "products": spark.range(7).select(F.col("id").alias("product_id"), F.lit("c").alias("category"), F.lit("n").alias("name"),
                                          F.lit(1.0).alias("unit_cost"), F.lit(2.0).alias("unit_price")),
    }
    stored = {}
    for name, df in made.items():
        df.coalesce(1).write.parquet(f"{tmp_path}/some tables/{name}")
        stored[name] = spark.read.parquet(f"{tmp_path}/some tables/{name}")
    monkeypatch.setattr(session, "PARTITION_BYTES", session.stored_bytes(stored["items"]) / 37)
    return stored


def test_partitions_follow_the_stored_size(spark, tables):
    assert session.partitions_for(tables["items"]) == 37
    assert session.partitions_for(spark.range(10)) == session.shuffle_partitions(spark)


def test_order_finance_spreads_large_tables(tables, capsys):
    finance = retail.order_finance(tables["orders"], tables["items"], tables["products"])
    finance.explain()
    assert ", 37)" in capsys.readouterr().out
    assert finance.count() == 300


def test_product_pairs_spread_large_tables(tables, capsys):
    retail.product_pair_affinity(tables["items"]).explain()
    assert ", 37)" in capsys.readouterr().out


def test_positions_of_large_tables_come_from_more_slices(tables):
    numbered = consecutive_positions(tables["items"], ["order_item_id"])
    assert numbered.where("seq != order_item_id + 1").count() == 0
    assert numbered.select(F.spark_partition_id()).distinct().count() > 30
