"""Retail reports read from a folder of input tables.

Each function takes a session and the folder holding ``products``,
``customers``, ``retail_orders`` and ``retail_order_items`` and returns a
lazy report DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.plans import retail
from tally.sources.tables import read_table, table_path


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _order_fin(spark, folder):
    return retail.order_finance(
        _t(spark, folder, "retail_orders"), _t(spark, folder, "retail_order_items"), _t(spark, folder, "products")
    )


def _rfm(spark, folder):
    return retail.rfm_scores(_t(spark, folder, "retail_orders"), _order_fin(spark, folder))


def retail_item_finance(spark: SparkSession, folder: str) -> DataFrame:
    return retail.item_finance(_t(spark, folder, "retail_order_items"), _t(spark, folder, "products"))


def retail_order_finance(spark: SparkSession, folder: str) -> DataFrame:
    return _order_fin(spark, folder)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return retail.customer_cohorts(_t(spark, folder, "retail_orders"))


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return retail.cohort_sizes(_t(spark, folder, "retail_orders"))


def customer_order_months(spark: SparkSession, folder: str) -> DataFrame:
    return retail.customer_order_months(_t(spark, folder, "retail_orders"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retail.cohort_retention(_t(spark, folder, "retail_orders"))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _rfm(spark, folder)


def rfm_score_counts(spark: SparkSession, folder: str) -> DataFrame:
    return retail.rfm_score_counts(_rfm(spark, folder))


def rfm_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return retail.rfm_top_customers(_rfm(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return retail.rfm_segments(_rfm(spark, folder))


def category_margin(spark: SparkSession, folder: str) -> DataFrame:
    return retail.category_margin(retail_item_finance(spark, folder))


def product_revenue_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return retail.product_revenue_leaderboard(retail_item_finance(spark, folder), _t(spark, folder, "products"))


def channel_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return retail.channel_revenue_summary(
        _t(spark, folder, "customers"), _t(spark, folder, "retail_orders"), _order_fin(spark, folder)
    )


def order_finance_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return retail.order_finance_monthly(_order_fin(spark, folder))


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    return retail.daily_revenue_trend(_order_fin(spark, folder))


def active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return retail.active_customers_approx(_t(spark, folder, "retail_orders"))


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return retail.customer_order_gaps(_t(spark, folder, "retail_orders"))


def item_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return retail.item_surrogate_keys(_t(spark, folder, "retail_order_items"))


def retail_order_sample(spark: SparkSession, folder: str) -> DataFrame:
    return retail.order_sample(_t(spark, folder, "retail_orders"))


FOUR = ("products", "customers", "retail_orders", "retail_order_items")


def _four(spark, folder):
    return [_t(spark, folder, n) for n in FOUR]


def retail_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return retail.key_audit(*_four(spark, folder))


def retail_row_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    return retail.row_rule_audit(*_four(spark, folder))


def retail_orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    products, customers, orders, items = _four(spark, folder)
    return retail.orphan_audit(customers, orders, items, products)


def retail_table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the tables as stored, whatever columns their schemas declare."""
    return retail.table_shapes(*[spark.read.parquet(table_path(folder, t)) for t in FOUR])


def cohort_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return retail.cohort_lifetime_value(_t(spark, folder, "retail_orders"), _order_fin(spark, folder))


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return retail.product_pair_affinity(_t(spark, folder, "retail_order_items"))


def repeat_order_prediction(spark: SparkSession, folder: str) -> DataFrame:
    return retail.repeat_order_prediction(_t(spark, folder, "retail_orders"), _order_fin(spark, folder))
