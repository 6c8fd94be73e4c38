"""Workforce reports read from a folder holding ``employees`` and ``employee_sales``.

Reports that depend on tenure use the fixed as-of date
:data:`tally.plans.workforce.AS_OF` (2025-07-01).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.plans import workforce
from tally.sources.tables import read_table


def _employees(spark, folder):
    return read_table(spark, folder, "employees")


def _sales(spark, folder):
    return read_table(spark, folder, "employee_sales")


def employee_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.employee_tenure(_employees(spark, folder))


def department_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.department_tenure(employee_tenure(spark, folder))


def longest_tenured(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.longest_tenured(employee_tenure(spark, folder))


def sales_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.sales_leaderboard(_sales(spark, folder), _employees(spark, folder))


def top_performers(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.top_performers(sales_leaderboard(spark, folder))


def monthly_sales_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.monthly_sales_baseline(_employees(spark, folder))


def department_attrition(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.department_attrition(_employees(spark, folder))


def tenure_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.tenure_buckets(employee_tenure(spark, folder))


def employee_sales_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Net monthly sales, computed without storing anything."""
    return workforce.employee_sales_monthly(_sales(spark, folder), _employees(spark, folder))


def workforce_data_audit(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.data_audit(_employees(spark, folder), _sales(spark, folder))


def department_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.department_sales_monthly(_sales(spark, folder), _employees(spark, folder))


def department_headcount_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return workforce.department_headcount_monthly(_employees(spark, folder))
