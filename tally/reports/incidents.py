"""Offense reports read from a folder holding ``sheet_rows`` and ``population_estimates``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.plans import incidents
from tally.sources.tables import read_table


def _rows(spark, folder):
    return read_table(spark, folder, "sheet_rows")


def _population(spark, folder):
    return read_table(spark, folder, "population_estimates")


def offense_clean(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.offense_clean(_rows(spark, folder))


def offense_unparsed_cells(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.unparsed_cells(_rows(spark, folder))


def workbook_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.header_audit(_rows(spark, folder))


def offense_shares(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.offense_shares(offense_clean(spark, folder))


def offense_long(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.offense_long(offense_clean(spark, folder))


def offense_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.offense_leaderboard(offense_clean(spark, folder))


def offense_total_check(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.total_check(offense_clean(spark, folder))


def population_latest_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.latest_estimate(_population(spark, folder))


def offense_rates_national(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.rates_national(offense_clean(spark, folder), _population(spark, folder))


def offense_rates_by_area(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.rates_by_area(_rows(spark, folder), _population(spark, folder))


def area_rate_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.area_rate_leaderboard(offense_rates_by_area(spark, folder))


def offense_risk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.risk_tiers(offense_rates_by_area(spark, folder))


def offense_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.year_over_year(_rows(spark, folder))


def offense_rate_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.rate_leaderboard(_rows(spark, folder), _population(spark, folder))


def offense_share_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.share_leaderboard(_rows(spark, folder))


def offense_category_trend(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.category_trend(_rows(spark, folder))
