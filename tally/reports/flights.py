"""Flight-delay reports read from a folder holding ``flights``.

The delay model is fitted once per session and input table and then shared
by the reports that score, evaluate or explain it: fitting is the costly
step, and keeping the fitted pipeline is what lets held-out rows be scored
by the very model whose coefficients are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators import modeling
from tally.plans import flights
from tally.session import path_version
from tally.sources.tables import read_table, table_path

_FITTED: dict[tuple, flights.DelayModel] = {}


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return flights.flights_clean(read_table(spark, folder, "flights"))


def _model_columns(spark: SparkSession, folder: str) -> DataFrame:
    return flights.model_columns(read_table(spark, folder, "flights"))


def delay_model(spark: SparkSession, folder: str) -> flights.DelayModel:
    """The fitted delay model for ``folder``, fitted on first use in this session."""
    path = table_path(folder, "flights")
    key = (spark.sparkContext.applicationId, path, path_version(spark, path))
    if key not in _FITTED:
        _FITTED[key] = flights.fit_delay_model(_model_columns(spark, folder))
    return _FITTED[key]


def flights_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def flights_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return flights.null_counts(_clean(spark, folder))


def delay_rate_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return flights.delay_rate_by_carrier(_clean(spark, folder))


def top_delay_origins(spark: SparkSession, folder: str) -> DataFrame:
    return flights.top_delay_origins(_clean(spark, folder))


def delay_rate_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return flights.delay_rate_matrix(_clean(spark, folder))


def delay_rate_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return flights.delay_rate_by_weekday(_clean(spark, folder))


def origin_summary(spark: SparkSession, folder: str) -> DataFrame:
    return flights.origin_summary(_clean(spark, folder))


def delay_rate_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return flights.delay_rate_by_route(_clean(spark, folder))


def delay_rate_by_bins(spark: SparkSession, folder: str) -> DataFrame:
    return flights.delay_rate_by_bins(_clean(spark, folder))


def carrier_month_delay_rank(spark: SparkSession, folder: str) -> DataFrame:
    return flights.carrier_month_delay_rank(_clean(spark, folder))


def delay_minutes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return flights.delay_minutes_quantiles(_clean(spark, folder))


def delay_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    return flights.delay_risk_score(read_table(spark, folder, "flights"))


def flights_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return flights.split_flights(_model_columns(spark, folder)).select("flight_id", "delayed_15min", "split")


def flight_feature_names(spark: SparkSession, folder: str) -> DataFrame:
    return flights.feature_list(flights.split_flights(_model_columns(spark, folder)))


def delay_model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return flights.coefficients(delay_model(spark, folder))


def delay_top_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.top_drivers(delay_model_coefficients(spark, folder))


def delay_model_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return flights.predictions(delay_model(spark, folder))


def delay_model_auc(spark: SparkSession, folder: str) -> DataFrame:
    return flights.model_auc(delay_model_predictions(spark, folder))


def delay_class_report(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.class_report(delay_model_predictions(spark, folder))


def delay_model_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return modeling.calibration_bands(delay_model_predictions(spark, folder), "flight_id")


def delay_auc_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    fitted = delay_model(spark, folder)
    return flights.auc_by_carrier(flights.predictions(fitted), fitted.test)


def delay_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return flights.compare_models(delay_model(spark, folder))


def cancellation_drivers(spark: SparkSession, folder: str) -> DataFrame:
    split = flights.split_cancellations(_model_columns(spark, folder), read_table(spark, folder, "flight_cancellations"))
    return flights.cancellation_drivers(spark, flights.fit_cancellation_model(split))


def cancellation_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return flights.cancellation_reasons(
        read_table(spark, folder, "flights"), read_table(spark, folder, "flight_cancellations")
    )
