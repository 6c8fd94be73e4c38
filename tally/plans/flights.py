"""Flight-delay analyses: cleaning, delay summaries, a delay model and its drivers.

``flights`` has one row per flight, keyed by ``flight_id``; re-sent rows are
identical copies and count once. ``delayed_15min`` is the recorded label and
is never recomputed from the delay minutes.

Scale notes: copies are removed with one shuffle on ``flight_id``; every
summary is a grouped aggregation with partial (map-side) aggregation, so
the origin that holds a tenth of all rows is pre-summed in every task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.columns import bin_right_closed, clip, collapse_space
from tally.operators import modeling
from tally.operators.measures import pivot_mean
from tally.operators.ordering import exact_auc, top_rows
from tally.operators.quality import null_profile
from tally.operators.sampling import stratified_split
from tally.session import partitions_for, work_root

# Right-closed distance bands in miles, with their labels.
DISTANCE_EDGES = (0, 500, 1000, 1500, 2000, 10000)
DISTANCE_LABELS = ("<=500", "501-1000", "1001-1500", "1501-2000", ">2000")
# Right-closed departure-hour bands with their labels, kept exactly as the
# source analysis labels them: hour 6 falls in "0-5" and hour 0 in none.
HOUR_EDGES = (0, 6, 9, 12, 15, 18, 24)
HOUR_LABELS = ("0-5", "6-8", "9-11", "12-14", "15-17", "18-23")
DELAY_CAP = (0.0, 300.0)
# The eight carrier codes of the two-way delay table, in column order.
CARRIERS = ("QJ", "XR", "VB", "ZN", "KU", "TL", "HP", "YW")
# Hub airports of the rule-based risk score.
HUBS = ("KRV", "MZT", "BQL", "DOV", "NXA", "PEL", "RUK", "SAF", "TOB", "WIG", "HAX")
CATEGORICAL = ("carrier", "origin", "dest", "month", "day_of_week")
NUMERIC = ("sched_dep_hour", "distance_miles")
LABEL = "delayed_15min"
TEST_SIZE = 0.25
SPLIT_SEED = 1337


def distinct_flights(flights: DataFrame) -> DataFrame:
    """One row per ``flight_id``; re-sent copies are identical in every column.

    Larger tables are dealt out to more tasks, so that none has to compare more
    rows than fit its memory.
    """
    return flights.repartition(partitions_for(flights), "flight_id").distinct()


def different_ends() -> Column:
    """False only for flights whose ends are known and equal."""
    return ~F.coalesce(F.col("origin") == F.col("dest"), F.lit(False))


def flights_clean(flights: DataFrame, closed: str = "right") -> DataFrame:
    """Drop same-airport routes, cap delay minutes and add distance and hour bins.

    A route is dropped only when both ends are known and equal. With
    ``closed="left"`` the bins are left-closed instead (hour labels then match
    the hours they name).
    """
    kept = distinct_flights(flights.where(different_ends()))
    return kept.select(
        "flight_id", "flight_date", "carrier", "origin", "dest", "month", "day_of_week",
        "sched_dep_hour", "distance_miles", "delayed_15min",
        clip("dep_delay_minutes", *DELAY_CAP).alias("dep_delay_minutes"),
        "ingested_at",
        bin_right_closed("distance_miles", DISTANCE_EDGES, DISTANCE_LABELS, closed).alias("distance_bin"),
        bin_right_closed("sched_dep_hour", HOUR_EDGES, HOUR_LABELS, closed).alias("hour_bin"),
    )


def null_counts(clean: DataFrame) -> DataFrame:
    """Missing values per column of the cleaned flights (nulls, and NaN in doubles)."""
    return null_profile(clean)


def _rate():
    return F.avg(F.col(LABEL).cast("double"))


def delay_rate_by_carrier(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("carrier").isNotNull()).groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"), _rate().alias("delay_rate")
    )


def delay_rate_by_weekday(clean: DataFrame) -> DataFrame:
    """Flights, delay rate and mean capped delay minutes per day of week and carrier."""
    return clean.where(F.col("carrier").isNotNull()).groupBy("day_of_week", "carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        _rate().alias("delay_rate"),
        F.avg("dep_delay_minutes").alias("avg_dep_delay"),
    )


def origin_summary(clean: DataFrame) -> DataFrame:
    """Flights, delay rate and mean capped delay minutes per origin."""
    return clean.where(F.col("origin").isNotNull()).groupBy("origin").agg(
        F.count(F.lit(1)).alias("flights"),
        _rate().alias("delay_rate"),
        F.avg("dep_delay_minutes").alias("avg_dep_delay"),
    )


def top_delay_origins(clean: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` origins with the highest delay rate, with no minimum volume."""
    rates = clean.where(F.col("origin").isNotNull()).groupBy("origin").agg(_rate().alias("delay_rate"))
    return top_rows(rates, [F.col("delay_rate").desc(), F.col("origin").asc()], k)


def delay_rate_matrix(clean: DataFrame, carriers: tuple[str, ...] = CARRIERS) -> DataFrame:
    """Delay rate by hour band (rows) and carrier (columns)."""
    rows = clean.where(F.col("hour_bin").isNotNull()).withColumn("__y", F.col(LABEL).cast("double"))
    return pivot_mean(rows, "hour_bin", "carrier", "__y", carriers)


def delay_rate_by_route(clean: DataFrame) -> DataFrame:
    """Flights, delay rate, mean capped delay and mean distance per ordered route."""
    known = clean.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    return known.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        _rate().alias("delay_rate"),
        F.avg("dep_delay_minutes").alias("avg_dep_delay"),
        F.avg("distance_miles").alias("avg_distance"),
    )


def delay_rate_by_bins(clean: DataFrame) -> DataFrame:
    """Flights and delay rate per (distance band, hour band)."""
    binned = clean.where(F.col("distance_bin").isNotNull() & F.col("hour_bin").isNotNull())
    return binned.groupBy("distance_bin", "hour_bin").agg(
        F.count(F.lit(1)).alias("flights"), _rate().alias("delay_rate")
    )


def carrier_month_delay_rank(clean: DataFrame) -> DataFrame:
    """Monthly delay rate per carrier, its rank in the month and its share of flights.

    The windows run over the (month, carrier) table, whose size is bounded
    by months times carriers.
    """
    per = clean.where(F.col("carrier").isNotNull()).groupBy("month", "carrier").agg(
        F.count(F.lit(1)).alias("flights"), _rate().alias("delay_rate")
    )
    ordered = Window.partitionBy("month").orderBy(F.col("delay_rate").desc())
    return per.select(
        "month", "carrier", "flights", "delay_rate",
        F.rank().over(ordered).cast("int").alias("month_rank"),
        (F.col("flights") / F.sum("flights").over(Window.partitionBy("month"))).alias("carrier_share"),
    )


def delay_minutes_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of capped delay per carrier.

    ``percentile_approx`` keeps a bounded summary per group; each returned
    value is one of the carrier's values, with rank error at most
    ``n / accuracy``.
    """
    known = clean.where(F.col("carrier").isNotNull() & F.col("dep_delay_minutes").isNotNull())
    q = F.percentile_approx("dep_delay_minutes", [0.5, 0.9, 0.99], accuracy)
    per = known.groupBy("carrier").agg(F.count(F.lit(1)).alias("flights"), q.alias("__q"))
    return per.select(
        "carrier", "flights",
        F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"),
    )


def cancellation_reasons(flights: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Cancelled flights per month and reason, as shares of the month's cancellations and of all its flights.

    Reasons that differ in case or spacing are one; missing and empty ones
    form the null reason. Only two flight columns are shuffled, and the
    windows run over one row per month, outcome and reason.
    """
    months = distinct_flights(flights.where(different_ends()).select("flight_id", "month"))
    reason = F.lower(collapse_space("cancellation_reason"))
    outcome = cancellations.select(
        "flight_id", "cancelled", F.when(F.col("cancelled") & (reason != ""), reason).alias("reason")
    )
    counts = months.join(outcome, "flight_id").groupBy("month", "cancelled", "reason").agg(F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy("month")
    return counts.select(
        "month", "reason", F.col("n").alias("cancelled"), F.col("cancelled").alias("__gone"),
        (F.col("n") / F.sum(F.when(F.col("cancelled"), F.col("n"))).over(month)).alias("reason_share"),
        (F.col("n") / F.sum("n").over(month)).alias("cancellation_rate"),
    ).where("__gone").drop("__gone")


def delay_risk_score(flights: DataFrame, hubs: tuple[str, ...] = HUBS) -> DataFrame:
    """Rule-based delay probability of every distinct flight.

    ``0.12 * m * h * t * d`` limited to [0.02, 0.65]: m rises linearly from
    0.6 in January to 1.4 in December; h is 1.15 at a hub origin, else 0.95;
    t is 1.25 for departures from 15 to 21 h; d is 1.15 beyond 1500 miles.
    """
    m = F.lit(0.6) + (F.col("month") - 1) * F.lit(0.8) / F.lit(11.0)
    h = F.when(F.col("origin").isin(*hubs), F.lit(1.15)).otherwise(F.lit(0.95))
    t = F.when(F.col("sched_dep_hour").between(15, 21), F.lit(1.25)).otherwise(F.lit(1.0))
    d = F.when(F.col("distance_miles") > 1500, F.lit(1.15)).otherwise(F.lit(1.0))
    raw = F.lit(0.12) * m * h * t * d
    return distinct_flights(flights).select(
        "flight_id", clip(raw, 0.02, 0.65).alias("risk_score")
    )


# Delay model --------------------------------------------------------------

def model_columns(flights: DataFrame) -> DataFrame:
    """Distinct flights between different airports, with the models' columns only.

    Copies agree in every column, so comparing and moving these few is enough.
    """
    kept = flights.where(different_ends())
    return distinct_flights(kept.select("flight_id", LABEL, *CATEGORICAL, *NUMERIC))


def modelling_rows(clean: DataFrame) -> DataFrame:
    """Cleaned flights with every model input present."""
    cond = None
    for c in CATEGORICAL + NUMERIC:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return clean.where(cond)


def split_flights(clean: DataFrame, test_size: float = TEST_SIZE, seed: int = SPLIT_SEED) -> DataFrame:
    """Modelling rows with ``split`` = test or train, class proportions kept exactly."""
    rows = modelling_rows(clean).select("flight_id", LABEL, *CATEGORICAL, *NUMERIC)
    return stratified_split(rows, LABEL, "flight_id", test_size, seed)


@dataclass
class DelayModel:
    """A fitted delay model with the split it was fitted on."""

    split: DataFrame
    model: PipelineModel

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")


def fit_delay_model(clean: DataFrame, c: float = 1.0, max_iter: int = 1000) -> DelayModel:
    """Fit the delay classifier on the training rows of the stratified split."""
    split = split_flights(clean)
    train = split.where(F.col("split") == "train")
    model = modeling.fit_logistic(train, CATEGORICAL, NUMERIC, LABEL, c=c, max_iter=max_iter)
    return DelayModel(split=split, model=model)


def feature_list(split: DataFrame) -> DataFrame:
    """The model's features: training levels of the categorical columns, then the numbers."""
    return modeling.feature_names(split.where(F.col("split") == "train"), CATEGORICAL, NUMERIC)


def coefficients(fitted: DelayModel) -> DataFrame:
    return modeling.coefficient_table(fitted.split.sparkSession, fitted.model, CATEGORICAL, NUMERIC)


def predictions(fitted: DelayModel) -> DataFrame:
    """Probability and 0/1 prediction for every held-out flight."""
    return modeling.score_rows(fitted.model, fitted.test, ["flight_id", LABEL])


def model_auc(preds: DataFrame) -> DataFrame:
    """Number of held-out rows and the exact ROC AUC of their probabilities."""
    auc = exact_auc(preds, LABEL, "probability")
    return auc.select((F.col("positives") + F.col("negatives")).alias("test_rows"), F.col("auc").alias("roc_auc"))


def auc_by_carrier(preds: DataFrame, test: DataFrame) -> DataFrame:
    """Exact AUC of the model within each carrier's held-out rows."""
    rows = preds.join(test.select("flight_id", "carrier"), "flight_id").where(F.col("carrier").isNotNull())
    auc = exact_auc(rows, LABEL, "probability", ["carrier"])
    return auc.select(
        "carrier", (F.col("positives") + F.col("negatives")).alias("rows"),
        F.col("positives").alias("delayed"), "auc",
    )


def compare_models(fitted: DelayModel) -> DataFrame:
    """Exact AUC and log loss of the delay model, of decision trees and of a constant guess.

    All three are judged on the same held-out rows; the constant is the delay
    rate of the training rows, which ranks no flight above another.
    """
    trees = modeling.fit_trees(fitted.train, CATEGORICAL, NUMERIC, LABEL)
    guess = fitted.train.agg(_rate()).scalar()
    scored = {
        "logistic": predictions(fitted).select(LABEL, "probability"),
        "trees": modeling.score_rows(trees, fitted.test, [LABEL]).select(LABEL, "probability"),
        "base_rate": fitted.test.select(LABEL, guess.alias("probability")),
    }
    rows = reduce(DataFrame.union, [df.withColumn("model", F.lit(name)) for name, df in scored.items()])
    work_root(rows.sparkSession)
    rows = rows.checkpoint()
    losses = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("test_rows"), modeling.log_loss(LABEL, "probability").alias("log_loss")
    )
    auc = exact_auc(rows, LABEL, "probability", ["model"]).select("model", F.col("auc").alias("roc_auc"))
    return losses.join(auc, "model", "left").select("model", "test_rows", "roc_auc", "log_loss")


# Cancellation model -------------------------------------------------------

def split_cancellations(clean: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Modelling rows with a known outcome, ``cancelled`` as 0 or 1, and ``split`` = test or train.

    Announced delays are no inputs: they are only known once a flight is near.
    """
    rows = modelling_rows(clean).select("flight_id", *CATEGORICAL, *NUMERIC)
    outcome = cancellations.select("flight_id", F.col("cancelled").cast("int").alias("cancelled"))
    return stratified_split(rows.join(outcome, "flight_id"), "cancelled", "flight_id", TEST_SIZE, SPLIT_SEED)


def fit_cancellation_model(split: DataFrame) -> PipelineModel:
    """Logistic regression of cancellations on the training rows, one weight for each level and number."""
    train = split.where(F.col("split") == "train")
    return modeling.fit_logistic(train, CATEGORICAL, NUMERIC, "cancelled", max_iter=100)


def cancellation_drivers(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The factors that raise and lower the chance of a cancellation most."""
    return modeling.top_drivers(modeling.coefficient_table(spark, model, CATEGORICAL, NUMERIC))


def cancellation_summary(split: DataFrame, scored: DataFrame) -> DataFrame:
    """One row: modelling and held-out rows, the cancelled ones among them, and the model's exact AUC."""
    held_out = F.col("split") == "test"
    rows = split.agg(
        F.count(F.lit(1)).alias("modelling_rows"), F.count_if(F.col("cancelled") == 1).alias("cancelled_rows"),
        F.count_if(held_out).alias("test_rows"), F.count_if(held_out & (F.col("cancelled") == 1)).alias("test_cancelled"),
    )
    auc = exact_auc(scored, "cancelled", "probability").select("auc").scalar()
    return rows.select("*", auc.alias("roc_auc"))
