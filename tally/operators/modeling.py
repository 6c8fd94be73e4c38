"""Model fitting and evaluation on DataFrames, as MLlib pipelines.

Categorical columns are indexed in alphabetical order and one-hot encoded
with one indicator per training level; a level unseen in training encodes
as all zeros. Evaluation (exact AUC, class report, calibration bands) is
written as DataFrame aggregations, so it scales with the scored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.columns import clip
from tally.operators.forest import LevelsForest
from tally.operators.newton import LevelsLogistic
from tally.operators.ordering import consecutive_positions, top_rows

FEATURES = "__features"


def feature_names(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """The feature list: ``<column>_<level>`` per training level, then the numbers.

    Every row is turned into its ``<column>_<level>`` names in one scan and
    the names are deduplicated with a single aggregation (partially applied
    in every task, so at most one row per level and task is shuffled);
    nothing is fitted.
    """
    names = F.array(*[F.concat(F.lit(f"{c}_"), F.col(c).cast("string")) for c in categorical])
    levels = (
        train.select(F.explode(names).alias("feature"))
        .where(F.col("feature").isNotNull())
        .distinct()
        .select("feature", F.lit("indicator").alias("kind"))
    )
    spark = train.sparkSession
    numbers = spark.createDataFrame([(n, "numeric") for n in numeric], "feature string, kind string")
    return levels.unionByName(numbers)


def logistic_pipeline(
    categorical: Sequence[str], numeric: Sequence[str], label: str, reg_param: float,
    max_iter: int = 1000, tol: float = 1e-9, penalty: float = 0.0,
) -> Pipeline:
    """Indexer, encoder and L2 logistic regression as one pipeline.

    The weights are penalized as given, with ``reg_param`` against the mean
    log loss and ``penalty`` against the summed one. The regression reads the
    indexed columns; the encoded ones show a row's indicators.
    """
    indexed = [f"__idx_{c}" for c in categorical]
    encoded = [f"__vec_{c}" for c in categorical]
    indexer = StringIndexer(
        inputCols=list(categorical), outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"
    )
    # dropLast removes the slot reserved for unseen levels, so every training
    # level keeps its own indicator and an unseen level is all zeros.
    encoder = OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True)
    regression = LevelsLogistic(indexed, numeric, label, reg_param, penalty, max_iter, tol)
    return Pipeline(stages=[indexer, encoder, regression])


def fit_logistic(
    train: DataFrame, categorical: Sequence[str], numeric: Sequence[str], label: str,
    c: float = 1.0, max_iter: int = 1000,
) -> PipelineModel:
    """Fit L2 logistic regression with inverse strength ``c`` on the summed log loss."""
    return logistic_pipeline(categorical, numeric, label, 0.0, max_iter, penalty=1.0 / c).fit(train)


def fit_numeric(train: DataFrame, numeric: Sequence[str], label: str) -> PipelineModel:
    """Logistic regression on numbers only, without a penalty."""
    assembler = VectorAssembler(inputCols=list(numeric), outputCol=FEATURES)
    return Pipeline(stages=[assembler, LogisticRegression(featuresCol=FEATURES, labelCol=label)]).fit(train)


def fit_trees(
    train: DataFrame, categorical: Sequence[str], numeric: Sequence[str], label: str,
    trees: int = 40, depth: int = 8, seed: int = 42,
) -> PipelineModel:
    """Fit an ensemble of decision trees; categorical columns are split by level.

    Numbers are cut into as many ranges as the longest column has levels, at
    least 32.
    """
    indexed = [f"__idx_{c}" for c in categorical]
    indexer = StringIndexer(
        inputCols=list(categorical), outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"
    ).fit(train)
    levels = max((len(labels) for labels in indexer.labelsArray), default=0)
    forest = LevelsForest(indexed, numeric, label, trees, depth, max(32, levels + 1), seed)
    return Pipeline(stages=[indexer, forest]).fit(train)


def log_loss(label: str, probability: str) -> Column:
    """Mean of minus the logarithm of the probability that was given to the true class (an aggregate)."""
    true_class = F.when(F.col(label) == 1, F.col(probability)).otherwise(1 - F.col(probability))
    return F.avg(-F.ln(clip(true_class, 1e-15, 1 - 1e-15)))


def coefficient_table(
    spark: SparkSession, model: PipelineModel, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """``(feature, coef)`` for every feature of a fitted pipeline; no intercept.

    The table has one row per feature, read from the fitted model's state.
    """
    indexer = model.stages[0]
    names = [f"{c}_{lvl}" for c, labels in zip(categorical, indexer.labelsArray) for lvl in labels]
    names += list(numeric)
    coefs = model.stages[-1].coefficients.toArray().tolist()
    return spark.createDataFrame(list(zip(names, [float(x) for x in coefs])), "feature string, coef double")


def score_rows(model: PipelineModel, rows: DataFrame, keep: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Probability of class 1 and the 0/1 prediction (``probability >= threshold``)."""
    scored = model.transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *keep, p.alias("probability"), (p >= F.lit(threshold)).cast("int").alias("prediction")
    )


def class_report(scored: DataFrame, label: str = "delayed_15min", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means.

    Five rows; any 0/0 is reported as 0; values rounded to 3 digits.
    """
    y, p = F.col(label), F.col(prediction)
    counts = scored.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    metrics = counts.select(
        ratio(tp, tp + fp).alias("p1"), ratio(tp, tp + fn).alias("r1"), (tp + fn).alias("s1"),
        ratio(tn, tn + fn).alias("p0"), ratio(tn, tn + fp).alias("r0"), (tn + fp).alias("s0"),
        (tp + fp + fn + tn).alias("n"), ratio(tp + tn, tp + fp + fn + tn).alias("acc"),
    )
    f1 = {k: ratio(2 * F.col(f"p{k}") * F.col(f"r{k}"), F.col(f"p{k}") + F.col(f"r{k}")) for k in "01"}
    metrics = metrics.select("*", f1["0"].alias("f0"), f1["1"].alias("f1"))
    n = F.col("n")

    def weighted(m):
        return ratio(F.col(f"{m}0") * F.col("s0") + F.col(f"{m}1") * F.col("s1"), n)

    def row(lbl, prec, rec, f, sup):
        return F.struct(
            F.lit(lbl).alias("label"),
            F.round(prec, 3).alias("precision"),
            F.round(rec, 3).alias("recall"),
            F.round(f, 3).alias("f1"),
            sup.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), n),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, n),
        row("weighted avg", weighted("p"), weighted("r"), weighted("f"), n),
    )
    return metrics.select(F.explode(rows).alias("r")).select("r.*")


def calibration_bands(
    scored: DataFrame, key: str, label: str = "delayed_15min", probability: str = "probability", bands: int = 10
) -> DataFrame:
    """Mean predicted probability against the observed rate in equal-count bands.

    Rows are numbered by probability (ties by ``key``) with range-partitioned
    positions; row ``i`` of ``n`` (0-based) falls in band ``floor(bands * i / n) + 1``.
    """
    n = scored.select(F.count(F.lit(1))).scalar()
    ordered = consecutive_positions(scored, [F.col(probability), F.col(key)], out="__seq")
    band = (F.floor(F.lit(bands) * (F.col("__seq") - 1) / n) + 1).cast("int")
    return ordered.withColumn("decile", band).groupBy("decile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(probability).alias("mean_probability"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
    )


def top_drivers(coefs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest and the ``k`` smallest coefficients, whatever their sign."""
    pos = top_rows(coefs, [F.col("coef").desc(), F.col("feature").asc()], k)
    neg = top_rows(coefs, [F.col("coef").asc(), F.col("feature").asc()], k)
    cols = [F.col("position").cast("int").alias("position"), "feature", "coef"]
    return pos.select(F.lit("positive").alias("side"), *cols).unionByName(
        neg.select(F.lit("negative").alias("side"), *cols)
    )
