"""Flight reports against reference SQL, bin and cap edges, and the delay model."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.operators import modeling
from tally.operators.ordering import exact_auc
from tally.operators.sampling import stratified_split
from tally.plans import flights
from tally.plans import flights_sql as S
from tally.reports import flights as R
from tests.conftest import data_root
from tests.support import assert_same_rows, duck

CASES = [
    (R.flights_clean, S.FLIGHTS_CLEAN, ["flight_id"]),
    (R.flights_null_profile, S.FLIGHTS_NULL_PROFILE, ["column_name"]),
    (R.delay_rate_by_carrier, S.DELAY_RATE_BY_CARRIER, ["carrier"]),
    (R.origin_summary, S.ORIGIN_SUMMARY, ["origin"]),
    (R.delay_rate_by_weekday, S.DELAY_RATE_BY_WEEKDAY, ["day_of_week", "carrier"]),
    (R.top_delay_origins, S.TOP_DELAY_ORIGINS, ["position"]),
    (R.delay_rate_matrix, S.DELAY_RATE_MATRIX, ["hour_bin"]),
    (R.delay_rate_by_route, S.DELAY_RATE_BY_ROUTE, ["origin", "dest"]),
    (R.delay_rate_by_bins, S.DELAY_RATE_BY_BINS, ["distance_bin", "hour_bin"]),
    (R.carrier_month_delay_rank, S.CARRIER_MONTH_DELAY_RANK, ["month", "carrier"]),
    (R.cancellation_reasons, S.CANCELLATION_REASONS, ["month", "reason"]),
    (R.delay_risk_score, S.DELAY_RISK_SCORE, ["flight_id"]),
    (R.flights_stratified_split, S.FLIGHTS_STRATIFIED_SPLIT, ["flight_id"]),
    (R.flight_feature_names, S.FLIGHT_FEATURE_NAMES, ["feature"]),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, report, sql, keys):
    folder = os.path.join(data_root(), tables)
    assert_same_rows(report(spark, folder), duck(folder, sql), keys, rel=1e-9, abs_=1e-12)


def _one_col(spark, name, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"{name} {typ}")


def test_bins_and_caps(spark):
    hours = [0, 1, 6, 7, 9, 12, 15, 18, 19, 24, None]
    want_h = [None, "0-5", "0-5", "6-8", "6-8", "9-11", "12-14", "15-17", "18-23", "18-23", None]
    from tally.functions.columns import bin_right_closed, clip
    got = _one_col(spark, "h", hours, "int").select(
        bin_right_closed("h", flights.HOUR_EDGES, flights.HOUR_LABELS).alias("b")
    ).collect()
    assert [r.b for r in got] == want_h
    dist = [0.0, 500.0, 501.0, 1000.0, 1500.0, 2000.0, 10000.0, 10001.0]
    want_d = [None, "<=500", "501-1000", "501-1000", "1001-1500", "1501-2000", ">2000", None]
    got = _one_col(spark, "d", dist, "double").select(
        bin_right_closed("d", flights.DISTANCE_EDGES, flights.DISTANCE_LABELS).alias("b")
    ).collect()
    assert [r.b for r in got] == want_d
    caps = _one_col(spark, "m", [-5.0, 300.0, 301.0, None], "double").select(clip("m", 0.0, 300.0).alias("c"))
    assert [r.c for r in caps.collect()] == [0.0, 300.0, 300.0, None]


def test_routes_with_unknown_ends_are_kept(spark):
    rows = spark.createDataFrame(
        [(1, "A", "A"), (2, "A", None), (3, None, None), (4, "A", "B"), (4, "A", "B")],
        "flight_id long, origin string, dest string",
    )
    full = rows.select(
        "flight_id", F.lit(None).cast("date").alias("flight_date"), F.lit("QJ").alias("carrier"), "origin", "dest",
        F.lit(1).alias("month"), F.lit(1).alias("day_of_week"), F.lit(10).alias("sched_dep_hour"),
        F.lit(100.0).alias("distance_miles"), F.lit(0).alias("delayed_15min"),
        F.lit(None).cast("double").alias("dep_delay_minutes"),
        F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
    )
    assert sorted(r.flight_id for r in flights.flights_clean(full).collect()) == [2, 3, 4]


def test_risk_score_examples(spark):
    rows = spark.createDataFrame(
        [(1, 12, "KRV", 21, 1501.0), (2, 1, "ZZZ", 14, 1500.0)],
        "flight_id long, month int, origin string, sched_dep_hour int, distance_miles double",
    )
    got = {r.flight_id: r.risk_score for r in flights.delay_risk_score(rows).collect()}
    assert got[1] == pytest.approx(0.277725)
    assert got[2] == pytest.approx(0.0684)


def test_exact_auc_matches_pair_count(spark):
    rng = np.random.default_rng(7)
    n = 400
    labels = rng.integers(0, 2, n)
    scores = np.round(rng.random(n), 2)  # coarse scores give many ties
    df = spark.createDataFrame(
        [(int(i), int(y), float(s), "g" + str(i % 3)) for i, (y, s) in enumerate(zip(labels, scores))],
        "id long, y int, s double, g string",
    )

    def brute(ys, ss):
        pos, neg = ss[ys == 1], ss[ys == 0]
        return ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))

    got = exact_auc(df, "y", "s").collect()[0]
    assert got.auc == pytest.approx(brute(labels, scores), abs=1e-12)
    per = {r.g: r.auc for r in exact_auc(df, "y", "s", ["g"]).collect()}
    groups = np.array([i % 3 for i in range(n)])
    for k in range(3):
        m = groups == k
        assert per[f"g{k}"] == pytest.approx(brute(labels[m], scores[m]), abs=1e-12)


def test_auc_and_class_report_examples(spark):
    scored = spark.createDataFrame(
        [(1, 1, 0.9), (2, 0, 0.5), (3, 1, 0.5), (4, 0, 0.1)], "flight_id long, delayed_15min int, probability double"
    ).withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))
    assert exact_auc(scored, "delayed_15min", "probability").collect()[0].auc == pytest.approx(0.875)
    rep = {r.label: r for r in modeling.class_report(scored).collect()}
    assert rep["accuracy"].f1 == 0.75 and rep["accuracy"].precision is None
    assert (rep["1"].precision, rep["1"].recall, rep["1"].f1) == (0.667, 1.0, 0.8)
    assert (rep["0"].precision, rep["0"].recall, rep["0"].f1) == (1.0, 0.5, 0.667)
    none = scored.withColumn("prediction", F.lit(0))
    rep = {r.label: r for r in modeling.class_report(none).collect()}
    assert (rep["1"].precision, rep["1"].recall, rep["1"].f1) == (0.0, 0.0, 0.0)


def test_split_quota_is_exact_under_any_partitioning(spark):
    rows = spark.createDataFrame([(i, 1 if i < 20 else 0) for i in range(100)], "flight_id long, delayed_15min int")
    a = stratified_split(rows, "delayed_15min", "flight_id")
    b = stratified_split(rows.repartition(7), "delayed_15min", "flight_id")
    counts = {(r.delayed_15min, r.split): r["count"] for r in a.groupBy("delayed_15min", "split").count().collect()}
    assert counts[(0, "test")] == 20 and counts[(1, "test")] == 5
    assert sorted(a.collect()) == sorted(b.collect())


def test_unseen_level_encodes_as_zeros(spark):
    train = spark.createDataFrame([("a", 0), ("b", 1), ("c", 0), ("a", 1)], "k string, y int")
    model = modeling.logistic_pipeline(["k"], [], "y", 0.1).fit(train)
    test = spark.createDataFrame([("a", 0), ("z", 0)], "k string, y int")
    vecs = {r.k: r["__vec_k"].toArray().tolist() for r in model.transform(test).collect()}
    assert vecs["z"] == [0.0, 0.0, 0.0] and vecs["a"] == [1.0, 0.0, 0.0]


def test_logistic_matches_numpy_solution(spark):
    rng = np.random.default_rng(3)
    n = 600
    x = np.column_stack([rng.integers(0, 3, n), rng.normal(size=n) * 50 + 200])
    logits = -1.0 + 0.8 * (x[:, 0] == 1) - 0.5 * (x[:, 0] == 2) + 0.004 * (x[:, 1] - 200)
    y = (rng.random(n) < 1 / (1 + np.exp(-logits))).astype(int)
    df = spark.createDataFrame(
        [(str(int(a)), float(b), int(t)) for (a, b), t in zip(x, y)], "k string, v double, y int"
    )
    model = modeling.fit_logistic(df, ["k"], ["v"], "y", c=1.0)
    got = np.array(model.stages[-1].coefficients.toArray().tolist() + [model.stages[-1].intercept])
    # Newton's method on the summed log loss plus |w|^2 / 2 (intercept unpenalized).
    design = np.column_stack([x[:, 0] == 0, x[:, 0] == 1, x[:, 0] == 2, x[:, 1], np.ones(n)]).astype(float)
    w = np.zeros(design.shape[1])
    pen = np.diag([1.0, 1.0, 1.0, 1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-design @ w))
        grad = design.T @ (p - y) + pen @ w
        hess = design.T @ (design * (p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(hess, grad)
    assert np.allclose(got, w, atol=1e-4, rtol=1e-3)


def test_delay_model_on_tables(spark):
    folder = os.path.join(data_root(), "sf0.01")
    auc = R.delay_model_auc(spark, folder).collect()[0]
    split = R.flights_stratified_split(spark, folder)
    assert auc.test_rows == split.where("split = 'test'").count()
    assert 0.5 < auc.roc_auc < 0.8
    coefs = R.delay_model_coefficients(spark, folder)
    assert coefs.count() == R.flight_feature_names(spark, folder).count()
    preds = R.delay_model_predictions(spark, folder)
    assert preds.where("probability < 0 OR probability > 1").count() == 0
    assert preds.where("prediction != CAST(probability >= 0.5 AS INT)").count() == 0
    cal = R.delay_model_calibration(spark, folder).orderBy("decile").collect()
    sizes = [r.rows for r in cal]
    assert sum(sizes) == auc.test_rows and max(sizes) - min(sizes) <= 1
    probs = [r.mean_probability for r in cal]
    assert probs == sorted(probs)
    drivers = R.delay_top_drivers(spark, folder).collect()
    assert len(drivers) == 40


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, tables):
    folder = os.path.join(data_root(), tables)
    got = {r.carrier: r for r in R.delay_minutes_quantiles(spark, folder).collect()}
    clean = R.flights_clean(spark, folder).where("carrier IS NOT NULL AND dep_delay_minutes IS NOT NULL")
    values = {}
    for r in clean.select("carrier", "dep_delay_minutes").collect():
        values.setdefault(r.carrier, []).append(r.dep_delay_minutes)
    assert set(got) == set(values)
    for carrier, vals in values.items():
        vals = np.sort(np.array(vals))
        n = len(vals)
        assert got[carrier].flights == n
        for q, est in ((0.5, got[carrier].p50), (0.9, got[carrier].p90), (0.99, got[carrier].p99)):
            lo = int(np.floor(q * n - 0.01 * n))
            hi = int(np.ceil(q * n + 0.01 * n))
            ranks = np.nonzero(vals == est)[0] + 1
            assert len(ranks) and (ranks.max() >= lo and ranks.min() <= hi)
