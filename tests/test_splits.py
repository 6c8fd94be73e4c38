"""Splits of large tables sort few rows, and models move only the columns that they use."""

from pyspark.sql import functions as F

from tally.functions.columns import keyed_uniform
from tally.operators import sampling
from tally.plans import flights
from tally.schemas import FLIGHTS


def test_few_rows_are_sorted_for_a_split(spark, monkeypatch):
    sorted_rows, number = [], sampling.consecutive_positions

    def counted(df, *args):
        sorted_rows.append(df.count())
        return number(df, *args)

    monkeypatch.setattr(sampling, "consecutive_positions", counted)
    rows = spark.range(20000).select("id", (F.col("id") % 10 == 0).cast("int").alias("y")).cache()
    got = {r.id for r in sampling.stratified_split(rows, "y", "id").where("split = 'test'").collect()}
    ordered = [(r.y, r.u, r.id) for r in rows.withColumn("u", keyed_uniform(1337, "id")).collect()]
    first = lambda y, n: {i for _, _, i in sorted(r for r in ordered if r[0] == y)[:n]}
    assert got == first(0, 4500) | first(1, 500)
    assert sum(sorted_rows) < 100


def test_repeated_keys_keep_the_quota(spark):
    rows = spark.range(4000).select((F.col("id") % 3).alias("k"), F.lit(1).alias("y"), "id")
    split = sampling.stratified_split(rows, "y", "k")
    assert split.where("split = 'test'").count() == 1000 and split.select("id").distinct().count() == 4000


def test_models_compare_only_their_columns(spark, capsys):
    flights.model_columns(spark.createDataFrame([], FLIGHTS)).explain()
    plan = capsys.readouterr().out
    exchange = plan[plan.index("Exchange"):].split("Scan")[0]
    assert "distance_miles" in plan and "ingested_at" not in exchange
