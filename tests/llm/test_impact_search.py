import math
import random

from pyspark.sql import functions as F

from tally.llm import impact_search


def test_hits_equal_a_full_scan(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(16)]) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)]  # ties
    odd = [(2000, None), (2001, [None] * 16), (2002, [math.nan] * 16), (2003, [math.inf] + [0.0] * 15), (5, rows[5][1])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, score int")
    stored = {(r.vec_id, tuple(r.embedding)) for r in table.where("vec_id < 2000").collect()}
    vectors = table.select("vec_id", impact_search.quantised(F.col("embedding"), 1024).alias("vector"))
    monkeypatch.setattr(impact_search, "ROWS", 200)
    monkeypatch.setattr(impact_search, "QUERIES", 5)
    got = impact_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=10).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in stored}
    ids = [i for i, _ in rows] + [5]
    want = set()
    for q in {i for i in ids if i % 50 == 0}:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in ids if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_a_repeated_query_is_asked_once(spark):
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(30)], "vec_id long, vector array<long>")
    query = vectors.where("vec_id = 3")
    got = impact_search.top_k(vectors, query.union(query), k=4).collect()
    assert [(r.rank, r.vec_id) for r in sorted(got)] == [(1, 29), (2, 28), (3, 27), (4, 26)]


def test_few_rows_and_empty_table(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [3, -4]), (3, [1])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in impact_search.top_k(vectors, vectors.where("vec_id = 1")).collect()] == [(1, 1, 2, -5)]
    assert impact_search.top_k(vectors.limit(0), vectors.limit(0)).collect() == []
