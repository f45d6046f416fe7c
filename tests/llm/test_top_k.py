import random

import pytest
from pyspark.sql import functions as F

from tickfold.llm.top_k import scaled, top_k, usable


def expected(rows, queries, k):
    out = []
    for q, v in queries:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(8192, 1024), (20, 4)])
def test_matches_brute_force(spark, blocks):
    rng = random.Random(2)
    centres = [[rng.randint(-900, 900) for _ in range(8)] for _ in range(6)]
    rows = [(i, [c + rng.randint(-60, 60) for c in rng.choice(centres)]) for i in range(400)]
    rows += [(1000 + i, centres[0]) for i in range(150)] + [(2000, [0] * 8), (2001, [5, 5]), (2002, []), (2003, [10**9] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries = [r for r in rows if r[0] % 20 == 0 or r[0] > 2000]
    got = top_k(vectors, spark.createDataFrame(queries, "vec_id long, vector array<long>"), 10, 16, *blocks)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, queries, 10)


def test_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.0001]), (1, None), (2, [nan, 1.0]), (3, [1.0, None]), (4, [-inf, 0.0]), (5, [1.0, 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").where(usable(F.col("embedding")))
    vectors = table.select("vec_id", scaled(F.col("embedding")).alias("vector"))
    assert sorted(tuple(r) for r in top_k(vectors, vectors).collect()) == [(0, 1, 5, 523264), (5, 1, 0, 523264)]
    assert top_k(vectors.limit(0), vectors).count() == 0 and top_k(vectors, vectors.limit(0)).count() == 0
