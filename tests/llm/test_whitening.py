"""Whitened vectors against NumPy, on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from tablekit.llm.whitening import fixed_point, whiten


def table_of(spark, rows):
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    return table.select("vec_id", fixed_point(F.col("embedding"), 1024, 100_000).alias("vector"),
                        F.lit(1).alias("id"), F.lit("x").alias("copies"))


def test_equals_a_plain_reckoning(spark):
    rng = np.random.default_rng(1)
    vectors = np.float32(rng.standard_normal((300, 10)) @ rng.standard_normal((10, 10)))
    vectors = np.concatenate((vectors, np.repeat(vectors[:1], 150, axis=0), vectors[5:9]))
    found = whiten(table_of(spark, [(i, v.tolist()) for i, v in enumerate(vectors)]), n_components=8).orderBy("vec_id").collect()
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert [r.vec_id for r in found] == list(range(n)) and {r.n for r in found} == {n}
    assert [int(r.deviation) for r in found] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - sums / n) @ components[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = np.array([r.whitened for r in found])
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-8)
    assert np.allclose(found[0].explained, values[::-1][:8] / values.sum(), rtol=1e-9)
    assert max(r.identity_error for r in found) < 1e-9


def test_distinct_vectors_can_weigh_the_same(spark):
    rows = [(1, [0.0, 0.0]), (2, [0.0, 0.0]), (3, [0.0, 0.0]), (4, [1.0, 0.0]), (5, [0.0, 2.0])]
    n = {weigh: whiten(table_of(spark, rows), count_copies=weigh).first().n for weigh in (True, False)}
    assert n == {True: 5, False: 3}


def test_vectors_without_a_place(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [1.0, 2.0]), (5, [1.0, 3.0]), (None, [1.0, 2.0]),
            (6, []), (7, [4.0]), (8, [3e3, 1.0])]
    found = whiten(table_of(spark, rows)).collect()
    assert sorted((r.vec_id or 0, r.n, len(r.whitened)) for r in found) == [(0, 4, 2), (5, 4, 2), (5, 4, 2), (6, 1, 0), (7, 1, 0), (8, 4, 2)]
    assert whiten(table_of(spark, rows).limit(0)).count() == 0
    same = whiten(table_of(spark, [(i, [1.0, 2.0]) for i in range(4)])).collect()
    assert [(r.whitened, int(r.deviation), r.identity_error) for r in same] == [([], 0, None)] * 4


def test_large_deviations_stay_exact(spark):
    rows = [(i, [float(i % 7) * 1e8, 1.0]) for i in range(50)]
    found = whiten(table_of(spark, rows)).orderBy("vec_id").collect()
    x = [int(1024 * r[1][0]) for r in rows]
    assert [int(r.deviation) for r in found] == [(50 * a - sum(x)) ** 2 for a in x]
