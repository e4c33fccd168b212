"""Operators made for groups, vectors and tables that no task can hold, against plain reckonings on made-up rows."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.operators import linalg, matrices, text
from tablekit.operators.intervals import match_periods

ROWS = "matrix_id long, row_idx int, vals array<double>"


def test_fractional_matrices_match_numpy(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").select(
        F.lit(1).cast("long").alias("matrix_id"), F.col("vec_id").cast("int").alias("row_idx"), F.col("embedding").alias("vals"))
    rows = sorted(table.collect(), key=lambda r: r["row_idx"])
    x = np.array([r["vals"] for r in rows], float)
    got = {(r["axis"], r["idx"]): r for r in matrices.matrix_reduce(table).collect()}
    for axis, a in (("column", 0), ("row", 1)):
        ids = range(x.shape[1]) if a == 0 else [r["row_idx"] for r in rows]
        for name, want in (("total", x.sum(axis=a)), ("mean", x.mean(axis=a)), ("std_pop", x.std(axis=a)), ("max_value", x.max(axis=a))):
            assert np.allclose([got[axis, i][name] for i in ids], want, atol=1e-9)
    assert np.isclose(got["all", None]["total"], x.sum()) and np.isclose(got["all", None]["var_pop"], x.var())
    vector = np.linspace(-1, 2, x.shape[1])
    in_plan = {r["row_idx"]: r["value"] for r in matrices.matrix_vector_product(table, vector.tolist()).collect()}
    stored = spark.createDataFrame(list(enumerate(vector.tolist())), "j long, x double").repartition(3)
    for block in (7, 64, 4096):
        by_table = {r["row_idx"]: r["value"] for r in matrices.matrix_times_table(table, stored, block).collect()}
        for found in (in_plan, by_table):
            assert np.allclose([found[r["row_idx"]] for r in rows], x @ vector, atol=1e-9)


def test_products_with_gaps(spark):
    rows = [(1, 0, [1.0, None]), (1, 1, []), (1, 2, None), (1, 3, [1.0, 2.0, 3.0]), (1, 4, [2.0])]
    vector = spark.createDataFrame([(0, 10.0), (1, 1.0)], "j long, x double")
    found = matrices.matrix_times_table(spark.createDataFrame(rows, ROWS), vector, block=1).collect()
    assert sorted((r["row_idx"], r["value"]) for r in found) == [(0, None), (1, 0.0), (3, None), (4, 20.0)]
    whole = matrices.matrix_reduce(spark.createDataFrame([(1, 0, [1, 2])], "matrix_id long, row_idx int, vals array<bigint>"))
    assert dict(whole.dtypes)["total"] == "bigint" and {r["total"] for r in whole.collect()} == {1, 2, 3}


def test_periods_find_their_events(spark):
    draw = random.Random(2)
    day = lambda: None if draw.random() < 0.05 else dt.date(2020, 1, 1) + dt.timedelta(days=draw.randrange(90))
    events = [(i, day()) for i in range(300)] + [(1, dt.date(1969, 12, 30))]
    periods = [(i, a, a + dt.timedelta(days=draw.randrange(-2, 40)) if a else None) for i, a in enumerate(day() for _ in range(60))]
    periods += [(99, dt.date(1969, 12, 25), dt.date(1970, 1, 3))]
    left = spark.createDataFrame(events, "e int, at date")
    right = spark.createDataFrame(periods, "p int, first date, last date")
    for width, splits in ((7, 1), (3, 4), (50, 2)):
        found = match_periods(left, "at", right, "first", "last", width, splits)
        want = [(e, p) for e, at in events for p, a, b in periods if at and a and a <= at <= b]
        assert sorted((r["e"], r["p"]) for r in found.collect()) == sorted(want)
        assert "Cartesian" not in found._jdf.queryExecution().toString() and "NestedLoop" not in found._jdf.queryExecution().toString()


def test_nearly_collinear_columns_keep_their_digits(spark):
    rng = np.random.default_rng(0)
    a = rng.standard_normal(2000)
    x = np.stack((a, a + 1e-7 * rng.standard_normal(2000), rng.standard_normal(2000)), axis=1)
    y = x @ [1.0, 2.0, 3.0]
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)] + [(None, 1.0, 1.0, 1.0)], "a double, b double, c double, y double")
    found = [r["estimate"] for r in linalg.least_squares(df.repartition(7), ["a", "b", "c"], "y").collect()]
    assert np.allclose(found, [1, 2, 3], atol=1e-6)
    shifted = linalg.least_squares(df.withColumn("y", F.col("c") * 2 + 5), ["c"], "y", intercept=True).collect()
    assert np.allclose([r["estimate"] for r in shifted], [2, 5])
    assert [r["estimate"] for r in linalg.least_squares(df.limit(0), ["a", "b"], "y").collect()] == [0, 0]


@pytest.mark.parametrize("extra", [12, 400])
def test_components_of_a_wide_table(spark, extra):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((500, 300)) * 0.1 + (rng.standard_normal((500, 4)) * [9, 6, 4, 2]) @ rng.standard_normal((4, 300)) + 50
    df = spark.createDataFrame([(r.tolist(),) for r in x] + [(None,)], "v array<double>")
    got = linalg.principal_components(df, "v", 3, extra=extra).collect()
    values, vectors = np.linalg.eigh(np.cov(x.T))
    for i, r in enumerate(got):
        assert np.isclose(r["variance"], values[-1 - i], rtol=1e-9)
        assert abs(np.dot(r["loading"], vectors[:, -1 - i])) > 1 - 1e-9
    assert linalg.principal_components(df.limit(0), "v", 3).count() == 0


def test_frequent_words_are_exact(spark):
    draw = random.Random(4)
    words = [f"w{min(int(draw.paretovariate(0.7)), 10**6)}" for _ in range(30_000)]
    df = spark.createDataFrame([(" ".join(words[i:i + 50]),) for i in range(0, len(words), 50)], "t string").repartition(6)
    want = sorted(Counter(words).items(), key=lambda e: (-e[1], e[0]))[:5]
    assert text._frequent_words(text.tokenize(df, "t"), 5, 1 << 12).count() <= 100
    for tracked in (1 << 12, 64):  # few tracked words can't tell, so that all are counted
        assert [(r["word"], r["n"]) for r in text.top_words(df, "t", 5, tracked=tracked).orderBy("rank").collect()] == want
