"""Least squares and principal components over table rows.

Tasks reduce their rows to small triangular or narrow matrices, and only
these are combined; no matrix as wide as the rows are long is squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FACTORS = 64  # triangular factors that are combined in one place


def _triangular(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The triangular factor of all rows of a task: as good as the rows for least squares."""
    factor = None
    for frame in frames:
        rows = frame.to_numpy(float)
        factor = np.linalg.qr(rows if factor is None else np.concatenate((factor, rows)), mode="r")
    if factor is not None:
        yield pd.DataFrame(factor, columns=frame.columns)


def least_squares(df: DataFrame, features: list, target: str, intercept: bool = False) -> DataFrame:
    """Coefficients minimizing the squared error of ``target`` on
    ``features`` over the complete rows; ``(term, estimate)``.

    A tree of QR factors: each task factors its rows, and factors are stacked and
    factored again. Nothing is squared, so nearly collinear columns keep their
    digits. Of collinear columns the coefficients of least length are given, and
    zeros without rows.
    """
    terms = [*features, "intercept"] if intercept else list(features)
    columns = [F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate([*features, target])]
    data = df.select(*columns).dropna()
    if intercept:
        data = data.select(*data.columns[:-1], F.lit(1.0).alias("one"), data.columns[-1])
    schema = ", ".join(f"{c} double" for c in data.columns)
    factors = data.mapInPandas(_triangular, schema).repartition(_FACTORS).mapInPandas(_triangular, schema).toPandas().to_numpy(float)
    factor = np.linalg.qr(factors, mode="r") if len(factors) else np.zeros((1, len(terms) + 1))
    estimates = np.linalg.lstsq(factor[:, :-1], factor[:, -1], rcond=None)[0]
    return df.sparkSession.createDataFrame(list(zip(terms, estimates.tolist())), "term string, estimate double")


def _sum_over_rows(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the matrices that ``part`` makes of the vectors (column ``v``) of each batch."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(part(np.stack(frame["v"])) for frame in frames if len(frame))
        if not np.isscalar(total):
            yield pd.DataFrame({"i": range(len(total)), "xs": list(total)})

    cells = vectors.mapInPandas(run, "i int, xs array<double>").select("i", F.posexplode("xs").alias("j", "x"))
    found = cells.groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    if found.empty:
        return np.zeros((1, 1))
    out = np.zeros((found["i"].max() + 1, found["j"].max() + 1))
    out[found["i"], found["j"]] = found["x"]
    return out


def principal_components(df: DataFrame, column: str, k: int, extra: int = 64, max_passes: int = 30, tolerance: float = 1e-9,
                         seed: int = 0) -> DataFrame:
    """The ``k`` leading eigenvectors of the sample covariance of the vectors
    in an array column, with their eigenvalues (``variance``). Each vector is
    unit length with its largest-magnitude element positive. Rows without a
    vector are left out; fewer than two vectors have no components.

    Randomized subspace iteration: ``k + extra`` random directions are turned
    towards the leading ones by one pass over the rows at a time, until their
    variances settle within ``tolerance``. The covariance matrix is never built.
    Vectors no longer than ``k + extra`` need one such pass.
    """
    vectors = df.where(F.col(column).isNotNull()).select(F.col(column).cast("array<double>").alias("v"))
    sums = _sum_over_rows(vectors, lambda x: np.append(x.sum(axis=0), len(x))[None])[0]
    n, schema = sums[-1], "component int, variance double, loading array<double>"
    if n < 2:
        return df.sparkSession.createDataFrame([], schema)
    mean = sums[:-1] / n
    width = min(k + extra, len(mean))
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(mean), width)))[0]
    before = None
    for _ in range(max_passes):
        current = basis
        turned = _sum_over_rows(vectors, lambda x: (x - mean).T @ ((x - mean) @ current)) / (n - 1)
        small = current.T @ turned
        values, within = np.linalg.eigh((small + small.T) / 2)
        values, within = values[::-1][:k], within[:, ::-1][:, :k]
        settled = before is not None and np.allclose(values, before, rtol=tolerance, atol=0)
        if settled or width == len(mean):
            break
        before, basis = values, np.linalg.qr(turned)[0]
    rows = []
    for i, vector in enumerate((current @ within).T):
        vector = vector * np.sign(vector[np.abs(vector).argmax()])
        rows.append((i + 1, float(values[i]), vector.tolist()))
    return df.sparkSession.createDataFrame(rows, schema)
