"""Whitened embeddings: uncorrelated components of equal variance.

Equal vectors are grouped first and count as often as they occur, so each is
multiplied and projected once. Vectors are held as integers: their sums, and
the products of vectors centred on whole numbers, come out the same however
the rows are split. Tasks reduce their vectors to one matrix each; only the
sum of these, as large as one covariance matrix, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize_shared

_LARGEST = float(1 << 40)
_COMMON = 1000  # a vector is common if it makes up one in so many rows


def fixed_point(vector: Column, scale: float = 1024, offset: int = 0) -> Column:
    """Each entry times ``scale``, rounded down, plus ``offset``, as whole numbers.
    Entries beyond 2**40 after scaling stay at that size. NULL for a vector that
    is NULL or has NULL, NaN or infinite entries."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    held = lambda c: F.greatest(F.least(c.cast("double") * scale, F.lit(_LARGEST)), F.lit(-_LARGEST))
    return F.when(finite, F.transform(vector, lambda c: F.floor(held(c)) + offset))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of a batch as a matrix for each length, with their rows."""
    column = batch.column(0)
    lengths = column.value_lengths().to_numpy()
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield length, rows, flat.reshape(len(rows), length)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    """One list for each row."""
    n, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, pa.array(matrix.ravel(), pa.float64()))


def _summed(vectors: DataFrame, reduce: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """The sum of ``reduce(length, vectors, weights)``, a matrix, over all rows
    ``(vector, weight)``, for each length of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            weights = batch.column(1).to_numpy()
            for length, rows, matrix in _by_length(batch):
                part = reduce(length, matrix, weights[rows])
                totals[length] = totals[length] + part if length in totals else part
        for length, total in totals.items():
            n = len(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([length] * n, pa.int32()), pa.array(range(n), pa.int32()), _lists(total)],
                ["length", "i", "row"])

    cells = vectors.mapInArrow(run, "length int, i int, row array<double>").select("length", "i", F.posexplode("row").alias("j", "x"))
    out: dict[int, np.ndarray] = {}
    found = cells.groupBy("length", "i", "j").agg(F.sum("x").alias("x")).toPandas()
    for length, part in found.groupby("length"):
        out[length] = np.zeros((part["i"].max() + 1, part["j"].max() + 1))
        out[length][part["i"], part["j"]] = part["x"]
    return out


def _moments(vectors: DataFrame) -> tuple[dict, dict, dict]:
    """Weight, sums by dimension and covariance of the vectors of each length."""
    sums = _summed(vectors, lambda _, x, w: np.append(w @ x, w.sum())[None])
    weight = {k: s[0, -1] for k, s in sums.items()}
    total = {k: s[0, :-1] for k, s in sums.items()}
    # centred on whole numbers, the products of whole numbers stay exact
    centre = {k: np.round(total[k] / weight[k]) for k in sums}

    def products(length: int, x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - centre[length]
        return (centred * w[:, None]).T @ centred

    gram = _summed(vectors.where(F.size(vectors.columns[0]) > 0), products)
    covariance = {}
    for k, g in gram.items():
        rest = total[k] / weight[k] - centre[k]
        covariance[k] = g / weight[k] - np.outer(rest, rest)
    return weight, total, covariance


@dataclass
class Whitening:
    """How vectors of one length are whitened."""

    n: int
    sums: np.ndarray  # by dimension
    values: np.ndarray  # variances of the components, falling
    components: np.ndarray  # one column each
    explained: np.ndarray  # shares of the whole variance


def _fit(weight: float, sums: np.ndarray, covariance: np.ndarray, n_components: int) -> Whitening:
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:n_components]
    order = order[values[order] > max(values.max(), 0) * len(values) * np.finfo(float).eps]
    vectors = vectors[:, order]
    heaviest = np.abs(vectors).argmax(axis=0)
    vectors = vectors * np.sign(vectors[heaviest, np.arange(len(order))])
    return Whitening(int(weight), sums, values[order], vectors, values[order] / np.trace(covariance))


def _apply(models: dict[int, Whitening]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, x in _by_length(batch):
                model, rows = models[length], pa.array(rows)
                middle = np.round(model.sums / model.n)
                near = x - middle.astype(np.int64)
                rest = model.sums.astype(np.int64) - model.n * middle.astype(np.int64)
                white = (near - rest / model.n) @ model.components / np.sqrt(model.values)
                away = model.n * near.astype(float) - rest
                whole = np.int64 if (away ** 2).sum(axis=1).max(initial=0) < 2 ** 62 else object
                deviation = ((model.n * near.astype(whole) - rest.astype(whole)) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), _lists(white),
                     pa.array([int(d) for d in deviation], pa.decimal128(38, 0))],
                    ["vector", "copies", "whitened", "deviation"])
    return run


def whiten(table: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", n_components: int = 8,
           count_copies: bool = True) -> DataFrame:
    """``(id_col, n, deviation, whitened, explained, identity_error)`` for every
    row with a vector of whole numbers.

    ``whitened`` holds the row's projections on the leading eigenvectors of the
    covariance, each over the root of its eigenvalue, and ``explained`` the
    components' shares of the variance. ``deviation`` is the exact sum over
    dimensions of ``(n * x - sum)**2``. ``identity_error`` is the largest
    absolute difference between the covariance of all whitened vectors and the
    identity. With ``count_copies`` a vector weighs as much as the rows that
    hold it, else each distinct one weighs the same.

    Rows whose vector is NULL or has NULL entries are left out. Vectors of each
    length are whitened by themselves. Components without variance are left out:
    if all vectors are equal, ``whitened`` is empty. A NULL or repeated id keeps
    its rows. Other columns are not read. An empty table gives no rows.
    """
    spark = table.sparkSession
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector")).where(
        F.col("vector").isNotNull() & F.forall("vector", lambda c: c.isNotNull()))
    distinct = materialize_shared(rows.groupBy("vector").agg(F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    weight = F.col("copies") if count_copies else F.lit(1).cast("bigint")
    weights, sums, covariances = _moments(distinct.select("vector", weight.alias("weight")))
    models = {k: _fit(weights[k], sums[k], covariances.get(k, np.zeros((0, 0))), n_components) if k in covariances
              else Whitening(int(weights[k]), sums[k], np.zeros(0), np.zeros((0, 0)), np.zeros(0)) for k in weights}
    kind = "vector array<bigint>, copies bigint, whitened array<double>, deviation decimal(38,0)"
    white = materialize_shared(distinct.mapInArrow(_apply(models), kind), "whitened-vectors")
    after = _moments(white.where(F.size("whitened") > 0).select("whitened", weight.alias("weight")))[2] if models else {}

    about = spark.createDataFrame(
        [(k, m.n, m.explained.tolist(), float(np.abs(after[len(m.values)] - np.eye(len(m.values))).max()) if len(m.values) else None)
         for k, m in models.items()], "length int, n bigint, explained array<double>, identity_error double")
    # common vectors go to every task, at most _COMMON of each length; the others are joined by shuffle
    white = white.join(F.broadcast(about), F.size("vector") == F.col("length")).drop("length")
    common = F.col("copies") * _COMMON >= F.col("n")
    often = F.broadcast(white.where(common))
    others = rows.join(F.broadcast(white.where(common).select("vector")), "vector", "left_anti")
    found = rows.join(often, "vector").unionByName(others.join(white.where(~common), "vector"))
    return found.select(F.col("id").alias(id_col), "n", "deviation", "whitened", "explained", "identity_error")
