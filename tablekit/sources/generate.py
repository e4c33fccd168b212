"""Generated tables and random columns.

Keyed randomness (``key=``) derives every draw from a hash of the seed and
the row's key, so it is reproducible whatever the partitioning and does not
block predicate pushdown. Without a key, Spark's seeded ``rand``/``randn``
are used; those depend on the partition layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import keyed_choice, keyed_int, keyed_normal, keyed_uniform


def range_table(spark: SparkSession, start: int, stop: int, step: int = 1,
                num_partitions: int | None = None) -> DataFrame:
    """Half-open integer range as column ``id``."""
    return spark.range(start, stop, step, num_partitions)


def linspace_table(spark: SparkSession, start: float, stop: float, num: int) -> DataFrame:
    """``num`` evenly spaced points with both ends included, as ``(id, x)``."""
    ids = spark.range(0, num)
    if num == 1:
        return ids.select("id", F.lit(float(start)).alias("x"))
    step = (stop - start) / (num - 1)
    return ids.select("id", (F.lit(float(start)) + F.col("id") * F.lit(step)).alias("x"))


def uniform(seed: int, key: str | None = None) -> Column:
    return keyed_uniform(seed, key) if key else F.rand(seed)


def normal(seed: int, key: str | None = None) -> Column:
    return keyed_normal(seed, seed + 1_000_003, key) if key else F.randn(seed)


def random_columns(df: DataFrame, specs: list, key: str | None = None) -> DataFrame:
    """Add random columns. Each spec is a dict with ``name``, ``kind``
    (``uniform``, ``normal``, ``int``, ``choice`` or ``flag``), ``seed`` and
    options: ``scale``, ``digits`` (rounded half up after scaling),
    ``absolute``, ``low``/``high`` for ``int``, ``values``/``weights`` for
    ``choice``, ``p`` for ``flag``."""
    cols = {}
    for s in specs:
        kind, seed = s["kind"], s["seed"]
        if kind == "uniform":
            c = uniform(seed, key)
        elif kind == "normal":
            c = normal(seed, key)
        elif kind == "int":
            c = keyed_int(seed, key, s["low"], s["high"]) if key else \
                (F.lit(s["low"]) + F.floor(F.rand(seed) * (s["high"] - s["low"]))).cast("int")
        elif kind == "choice":
            c = keyed_choice(seed, key, s["values"], s.get("weights")) if key else None
            if c is None:
                raise ValueError("choice needs a key")
        elif kind == "flag":
            c = F.when(uniform(seed, key) < F.lit(s.get("p", 0.5)), 1).otherwise(0)
        else:
            raise ValueError(f"unknown kind {kind!r}")
        if kind in ("uniform", "normal"):
            if "scale" in s:
                c = c * F.lit(float(s["scale"]))
            if "digits" in s:
                c = F.round(c, s["digits"])
            if s.get("absolute"):
                c = F.abs(c)
        cols[s["name"]] = c
    return df.withColumns(cols)


def random_categories(df: DataFrame, name: str, values: list, weights: list | None = None, seed: int = 0,
                      key: str | None = None) -> DataFrame:
    """Add a random pick from ``values`` by cumulative ``weights``. With a
    key it is a keyed hash; without one, Spark's seeded ``rand``."""
    if key:
        return df.withColumn(name, keyed_choice(seed, key, values, weights))
    weights = weights or [1.0] * len(values)
    total = float(sum(weights))
    u = F.rand(seed)
    acc, expr = 0.0, None
    for v, w in zip(values[:-1], weights[:-1]):
        acc += w / total
        expr = F.when(u < F.lit(acc), F.lit(v)) if expr is None else expr.when(u < F.lit(acc), F.lit(v))
    return df.withColumn(name, F.lit(values[-1]) if expr is None else expr.otherwise(F.lit(values[-1])))
