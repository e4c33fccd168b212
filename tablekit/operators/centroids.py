"""Vectors compared with the mean vector of every label."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import vec_dot

_LABELS_AT_ONCE = 10_000


def _length(vector: Column) -> Column:
    return F.sqrt(vec_dot(vector, vector, exact=False))


def label_similarities(df: DataFrame, key: str, vector: str, label: str, width: int) -> DataFrame:
    """``(key, label, own_similarity, nearest_label, nearest_similarity)``: the cosine, to
    nine decimals, of each vector with the mean of its label and with the closest
    mean, that of the smallest label if several are equally close.

    Vectors of another width, with missing or infinite elements or of zeros only
    have no similarities and count in no mean. A NULL label has no mean. The means
    go to all tasks, ten thousand labels at a time.
    """
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce((F.size(v) == width) & finite & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = df.select(key, F.col(label).alias("label"), F.when(usable, v).alias("v"))
    means = rows.where("label is not null and v is not null").groupBy("label").agg(F.array(*[F.avg(F.get("v", F.lit(i))) for i in range(width)]).alias("mean"))
    n_blocks = max(ceil(df.select(label).distinct().count() / _LABELS_AT_ONCE), 1)
    nearest, own = [], []
    for block in range(n_blocks):
        some = means.where(F.pmod(F.hash("label"), F.lit(n_blocks)) == block).select(
            F.struct("label", "mean", _length(F.col("mean")).alias("length")).alias("m"))
        cosine = lambda m: F.round(F.try_divide(vec_dot(F.col("v"), m.mean, exact=False), m.length * F.col("size")), 9)
        found = F.transform(F.col(f"means{block}"), lambda m: F.struct(
            cosine(m).alias("similarity"), (-m.label.cast("bigint")).alias("order"), m.label.alias("label")))
        rows = rows.withColumn(f"means{block}", some.agg(F.collect_list("m")).scalar())
        nearest.append(F.array_max(F.col(f"found{block}")))
        own.append(F.get(F.filter(f"found{block}", lambda x: x.label == F.col("label")), F.lit(0)).similarity)
        rows = rows.withColumn("size", _length(F.col("v"))).withColumn(f"found{block}", F.when(F.col("v").isNotNull(), found))
    best = F.greatest(*nearest) if n_blocks > 1 else nearest[0]
    return rows.select(key, "label", F.coalesce(*own).alias("own_similarity"), best.alias("best")).select(
        key, F.col("label").alias(label), "own_similarity", F.col("best.label").alias("nearest_label"),
        F.col("best.similarity").alias("nearest_similarity"))
