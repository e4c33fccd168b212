"""Handing Spark results to pandas through Arrow, and keeping tables for
reuse across actions."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

_ARROW = "spark.sql.execution.arrow.pyspark.enabled"
_FALLBACK = "spark.sql.execution.arrow.pyspark.fallback.enabled"


class TooManyRows(RuntimeError):
    """The table is larger than the caller allowed to bring to the driver."""


def arrow_export(df: DataFrame, max_rows: int):
    """The whole table as a pandas frame, moved in Arrow record batches.

    The row count is checked first, and the transfer is refused above
    ``max_rows`` (the frame must fit in driver memory). For larger inputs,
    run pandas code inside the tasks with ``map_pandas_batches``.
    """
    n = df.count()
    if n > max_rows:
        raise TooManyRows(f"{n} rows exceed the limit of {max_rows}")
    conf = df.sparkSession.conf
    saved = {k: conf.get(k, None) for k in (_ARROW, _FALLBACK)}
    conf.set(_ARROW, "true")
    conf.set(_FALLBACK, "false")
    try:
        return df.toPandas()
    finally:
        for k, v in saved.items():
            if v is None:
                conf.unset(k)
            else:
                conf.set(k, v)


def map_pandas_batches(df: DataFrame, fn, schema) -> DataFrame:
    """Run ``fn(pandas.DataFrame) -> pandas.DataFrame`` on each Arrow batch
    inside the tasks; nothing is brought to the driver."""
    def run(batches):
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


@contextmanager
def materialize(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep a table cached for the block, then release it."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def arrow_import(spark, pdf, schema):
    """A pandas frame back into a Spark table through Arrow batches. Nullable
    integer columns that pandas holds as floats are restored first."""
    from pyspark.sql import types as T
    pdf = pdf.copy()
    for f in schema.fields:
        if isinstance(f.dataType, (T.IntegerType, T.LongType)) and pdf[f.name].dtype.kind == "f":
            pdf[f.name] = pdf[f.name].astype("Int64")
    conf = spark.conf
    saved = {k: conf.get(k, None) for k in (_ARROW, _FALLBACK)}
    conf.set(_ARROW, "true")
    conf.set(_FALLBACK, "false")
    try:
        return spark.createDataFrame(pdf, schema=schema)
    finally:
        for k, v in saved.items():
            if v is None:
                conf.unset(k)
            else:
                conf.set(k, v)
