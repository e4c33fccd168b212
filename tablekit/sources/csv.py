"""CSV scans and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: For writing and reading alike: white space, quotes, backslashes and line breaks stay.
_EMPTY = "\u0001empty\u0001"
LOSSLESS = {"escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_scan_header(spark: SparkSession, path: str, infer: bool = True, widen_integers: bool = True) -> DataFrame:
    """CSV with a header line; types inferred when ``infer`` (a full extra
    pass over the files, so prefer a declared schema for large inputs).
    Empty fields are NULL. Inferred 32-bit integers are widened to 64-bit so
    the type does not depend on the values seen."""
    df = spark.read.options(header=True, inferSchema=infer, mode="FAILFAST").csv(path)
    if infer and widen_integers:
        df = df.select(*[F.col(f.name).cast("bigint") if isinstance(f.dataType, T.IntegerType) else F.col(f.name)
                         for f in df.schema.fields])
    return df


def csv_scan_named(spark: SparkSession, path: str, schema: str, strict: bool = True) -> DataFrame:
    """Headerless CSV with the supplied column names and types."""
    return spark.read.schema(schema).options(header=False, mode="FAILFAST" if strict else "PERMISSIVE").csv(path)


def csv_scan_numeric(spark: SparkSession, path: str, sep: str = ",", skip_header: bool = False,
                     key_columns: list | tuple = (), missing: str = "", fill: float | None = None,
                     strict: bool = True) -> DataFrame:
    """A numeric text file as a vector table: each line is ``key_columns``
    (bigint) followed by any number of numbers, which become
    ``vals array<double>``, NULL on a line of keys only. With ``strict`` a bad cell fails the query;
    otherwise it becomes NULL, or ``fill`` when given. ``missing`` is the text
    that marks a missing cell."""
    lines = (spark.read.schema("line string")
             .options(sep="\u0001", quote="\u0000", header=skip_header, mode="FAILFAST").csv(path))
    fields = F.split(F.col("line"), "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep)
    k = len(key_columns)

    def parse(x):
        cell = F.trim(x)
        missing_cell = cell == F.lit(missing)
        if strict:
            value = F.when(missing_cell, F.lit(None).cast("double")).otherwise(cell.cast("double"))
        else:
            value = F.when(missing_cell, F.lit(None).cast("double")).otherwise(cell.try_cast("double"))
        return value if fill is None else F.coalesce(value, F.lit(float(fill)))

    numbers = F.transform(F.slice(fields, k + 1, F.greatest(F.array_size(fields) - k, F.lit(0))), parse)
    keys = [F.trim(F.get(fields, F.lit(i))).cast("bigint").alias(n) for i, n in enumerate(key_columns)]
    vals = F.when(F.array_size(fields) > k, numbers)
    return lines.where(F.length(F.trim("line")) > 0).select(*keys, vals.alias("vals"))


def csv_scan_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What ``csv_sink`` wrote. Empty texts, written as a pair of quotes, are
    told from NULL by a mark that the reader puts in their place."""
    df = spark.read.schema(schema).options(header=True, emptyValue=_EMPTY, **LOSSLESS).csv(path)
    return df.withColumns({f.name: F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name))
                           for f in df.schema.fields if isinstance(f.dataType, T.StringType)})


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write CSV with a header (no index column), from which ``csv_scan_written``
    gives every text back unchanged. Many files by default;
    ``single_file`` funnels everything through one task, so use it only for
    small results."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(header=True, **LOSSLESS).csv(path)
