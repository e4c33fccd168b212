"""Missing values: NULL, and NaN in floating-point columns, which is treated
as missing everywhere (it is turned into NULL before statistics)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATS = (T.FloatType, T.DoubleType)
_INTEGRALS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def is_missing(df: DataFrame, column: str) -> Column:
    """NULL, or NaN for a floating-point column."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, _FLOATS):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(df: DataFrame, cols: list | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating-point columns."""
    names = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, _FLOATS)]
    names = [c for c in names if isinstance(df.schema[c].dataType, _FLOATS)]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in names}) if names else df


def drop_null_any(df: DataFrame, subset: list | None = None) -> DataFrame:
    """Drop rows with any missing value (in ``subset`` when given)."""
    return df.dropna(how="any", subset=subset)


def drop_null_all(df: DataFrame, subset: list | None = None) -> DataFrame:
    """Drop rows whose values (in ``subset``) are all missing."""
    return df.dropna(how="all", subset=subset)


def drop_null_thresh(df: DataFrame, n: int, subset: list | None = None) -> DataFrame:
    """Keep rows with at least ``n`` present (non-missing) values."""
    return df.dropna(thresh=n, subset=subset)


def fill_numeric(df: DataFrame, value, subset: list | None = None) -> DataFrame:
    """Fill missing values of numeric columns only (NaN included)."""
    return df.fillna(value, subset=subset)


def fill_string(df: DataFrame, value: str, subset: list | None = None) -> DataFrame:
    """Fill NULLs of all or chosen string columns; '' is a value and stays."""
    return df.fillna(value, subset=subset)


def presence_label(c, present: str = "Occupied", absent: str = "Unknown") -> Column:
    """Replace a value by a label saying whether it is present."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNotNull(), F.lit(present)).otherwise(F.lit(absent))


def _fill_with(df: DataFrame, values: dict) -> DataFrame:
    out = {}
    for c, v in values.items():
        if v is None:
            continue
        dtype = df.schema[c].dataType
        filler = F.lit(v).cast(dtype)  # a fractional fill of an integer column truncates
        base = F.when(~F.isnan(c), F.col(c)) if isinstance(dtype, _FLOATS) else F.col(c)
        out[c] = F.coalesce(base, filler)
    return df.withColumns(out) if out else df


def column_means(df: DataFrame, cols: list) -> dict:
    """Mean of each column over present values, in one pass (NaN skipped)."""
    clean = nan_to_null(df.select(*cols))
    row = clean.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return row.asDict()


def impute_mean(df: DataFrame, cols: list | None = None, exclude: tuple = ()) -> DataFrame:
    """Fill each numeric column with its mean (one pass for all columns). An
    integer column keeps its type, so the mean is truncated toward zero; a
    column with no values is left alone."""
    cols = cols or [f.name for f in df.schema.fields
                    if isinstance(f.dataType, _FLOATS + _INTEGRALS) and f.name not in exclude]
    if not cols:
        return df
    return _fill_with(df, column_means(df, cols))


def column_medians(df: DataFrame, cols: list, rel_error: float = 0.001) -> dict:
    """Approximate median of each column: an observed value whose rank is
    within ``rel_error * n`` of ``n / 2``. One pass for all columns."""
    accuracy = max(int(round(1.0 / rel_error)), 1) if rel_error > 0 else 1_000_000
    clean = nan_to_null(df.select(*cols))
    row = clean.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in cols]).first()
    return row.asDict()


def impute_median(df: DataFrame, cols: list, rel_error: float = 0.001) -> DataFrame:
    """Fill the chosen columns with their approximate median."""
    return _fill_with(df, column_medians(df, cols, rel_error))


def filter_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is missing (NaN shown as NULL)."""
    return nan_to_null(df.where(is_missing(df, column)), [column])


def filter_present(df: DataFrame, column: str, blank_is_missing: bool = True) -> DataFrame:
    """Rows where the column is present and, for strings with
    ``blank_is_missing``, not the empty string."""
    cond = ~is_missing(df, column)
    if blank_is_missing and isinstance(df.schema[column].dataType, T.StringType):
        cond = cond & (F.col(column) != "")
    return df.where(cond)


def null_counts(df: DataFrame, cols: list | None = None) -> DataFrame:
    """One row per column: ``column_name`` and ``n_missing``, from a single pass."""
    cols = cols or df.columns
    counts = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in cols])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n_missing")) for c in cols])))
