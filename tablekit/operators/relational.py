"""Projections, filters, joins, sorts and row stacking."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .windows import row_index

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

#: How a number is written; the cast alone would also take a type suffix, as in 41d.
_NUMBER = r"(?i)^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?$|^[+-]?inf(inity)?$"


def select_columns(df: DataFrame, cols: list) -> DataFrame:
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: list) -> DataFrame:
    return df.drop(*cols)


def select_by_type(df: DataFrame, kinds: str = "numeric") -> DataFrame:
    """Keep the numeric or the string columns, read from the schema (no job)."""
    if kinds == "numeric":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    elif kinds == "string":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError(f"unknown kind {kinds!r}")
    return df.select(*keep)


def rename_columns(df: DataFrame, mapping: dict | None = None, names: list | None = None,
                   suffix: str | None = None) -> DataFrame:
    """Rename by mapping, by position (``names``) or by appending ``suffix``;
    unknown names in ``mapping`` are an error."""
    if mapping:
        unknown = set(mapping) - set(df.columns)
        if unknown:
            raise ValueError(f"unknown columns {sorted(unknown)}")
        return df.withColumnsRenamed(mapping)
    if names is not None:
        return df.toDF(*names)
    if suffix is not None:
        return df.toDF(*[c + suffix for c in df.columns])
    return df


def derive_columns(df: DataFrame, exprs: dict) -> DataFrame:
    """Add or replace columns from expressions (Columns or SQL strings)."""
    return df.withColumns({k: (F.expr(v) if isinstance(v, str) else v) for k, v in exprs.items()})


def binarize_columns(df: DataFrame, threshold: float, cols: list) -> DataFrame:
    """Replace each column by 1 when its value, read as a number, exceeds
    ``threshold``, else 0. Text that is no number, NULL and NaN give 0."""
    out = {}
    for c in cols:
        dtype = df.schema[c].dataType
        text = F.trim(F.col(c).cast("string"))
        x = F.col(c).cast("double") if isinstance(dtype, NUMERIC_TYPES) else \
            F.when(text.rlike(_NUMBER), text.try_cast("double"))
        out[c] = F.when(x.isNotNull() & ~F.isnan(x) & (x > F.lit(float(threshold))), 1).otherwise(0)
    return df.withColumns(out)


def encode_labels(df: DataFrame, cols: list, mapping: dict, suffix: str = "") -> DataFrame:
    """Recode columns with one literal dictionary (exact match); values
    outside it become NULL. The dictionary is a single literal of the plan."""
    m = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return df.withColumns({c + suffix: F.try_element_at(m, F.col(c)) for c in cols})


def filter_expr(df: DataFrame, sql: str) -> DataFrame:
    """Filter with a SQL predicate string."""
    return df.where(sql)


def filter_all(df: DataFrame, *preds: Column) -> DataFrame:
    """Rows passing every predicate (NULL fails)."""
    return df.where(reduce(and_, preds))


def filter_any(df: DataFrame, *preds: Column) -> DataFrame:
    """Rows passing at least one predicate (a NULL test counts as failed)."""
    return df.where(reduce(or_, [F.coalesce(p, F.lit(False)) for p in preds]))


def sample_rows(df: DataFrame, fraction: float, seed: int = 0, key: str | None = None) -> DataFrame:
    """Bernoulli sample. With ``key`` the choice is a keyed hash of the row's
    key, so the sample does not depend on partitioning."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    from ..functions.numeric import keyed_uniform
    return df.where(keyed_uniform(seed, key) < F.lit(fraction))


def equi_join(left: DataFrame, right: DataFrame, left_on: list, right_on: list, how: str = "inner") -> DataFrame:
    """Join on equal keys and drop the right-hand key columns."""
    cond = [left[a] == right[b] for a, b in zip(left_on, right_on)]
    out = left.join(right, cond, how)
    for b in right_on:
        out = out.drop(right[b])
    return out


def using_join(left: DataFrame, right: DataFrame, keys: list, how: str = "inner", suffix: str = "_right") -> DataFrame:
    """Join on shared key names, keeping one copy of each key. Other columns
    of ``right`` whose names ``left`` has too get ``suffix``."""
    shared = {c: c + suffix for c in right.columns if c in left.columns and c not in keys}
    return left.join(right.withColumnsRenamed(shared), keys, how)


def positional_join(left: DataFrame, right: DataFrame, left_order: list, right_order: list,
                    name: str = "pos") -> DataFrame:
    """Pair the n-th row of ``left`` with the n-th row of ``right``, each
    numbered in its own total order; rows past the shorter side drop."""
    lp = row_index(left, left_order, name=name)
    rp = row_index(right, right_order, name=name)
    return lp.join(rp, name, "inner")


def attach_by_position(df: DataFrame, order: list, values: DataFrame, name: str = "pos",
                       check: bool = True) -> DataFrame:
    """Attach the columns of ``values`` (a table numbered 1..n by ``name``)
    to the rows of ``df`` in ``order``; with ``check`` the two tables must
    have the same number of rows (two counts), else ``ValueError``."""
    if check:
        n_rows, n_values = df.count(), values.count()
        if n_rows != n_values:
            raise ValueError(f"{n_values} values for {n_rows} rows")
    numbered = row_index(df, order, name=name)
    return numbered.join(values, name, "inner")


def stack_rows(*tables: DataFrame) -> DataFrame:
    """Append tables with the same columns, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), tables)


def sort_rows(df: DataFrame, order: list) -> DataFrame:
    return df.orderBy(*order)


def head_rows(df: DataFrame, n: int, order: list | None = None) -> DataFrame:
    """First ``n`` rows, after sorting when an order is given."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, order: list, k: int, name: str | None = "rank") -> DataFrame:
    """The ``k`` first rows by ``order`` (a total order), numbered 1..k.

    Planned as a per-partition top-k followed by a merge of k rows per
    partition, never a full sort."""
    top = df.orderBy(*order).limit(k)
    if name is None:
        return top
    # k rows at most: numbering them in one partition is bounded work
    from pyspark.sql import Window
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def stack_rows_with_ids(*tables: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Stack tables that each number their rows from 0 in ``id_col``,
    shifting each table's ids past the previous tables' largest id, so the
    stacked ids stay unique (one small aggregate per table)."""
    out, offset = None, 0
    for t in tables:
        shifted = t.withColumn(id_col, F.col(id_col) + F.lit(offset))
        top = t.agg(F.max(id_col)).first()[0]
        offset += 0 if top is None else int(top) + 1
        out = shifted if out is None else out.unionByName(shifted)
    return out


def clean_table(df: DataFrame, drop: list = (), required: list | None = None, rename: dict | None = None,
                assign: dict | None = None) -> DataFrame:
    """Chained clean-up: drop columns, drop rows missing any ``required``
    value (all columns when ``required`` is None), rename, then add columns
    (name -> Column or SQL string)."""
    from .missing import drop_null_any
    out = df.drop(*drop)
    out = drop_null_any(out, required)
    if rename:
        out = rename_columns(out, rename)
    if assign:
        out = derive_columns(out, assign)
    return out
