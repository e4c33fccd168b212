"""Matrices stored as tables.

Row form is ``(matrix_id, row_idx, vals array)``; cell form is
``(matrix_id, i, j, v)``. Per-row work stays in array expressions (no
shuffle); work across rows uses cell form with grouped aggregates and joins,
so a matrix is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .skew import skew_safe_join
from .windows import sequence_number

MID, RID, VALS = "matrix_id", "row_idx", "vals"


def to_cells(df: DataFrame, vals: str = VALS, mid: str = MID, rid: str = RID) -> DataFrame:
    """Cell form: one row per element (NULL elements kept; NULL lists give none)."""
    return df.select(mid, F.col(rid).alias("i"), F.posexplode(vals).alias("j", "v"))


def matrix_shape(df: DataFrame) -> DataFrame:
    """Rows, smallest and largest width, cells and NULL rows per matrix, and
    whether its rows differ in length."""
    w = F.array_size(VALS)
    out = df.groupBy(MID).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(w).alias("min_width"), F.max(w).alias("max_width"),
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("n_cells"),
        F.count_if(F.col(VALS).isNull()).alias("n_null_rows"))
    return out.withColumn("ragged", F.col("min_width") != F.col("max_width"))


def matrix_transpose(df: DataFrame) -> DataFrame:
    """Every cell with its axes swapped, in cell form."""
    return to_cells(df).select(MID, F.col("j").cast("int").alias("i_t"), F.col("i").cast("int").alias("j_t"), "v")


def matrix_block(df: DataFrame, last_rows: int = 10, col_start: int = 1, col_stop: int = 4) -> DataFrame:
    """The last ``last_rows`` rows of each matrix and the columns
    ``[col_start:col_stop]`` of each (negative bounds count from the end)."""
    from ..functions.arrays import arr_slice
    from .windows import group_aggregates
    joined = group_aggregates(df, [MID], {"__n": F.count(F.lit(1))})
    kept = joined.where(F.col(RID) >= F.col("__n") - F.lit(last_rows))
    return kept.select(MID, RID, arr_slice(VALS, col_start, col_stop).alias("block"))


def matrix_slice(df: DataFrame, row_start: int | None = None, row_stop: int | None = None,
                 col_start: int | None = None, col_stop: int | None = None, name: str = "block") -> DataFrame:
    """Rows ``[row_start:row_stop]`` (by ``row_idx`` over ``0..n-1``, ``n``
    the matrix's row count) and columns ``[col_start:col_stop]`` of each
    matrix; negative bounds count from the end. A single cell or row is a
    slice of length one."""
    from ..functions._util import py_slice_bounds
    from ..functions.arrays import arr_slice
    from .windows import group_aggregates
    joined = group_aggregates(df, [MID], {"__n": F.count(F.lit(1))})
    first, count = py_slice_bounds(F.col("__n"), row_start, row_stop, 1)
    kept = joined.where((F.col(RID) >= first) & (F.col(RID) < first + count))
    return kept.select(MID, RID, arr_slice(VALS, col_start, col_stop).alias(name))


def matrix_reshape(df: DataFrame, width: int) -> DataFrame:
    """Row-major reshape to ``width`` columns, in cell form. Only matrices
    with no NULL or ragged rows whose cell count divides by ``width`` qualify.
    The matrix shape is attached to its rows by one group join-back."""
    from .windows import group_aggregates
    w = F.array_size(VALS)
    shaped = group_aggregates(df, [MID], {
        "__null_rows": F.count_if(F.col(VALS).isNull()), "__min_w": F.min(w), "__max_w": F.max(w),
        "__cells": F.sum(w)})
    ok = shaped.where((F.col("__null_rows") == 0) & (F.col("__min_w") == F.col("__max_w"))
                      & (F.col("__cells") % width == 0))
    cells = ok.select(MID, F.col(RID).alias("i"), "__max_w", F.posexplode(VALS).alias("j", "v"))
    k = F.col("i").cast("bigint") * F.col("__max_w") + F.col("j")
    return cells.select(MID, (k / width).cast("bigint").alias("new_i"), (k % width).cast("int").alias("new_j"), "v")


def matrix_hstack(a: DataFrame, b: DataFrame, name: str = "stacked") -> DataFrame:
    """Append ``b``'s columns to ``a``'s row by row, matching on
    ``(matrix_id, row_idx)``. A row that only one side has is an error; rows
    with a NULL list on either side drop."""
    left, right = a.select(MID, RID, F.struct(VALS).alias("__a")), b.select(MID, RID, F.struct(VALS).alias("__b"))
    j = left.join(right, [MID, RID], "full_outer")
    message = F.concat(F.lit("row without a partner in matrix "), F.col(MID).cast("string"))
    both = F.when(F.col("__a").isNull() | F.col("__b").isNull(), F.raise_error(message).cast("boolean")).otherwise(
        F.col(f"__a.{VALS}").isNotNull() & F.col(f"__b.{VALS}").isNotNull())
    return j.where(both).select(MID, RID, F.concat(f"__a.{VALS}", f"__b.{VALS}").alias(name))


def matrix_differences(a: DataFrame, b: DataFrame, rtol: float = 1e-5, atol: float = 1e-8) -> DataFrame:
    """Per matrix in either table, ``n_cells`` that one of them has, ``n_off``
    of them that are not finite numbers within ``atol + rtol * |b|`` on both
    sides, and ``all_close``. Rows meet by ``(matrix_id, row_idx)``, cells by place."""
    j = a.select(MID, RID, F.col(VALS).alias("__a")).join(b.select(MID, RID, F.col(VALS).alias("__b")), [MID, RID], "full_outer")
    empty = F.array().cast("array<double>")
    x, y = (F.coalesce(F.col(c).cast("array<double>"), empty) for c in ("__a", "__b"))
    inf = F.lit(float("inf"))

    def close(p, q):
        finite = (F.abs(p) < inf) & (F.abs(q) < inf)  # NaN is above infinity
        return F.coalesce(finite & (F.abs(p - q) <= F.lit(atol) + F.lit(rtol) * F.abs(q)), F.lit(False))

    cells = j.select(MID, F.zip_with(x, y, close).alias("__c"))
    off = F.array_size(F.filter("__c", lambda ok: ~ok))
    return cells.groupBy(MID).agg(F.sum(F.array_size("__c")).cast("bigint").alias("n_cells"), F.sum(off).cast("bigint").alias("n_off")
                                  ).withColumn("all_close", F.col("n_off") == 0)


def _sum_type(df: DataFrame) -> str:
    """The type of sums over the elements: whole numbers stay whole."""
    element = df.schema[VALS].dataType.elementType.simpleString()
    if element.startswith("decimal"):
        return f"decimal(38,{element.rstrip(')').split(',')[1]})"
    return "double" if element in ("float", "double") else "bigint"


def matrix_reduce(df: DataFrame) -> DataFrame:
    """Count, total, mean, population variance and standard deviation and
    maximum over present elements: per matrix (``axis='all'``), per column
    position and per row. Totals of whole numbers are whole, those of float and
    double elements are doubles."""
    kind = _sum_type(df)
    cells = to_cells(df).where(F.col("v").isNotNull())

    def stats(x):
        return [F.count(x).alias("n"), F.sum(x.cast(kind)).cast(kind).alias("total"), F.avg(x).alias("mean"),
                F.var_pop(x).alias("var_pop"), F.stddev_pop(x).alias("std_pop"), F.max(x).alias("max_value")]

    # per column and per matrix from one scan: grouping sets (matrix, j) and (matrix)
    rolled = cells.groupingSets([[MID, "j"], [MID]], MID, "j").agg(*stats(F.col("v")), F.grouping_id().alias("__g"))
    by_col_all = rolled.select(
        MID, F.when(F.col("__g") == 0, F.lit("column")).otherwise(F.lit("all")).alias("axis"),
        F.when(F.col("__g") == 0, F.col("j")).cast("int").alias("idx"),
        "n", "total", "mean", "var_pop", "std_pop", "max_value")
    # per row: the row already sits in one record, so array expressions suffice
    present = F.filter(VALS, lambda e: e.isNotNull())
    n = F.array_size(present)
    total = F.aggregate(present, F.lit(0).cast(kind), lambda acc, e: (acc + e).cast(kind))
    mean = (total / n).cast("double")
    var = F.aggregate(present, F.lit(0.0), lambda acc, e: acc + (e - mean) * (e - mean)) / n
    by_row = df.where(F.col(VALS).isNotNull()).select(
        MID, F.lit("row").alias("axis"), F.col(RID).cast("int").alias("idx"), n.cast("bigint").alias("n"),
        total.alias("total"), mean.alias("mean"), var.alias("var_pop"), F.sqrt(var).alias("std_pop"),
        F.array_max(present).alias("max_value")).where(F.col("n") > 0)
    return by_col_all.unionByName(by_row)


def column_means(df: DataFrame) -> DataFrame:
    """Per matrix, the column means over present elements as a dense
    ``(matrix_id, __p array<double>, __cells)``; the array is as long as the
    matrix is wide."""
    cells = to_cells(df).where(F.col("v").isNotNull())
    per_col = cells.groupBy(MID, "j").agg(F.avg("v").alias("m"), F.count(F.lit(1)).alias("c"))
    vec = per_col.groupBy(MID).agg(F.map_from_entries(F.collect_list(F.struct("j", "m"))).alias("__by_j"),
                                   F.max("j").alias("__w"), F.sum("c").alias("__cells"))
    # dense: position j holds column j's mean (NULL where the column has no value)
    dense = F.transform(F.sequence(F.lit(0), F.col("__w")), lambda k: F.try_element_at(F.col("__by_j"), k))
    return vec.select(MID, dense.alias("__p"), "__cells")


def matrix_center_columns(df: DataFrame) -> DataFrame:
    """Subtract each matrix's column means from its rows (doubles; NULL
    elements stay NULL). Matrices holding a large share of the cells are
    salted in the join of rows to their mean vectors."""
    from ..session import checkpoint_shared
    from .skew import hot_keys, salted_join
    means = checkpoint_shared(column_means(df))
    hot = hot_keys(means, [MID], "__cells")
    rows = salted_join(df.where(F.col(VALS).isNotNull()), means.drop("__cells"), [MID], hot, how="left")

    centered = F.transform(VALS, lambda e, k: e.cast("double") - F.get(F.col("__p"), k))
    return rows.select(MID, RID, centered.alias("centered"))


def matrix_vector_product(df: DataFrame, vector=None, name: str = "value") -> DataFrame:
    """Each row times a vector (default ``1, 2, 3, ...`` of the row's
    width), exact for integers; NULL if an element is NULL. The vector is part of
    the plan; see ``matrix_times_table`` for a long one."""
    kind = _sum_type(df)
    if vector is None:
        prods = F.transform(VALS, lambda e, k: (e * (k + 1)).cast(kind))
    else:
        if kind == "bigint" and any(isinstance(v, float) for v in vector):
            kind = "double"
        vec = F.array(*[F.lit(v) for v in vector])
        prods = F.zip_with(VALS, vec, lambda e, x: (e * x).cast(kind))
    value = F.aggregate(prods, F.lit(0).cast(kind), lambda acc, x: (acc + x).cast(kind))
    return df.where(F.col(VALS).isNotNull()).select(MID, RID, value.alias(name))


def matrix_times_table(df: DataFrame, vector: DataFrame, block: int = 4096, name: str = "value") -> DataFrame:
    """Each row times a vector stored as a table ``(j, x)``, one row for each
    place from 0, as doubles.

    Rows and vector are cut into blocks of ``block`` places that meet by number,
    and the parts of a row's product are added up, so no task holds the whole
    vector. NULL where an element or its factor is missing.
    """
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.array_size(VALS) - 1) / block).cast("int")), lambda b: F.struct(
        b.cast("bigint").alias("block"), F.slice(VALS, b * block + 1, F.lit(block)).alias("part")))
    rows = df.where(F.array_size(VALS) > 0).select(MID, RID, F.inline(parts))
    factors = vector.groupBy(F.floor(F.col("j") / block).alias("block")).agg(F.map_from_entries(F.collect_list(
        F.struct((F.col("j") % block).cast("int").alias("j"), F.col("x").cast("double").alias("x")))).alias("factors"))
    filled = factors.select("block", F.transform(F.sequence(F.lit(0), F.lit(block - 1)), lambda j: F.try_element_at("factors", j)).alias("xs"))
    met = skew_safe_join(rows, filled, ["block"], how="left")
    products = F.transform("part", lambda e, k: e.cast("double") * F.get("xs", k))
    total = F.aggregate(products, F.lit(0.0), lambda acc, p: acc + p)
    summed = met.select(MID, RID, total.alias("p")).groupBy(MID, RID).agg(F.when(F.count("p") == F.count(F.lit(1)), F.sum("p")).alias(name))
    empty = df.where(F.array_size(VALS) == 0).select(MID, RID, F.lit(0.0).alias(name))
    return summed.unionByName(empty)


def row_dot_next(df: DataFrame) -> DataFrame:
    """Dot product of each row with the next row of the same matrix (a join
    on ``row_idx + 1``, so a large matrix never sits in one task)."""
    from ..functions.vectors import vec_dot
    nxt = df.select(MID, (F.col(RID) - 1).alias(RID), F.col(VALS).alias("__next"))
    j = df.join(nxt, [MID, RID], "inner")
    return j.select(MID, RID, vec_dot(F.col(VALS), F.col("__next")).alias("dot"))


def matrix_allclose(a: DataFrame, b: DataFrame, rtol: float = 1e-5, atol: float = 1e-8) -> DataFrame:
    """Per matrix, whether every cell of ``a`` is within
    ``atol + rtol * |b|`` of the same cell of ``b``; a cell missing or NULL on
    either side is a mismatch. Inputs are cell form ``(matrix_id, i, j, v)``."""
    x = a.select(MID, "i", "j", F.col("v").alias("__a"))
    y = b.select(MID, "i", "j", F.col("v").alias("__b"))
    j = x.join(y, [MID, "i", "j"], "full_outer")
    close = F.coalesce(F.abs(F.col("__a") - F.col("__b")) <= F.lit(atol) + F.lit(rtol) * F.abs(F.col("__b")),
                       F.lit(False))
    return j.groupBy(MID).agg(F.bool_and(close).alias("close"))


def matrix_symmetric(df: DataFrame, rtol: float = 1e-5, atol: float = 1e-8) -> DataFrame:
    """For each square matrix (rows ``0..n-1`` and widest row ``n``), whether
    it equals its transpose within tolerance. The shape is attached to the
    rows by the salted group join-back; cells then meet their mirror images
    in a join on unique cell keys."""
    from .windows import group_aggregates
    shaped = group_aggregates(df, [MID], {
        "__n": F.count(F.lit(1)), "__min_row": F.min(RID), "__max_row": F.max(RID),
        "__w": F.max(F.array_size(VALS))})
    is_square = (F.col("__w") == F.col("__n")) & (F.col("__min_row") == 0) & (F.col("__max_row") == F.col("__n") - 1)
    rows = shaped.where(is_square)
    square = rows.select(MID, F.col("__n").cast("int").alias("n")).distinct()
    cells = to_cells(rows).select(MID, "i", F.col("j").cast("int").alias("j"), "v")
    tr = cells.select(MID, F.col("j").alias("i"), F.col("i").alias("j"), "v")
    close = matrix_allclose(cells, tr, rtol, atol)
    return square.join(close, MID, "left").select(MID, "n", F.coalesce("close", F.lit(True)).alias("symmetric"))


def stack_by_width(df: DataFrame) -> DataFrame:
    """All rows of equal length stacked into one tall matrix per length;
    ``stacked_idx`` numbers rows by ``(matrix_id, row_idx)`` from 0."""
    rows = df.where(F.col(VALS).isNotNull()).withColumn("w", F.array_size(VALS))
    numbered = sequence_number(rows, [MID, RID], ["w"], name="stacked_idx", start=0)
    return numbered.select("w", "stacked_idx", MID, RID, VALS)


def matrix_broadcast(df: DataFrame, row: list, op: str = "-", name: str = VALS) -> DataFrame:
    """Apply one literal vector to every row element-wise (``+ - * /``); the
    vector is part of the plan, so nothing is joined or shuffled."""
    from ..functions.vectors import vec_arith
    vec = F.array(*[F.lit(float(v)) for v in row])
    return df.withColumn(name, vec_arith(F.col(VALS).cast("array<double>"), op, vec))


def matrix_constant(spark, rows: int, cols: int, value: float = 0.0, identity: bool = False) -> DataFrame:
    """A ``rows x cols`` matrix in row form (``matrix_id`` 0): constant
    ``value``, or the identity when ``identity``. Rows are generated by
    ``spark.range``, so large shapes are built in parallel."""
    ids = spark.range(0, rows).select(F.lit(0).cast("bigint").alias(MID), F.col("id").cast("int").alias(RID))
    if identity:
        vals = F.transform(F.sequence(F.lit(0), F.lit(cols - 1)),
                           lambda j: F.when(j == F.col(RID), F.lit(1.0)).otherwise(F.lit(0.0)))
    else:
        vals = F.array_repeat(F.lit(float(value)), cols)
    return ids.withColumn(VALS, vals)
