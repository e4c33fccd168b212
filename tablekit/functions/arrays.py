"""Array columns with list semantics.

Indexes are 0-based, negative indexes count from the end, out-of-range access
gives NULL and slices clamp. Edits return a new array; nothing is mutated.
All functions are built-in Spark expressions (higher-order functions where a
lambda is needed), so all of it stays built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col, lit_or_col, py_slice_bounds


def _index(a: Column, i) -> Column:
    """0-based index column for an int (negative counts from the end)."""
    if isinstance(i, Column):
        return F.when(i < 0, F.array_size(a) + i).otherwise(i)
    return F.array_size(a) + F.lit(i) if i < 0 else F.lit(i)


def arr_get(a, i) -> Column:
    """Element at index ``i``; NULL when out of range."""
    a = col(a)
    return F.get(a, _index(a, i))


def arr_slice(a, start: int | None = None, stop: int | None = None, step: int = 1) -> Column:
    """``a[start:stop:step]`` with clamping and any non-zero stride."""
    a = col(a)
    first, count = py_slice_bounds(F.array_size(a), start, stop, step)
    if step == 1:
        return F.slice(a, first + 1, count)
    picked = F.transform(F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))),
                         lambda k: F.get(a, first + k * F.lit(step)))
    return F.when(count > 0, picked).otherwise(F.slice(a, 1, 0))


def arr_length(a) -> Column:
    """Number of elements; NULL for a NULL list."""
    return F.array_size(col(a))


def arr_contains(a, x) -> Column:
    """Whether ``x`` occurs (NULL-safe comparison, so never NULL for a list)."""
    x = lit_or_col(x)
    return F.exists(col(a), lambda e: e.eqNullSafe(x))


def arr_count(a, x) -> Column:
    """Occurrences of ``x``."""
    x = lit_or_col(x)
    return F.array_size(F.filter(col(a), lambda e: e.eqNullSafe(x)))


def arr_index(a, x) -> Column:
    """0-based position of the first ``x``; NULL when absent."""
    x = lit_or_col(x)
    return F.array_min(F.transform(col(a), lambda e, k: F.when(e.eqNullSafe(x), k)))


def arr_extend(a, *more) -> Column:
    """Append single values and/or whole arrays (Columns that are arrays)."""
    parts = [col(a)]
    for m in more:
        if isinstance(m, Column):
            parts.append(m)
        elif isinstance(m, (list, tuple)):
            parts.append(F.array(*[F.lit(v) for v in m]))
        else:
            parts.append(F.array(F.lit(m)))
    return F.concat(*parts)


def arr_insert(a, i: int, x) -> Column:
    """Insert ``x`` before index ``i``; the index clamps to the list."""
    a = col(a)
    n = F.array_size(a)
    p = F.greatest(n + F.lit(i), F.lit(0)) if i < 0 else F.least(F.lit(i), n)
    return F.concat(F.slice(a, 1, p), F.array(lit_or_col(x)), F.slice(a, p + 1, F.greatest(n - p, F.lit(0))))


def arr_set(a, i: int, x) -> Column:
    """Replace the element at index ``i``; unchanged when out of range."""
    a = col(a)
    idx = _index(a, i)
    x = lit_or_col(x)
    return F.transform(a, lambda e, k: F.when(k == idx, x).otherwise(e))


def arr_pop(a):
    """``(last, remainder)``: the last element and the list without it."""
    a = col(a)
    n = F.array_size(a)
    return F.get(a, n - 1), F.slice(a, 1, F.greatest(n - 1, F.lit(0)))


def arr_remove_first(a, x) -> Column:
    """Remove only the first element equal to ``x`` (NULL-safe); absent means unchanged."""
    a = col(a)
    idx = arr_index(a, x)
    return F.filter(a, lambda e, k: idx.isNull() | (k != idx))


def arr_reverse(a) -> Column:
    return F.reverse(col(a))


def arr_sort(a) -> Column:
    """Ascending; strings in code-point order; NULL elements last."""
    return F.array_sort(col(a))


def arr_repeat(a, n: int) -> Column:
    """The list repeated ``n`` times (``n = 0`` gives the empty list)."""
    a = col(a)
    return F.when(a.isNull(), None).otherwise(F.flatten(F.array_repeat(a, n)))


def arr_map(a, fn, where=None) -> Column:
    """List comprehension ``[fn(e) for e in a if where(e)]``."""
    a = col(a)
    if where is not None:
        a = F.filter(a, where)
    return F.transform(a, fn)


def arr_filter(a, pred) -> Column:
    return F.filter(col(a), pred)


def arr_zip(*arrays, names=None, distinct: bool = False) -> Column:
    """Pair elements up to the shortest list, as structs named ``names``."""
    cols = [col(a) for a in arrays]
    shortest = F.least(*[F.array_size(c) for c in cols])
    zipped = F.slice(F.arrays_zip(*cols), 1, shortest)
    if names:
        fields = ", ".join(f"{n}: {t}" for n, t in names)
        zipped = zipped.cast(f"array<struct<{fields}>>")
    return F.array_distinct(zipped) if distinct else zipped


def arr_unzip(a, fields) -> list:
    """One list per struct field."""
    a = col(a)

    def field(name):
        return F.transform(a, lambda e: e.getField(name))
    return [field(f) for f in fields]


def arr_unpack(a, head: int = 1, tail: int = 0) -> Column:
    """Struct of ``head`` leading elements, the rest, and ``tail`` trailing elements."""
    a = col(a)
    parts = [arr_get(a, i).alias(f"h{i}") for i in range(head)]
    parts.append(arr_slice(a, head, -tail if tail else None).alias("rest"))
    parts += [arr_get(a, -tail + i).alias(f"t{i}") for i in range(tail)]
    return F.struct(*parts)


def arr_enumerate(df, column: str, start: int = 0, index_name: str = "idx",
                  value_name: str = "value", keep=()):
    """One row per element with its index counted from ``start`` (NULL
    elements kept; NULL and empty lists give no rows)."""
    return df.select(*keep, F.posexplode(column).alias("_pos", value_name)).select(
        *keep, (F.col("_pos") + start).cast("int").alias(index_name), value_name)


def record_fields(df, column: str, fields=None, as_array: bool = False):
    """Unpack a struct column into top-level columns, or into one array."""
    if as_array:
        struct_fields = {f.name: f.dataType for f in df.schema[column].dataType.fields}
        names = fields or list(struct_fields)
        # a list holds one type: mixed fields become text (ANSI rules would otherwise cast text to numbers)
        mixed = len({struct_fields[n].simpleString() for n in names}) > 1
        items = [F.col(column).getField(n) for n in names]
        return df.withColumn(column, F.array(*[i.cast("string") if mixed else i for i in items]))
    return df.select("*", f"{column}.*").drop(column)
