"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    """Accept a Column or a column name."""
    return c if isinstance(c, Column) else F.col(c)


def lit_or_col(v) -> Column:
    """Accept a Column or a literal value."""
    return v if isinstance(v, Column) else F.lit(v)


def py_slice_bounds(n: Column, start, stop, step: int):
    """First index and item count of the slice ``[start:stop:step]``
    over a sequence whose length is the Column ``n`` (``slice.indices`` rules).

    ``start`` and ``stop`` are ints or None. Returns Columns
    ``(first, count)``; ``first`` is 0-based.
    """
    if step == 0:
        raise ValueError("slice step cannot be zero")
    lower, upper = (F.lit(0), n) if step > 0 else (F.lit(-1), n - 1)

    def bound(v, default):
        if v is None:
            return default
        v = F.lit(v) + n if v < 0 else F.lit(v)
        return F.least(F.greatest(v, lower), upper)

    if step > 0:
        first, last = bound(start, F.lit(0)), bound(stop, n)
        span = last - first
    else:
        first, last = bound(start, n - 1), bound(stop, F.lit(-1))
        span = first - last
    width = abs(step)
    count = F.floor(F.greatest(span + F.lit(width - 1), F.lit(0)) / F.lit(width))
    return first, count.cast("int")
