"""Numeric vectors held one per row in an array column.

Element-wise work runs as Spark higher-order functions; a NULL element gives
NULL at its position in every derived list.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col

_OPS = {"+": operator.add, "-": operator.sub, "*": operator.mul, "/": operator.truediv}


def vec_arith(a, op: str, b) -> Column:
    """Element-wise ``a op b`` where ``b`` is a scalar, a length-1 vector or a
    vector of the same length (other lengths fail the query)."""
    fn = _OPS[op]
    a = col(a)
    if not isinstance(b, Column):
        return F.transform(a, lambda e: fn(e, F.lit(b)))
    same = F.zip_with(a, b, lambda x, y: fn(x, y))
    one = F.transform(a, lambda e: fn(e, F.get(b, F.lit(0))))
    return (F.when(F.array_size(b) == F.array_size(a), same)
            .when(F.array_size(b) == 1, one)
            .when(a.isNull() | b.isNull(), None)
            .otherwise(F.raise_error(F.lit("vector lengths differ"))))


def vec_math(a, fn: str) -> Column:
    """Element-wise ``sqrt`` (NULL for negatives), ``log`` (natural; NULL for
    values <= 0), ``exp`` or ``abs``."""
    a = col(a)
    if fn == "sqrt":
        return F.transform(a, lambda e: F.when(e >= 0, F.sqrt(e.cast("double"))))
    if fn == "log":
        return F.transform(a, lambda e: F.when(e > 0, F.ln(e.cast("double"))))
    if fn == "exp":
        return F.transform(a, lambda e: F.exp(e.cast("double")))
    if fn == "abs":
        return F.transform(a, lambda e: F.abs(e))
    raise ValueError(f"unknown function {fn!r}")


def vec_dot(a, b, exact: bool = True) -> Column:
    """Dot product. Integer vectors sum exactly as bigint; NULL when the
    lengths differ or an element involved is NULL."""
    a, b = col(a), col(b)
    zero = F.lit(0).cast("bigint") if exact else F.lit(0.0)
    prods = F.zip_with(a, b, lambda x, y: x * y if exact else x.cast("double") * y.cast("double"))
    return F.when(F.array_size(a) == F.array_size(b), F.aggregate(prods, zero, lambda acc, x: acc + x))


def vec_mask(a, pred) -> Column:
    """Boolean mask of ``pred`` per element."""
    return F.transform(col(a), pred)


def vec_select(a, pred) -> Column:
    """Elements where ``pred`` holds, in order."""
    return F.filter(col(a), pred)


def vec_where(a, pred, other) -> Column:
    """Keep elements where ``pred`` holds, else ``other``; NULL stays NULL."""
    return F.transform(col(a), lambda e: F.when(e.isNull() | pred(e), e).otherwise(F.lit(other)))


def vec_gather(a, indices: list) -> Column:
    """Elements at the given 0-based positions; NULL beyond the end."""
    a = col(a)
    return F.when(a.isNotNull(), F.array(*[F.get(a, F.lit(i)) for i in indices]))


def vec_argwhere(a, pred) -> Column:
    """0-based positions where ``pred`` holds."""
    return F.array_compact(F.transform(col(a), lambda e, k: F.when(pred(e), k)))


def vec_cast(a, dtype: str) -> Column:
    """Change the element type (float to integer truncates)."""
    return col(a).cast(f"array<{dtype}>")
