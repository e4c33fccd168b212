"""Numeric columns: range buckets, threshold flags, scaling and rounding, and
keyed (partition-independent) random numbers."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col


def case_buckets(c, cuts, default: str, null_label: str | None = None) -> Column:
    """Label a value by the first matching range.

    ``cuts`` is a list of ``(upper_bound, inclusive, label)`` checked in order:
    the value goes to the first label whose bound it is below (or equal to,
    when ``inclusive``). Everything else, NULL included, gets ``default``
    unless ``null_label`` is given.
    """
    x = col(c)
    expr = None
    if null_label is not None:
        expr = F.when(x.isNull(), F.lit(null_label))
    for bound, inclusive, label in cuts:
        cond = x <= F.lit(bound) if inclusive else x < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def threshold_label(cols, threshold: float) -> Column:
    """1 when the product of the columns exceeds ``threshold``, else 0 (a NULL
    factor gives 0)."""
    prod = reduce(lambda a, b: a * b, [col(c).cast("double") for c in cols])
    return F.when(prod > F.lit(threshold), 1).otherwise(0)


def binarize(c, threshold: float) -> Column:
    """1 when the value, read as a number, exceeds ``threshold``; text that is
    no number, NULL and NaN give 0."""
    x = F.trim(col(c).cast("string")).try_cast("double")
    return F.when(x.isNotNull() & ~F.isnan(x) & (x > F.lit(threshold)), 1).otherwise(0)


def scale_round(c, factor: float = 1.0, digits: int = 2, round_first: bool = False,
                absolute: bool = False) -> Column:
    """Scale and round half up (either order), optionally the magnitude."""
    x = col(c)
    x = F.round(x, digits) * F.lit(factor) if round_first else F.round(x * F.lit(factor), digits)
    return F.abs(x) if absolute else x


def abs_difference(a, b) -> Column:
    return F.abs(col(a) - col(b))


def keyed_uniform(seed, key) -> Column:
    """Uniform number in [0, 1) from the first 8 hex digits of
    ``md5('<seed>:<key>')`` over 2^32. It depends only on the seed and the
    key, so it is the same whatever the partitioning, and SQL engines can
    reproduce it."""
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def keyed_normal(seed_a, seed_b, key) -> Column:
    """Standard normal by Box-Muller from two keyed uniforms."""
    u1, u2 = keyed_uniform(seed_a, key), keyed_uniform(seed_b, key)
    return F.sqrt(F.lit(-2.0) * F.ln(F.lit(1.0) - u1)) * F.cos(F.lit(2 * math.pi) * u2)


def keyed_int(seed, key, low: int, high: int) -> Column:
    """Integer in ``[low, high)`` from a keyed uniform."""
    return (F.lit(low) + F.floor(F.lit(high - low) * keyed_uniform(seed, key))).cast("int")


def keyed_choice(seed, key, values: list, weights: list | None = None) -> Column:
    """Pick from ``values`` by cumulative ``weights`` (uniform when omitted)."""
    weights = weights or [1.0] * len(values)
    total = float(sum(weights))
    u = keyed_uniform(seed, key)
    acc, expr = 0.0, None
    for v, w in zip(values[:-1], weights[:-1]):
        acc += w / total
        expr = F.when(u < F.lit(acc), F.lit(v)) if expr is None else expr.when(u < F.lit(acc), F.lit(v))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)
