"""Counts, summary statistics, profiles and contingency tables.

Every profile is one aggregate over the table (map-side partial
aggregation, one small shuffle) and is turned into rows with ``inline``, so
numbers stay typed and nothing passes through the driver.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .missing import nan_to_null


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def stats_columns(c: str, names=("n", "min_value", "max_value", "mean_value", "sum_value", "stddev_value"),
                  sum_digits: int | None = 2) -> list:
    """Count, min, max, mean, (rounded) sum and sample standard deviation of
    the present values of a column."""
    x = F.col(c)
    s = F.sum(x)
    if sum_digits is not None:
        s = F.round(s, sum_digits)
    return [F.count(x).alias(names[0]), F.min(x).alias(names[1]), F.max(x).alias(names[2]),
            F.avg(x).alias(names[3]), s.alias(names[4]), F.stddev_samp(x).alias(names[5])]


def column_stats(df: DataFrame, column: str, **kw) -> DataFrame:
    """Six statistics of one column, NULLs skipped; one row."""
    return nan_to_null(df.select(column)).agg(*stats_columns(column, **kw))


def group_stats(df: DataFrame, keys: list, column: str, **kw) -> DataFrame:
    """The six statistics per key combination (NULL keys form a group)."""
    return nan_to_null(df.select(*keys, column), [column]).groupBy(*keys).agg(*stats_columns(column, **kw))


def filtered_stats(df: DataFrame, pred, column: str, **kw) -> DataFrame:
    """The six statistics over the rows passing ``pred`` (Column or SQL)."""
    return column_stats(df.where(pred), column, **kw)


def group_agg_named(df: DataFrame, keys: list, spec: dict) -> DataFrame:
    """Several functions per column with flat names ``<column>_<function>``;
    ``spec`` maps a column to function names (min, max, mean, sum, count,
    stddev, ...)."""
    fns = {"mean": F.avg, "avg": F.avg, "min": F.min, "max": F.max, "sum": F.sum,
           "count": F.count, "stddev": F.stddev_samp, "std": F.stddev_samp, "var": F.var_samp}
    aggs = [fns[f](c).alias(f"{c}_{f}") for c, names in spec.items() for f in names]
    return df.groupBy(*keys).agg(*aggs)


def group_null_aware(df: DataFrame, keys: list, column: str,
                     names=("mean", "count", "sum")) -> DataFrame:
    """Mean, non-NULL count and sum per group; NULL keys form their own group."""
    x = F.col(column)
    return df.groupBy(*keys).agg(F.avg(x).alias(names[0]), F.count(x).alias(names[1]), F.sum(x).alias(names[2]))


def value_counts(df: DataFrame, keys: list, name: str = "n") -> DataFrame:
    """Rows per key value (NULL included)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, cols: list) -> DataFrame:
    return df.select(*cols).distinct()


def category_cardinality(df: DataFrame, cols: list | None = None) -> DataFrame:
    """Distinct levels of each string column, NULL counting as a level."""
    cols = cols or [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in cols])).alias("e")
    ).select("e.column_name", "e.level").distinct()
    counts = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counts, "column_name", "left").select("column_name", F.coalesce("n", F.lit(0)).alias("n_levels"))


def crosstab(df: DataFrame, row: str, column: str, values: list, null_label: str = "null") -> DataFrame:
    """Contingency counts: one row per ``row`` value (NULL shown as
    ``null_label``), one count column per value of ``column`` in ``values``
    (``None`` stands for NULL, in a column named ``null_label``); zeros for
    empty cells. One aggregate, no pivot discovery pass."""
    c = F.col(column)
    counts = []
    for v in values:
        cond = c.isNull() if v is None else c == F.lit(v)
        counts.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(null_label if v is None else str(v)))
    key = F.coalesce(F.col(row).cast("string"), F.lit(null_label)).alias(f"{row}_{column}")
    return df.groupBy(key).agg(*counts)


def describe_columns(df: DataFrame, cols: list) -> DataFrame:
    """One typed row per column: type name, count, mean, sample standard
    deviation, min and max (NaN treated as missing)."""
    clean = nan_to_null(df.select(*cols))
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.min(x).cast("double").alias(f"{c}__min"), F.max(x).cast("double").alias(f"{c}__max")]
    one = clean.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                     F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min_value"),
                     F.col(f"{c}__max").alias("max_value")) for c in cols]
    return one.select(F.inline(F.array(*rows)))


def unpivot_values(df: DataFrame, cols: list, name: str = "column_name", value: str = "x") -> DataFrame:
    """Long form ``(name, value)`` of the present values of several columns."""
    clean = nan_to_null(df.select(*[F.col(c).cast("double").alias(c) for c in cols]))
    long = clean.unpivot([], cols, name, value)
    return long.where(F.col(value).isNotNull())


def _brackets(df: DataFrame, cols: list, probs: list, sketch_size: int) -> tuple[dict, dict]:
    """The number of values of each column, and disjoint ranges ``(lo, hi)`` of
    values that should hold the wanted ranks, from mergeable sketches of all columns."""
    margin = 5 / sketch_size ** 0.9  # twice the sketch's rank error for 99 of 100 columns
    wanted = [F.lit(min(max(p + d, 0.0), 1.0)) for p in probs for d in (-margin, margin)]
    present = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None))
    sketches = df.agg(*[F.struct(F.count(present(c)).alias("n"), F.kll_sketch_agg_double(present(c), F.lit(sketch_size)).alias("s")).alias(f"c{i}")
                        for i, c in enumerate(cols)])
    found = sketches.select(*[F.struct(F.col(f"c{i}.n"), F.when(F.col(f"c{i}.n") > 0, F.kll_sketch_get_quantile_double(
        f"c{i}.s", F.array(*wanted)).cast("array<double>")).alias("ends")) for i in range(len(cols))]).first()
    sizes, ranges = {}, {}
    for c, (n, ends) in zip(cols, found):
        sizes[c], ranges[c] = n, []
        for lo, hi in sorted(zip((ends or [])[::2], (ends or [])[1::2])):
            if ranges[c] and lo <= ranges[c][-1][1]:
                ranges[c][-1] = ranges[c][-1][0], max(hi, ranges[c][-1][1])
            else:
                ranges[c].append((lo, hi))
    return sizes, ranges


def _values_at(long: DataFrame, ranges: dict, ranks: dict) -> dict:
    """``(column, rank): value`` for the wanted ranks, NULL for one outside the
    column's ranges. Values within the ranges are counted one by one, those
    between them together, so few rows are shuffled."""
    zone, kept = F.lit(0), F.lit(None).cast("double")
    for c, spans in ranges.items():
        here, x = F.col("column_name") == c, F.col("x")
        for i, (lo, hi) in enumerate(spans):
            zone = F.when(here & (x >= lo) & (x <= hi), 2 * i + 1).when(here & (x > hi), 2 * i + 2).otherwise(zone)
    zoned = long.where(F.col("column_name").isin(list(ranges))).withColumn("zone", zone)
    counted = zoned.groupBy("column_name", "zone", F.when(F.col("zone") % 2 == 1, F.col("x")).otherwise(kept).alias("x")).agg(
        F.count(F.lit(1)).alias("m"))
    upto = F.sum("m").over(Window.partitionBy("column_name").orderBy("zone", "x").rowsBetween(Window.unboundedPreceding, 0))
    wanted = F.create_map(*[e for c in ranges for e in (F.lit(c), F.array(*[F.lit(r) for r in ranks[c]]))])
    held = F.filter(F.element_at(wanted, F.col("column_name")),
                    lambda r: (r <= F.col("upto")) & (r > F.col("upto") - F.col("m")))
    found = counted.withColumn("upto", upto).select("column_name", "x", F.explode(held).alias("rank"))
    return {(r["column_name"], r["rank"]): r["x"] for r in found.collect()}


def exact_quantiles(df: DataFrame, cols: list, probs: list, sketch_size: int = 8192) -> DataFrame:
    """Exact, linearly interpolated quantiles (position ``1 + p (n - 1)`` in
    the sorted values) of each column, NULL and NaN left out, in two passes.

    The first pass sketches every column and so brackets each wanted rank. The
    second counts the values in the brackets, a small share of all, and reads the
    ranks off the running count. Should a rank lie outside its bracket, its column
    is counted whole. Returns ``column_name``, ``n`` and one column ``q<i>`` per
    probability.
    """
    sizes, ranges = _brackets(df, cols, probs, sketch_size)
    positions = {c: [1.0 + float(p) * (sizes[c] - 1) for p in probs] for c in cols if sizes[c]}
    ranks = {c: sorted({r for x in xs for r in (math.floor(x), math.ceil(x))}) for c, xs in positions.items()}
    values: dict = {}
    long = unpivot_values(df, cols)
    open_ = {c: ranges[c] for c in ranks}
    while open_:
        values |= _values_at(long, open_, ranks)
        open_ = {c: [(-math.inf, math.inf)] for c in open_ if any(values.get((c, r)) is None for r in ranks[c])}

    def at(c: str, x: float) -> float:
        lo, hi = values[c, math.floor(x)], values[c, math.ceil(x)]
        return lo if lo == hi else lo + (x - math.floor(x)) * (hi - lo)

    rows = [(c, sizes[c], *([at(c, x) for x in positions[c]] if sizes[c] else [None] * len(probs))) for c in cols]
    columns = "".join(f", q{i} double" for i in range(len(probs)))
    return df.sparkSession.createDataFrame(rows, f"column_name string, n long{columns}")


def describe_quartiles(df: DataFrame, cols: list) -> DataFrame:
    """Count, mean, sample standard deviation, min, interpolated quartiles
    and max of each column."""
    base = describe_columns(df, cols).select("column_name", "n", "mean", "stddev", "min_value", "max_value")
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75]).select(
        "column_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"))
    out = base.join(q, "column_name", "left")
    return out.select("column_name", "n", "mean", "stddev", "min_value", "q25", "q50", "q75", "max_value")


def approx_quantiles(df: DataFrame, keys: list, column: str, probs: list, rel_error: float = 0.001,
                     names: list | None = None) -> DataFrame:
    """Per group, observed values whose ranks are within ``rel_error * n`` of
    ``p * n`` (a mergeable sketch, so groups of any size stay bounded)."""
    accuracy = max(int(round(1.0 / rel_error)), 1)
    names = names or [f"q{int(p * 100)}" for p in probs]
    x = F.col(column)
    qs = F.percentile_approx(x, [float(p) for p in probs], accuracy)
    out = df.groupBy(*keys).agg(F.count(x).alias("n"), qs.alias("__tk_q"))
    return out.select(*keys, "n", *[F.col("__tk_q")[i].alias(n) for i, n in enumerate(names)])


def correlation_matrix(df: DataFrame, cols: list) -> DataFrame:
    """Pearson ``r`` for every ordered pair (diagonal included) over the rows
    where both are present; NULL with fewer than two rows or a constant
    column. One aggregate for all pairs."""
    clean = nan_to_null(df.select(*cols))
    aggs = [F.corr(a, b).alias(f"{a}__{b}") for a, b in itertools.combinations_with_replacement(cols, 2)]
    one = clean.agg(*aggs)
    rows = []
    for a, b in itertools.product(cols, cols):
        a2, b2 = (a, b) if cols.index(a) <= cols.index(b) else (b, a)
        r = F.col(f"{a2}__{b2}")
        r = F.when(~F.isnan(r), r)
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.alias("r")))
    return one.select(F.inline(F.array(*rows)))


def pair_histogram(df: DataFrame, cols: list, bins: int = 10) -> DataFrame:
    """Binned counts for every ordered pair of columns (the data behind a
    scatter-plot matrix; the diagonal gives histograms). Bins are equal
    widths between each column's min and max; the max falls in the last bin
    and a constant column puts everything in bin 1."""
    clean = nan_to_null(df.select(*cols))
    bounds = clean.agg(*[x for c in cols for x in (F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"))]).first()
    binned = {}
    for c in cols:
        lo, hi = bounds[f"{c}__lo"], bounds[f"{c}__hi"]
        if lo is None:
            binned[c] = F.lit(None).cast("int")
        elif hi == lo:
            binned[c] = F.when(F.col(c).isNotNull(), F.lit(1))
        else:
            b = F.lit(1) + F.floor(F.lit(float(bins)) * (F.col(c) - F.lit(lo)) / F.lit(hi - lo))
            binned[c] = F.when(F.col(c).isNotNull(), F.least(b, F.lit(bins)).cast("int"))
    cells = clean.select(*[binned[c].alias(c) for c in cols])
    pairs = [F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(a).alias("x_bin"), F.col(b).alias("y_bin"))
             for a in cols for b in cols]
    long = cells.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    long = long.where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
    return long.groupBy("x", "y", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))
