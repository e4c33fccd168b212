"""Numbering, ranking and group-relative scaling.

Running positions are computed without sending a whole group to one task:
rows are cut into ranges of the leading order key, each range is numbered on
its own, and the sizes of the earlier ranges are added as an offset. A group
that holds a third of the table is therefore spread over many tasks, and a
global index never collapses to a single partition.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "__tk_key"
_BUCKET = "__tk_bucket"
_RANGE = "__tk_range"
_OFFSET = "__tk_offset"
_SPLITS = "__tk_splits"
_SAMPLED = 100  # keys looked at for each range


def _numeric_key(df: DataFrame, column: str) -> Column:
    """The order column as a double that sorts the same way (NULL stays NULL)."""
    dtype = df.schema[column].dataType.typeName()
    c = F.col(column)
    if dtype.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if dtype == "date":
        return F.unix_date(c).cast("double")
    return c.cast("double")


def _quantiles(df: DataFrame, column: str, n_ranges: int) -> list:
    keyed = df.select(_numeric_key(df, column).alias(_KEY)).where(F.col(_KEY).isNotNull())
    probs = [i / n_ranges for i in range(1, n_ranges)]
    return [float(x) for x in keyed.approxQuantile(_KEY, probs, 1 / (4 * n_ranges))]


def range_boundaries(df: DataFrame, column: str, n_ranges: int) -> list:
    """Cut points that split ``column`` into about ``n_ranges`` equal ranges.

    One approximate-quantile pass, as exact as that many ranges need; the result has at most ``n_ranges - 1``
    values, so it is safe to hold on the driver and embed in the plan.
    """
    if n_ranges <= 1:
        return []
    return sorted(set(_quantiles(df, column, n_ranges)))


def _with_range(df: DataFrame, column: str, cuts: list) -> DataFrame:
    # NULL keys sort first in ascending order, so they join the first range
    keyed = df.withColumn(_KEY, F.coalesce(_numeric_key(df, column), F.lit(float("-inf"))))
    if not cuts:
        return keyed.withColumn(_BUCKET, F.lit(0.0)).drop(_KEY)
    splits = [float("-inf")] + cuts + [float("inf")]
    out = Bucketizer(splits=splits, inputCol=_KEY, outputCol=_BUCKET, handleInvalid="keep").transform(keyed)
    return out.drop(_KEY)


def order_splits(df: DataFrame, order: list, n_ranges: int, n_rows: int) -> DataFrame:
    """One row with the keys that split the ``n_rows`` rows of ``df`` into
    ``n_ranges`` about equal ranges of the whole key ``order``, whose columns may
    be of any type that sorts. They come from about a hundred rows for each
    range, chosen by hash; only these meet in one task."""
    from ..session import checkpoint_shared
    one_in = max(n_rows // (_SAMPLED * n_ranges), 1)
    sampled = df.select(F.struct(*order).alias("key")).where(F.pmod(F.xxhash64("key"), F.lit(one_in)) == 0)
    place = lambda i: F.floor(i * F.size("keys") / n_ranges).cast("int")
    splits = F.transform(F.sequence(F.lit(1), F.lit(n_ranges - 1)), lambda i: F.get("keys", place(i)))
    return checkpoint_shared(sampled.agg(F.sort_array(F.collect_list("key")).alias("keys")).select(splits.alias("splits")))


def with_range(df: DataFrame, order: list, splits: DataFrame, n_ranges: int) -> DataFrame:
    """Add ``__tk_bucket``, the range each row lies in, found by halving. NULL
    sorts first, as in an ascending sort."""
    steps = [1 << i for i in reversed(range((n_ranges - 1).bit_length()))]
    passed = lambda at, step: F.get(_SPLITS, at + step - 1) <= F.col(_KEY)  # NULL beyond the last split
    at = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(passed(at, step), at + step).otherwise(at))
    return df.withColumns({_SPLITS: splits.scalar(), _KEY: F.struct(*order)}).withColumn(_BUCKET, at).drop(_SPLITS, _KEY)


def _null_safe_keys(df: DataFrame, keys) -> dict:
    """Key columns that compare NULL equal to NULL under plain equality:
    each key becomes (is-null flag, value with NULL replaced). Using the
    same columns for window partitioning and joins lets the join reuse the
    window's partitioning."""
    out = {}
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType.typeName()
        c = F.col(k)
        if dtype in ("string", "binary"):
            filled = F.coalesce(c, F.lit(""))
        elif dtype in ("byte", "short", "integer", "long", "float", "double") or dtype.startswith("decimal"):
            filled = F.coalesce(c, F.lit(0).cast(df.schema[k].dataType))
        else:
            filled = F.coalesce(c.cast("string"), F.lit(""))
        out[f"__tk_n{i}"] = c.isNull()
        out[f"__tk_k{i}"] = filled
    return out


def running_counts(df: DataFrame, specs: list, order: list, start: int = 1, n_ranges: int | None = None,
                   sizes_from: DataFrame | None = None) -> DataFrame:
    """Add several gap-free running positions in ascending ``order``, one per
    ``(name, partition_by)`` in ``specs`` (NULL keys form a group; an empty
    ``partition_by`` numbers the whole table).

    ``order`` must be total (end in a unique key), so the result does not
    depend on how the data is split; its columns may be of any type that
    sorts. The rows are split into ``n_ranges`` ranges of the whole order key
    (see ``order_range``). Groups that would fill a range are numbered range by
    range, and the sizes of their earlier ranges are added; all others are
    numbered whole. Rows and sizes are counted from ``sizes_from`` when given
    (the same rows, e.g. a materialized table), else from ``df``.
    """
    from ..session import checkpoint_shared
    if n_ranges is None:
        n_ranges = max(2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 16)
    n_ranges = max(n_ranges, 2)
    all_keys = list(dict.fromkeys(k for _, keys in specs for k in keys))
    slot = {k: i for i, k in enumerate(all_keys)}
    counted = df if sizes_from is None else sizes_from
    total = counted.count()
    splits = order_splits(counted, order, n_ranges, total)

    def assign(frame):
        return with_range(frame, order, splits, n_ranges).withColumns(_null_safe_keys(frame, all_keys))

    current = assign(df)
    source = current if sizes_from is None else assign(sizes_from)
    for name, keys in specs:
        kcols = [c for k in keys for c in (f"__tk_n{slot[k]}", f"__tk_k{slot[k]}")]
        part = kcols + [_RANGE]
        ranged = source.withColumn(_RANGE, F.col(_BUCKET))
        if keys:
            # at most n_ranges groups can be as large as a range; all others stay whole
            large = source.groupBy(*kcols).agg(F.count(F.lit(1)).alias("__tk_sz")).where(
                F.col("__tk_sz") * n_ranges >= total).select(*kcols, F.lit(True).alias("__tk_large"))
            large = F.broadcast(checkpoint_shared(large))
            ranged = ranged.join(large, kcols)
            current = current.join(large, kcols, "left").withColumn(
                _RANGE, F.when(F.col("__tk_large"), F.col(_BUCKET)).otherwise(-1)).drop("__tk_large")
        else:
            current = current.withColumn(_RANGE, F.col(_BUCKET))
        sizes = ranged.groupBy(*part).agg(F.count(F.lit(1)).alias("__tk_sz"))
        before = Window.partitionBy(*kcols).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
        # a row for each range of a large group, and there are few of these
        offsets = F.broadcast(sizes.select(*part, F.coalesce(F.sum("__tk_sz").over(before), F.lit(0)).alias(_OFFSET)))
        ordered = Window.partitionBy(*part).orderBy(*[F.col(o).asc() for o in order])
        current = current.withColumn("__tk_rn", F.row_number().over(ordered)).join(offsets, part, "left").withColumn(
            name, (F.col("__tk_rn") + F.coalesce(_OFFSET, F.lit(0)) + F.lit(start - 1)).cast("bigint")
        ).drop("__tk_rn", _OFFSET, _RANGE)
    return current.select(*[F.col(c) for c in df.columns], *[F.col(name) for name, _ in specs])


def sequence_number(df: DataFrame, order: list, partition_by: list | tuple = (), name: str = "row_idx",
                    start: int = 1, n_ranges: int | None = None,
                    sizes_from: DataFrame | None = None) -> DataFrame:
    """Add a gap-free running position (``start``, ``start + 1``, ...) within
    each ``partition_by`` group (NULL keys form a group), or over the whole
    table, in ascending ``order`` (see ``running_counts``). Each call costs
    one shuffle of the rows plus a small aggregate of one row per
    (group, range)."""
    return running_counts(df, [(name, list(partition_by))], order, start, n_ranges, sizes_from)


def row_index(df: DataFrame, order: list, name: str = "row_idx", start: int = 1, **kw) -> DataFrame:
    """Gap-free index over the whole table in ``order`` (see ``sequence_number``)."""
    return sequence_number(df, order, (), name=name, start=start, **kw)


def running_count(df: DataFrame, keys: list, order: list, name: str = "n", **kw) -> DataFrame:
    """1-based occurrence number of each row within its ``keys`` group."""
    return sequence_number(df, order, keys, name=name, start=1, **kw)


def top_n_per_group(df: DataFrame, keys: list, order: list, n: int, name: str = "row_number") -> DataFrame:
    """First ``n`` rows of each group by ``order`` (Columns with direction);
    ties get distinct numbers, so ``order`` should end in a unique key. Spark
    applies the limit before the shuffle as well as after it."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def group_aggregates(df: DataFrame, keys: list, aggs: dict, hot_share: float = 0.05) -> DataFrame:
    """Attach group-level aggregates (name -> aggregate Column) to every row.

    The aggregate is computed once per group (with map-side partial
    aggregation) and joined back on the keys (NULL keys match each other),
    instead of a window that would send each whole group to one task. The
    same aggregate counts the rows per group, so groups holding at least
    ``hot_share`` of the rows are salted in the join back without another pass.
    """
    from ..session import checkpoint_shared
    from .skew import hot_keys, salted_join
    nkeys = _null_safe_keys(df, keys)
    left = df.withColumns(nkeys)
    agg = left.groupBy(*nkeys).agg(F.count(F.lit(1)).alias("__tk_rows"), *[c.alias(n) for n, c in aggs.items()])
    # one row per group, computed once: read by the hot-key check and the join
    agg = checkpoint_shared(agg)
    hot = hot_keys(agg, list(nkeys), "__tk_rows", hot_share)
    joined = salted_join(left, agg.drop("__tk_rows"), list(nkeys), hot, how="left")
    return joined.drop(*nkeys)


def group_minmax_scale(df: DataFrame, keys: list, cols: list, suffix: str = "_score") -> DataFrame:
    """``(x - min) / (max - min)`` within each group, over non-NULL values;
    NULL where ``x`` is NULL or the group is constant."""
    aggs = {}
    for c in cols:
        aggs[f"__tk_min_{c}"] = F.min(c)
        aggs[f"__tk_max_{c}"] = F.max(c)
    out = group_aggregates(df, keys, aggs)
    for c in cols:
        lo, hi = F.col(f"__tk_min_{c}"), F.col(f"__tk_max_{c}")
        out = out.withColumn(f"{c}{suffix}", F.when(
            hi != lo, F.try_divide((F.col(c) - lo).cast("double"), (hi - lo).cast("double"))))
    return out.drop(*aggs.keys())


def group_max_score(df: DataFrame, keys: list, cols: list, suffix: str = "_score") -> DataFrame:
    """``(max - x) / max`` within each group, so the largest value scores 0;
    NULL where ``x`` is NULL or the maximum is 0."""
    aggs = {f"__tk_max_{c}": F.max(c) for c in cols}
    out = group_aggregates(df, keys, aggs)
    for c in cols:
        hi = F.col(f"__tk_max_{c}")
        out = out.withColumn(f"{c}{suffix}", F.when(
            hi != 0, F.try_divide((hi - F.col(c)).cast("double"), hi.cast("double"))))
    return out.drop(*aggs.keys())


def pair_difference_scores(df: DataFrame, anchor: str, pairs: dict, extra: list = ()) -> DataFrame:
    """For anchor/candidate rows: absolute gaps ``name = |a - b|`` for each
    ``name -> (a, b)`` in ``pairs``, then each gap and each ``extra`` column
    min-max scaled within the anchor's rows (``<name>_score``)."""
    out = df.withColumns({name: F.abs(F.col(a) - F.col(b)) for name, (a, b) in pairs.items()})
    return group_minmax_scale(out, [anchor], list(pairs) + list(extra))


def group_transform(df: DataFrame, keys: list, cols: list, fn: str = "max", suffix: str | None = None) -> DataFrame:
    """Repeat a group aggregate (``min``, ``max``, ``avg``, ``sum``,
    ``count``) of each column on every row of the group, as
    ``<column>_<fn>`` (or ``<column><suffix>``)."""
    agg_fn = {"min": F.min, "max": F.max, "avg": F.avg, "mean": F.avg, "sum": F.sum, "count": F.count}[fn]
    names = {c: f"{c}{suffix}" if suffix is not None else f"{c}_{fn}" for c in cols}
    return group_aggregates(df, keys, {names[c]: agg_fn(c) for c in cols})
