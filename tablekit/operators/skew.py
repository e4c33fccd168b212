"""Joins that stay balanced when a few keys hold a large share of the rows.

A key is hot when it holds at least ``share`` of the big side's rows, so
there are at most ``1 / share`` hot keys: a proven bound, small enough to
keep as literals in the plan. Rows of hot keys on the big side get a salt
from a hash of the row (deterministic, so a re-run or a retried task gives
the same result); the matching rows of the small side are repeated once per
salt. Every other key joins exactly as before, with salt 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "__tk_salt"


def default_salts(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 8)


def hot_keys(counts: DataFrame, keys: list, count_col: str, share: float = 0.05) -> list:
    """Keys holding at least ``share`` of the counted rows (at most
    ``1 / share`` of them), from a per-key count table."""
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    if total == 0:
        return []
    hot = counts.where(F.col(count_col) >= F.lit(share * total)).select(*keys).collect()
    return [tuple(r) for r in hot]


def _is_hot(keys: list, hot: list):
    cond = None
    for values in hot:
        term = None
        for k, v in zip(keys, values):
            t = F.col(k).isNull() if v is None else F.col(k) == F.lit(v)
            term = t if term is None else term & t
        cond = term if cond is None else cond | term
    return F.coalesce(cond, F.lit(False))


def salted_join(big: DataFrame, small: DataFrame, keys: list, hot: list, salts: int | None = None,
                how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` (plain equality) spreading each hot key of
    ``big`` over ``salts`` tasks. ``how`` is ``inner`` or ``left`` (big side
    kept)."""
    if not hot:
        return big.join(small, keys, how)
    salts = salts or default_salts(big)
    hot_big = _is_hot(keys, hot)
    # the salt must not change when a task is retried, so it hashes the row itself
    # (maps cannot be hashed directly and are hashed through their JSON text)
    parts = [F.to_json(F.col(f.name)) if f.dataType.typeName() == "map" else F.col(f.name) for f in big.schema.fields]
    salted_big = big.withColumn(SALT, F.when(hot_big, F.pmod(F.xxhash64(*parts), F.lit(salts)))
                                .otherwise(F.lit(0)).cast("int"))
    hot_small = _is_hot(keys, hot)
    salted_small = small.withColumn(SALT, F.explode(F.when(hot_small, F.sequence(F.lit(0), F.lit(salts - 1)))
                                                    .otherwise(F.array(F.lit(0)))))
    return salted_big.join(salted_small, keys + [SALT], how).drop(SALT)


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes (0 or less: never)."""
    value = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    value = str(value).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if value.endswith(suffix):
            return int(float(value[: -len(suffix)]) * units[suffix])
    return int(value)


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan (an upper bound for file
    scans, as filters are not assumed to shrink them)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else str(size.toString()))


def skew_safe_join(big: DataFrame, small: DataFrame, keys: list, how: str = "inner", share: float = 0.05,
                   salts: int | None = None, collapse_copies: bool = False) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys`` (plain equality; NULL keys do
    not match). When the optimizer's estimate of ``small`` is under the
    broadcast threshold it is broadcast, and skew on ``big`` costs nothing.
    Otherwise the keys of ``big`` holding at least ``share`` of its rows are
    salted; finding them costs one aggregate over ``big``'s keys with
    map-side partial counts. With ``collapse_copies`` identical rows of
    ``big`` are first counted (partial counts before the shuffle), the
    distinct rows are joined and each result row is repeated by its count,
    so many copies of one row never meet in one task before the join."""
    if collapse_copies:
        counted = big.groupBy(*big.columns).agg(F.count(F.lit(1)).alias("__tk_copies"))
        joined = skew_safe_join(counted, small, keys, how, share, salts)
        return joined.withColumn("__tk_copy", F.explode(F.array_repeat(F.lit(0), F.col("__tk_copies").cast("int")))) \
            .drop("__tk_copy", "__tk_copies")
    limit = broadcast_limit(big)
    if limit > 0 and estimated_bytes(small) <= limit:
        return big.join(F.broadcast(small), keys, how)
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("__tk_n"))
    return salted_join(big, small, keys, hot_keys(counts, keys, "__tk_n", share), salts, how)
