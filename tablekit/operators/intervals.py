"""Joins of points in time to the periods that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKET, _SPLIT = "__tk_bucket", "__tk_split"


def match_periods(events: DataFrame, at: str, periods: DataFrame, first: str, last: str, width: int,
                  splits: int | None = None) -> DataFrame:
    """Each row of ``events`` beside every row of ``periods`` with
    ``first <= at <= last`` (days; periods may overlap and start on any day).

    Time is cut into buckets of ``width`` days, about a period's length. An
    event lies in one bucket and a period touches a few, so the two meet by equal
    buckets and only their days are compared. The events of a bucket are dealt
    to ``splits`` tasks, each with its own copy of the periods. Rows whose days
    are NULL match nothing.
    """
    splits = splits or max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8, 1)
    bucket = lambda c: F.floor(F.unix_date(F.col(c).cast("date")) / width)
    dealt = F.pmod(F.xxhash64(*events.columns), F.lit(splits))
    placed = events.where(F.col(at).isNotNull()).withColumns({_BUCKET: bucket(at), _SPLIT: dealt})
    touched = periods.where(F.col(first) <= F.col(last)).withColumn(_BUCKET, F.explode(F.sequence(bucket(first), bucket(last)))).withColumn(
        _SPLIT, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(splits - 1).cast("bigint"))))
    day = F.col(at).cast("date")
    return placed.join(touched, [_BUCKET, _SPLIT]).where((day >= F.col(first)) & (day <= F.col(last))).drop(_BUCKET, _SPLIT)
