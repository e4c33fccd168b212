"""Reporting calendars: each row's own span expanded into periods.

Spans are expanded with ``sequence`` + ``explode`` inside the task that holds
the row, so the work is spread exactly like the input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import monday_week_start, sunday_week


def month_periods(df: DataFrame, start: str, end: str, include_end: bool = True, keep=("span_id",)) -> DataFrame:
    """Monthly periods of each span: the first starts at ``start`` and ends
    on its month's last day; each next period is a whole month. Periods go on
    while their start is <= ``end`` (< with ``include_end=False``); the last
    is not clipped. NULL or reversed spans give no rows."""
    s, e = F.col(start), F.col(end)
    first_month = F.trunc(s, "month")
    n_months = F.floor(F.months_between(F.trunc(e, "month"), first_month)).cast("int")
    valid = s.isNotNull() & e.isNotNull() & (s <= e)
    rows = df.where(valid).select(*keep, s.alias("__s"), e.alias("__e"), first_month.alias("__m"),
                                  F.posexplode(F.sequence(F.lit(0), n_months)).alias("__k", "__unused"))
    period_start = F.when(F.col("__k") == 0, F.col("__s")).otherwise(F.add_months(F.col("__m"), F.col("__k")))
    out = rows.select(*keep, (F.col("__k") + 1).cast("int").alias("month_no"),
                      period_start.alias("period_start"), F.last_day(period_start).alias("period_end"),
                      F.col("__e"))
    cond = F.col("period_start") <= F.col("__e") if include_end else F.col("period_start") < F.col("__e")
    return out.where(cond).drop("__e")


def week_periods(df: DataFrame, start: str, end: str, keep=("span_id",)) -> DataFrame:
    """Seven-day periods from ``start`` while the period start is before
    ``end``; the last is not clipped. Empty, NULL or reversed spans give no rows."""
    s, e = F.col(start), F.col(end)
    n_weeks = F.floor((F.datediff(e, s) - 1) / 7).cast("int")
    valid = s.isNotNull() & e.isNotNull() & (e > s)
    rows = df.where(valid).select(*keep, s.alias("__s"), F.posexplode(F.sequence(F.lit(0), n_weeks)).alias("__k", "__u"))
    period_start = F.date_add(F.col("__s"), (F.col("__k") * 7).cast("int"))
    return rows.select(*keep, (F.col("__k") + 1).cast("int").alias("week_no"), period_start.alias("period_start"),
                       F.date_add(period_start, 6).alias("period_end"))


def numbered_week_calendar(df: DataFrame, start: str, end: str, keep=("span_id",)) -> DataFrame:
    """For each year from ``start``'s to ``end``'s: Monday-based weeks 0..51
    labelled ``YYYY-01`` .. ``YYYY-52``, where week 0 starts on the Monday on
    or before January 1 and week ``w`` on the ``w``-th Monday of the year. In
    the final year only weeks below the Sunday-based week number of ``end``
    are kept. This reproduces a common spreadsheet calendar, which can label
    two weeks alike and leave a late-December week unlabelled; use
    ``week_periods`` for a gap-free calendar."""
    s, e = F.col(start), F.col(end)
    valid = s.isNotNull() & e.isNotNull() & (F.year(s) <= F.year(e))
    years = df.where(valid).select(*keep, e.alias("__e"),
                                   F.explode(F.sequence(F.year(s), F.year(e))).alias("__y"))
    weeks = years.select(*keep, "__e", "__y", F.explode(F.sequence(F.lit(0), F.lit(51))).alias("__w"))
    cut = (F.col("__y") < F.year("__e")) | (F.col("__w") < sunday_week(F.col("__e")))
    ws = monday_week_start(F.col("__y"), F.col("__w"))
    return weeks.where(cut).select(
        *keep,
        F.concat(F.col("__y").cast("string"), F.lit("-"), F.lpad((F.col("__w") + 1).cast("string"), 2, "0")).alias("label"),
        ws.alias("week_start"), F.date_add(ws, 6).alias("week_end"))
