"""Reporting calendars of ``date_spans``: each span expanded into its own
monthly, weekly or numbered-week periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import calendars as cal
from ..sources.tables import read_table


def _spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "date_spans")


def span_month_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly periods of each span; the last is not clipped."""
    return cal.month_periods(_spans(spark, base_dir), "start_date", "end_date", include_end=True)


SPAN_MONTH_PERIODS_SQL = """
WITH s AS (SELECT span_id, start_date, end_date, unnest(range(0, CAST(datediff('month', date_trunc('month', start_date),
             date_trunc('month', end_date)) + 1 AS BIGINT))) AS k
           FROM date_spans WHERE end_date IS NOT NULL AND start_date <= end_date),
p AS (SELECT span_id, CAST(k + 1 AS INTEGER) AS month_no,
        CASE WHEN k = 0 THEN start_date ELSE CAST(date_trunc('month', start_date) + to_months(CAST(k AS INTEGER)) AS DATE) END AS period_start,
        end_date FROM s)
SELECT span_id, month_no, period_start, CAST(last_day(period_start) AS DATE) AS period_end FROM p WHERE period_start <= end_date
"""


def span_week_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive seven-day periods from each span's start."""
    return cal.week_periods(_spans(spark, base_dir), "start_date", "end_date")


SPAN_WEEK_PERIODS_SQL = """
SELECT span_id, CAST(k + 1 AS INTEGER) AS week_no, CAST(start_date + CAST(7 * k AS INTEGER) AS DATE) AS period_start,
       CAST(start_date + CAST(7 * k + 6 AS INTEGER) AS DATE) AS period_end
FROM (SELECT span_id, start_date, unnest(range(0, CAST(ceil((end_date - start_date) / 7.0) AS BIGINT))) AS k
      FROM date_spans WHERE end_date IS NOT NULL AND end_date > start_date)
"""


def numbered_week_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled Monday-based weeks of each span's years."""
    return cal.numbered_week_calendar(_spans(spark, base_dir), "start_date", "end_date")


NUMBERED_WEEK_CALENDAR_SQL = """
WITH y AS (SELECT span_id, end_date, unnest(range(year(start_date), year(end_date) + 1)) AS yr
           FROM date_spans WHERE end_date IS NOT NULL),
w AS (SELECT span_id, end_date, yr, unnest(range(0, 52)) AS wk, make_date(CAST(yr AS INTEGER), 1, 1) AS jan1 FROM y),
s AS (SELECT span_id, yr, wk, end_date,
        CASE WHEN wk = 0 THEN jan1 - CAST(isodow(jan1) - 1 AS INTEGER)
             ELSE jan1 + CAST((7 - (isodow(jan1) - 1)) % 7 + 7 * (wk - 1) AS INTEGER) END AS ws
      FROM w)
SELECT span_id, CAST(yr AS VARCHAR) || '-' || lpad(CAST(wk + 1 AS VARCHAR), 2, '0') AS label,
       CAST(ws AS DATE) AS week_start, CAST(ws + 6 AS DATE) AS week_end
FROM s WHERE yr < year(end_date) OR wk < CAST(strftime(end_date, '%U') AS INTEGER)
"""
