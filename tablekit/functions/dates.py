"""Calendar columns: month bounds, Sunday-based week numbers and the
Monday-based numbered weeks of ``%W`` calendars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import col


def month_bounds(c) -> tuple:
    """``(first day, last day, first day of the next month)`` of the date's month."""
    d = col(c).cast("date")
    start = F.trunc(d, "month")
    return start, F.last_day(d), F.add_months(start, 1)


def sunday_week(c) -> Column:
    """``%U`` week number: how many Sundays fall from January 1 through the date."""
    d = col(c).cast("date")
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / 7).cast("int")


def monday_week_start(year, week) -> Column:
    """First day (a Monday, or the Monday before January 1 for week 0) of the
    ``%W`` week ``week`` of ``year``."""
    jan1 = F.make_date(col(year), F.lit(1), F.lit(1))
    d = F.weekday(jan1)  # Monday = 0
    w = col(week)
    return F.when(w == 0, F.date_sub(jan1, d)).otherwise(
        F.date_add(jan1, ((F.lit(7) - d) % 7 + (w - 1) * 7).cast("int")))


def date_labels(c) -> dict:
    """ISO date text, year, month, day of month and ``%U`` week of a date."""
    d = col(c).cast("date")
    return {
        "iso_date": F.date_format(d, "yyyy-MM-dd"),
        "yr": F.year(d),
        "mon": F.month(d),
        "dom": F.dayofmonth(d),
        "week_u": sunday_week(d),
    }
