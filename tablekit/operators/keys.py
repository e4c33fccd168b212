"""Numbered lists of values, and tables that refer to them by number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .skew import skew_safe_join
from .windows import row_index


def number_values(df: DataFrame, column: str, number: str = "number", value: str = "value") -> DataFrame:
    """``(number, value)`` for the different values of a column, numbered from 1
    without gaps in ascending order; NULL is not one of them. Texts sort by code point."""
    values = df.select(F.col(column).alias(value)).where(F.col(value).isNotNull()).distinct()
    return row_index(values, [value], name=number).select(number, value)


def refer_by_number(df: DataFrame, column: str, values: DataFrame, name: str) -> DataFrame:
    """Replace ``column`` by ``name``, its number in ``values (number, value)``;
    NULL where the list doesn't have it. A value that fills much of the column
    is spread over many tasks."""
    joined = skew_safe_join(df, values.select(F.col("value").alias(column), F.col("number").alias(name)), [column], how="left")
    return joined.select(*[name if c == column else c for c in df.columns])
