"""The nested price amount of each message's JSON payload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from ..streaming.messages import message_amounts


def message_price_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """``price.amount`` of every message as text, '' when absent or invalid."""
    return message_amounts(read_table(spark, base_dir, "status_messages"))
