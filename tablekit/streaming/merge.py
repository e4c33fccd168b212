"""Idempotent loading of repeated deliveries into a partitioned table.

Each load keeps one row per key from the input, removes keys the target
already holds (an anti-join on partition value and key, reading only the
partitions the batch touches), and appends the rest into partitions of the
target. Loading the same input again, or any part of it, adds nothing; a
rerun after a stop adds only what is still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PURCHASE_TARGET_SCHEMA = ("line_id bigint, buyer_name string, item string, price bigint, store_code string, "
                          "bought_at timestamp_ntz, loaded_at timestamp_ntz, bought_month date")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def merge_new_rows(spark: SparkSession, source: DataFrame, target_path: str, key: str,
                   partition_col: str, partition_expr: Column, schema: str) -> None:
    """Append to the target the rows of ``source`` whose ``key`` it lacks,
    one row per key, partitioned by ``partition_col`` = ``partition_expr``.
    Rows sharing a key must be copies (so they share the partition value)."""
    batch = source.dropDuplicates([key]).withColumn(partition_col, partition_expr)
    if _path_exists(spark, target_path):
        # the partition values a batch touches are few (months, days): a small lookup
        touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
        have = (spark.read.schema(schema).parquet(target_path)
                .where(F.col(partition_col).isin(touched)).select(partition_col, key))
        batch = batch.join(have, [partition_col, key], "left_anti")
    batch.write.mode("append").partitionBy(partition_col).parquet(target_path)


def load_purchase_lines(spark: SparkSession, source: DataFrame, target_path: str) -> DataFrame:
    """Merge purchase lines into a target partitioned by ``bought_month``
    (first day of the month of ``bought_at``, so late rows go to the month
    they were bought in) and return the target table."""
    month = F.trunc(F.col("bought_at").cast("date"), "month")
    merge_new_rows(spark, source, target_path, "line_id", "bought_month", month, PURCHASE_TARGET_SCHEMA)
    return spark.read.schema(PURCHASE_TARGET_SCHEMA).parquet(target_path)
