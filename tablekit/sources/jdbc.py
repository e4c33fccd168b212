"""Database sources over JDBC.

Spark runs the queries from its executors; a table read is split into id
ranges that run in parallel, and filters and column selections are pushed
into the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_scan(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """The result of a SQL query on the database."""
    return spark.read.format("jdbc").options(url=url, query=query, **(properties or {})).load()


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """Smallest and largest value of the partitioning column (one row)."""
    row = jdbc_query_scan(spark, url, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}",
                          properties).first()
    return row["lo"], row["hi"]


def jdbc_table_scan(spark: SparkSession, url: str, table: str, column: str | None = None,
                    lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """A whole table, read in ``num_partitions`` ranges of ``column``. The
    bounds only set the stride: the first and last ranges are open, so every
    row is read exactly once. TLS and credentials go in ``properties``."""
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        lower, upper = jdbc_bounds(spark, url, table, column, props)
    if lower is None:  # empty table
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lower), upperBound=int(upper) + 1,
                           numPartitions=num_partitions, properties=props)


def ingest_table(spark: SparkSession, url: str, table: str, column: str, out_path: str,
                 num_partitions: int = 8, properties: dict | None = None) -> None:
    """Copy a database table into Parquet, read in parallel id ranges; a
    rerun replaces the earlier output."""
    df = jdbc_table_scan(spark, url, table, column, num_partitions=num_partitions, properties=properties)
    df.write.mode("overwrite").parquet(out_path)
