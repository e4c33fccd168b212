"""File and database hand-offs: the id-price file as CSV, a numeric text
file as vectors, and the price file enriched with account rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.skew import skew_safe_join
from ..sources.csv import csv_scan_header, csv_scan_named, csv_scan_numeric, csv_scan_written, csv_sink

PRICE_FILE_SCHEMA = "id bigint, price double"
ACCOUNT_COLUMNS = ["id", "account_name", "region_code", "status", "opened_on", "credit_limit"]


def price_file_scan(spark: SparkSession, path: str, headed: bool = True) -> DataFrame:
    """The id-price CSV: with a header and inferred types, or headerless with
    the names id, price and types bigint, double."""
    if headed:
        return csv_scan_header(spark, path, infer=True).select(
            F.col("id").cast("bigint"), F.col("price").cast("double"))
    return csv_scan_named(spark, path, PRICE_FILE_SCHEMA)


def numeric_file_vectors(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """A numeric text file (matrix id, row index, then the row's numbers) as
    ``(matrix_id, row_idx, vals array<double>)``; bad or empty cells fail the
    job when ``strict``, else become NULL."""
    return csv_scan_numeric(spark, path, ",", key_columns=("matrix_id", "row_idx"), strict=strict).select(
        "matrix_id", F.col("row_idx").cast("int"), "vals")


def enrich_price_file(spark: SparkSession, price_csv: str, accounts: DataFrame, out_path: str) -> DataFrame:
    """Join the price file (CSV with a header) to account rows on id and
    write the result as CSV with a header to ``out_path``, which must differ
    from the input. ``accounts`` is the database result (for instance from
    ``jdbc_query_scan``). Returns the written file read back with its types."""
    if out_path.rstrip("/") == price_csv.rstrip("/"):
        raise ValueError("the output must not overwrite the input file")
    # header line plus declared types: no inference pass over a large file
    prices = spark.read.schema(PRICE_FILE_SCHEMA).options(header=True, mode="FAILFAST").csv(price_csv)
    # one id may hold a large share of the price rows: salt those ids
    joined = skew_safe_join(prices, accounts.select(*ACCOUNT_COLUMNS), ["id"], "inner")
    csv_sink(joined, out_path, mode="errorifexists")
    schema = ("id bigint, price double, account_name string, region_code string, status string, "
              "opened_on date, credit_limit double")
    return csv_scan_written(spark, out_path, schema)


def enrich_csv_from_db(spark: SparkSession, price_csv: str, url: str, query: str, out_path: str,
                       properties: dict | None = None) -> DataFrame:
    """Read the price file, fetch account rows from a database by SQL query
    (read on the executors through JDBC), join on id and write CSV."""
    from ..sources.jdbc import jdbc_query_scan
    return enrich_price_file(spark, price_csv, jdbc_query_scan(spark, url, query, properties), out_path)
