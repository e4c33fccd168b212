"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared (nullable) schema skips inference and pins the
types the jobs are written against; column pruning and filters still reach
the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "survey_people": "person_id bigint, name string, height double, age bigint, gender string, profession string",
    "purchase_lines": "line_id bigint, buyer_name string, item string, price bigint, store_code string, "
                      "bought_at timestamp_ntz, loaded_at timestamp_ntz",
    "house_listings": "listing_id bigint, house_name string, district string, size_m2 double, price bigint, "
                      "room_count string, listed_on date",
    "candidate_pairs": "group_id string, price bigint, size bigint, group_id1 string, price1 bigint, size1 bigint, "
                       "distance double",
    "status_messages": "msg_id bigint, received_at timestamp_ntz, data string",
    "text_lines": "line_id bigint, source string, text string",
    "account_rows": "id bigint, account_name string, region_code string, status string, opened_on date, "
                    "credit_limit double",
    "price_feed": "id bigint, price double",
    "observations": "obs_id bigint, normal1 double, normal2 double, normal3 double, normal4 double, normal5 double, "
                    "normal6 double, c1 string, c2 string, y int",
    "date_spans": "span_id bigint, owner string, start_date date, end_date date",
    "matrix_rows": "matrix_id bigint, row_idx int, vals array<bigint>",
    "record_bags": "bag_id bigint, tags array<string>, nums array<bigint>, "
                   "entries array<struct<key:string,value:string>>",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
              "o_orderdate timestamp_ntz, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
                "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
                "l_linestatus string, l_shipdate timestamp_ntz",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def table_from_rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Small lookup table from literal rows under a declared nullable schema."""
    return spark.createDataFrame(rows, schema)


def table_inferred(spark: SparkSession, data, names: list | None = None) -> DataFrame:
    """Table from rows, a dict of columns, or a list of texts, with inferred
    types; float NaN becomes NULL."""
    import math
    if isinstance(data, dict):
        names = list(data)
        data = list(zip(*data.values()))
    elif data and isinstance(data[0], str):
        data = [(t,) for t in data]
        names = names or ["text"]

    def clean(v):
        return None if isinstance(v, float) and math.isnan(v) else v
    rows = [tuple(clean(v) for v in r) for r in data]
    return spark.createDataFrame(rows, names)
