"""Relational jobs: price bands per market segment, a generated join
workload, and documents joined to their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import case_buckets
from ..operators.aggregates import stats_columns
from ..operators.relational import equi_join, using_join
from ..operators.skew import skew_safe_join
from ..operators.windows import top_n_per_group
from ..sources.generate import random_columns
from ..sources.tables import read_table

# Order price bands: (upper bound, bound included, label); the rest is 'E'.
PRICE_BANDS = [(100000, True, "A"), (200000, True, "B"), (300000, True, "C"), (400000, False, "D")]


def segment_price_band_top2(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each market segment, the two price bands with the highest
    revenue, with their price statistics."""
    orders = read_table(spark, base_dir, "orders").select("o_custkey", "o_orderstatus", "o_totalprice")
    customer = read_table(spark, base_dir, "customer").select("c_custkey", "c_acctbal", "c_mktsegment")
    # one customer may hold a large share of the orders: its key is salted in the join
    joined = skew_safe_join(orders.where("o_orderstatus <> 'P'"),
                            customer.where("c_acctbal > 0").withColumnRenamed("c_custkey", "o_custkey"),
                            ["o_custkey"])
    banded = joined.withColumn("band", case_buckets("o_totalprice", PRICE_BANDS, "E"))
    price = F.col("o_totalprice")
    stats = banded.groupBy("c_mktsegment", "band").agg(
        F.count(F.lit(1)).alias("n"), F.min(price).alias("min_price"), F.max(price).alias("max_price"),
        F.avg(price).alias("mean_price"), F.sum(price.cast("decimal(18,2)")).cast("decimal(18,2)").alias("sum_price"),
        F.stddev_samp(price).alias("stddev_price"))
    top = top_n_per_group(stats, ["c_mktsegment"], [F.col("sum_price").desc(), F.col("band").asc()], 2,
                          name="rank_in_segment")
    return top.withColumn("rank_in_segment", F.col("rank_in_segment").cast("int"))


SEGMENT_PRICE_BAND_TOP2_SQL = """
WITH j AS (
  SELECT c.c_mktsegment, o.o_totalprice,
    CASE WHEN o.o_totalprice <= 100000 THEN 'A' WHEN o.o_totalprice <= 200000 THEN 'B'
         WHEN o.o_totalprice <= 300000 THEN 'C' WHEN o.o_totalprice < 400000 THEN 'D' ELSE 'E' END AS band
  FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
  WHERE o.o_orderstatus <> 'P' AND c.c_acctbal > 0),
s AS (
  SELECT c_mktsegment, band, count(*) AS n, min(o_totalprice) AS min_price, max(o_totalprice) AS max_price,
    avg(o_totalprice) AS mean_price, CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS sum_price,
    stddev_samp(o_totalprice) AS stddev_price
  FROM j GROUP BY c_mktsegment, band),
r AS (SELECT *, row_number() OVER (PARTITION BY c_mktsegment ORDER BY sum_price DESC, band) AS rank_in_segment FROM s)
SELECT c_mktsegment, band, n, min_price, max_price, mean_price, sum_price, stddev_price,
       CAST(rank_in_segment AS INTEGER) AS rank_in_segment
FROM r WHERE rank_in_segment <= 2
"""

def simulated_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """A made-up visit and a made-up parcel for every purchase line, joined on
    the line: ``(id, minutes_off, pace, parcel)`` of the visits that end in a
    purchase after rain. All draws are keyed by the line."""
    ids = read_table(spark, base_dir, "purchase_lines").select(F.col("line_id").alias("id")).distinct()
    visits = random_columns(ids, [
        {"name": "minutes_off", "kind": "normal", "seed": 101, "digits": 3},
        {"name": "rain", "kind": "uniform", "seed": 102, "digits": 3},
        {"name": "bought", "kind": "flag", "seed": 103, "p": 0.6},
    ], key="id").withColumn("pace", case_buckets("minutes_off", [(-0.5, True, "short"), (0.5, True, "usual")], "long"))
    parcels = random_columns(ids, [{"name": "weight", "kind": "normal", "seed": 104, "digits": 3}], key="id").withColumn(
        "parcel", F.when(F.col("weight") > 0.8, "heavy").otherwise("light"))
    joined = equi_join(visits, parcels.withColumnRenamed("id", "parcel_id"), ["id"], ["parcel_id"])
    return joined.where("bought = 1 AND rain > 0.25").select("id", "minutes_off", "pace", "parcel")


def synthetic_join_band_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generated join workload: visit statistics for each pace and parcel, and
    the two longest visits of each."""
    from ..session import materialize_shared
    # generated once: the statistics and the top rows both read it
    visits = materialize_shared(simulated_visits(spark, base_dir), "visits")
    names = ("n", "min_off", "max_off", "mean_off", "sum_off", "stddev_off")
    stats = visits.groupBy("pace", "parcel").agg(*stats_columns("minutes_off", names))
    top = top_n_per_group(visits, ["pace", "parcel"], [F.col("minutes_off").desc(), F.col("id").asc()], 2, name="place")
    return top.join(stats, ["pace", "parcel"]).select("pace", "parcel", F.col("place").cast("int"), "id", "minutes_off", *names)


def documents_with_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents left-joined to their quality and toxicity labels."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "lang", "source")
    labels = read_table(spark, base_dir, "labels")
    return using_join(docs, labels, ["doc_id"], "left").select("doc_id", "lang", "source", "quality", "toxic")


DOCUMENTS_WITH_LABELS_SQL = """
SELECT d.doc_id, d.lang, d.source, l.quality, l.toxic FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id
"""
