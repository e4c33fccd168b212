"""Jobs over ``purchase_lines``: one row per bought item in load order, with
repeated deliveries (exact copies sharing a ``line_id``), a dominant buyer
and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_labels, month_bounds
from ..operators import aggregates as agg
from ..operators.relational import filter_all, filter_any, top_k
from ..operators.windows import row_index, running_counts
from ..sources.tables import read_table

# The busiest buyer, used by the filter examples.
BUSY_BUYER = "Orlan Veskar"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchase_lines")


def purchases(spark: SparkSession, base_dir: str, cols: list | None = None) -> DataFrame:
    """One row per purchase: repeated deliveries of a line collapse to one.
    Rows sharing a line_id are exact copies, so a hash ``distinct`` over the
    needed columns (partial, before the shuffle) keeps exactly one."""
    df = _lines(spark, base_dir)
    if cols:
        df = df.select(*cols)
    return df.distinct()


def purchase_date_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar labels and month bounds of each purchase date."""
    df = purchases(spark, base_dir, ["line_id", "bought_at"])
    d = F.col("bought_at").cast("date")
    start, end, nxt = month_bounds(d)
    labels = date_labels(d)
    return df.select("line_id", *[c.alias(n) for n, c in labels.items()],
                     start.alias("month_start"), end.alias("month_end"), nxt.alias("next_month"))


PURCHASE_DATE_LABELS_SQL = """
SELECT DISTINCT line_id, strftime(CAST(bought_at AS DATE), '%Y-%m-%d') AS iso_date,
  CAST(year(bought_at) AS INTEGER) AS yr, CAST(month(bought_at) AS INTEGER) AS mon,
  CAST(day(bought_at) AS INTEGER) AS dom, CAST(strftime(CAST(bought_at AS DATE), '%U') AS INTEGER) AS week_u,
  CAST(date_trunc('month', bought_at) AS DATE) AS month_start, CAST(last_day(bought_at) AS DATE) AS month_end,
  CAST(date_trunc('month', bought_at) + INTERVAL 1 MONTH AS DATE) AS next_month
FROM purchase_lines
"""


def distinct_item_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (item, store) combinations."""
    return agg.distinct_values(_lines(spark, base_dir), ["item", "store_code"])


DISTINCT_ITEM_STORE_SQL = "SELECT DISTINCT item, store_code FROM purchase_lines"


def top_k_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most expensive purchases, ties by line_id."""
    df = _lines(spark, base_dir).where(F.col("price").isNotNull()).select("line_id", "buyer_name", "item", "price")
    # the tenth highest price first, so that only rows at or above it are freed of copies
    least = df.select("price").distinct().orderBy(F.col("price").desc()).limit(10).agg(F.min("price")).first()[0]
    df = df.where(F.col("price") >= F.lit(least)).distinct() if least is not None else df
    return top_k(df, [F.col("price").desc(), F.col("line_id").asc()], 10, name="rank").withColumn(
        "rank", F.col("rank").cast("int"))


TOP_K_PURCHASES_SQL = """
SELECT line_id, buyer_name, item, price, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY price DESC, line_id) AS rank FROM (
    SELECT DISTINCT line_id, buyer_name, item, price FROM purchase_lines WHERE price IS NOT NULL))
WHERE rank <= 10
"""


def global_row_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free 1-based index of purchases in purchase-time order. The
    deduplicated purchases are written once: the cut points and the
    numbering both read them instead of repeating the shuffle."""
    from ..session import materialize_shared
    df = materialize_shared(purchases(spark, base_dir, ["line_id", "bought_at"]), "purchase_times")
    return row_index(df, ["bought_at", "line_id"], name="row_idx")


GLOBAL_ROW_INDEX_SQL = """
SELECT line_id, bought_at, row_number() OVER (ORDER BY bought_at, line_id) AS row_idx
FROM (SELECT DISTINCT line_id, bought_at FROM purchase_lines)
"""


def purchase_filter_and(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases by the busiest buyer costing at least 10000."""
    return filter_all(_lines(spark, base_dir), F.col("buyer_name") == BUSY_BUYER, F.col("price") >= 10000)


PURCHASE_FILTER_AND_SQL = f"SELECT * FROM purchase_lines WHERE buyer_name = '{BUSY_BUYER}' AND price >= 10000"


def purchase_filter_or(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases by the busiest buyer or costing at least 15000."""
    return filter_any(_lines(spark, base_dir), F.col("buyer_name") == BUSY_BUYER, F.col("price") >= 15000)


PURCHASE_FILTER_OR_SQL = (f"SELECT * FROM purchase_lines WHERE buyer_name = '{BUSY_BUYER}' "
                          "OR coalesce(price >= 15000, false)")


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of prices per item (rank error 0.001)."""
    df = purchases(spark, base_dir, ["line_id", "item", "price"])
    out = agg.approx_quantiles(df, ["item"], "price", [0.25, 0.5, 0.75], 0.001, ["q25", "q50", "q75"])
    return out.select("item", "n", *[F.col(c).cast("bigint").alias(c) for c in ("q25", "q50", "q75")])


def item_amount_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min, mean and max price and purchases per item, with flat names."""
    df = purchases(spark, base_dir, ["line_id", "item", "price"])
    out = agg.group_agg_named(df, ["item"], {"price": ["min", "mean", "max"], "line_id": ["count"]})
    return out.withColumnRenamed("line_id_count", "n_lines")


ITEM_AMOUNT_SUMMARY_SQL = """
SELECT item, min(price) AS price_min, avg(price) AS price_mean, max(price) AS price_max, count(*) AS n_lines
FROM (SELECT DISTINCT line_id, item, price FROM purchase_lines) GROUP BY item
"""


def purchase_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase numbered as the buyer's, the item's and the pair's
    n-th in arrival (line_id) order."""
    from ..session import materialize_shared
    base = materialize_shared(purchases(spark, base_dir, ["line_id", "buyer_name", "item"]), "purchases")
    # buyer, then buyer and item: the second reuses the first one's partitioning
    specs = [("count_by_person", ["buyer_name"]), ("count_by_both", ["buyer_name", "item"]),
             ("count_by_item", ["item"])]
    df = running_counts(base, specs, ["line_id"], sizes_from=base)
    return df.select("line_id", "buyer_name", "item", *[F.col(c).cast("int").alias(c) for c in
                                                        ("count_by_person", "count_by_item", "count_by_both")])


PURCHASE_RUNNING_COUNTS_SQL = """
SELECT line_id, buyer_name, item,
  CAST(row_number() OVER (PARTITION BY buyer_name ORDER BY line_id) AS INTEGER) AS count_by_person,
  CAST(row_number() OVER (PARTITION BY item ORDER BY line_id) AS INTEGER) AS count_by_item,
  CAST(row_number() OVER (PARTITION BY buyer_name, item ORDER BY line_id) AS INTEGER) AS count_by_both
FROM (SELECT DISTINCT line_id, buyer_name, item FROM purchase_lines)
"""


def purchase_lines_dedup_load(spark: SparkSession, base_dir: str, target_path: str | None = None) -> DataFrame:
    """Merge all purchase lines into a target partitioned by purchase month,
    one row per line_id, and return the target."""
    from ..session import scratch_path
    from ..streaming.merge import load_purchase_lines
    target_path = target_path or scratch_path(spark, "purchase_target")
    return load_purchase_lines(spark, _lines(spark, base_dir), target_path)


PURCHASE_LINES_DEDUP_LOAD_SQL = """
SELECT DISTINCT *, CAST(date_trunc('month', bought_at) AS DATE) AS bought_month FROM purchase_lines
"""


def purchase_top2_items_per_buyer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two items each buyer bought most often (one row per purchase
    counted), ties by item with a missing item last, numbered per buyer.
    Counts are partial before the shuffle and the top two are kept before
    the second shuffle, so the busiest buyer costs no more than any other."""
    df = purchases(spark, base_dir, ["line_id", "buyer_name", "item"])
    counts = df.groupBy("buyer_name", "item").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("item").asc_nulls_last()]
    from ..operators.windows import top_n_per_group
    top = top_n_per_group(counts, ["buyer_name"], order, 2, name="rank")
    return top.select("buyer_name", "item", "n", F.col("rank").cast("int"))


PURCHASE_TOP2_ITEMS_PER_BUYER_SQL = """
SELECT buyer_name, item, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT buyer_name, item, n, row_number() OVER (PARTITION BY buyer_name ORDER BY n DESC, item ASC NULLS LAST) AS rank
  FROM (SELECT buyer_name, item, count(*) AS n FROM (SELECT DISTINCT line_id, buyer_name, item FROM purchase_lines)
        GROUP BY buyer_name, item))
WHERE rank <= 2
"""
