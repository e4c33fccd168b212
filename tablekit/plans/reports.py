"""Reports that join or reconcile several tables, or compare a table with its past."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import json_is_object
from ..functions.strings import str_strip
from ..operators import classify, matrices
from ..operators.calendars import month_periods
from ..operators.graphs import link_rank
from ..operators.relational import attach_by_position
from ..operators.windows import group_aggregates, row_index, top_n_per_group
from ..session import materialize_shared
from ..sources.tables import table_path
from .models import FORMULA
from .purchases import purchases


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def monthly_store_sales_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales of each store in every month from the first to the last, beside the month before."""
    lines = purchases(spark, base_dir, ["line_id", "store_code", "bought_at", "price"]).select(
        "store_code", F.trunc("bought_at", "month").alias("month_start"), "price")
    # a row per store and month with sales: small from here on
    sums = materialize_shared(lines.groupBy("store_code", "month_start").agg(
        F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum("price"), F.lit(0)).alias("amount")), "store-months")
    first, last = sums.agg(F.min("month_start"), F.max("month_start")).first()
    months = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")) if first else F.array().cast("array<date>")
    every = sums.select("store_code").distinct().withColumn("month_start", F.explode(months))

    def beside(months_later: int, suffix: str) -> DataFrame:
        return sums.select(F.col("store_code").alias("_store"), F.add_months("month_start", months_later).cast("date").alias("_month"),
                           F.col("n_lines").alias("n_lines" + suffix), F.col("amount").alias("amount" + suffix))

    match = lambda t: F.col("store_code").eqNullSafe(t["_store"]) & (F.col("month_start") == t["_month"])
    now, before = beside(0, ""), beside(1, "_prev")
    both = every.join(now, match(now), "left").drop("_store", "_month").join(before, match(before), "left")
    later = F.col("month_start") > F.lit(first)
    return both.select("store_code", "month_start", F.last_day("month_start").alias("month_end"),
                       *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "amount")],
                       *[F.when(later, F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c in ("n_lines_prev", "amount_prev")])


MONTHLY_STORE_SALES_CHANGE_SQL = """
WITH p AS (SELECT DISTINCT line_id, store_code, CAST(date_trunc('month', bought_at) AS DATE) AS m, price FROM purchase_lines),
 months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM p),
 grid AS (SELECT s.store_code, months.m FROM (SELECT DISTINCT store_code FROM p) s CROSS JOIN months),
 sums AS (SELECT g.store_code, g.m, count(p.line_id) AS n, CAST(coalesce(sum(p.price), 0) AS BIGINT) AS a
   FROM grid g LEFT JOIN p ON g.store_code IS NOT DISTINCT FROM p.store_code AND g.m = p.m GROUP BY g.store_code, g.m)
SELECT store_code, m AS month_start, last_day(m) AS month_end, n AS n_lines, a AS amount,
 lag(n) OVER w AS n_lines_prev, lag(a) OVER w AS amount_prev FROM sums WINDOW w AS (PARTITION BY store_code ORDER BY m)
"""


def buyer_totals_cleaned_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and spending of each buyer, whatever the case and padding of the name."""
    lines = purchases(spark, base_dir, ["line_id", "buyer_name", "price", "bought_at"])
    # counted by spelling first, which leaves few rows to bring together for a busy buyer
    spelled = lines.groupBy("buyer_name").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("sum"),
                                              F.max("bought_at").alias("last"))
    return spelled.groupBy(F.upper(str_strip("buyer_name")).alias("buyer")).agg(
        F.count("buyer_name").alias("n_spellings"), F.sum("n").alias("n_lines"),
        F.coalesce(F.sum("sum"), F.lit(0)).alias("amount"), F.max("last").alias("last_bought"))


BUYER_TOTALS_CLEANED_NAMES_SQL = """
SELECT upper(trim(buyer_name)) AS buyer, count(DISTINCT buyer_name) AS n_spellings, count(*) AS n_lines,
 CAST(coalesce(sum(price), 0) AS BIGINT) AS amount, max(bought_at) AS last_bought
FROM (SELECT DISTINCT line_id, buyer_name, price, bought_at FROM purchase_lines) GROUP BY ALL
"""


def reporting_period_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases in each monthly period of every span. Sales are summed by day
    first; a period lies within one month, so it meets 31 days at most."""
    periods = month_periods(_table(spark, base_dir, "date_spans"), "start_date", "end_date")
    days = purchases(spark, base_dir, ["line_id", "bought_at", "price"]).groupBy(F.to_date("bought_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("price"), F.lit(0)).alias("sum"))
    starts = periods.select("period_start").distinct().withColumn("month", F.trunc("period_start", "month"))
    sums = starts.join(days.withColumn("month", F.trunc("day", "month")), "month").where("day >= period_start").groupBy(
        "period_start").agg(F.sum("n").alias("n_lines"), F.sum("sum").alias("amount"))
    return periods.join(sums, "period_start", "left").select(
        "span_id", "month_no", "period_start", "period_end",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_lines", "amount")])


REPORTING_PERIOD_SALES_SQL = """
WITH s AS (SELECT *, CAST(unnest(generate_series(0, datediff('month', start_date, end_date))) AS INTEGER) AS k FROM date_spans
   WHERE start_date <= end_date),
 p AS (SELECT span_id, k + 1 AS month_no, CASE WHEN k = 0 THEN start_date
   ELSE CAST(date_trunc('month', start_date) + to_months(k) AS DATE) END AS period_start FROM s),
 d AS (SELECT CAST(bought_at AS DATE) AS d, count(*) AS n, sum(price) AS a
   FROM (SELECT DISTINCT line_id, bought_at, price FROM purchase_lines) GROUP BY 1)
SELECT span_id, month_no, period_start, last_day(period_start) AS period_end, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_lines,
 CAST(coalesce(sum(a), 0) AS BIGINT) AS amount
FROM p LEFT JOIN d ON d.d BETWEEN period_start AND last_day(period_start) GROUP BY ALL
"""


def closest_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three candidates of each anchor with the smallest mean of scaled gaps."""
    pairs = _table(spark, base_dir, "candidate_pairs").where(
        F.col("distance").isNotNull() & ~F.isnan("distance") & (F.col("group_id1") != F.col("group_id")))
    gaps = {"_price": F.abs(F.col("price") - F.col("price1")), "_size": F.abs(F.col("size") - F.col("size1")),
            "_distance": F.col("distance")}
    pairs = pairs.select("group_id", "group_id1", *[g.cast("double").alias(n) for n, g in gaps.items()]).distinct()
    ranged = group_aggregates(pairs, ["group_id"], {n + side: fn(n) for n in gaps for side, fn in (("_min", F.min), ("_max", F.max))})
    scaled = [F.coalesce(F.try_divide(F.col(n) - F.col(n + "_min"), F.col(n + "_max") - F.col(n + "_min")), F.lit(0.0)) for n in gaps]
    best = ranged.withColumn("gap_score", F.round((scaled[0] + scaled[1] + scaled[2]) / 3, 9)).groupBy("group_id", "group_id1").agg(
        F.min("gap_score").alias("gap_score"))
    top = top_n_per_group(best, ["group_id"], [F.col("gap_score"), F.col("group_id1")], 3, name="place")
    return top.select("group_id", F.col("place").cast("int"), "group_id1", "gap_score")


CLOSEST_CANDIDATES_SQL = """
WITH g AS (SELECT group_id, group_id1, abs(price - price1) AS a, abs(size - size1) AS b, distance AS c FROM candidate_pairs
   WHERE distance IS NOT NULL AND NOT isnan(distance) AND group_id <> group_id1),
 s AS (SELECT group_id, group_id1, round((coalesce((a - min(a) OVER w) / nullif(max(a) OVER w - min(a) OVER w, 0), 0)
   + coalesce((b - min(b) OVER w) / nullif(max(b) OVER w - min(b) OVER w, 0), 0)
   + coalesce((c - min(c) OVER w) / nullif(max(c) OVER w - min(c) OVER w, 0), 0)) / 3, 9) AS gap_score
   FROM g WINDOW w AS (PARTITION BY group_id)),
 m AS (SELECT group_id, group_id1, min(gap_score) AS gap_score FROM s GROUP BY ALL)
SELECT group_id, CAST(row_number() OVER (PARTITION BY group_id ORDER BY gap_score, group_id1) AS INTEGER) AS place, group_id1, gap_score
FROM m QUALIFY place <= 3
"""


def listing_floor_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """The n-th floor of the list for the n-th listing; an error if they differ in number."""
    floors = row_index(_table(spark, base_dir, "listing_floors"), ["entry_no"], name="position").select("position", "floor")
    listings = _table(spark, base_dir, "house_listings").select("listing_id", "house_name")
    return attach_by_position(listings, ["listing_id"], floors, name="position").select(
        F.col("position").cast("bigint"), "listing_id", "house_name", "floor")


LISTING_FLOOR_BY_POSITION_SQL = """
SELECT position, listing_id, house_name, floor
FROM (SELECT row_number() OVER (ORDER BY listing_id) AS position, listing_id, house_name FROM house_listings)
JOIN (SELECT row_number() OVER (ORDER BY entry_no) AS position, floor FROM listing_floors) USING (position)
"""


def matrix_rounding_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of each matrix that another system returned differently."""
    return matrices.matrix_differences(_table(spark, base_dir, "matrix_rows"), _table(spark, base_dir, "matrix_copies"))


MATRIX_ROUNDING_RECONCILE_SQL = """
WITH a AS (SELECT matrix_id, row_idx, unnest(vals) AS v, generate_subscripts(vals, 1) AS j FROM matrix_rows),
 b AS (SELECT matrix_id, row_idx, unnest(vals) AS v, generate_subscripts(vals, 1) AS j FROM matrix_copies),
 c AS (SELECT matrix_id, coalesce(isfinite(b.v) AND abs(a.v - b.v) <= 1e-8 + 1e-5 * abs(b.v), false) AS ok
   FROM a FULL JOIN b USING (matrix_id, row_idx, j)),
 ids AS (SELECT matrix_id FROM matrix_rows UNION SELECT matrix_id FROM matrix_copies)
SELECT ids.matrix_id, count(ok) AS n_cells, count(*) FILTER (NOT ok) AS n_off, n_off = 0 AS all_close
FROM ids LEFT JOIN c USING (matrix_id) GROUP BY ALL
"""


def message_amount_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and amounts by currency and status. Messages without a readable
    amount go to a table of their own, beside the job's other stored tables. Of
    different texts with one msg_id, one counts."""
    doc = F.when(json_is_object("data"), F.try_parse_json("data"))
    at = lambda path: F.try_variant_get("doc", path, "variant")
    text = lambda path: F.when(F.schema_of_variant(at(path)) == "STRING", F.try_variant_get("doc", path, "string"))
    number = F.schema_of_variant(at("$.price.amount")).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    written = text("$.price.amount")
    amount = F.when(number, F.try_variant_get("doc", "$.price.amount", "double")).when(
        written.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), written.try_cast("double"))
    messages = materialize_shared(
        _table(spark, base_dir, "status_messages").select("msg_id", "data").dropDuplicates(["msg_id"]).withColumn("doc", doc).select(
            "msg_id", "data", amount.alias("amount"), text("$.price.currency").alias("currency"), text("$.status.label").alias("status")),
        "message-amounts")
    materialize_shared(messages.where("amount is null").select("msg_id", "data"), "messages-set-aside")
    return messages.where("amount is not null").groupBy("currency", "status").agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum("amount").alias("amount_sum"))


def saved_model_batch_scores(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the outcome model on all labelled rows, save it (to ``model_path``, a new
    folder, or one that goes with the session) and score every row with what was saved."""
    rows = _table(spark, base_dir, "observations")
    model = classify.logistic_fit(rows.where(F.col("y").isin(0, 1)), FORMULA)
    path = classify.save_model(model, spark, model_path)
    features = classify.formula_columns(FORMULA)[1:]
    complete = rows.select("obs_id", *features).dropna(subset=features)
    scored = classify.logistic_score(PipelineModel.load(path), complete, keep=("obs_id",))
    return rows.select("obs_id").join(scored, "obs_id", "left")


def candidate_link_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every id in the candidate pairs with the number of anchors that name it and
    its weight, which is higher when weighty anchors do."""
    return link_rank(_table(spark, base_dir, "candidate_pairs"), "group_id", "group_id1")
