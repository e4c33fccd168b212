"""Binary classification: features from a formula, a keyed train/test split,
an unpenalized logistic model, and exact quality metrics of scored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import keyed_uniform
from ..operators import classify as clf
from ..operators import metrics
from ..session import materialize_shared
from ..sources.tables import read_table

FORMULA = "y ~ normal1 + normal2 + normal3 + normal4 + normal5 + normal6 + c1 + c2"


def _obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "observations")


def scored_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """A scored table with real signal and ties, from ``orders``: the score
    is the price band ``floor(price / 5000) / 100``; the label is 1 when a
    keyed uniform of the order key falls below the score; the prediction is
    ``score > 0.5``."""
    orders = read_table(spark, base_dir, "orders").select("o_orderkey", "o_totalprice")
    score = F.floor(F.col("o_totalprice") / 5000) / 100
    return orders.select(
        F.col("o_orderkey").alias("id"),
        F.when(keyed_uniform(0, "o_orderkey") < score, 1).otherwise(0).alias("label"),
        score.cast("double").alias("score"),
        F.when(score > 0.5, 1).otherwise(0).alias("prediction"))


SCORED_ORDERS_SQL = """
SELECT o_orderkey AS id,
  CASE WHEN CAST(('0x' || substr(md5('0:' || CAST(o_orderkey AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0
            < floor(o_totalprice / 5000) / 100 THEN 1 ELSE 0 END AS label,
  floor(o_totalprice / 5000) / 100 AS score,
  CASE WHEN floor(o_totalprice / 5000) / 100 > 0.5 THEN 1 ELSE 0 END AS prediction
FROM orders
"""


def roc_curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """False and true positive rates at every distinct score."""
    return metrics.roc_curve(scored_orders(spark, base_dir))


ROC_CURVE_POINTS_SQL = f"""
WITH s AS ({SCORED_ORDERS_SQL}),
tot AS (SELECT count_if(label = 1) AS p, count_if(label = 0) AS n FROM s),
c AS (SELECT score AS t, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM s
      WHERE score IS NOT NULL GROUP BY score),
r AS (SELECT t, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn,
             row_number() OVER (ORDER BY t DESC) AS step FROM c)
SELECT 0 AS step, CAST(NULL AS DOUBLE) AS threshold, CASE WHEN n > 0 THEN 0.0 END AS fpr,
       CASE WHEN p > 0 THEN 0.0 END AS tpr FROM tot
UNION ALL
SELECT CAST(step AS INTEGER), t, CASE WHEN n > 0 THEN cn / n END, CASE WHEN p > 0 THEN cp / p END FROM r, tot
"""


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the scored table."""
    return metrics.roc_auc(scored_orders(spark, base_dir))


ROC_AUC_SQL = f"""
WITH s AS ({SCORED_ORDERS_SQL}),
tot AS (SELECT count_if(label = 1) AS p, count_if(label = 0) AS n FROM s),
c AS (SELECT score AS t, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM s
      WHERE score IS NOT NULL GROUP BY score),
r AS (SELECT pos, neg, sum(pos) OVER (ORDER BY t DESC) AS cp FROM c),
a AS (SELECT coalesce(sum(neg * (2 * cp - pos)), 0) AS s2, coalesce(sum(pos), 0) AS sp,
             coalesce(sum(neg), 0) AS sn FROM r)
SELECT CASE WHEN p > 0 AND n > 0 THEN s2 / (2.0 * p * n) + (1 - sn / n) * (sp / p + 1) / 2 END AS auc,
       CAST(p AS BIGINT) AS n_pos, CAST(n AS BIGINT) AS n_neg FROM a, tot
"""


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """TP, TN, FP, FN and total of the scored table."""
    return metrics.confusion_matrix(scored_orders(spark, base_dir))


CONFUSION_COUNTS_SQL = f"""
WITH s AS ({SCORED_ORDERS_SQL})
SELECT CAST(count_if(label = 1 AND prediction = 1) AS BIGINT) AS tp, CAST(count_if(label = 0 AND prediction = 0) AS BIGINT) AS tn,
       CAST(count_if(label = 0 AND prediction = 1) AS BIGINT) AS fp, CAST(count_if(label = 1 AND prediction = 0) AS BIGINT) AS fn, count(*) AS total
FROM s
"""


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensitivity, precision and accuracy of the scored table."""
    return metrics.binary_metrics(scored_orders(spark, base_dir))


BINARY_METRICS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN total > 0 THEN (tp + tn) / total END AS accuracy FROM c
"""


def recall_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per label: rows and the share predicted correctly."""
    return metrics.recall_by_label(scored_orders(spark, base_dir))


RECALL_BY_LABEL_SQL = f"""
WITH s AS ({SCORED_ORDERS_SQL})
SELECT label, count(*) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS recall FROM s GROUP BY label
"""


def formula_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature vector and label for the complete rows of the formula."""
    return clf.formula_features(_obs(spark, base_dir), FORMULA, keep=("obs_id",))


def _train_test(spark: SparkSession, base_dir: str):
    data = clf.drop_incomplete(clf.train_test_split(_obs(spark, base_dir), "obs_id", 0.7, seed=0), FORMULA)
    return data.where(F.col("split") == "train"), data.where(F.col("split") == "test")


def logistic_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and coefficients of the model fitted on the training split."""
    train, _ = _train_test(spark, base_dir)
    model = clf.logistic_fit(train, FORMULA)
    return clf.logistic_coefficients(model, train)


def logistic_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability and prediction for each held-out row, scored in place."""
    train, test = _train_test(spark, base_dir)
    model = clf.logistic_fit(train, FORMULA)
    return clf.logistic_score(model, test, keep=("obs_id", "y"))


def category_rate_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """y on c1 alone: per level, rows, observed rate and fitted probability
    (equal, as the model is saturated)."""
    data = _obs(spark, base_dir).select("obs_id", "c1", "y").dropna(subset=["y", "c1"])
    model = clf.logistic_fit(data, "y ~ c1")
    scored = clf.logistic_score(model, data, keep=("c1", "y"))
    return scored.groupBy("c1").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("rate"),
                                    F.avg("probability").alias("fitted"))


CATEGORY_RATE_MODEL_SQL = """
SELECT c1, count(*) AS n, avg(y) AS rate, avg(y) AS fitted FROM observations
WHERE y IS NOT NULL AND c1 IS NOT NULL GROUP BY c1
"""


def observation_classifier(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit on the 70% split, save the model (see ``classify.save_model``) and
    report rows, ROC area, accuracy, precision and recall on both splits."""
    model, report = clf.classification_workflow(_obs(spark, base_dir), FORMULA, "obs_id", 0.7, seed=0)
    clf.save_model(model, spark, model_path)
    return report


def observation_feature_choice(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Cross-validate the outcome model in five folds, with its numbers as they are
    (``plain``) and as ``ln(1 + |x|)`` (``log``); fit the better one on all rows and save
    it (see ``classify.save_model``). ``plain`` is chosen if both are equally good."""
    label, *features = clf.formula_columns(FORMULA)
    numbers = [c for c in features if c.startswith("normal")]
    rows = clf.drop_incomplete(_obs(spark, base_dir).select("obs_id", label, *features), FORMULA).where(F.col(label).isin(0, 1))
    plain = materialize_shared(rows, "observations")
    sets = {"plain": plain, "log": materialize_shared(
        plain.withColumns({c: F.log1p(F.abs(c)) for c in numbers}), "observations")}
    found = {}
    for name, data in sets.items():
        scored = clf.cross_validation_scores(data, FORMULA, "obs_id", n_folds=5, seed=0)
        found |= {(name, r.fold): r for r in clf.classification_report(scored, by=["fold"]).collect()}
    areas = {name: [r.auc for (s, _), r in found.items() if s == name and r.auc is not None] for name in sets}
    chosen = max(sets, key=lambda name: sum(areas[name]) / max(len(areas[name]), 1))
    if found:
        clf.save_model(clf.logistic_fit(sets[chosen], FORMULA), spark, model_path)
    out = [(name, fold, r.n if r else 0, r.auc if r else None, name == chosen)
           for name in sets for fold in range(5) for r in [found.get((name, fold))]]
    return spark.createDataFrame(out, "feature_set string, fold int, n_test bigint, auc double, chosen boolean")
