"""Quality of binary predictions and scores.

The ROC curve and its area are exact (every distinct score is a step, tied
scores form one step). Scores are first counted per distinct value; the
running totals over falling scores are then computed range by range with
offsets, so even a table with as many distinct scores as rows never sits in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .windows import range_boundaries, _with_range, _BUCKET


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """TP, TN, FP, FN and total in one aggregate."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"), F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count(F.lit(1)).alias("total"))


def binary_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Sensitivity (recall), precision and accuracy; NULL when undefined."""
    cm = confusion_matrix(df, label, prediction)
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    return cm.select(F.try_divide(tp, tp + fn).alias("sensitivity"), F.try_divide(tp, tp + fp).alias("precision"),
                     F.try_divide(tp + tn, F.col("total").cast("double")).alias("accuracy"))


def recall_by_label(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per label value: rows and the share predicted correctly."""
    hit = (F.col(label) == F.col(prediction)).cast("int")
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("recall"))


def score_steps(df: DataFrame, label: str = "label", score: str = "score", by=(),
                keep_unscored: bool = False) -> DataFrame:
    """Counts per distinct score ``t`` (``pos``, ``neg``) with running totals
    over scores >= ``t`` (``cum_pos``, ``cum_neg``), class totals ``P`` and
    ``N`` and the ``step`` number in falling score order, per ``by`` group.

    Rows without a score count in ``P`` and ``N`` but form no step (they
    come last, as one row with a NULL ``t``, with ``keep_unscored``). Running
    totals are computed per range of scores plus offsets of the earlier
    ranges, so no task holds all distinct scores.
    """
    from ..session import checkpoint_shared
    labelled = df.where(F.col(label).isin(0, 1))
    counts = labelled.groupBy(*by, F.col(score).cast("double").alias("t")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    # scored once: the cut points and both branches below read the counts
    counts = checkpoint_shared(counts)
    n_ranges = max(2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 16)
    cuts = range_boundaries(counts, "t", n_ranges)
    ranged = _with_range(counts.withColumn("__neg_t", -F.col("t")), "__neg_t",
                         sorted(-c for c in cuts)).drop("__neg_t")
    # rows without a score go to a range of their own after every score
    ranged = ranged.withColumn(_BUCKET, F.when(F.col("t").isNull(), F.lit(float(len(cuts) + 1)))
                               .otherwise(F.col(_BUCKET)))
    keys = [F.col(b) for b in by]
    sizes = ranged.groupBy(*keys, _BUCKET).agg(F.sum("pos").alias("__bp"), F.sum("neg").alias("__bn"),
                                               F.count(F.lit(1)).alias("__bs"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*keys) if by else Window.partitionBy(F.lit(0))
    offsets = sizes.select(
        *keys, _BUCKET, F.coalesce(F.sum("__bp").over(before), F.lit(0)).alias("__op"),
        F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__on"),
        F.coalesce(F.sum("__bs").over(before), F.lit(0)).alias("__os"),
        F.sum("__bp").over(everything).alias("P"), F.sum("__bn").over(everything).alias("N"))
    if not by:
        offsets = F.broadcast(offsets)  # one row per range
    w = Window.partitionBy(*keys, _BUCKET).orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    inner = ranged.select(*keys, "t", "pos", "neg", _BUCKET, F.sum("pos").over(w).alias("__cp"),
                          F.sum("neg").over(w).alias("__cn"), F.count(F.lit(1)).over(w).alias("__cs"))
    j = inner.join(offsets, list(by) + [_BUCKET])
    out = j.select(*by, "t", "pos", "neg", "P", "N", (F.col("__cp") + F.col("__op")).alias("cum_pos"),
                   (F.col("__cn") + F.col("__on")).alias("cum_neg"),
                   (F.col("__cs") + F.col("__os")).cast("int").alias("step"))
    return out if keep_unscored else out.where(F.col("t").isNotNull())


def auc_expression() -> Column:
    """Trapezoid area from the ``score_steps`` aggregates: each step adds
    width ``neg / N`` times mean height ``(2 cum_pos - pos) / (2 P)``; rows
    without a score close the curve with a last segment to (1, 1)."""
    P, N = F.col("__P").cast("double"), F.col("__N").cast("double")
    steps = F.coalesce(F.col("__s"), F.lit(0.0)) / (F.lit(2.0) * P * N)
    fpr_end, tpr_end = F.coalesce(F.col("__sn"), F.lit(0.0)) / N, F.coalesce(F.col("__sp"), F.lit(0.0)) / P
    tail = (F.lit(1.0) - fpr_end) * (tpr_end + F.lit(1.0)) / F.lit(2.0)
    return F.when((P > 0) & (N > 0), steps + tail)


def auc_aggregates() -> list:
    """Aggregates over ``score_steps(..., keep_unscored=True)`` for ``auc_expression``."""
    scored = F.col("t").isNotNull()
    area = F.col("neg").cast("double") * (2 * F.col("cum_pos") - F.col("pos")).cast("double")
    return [F.sum(F.when(scored, area)).alias("__s"),
            F.sum(F.when(scored, F.col("pos"))).cast("double").alias("__sp"),
            F.sum(F.when(scored, F.col("neg"))).cast("double").alias("__sn"),
            F.coalesce(F.max("P"), F.lit(0)).alias("__P"), F.coalesce(F.max("N"), F.lit(0)).alias("__N")]


def roc_curve(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """``(step, threshold, fpr, tpr)``: step 0 is the origin; step ``k`` is
    the k-th distinct score in falling order with the rates of rows scoring
    at least that much. Later rates are NULL for an empty class."""
    run = score_steps(df, label, score)
    pts = run.select("step", F.col("t").alias("threshold"),
                     F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double")).alias("fpr"),
                     F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")).alias("tpr"))
    origin = df.sparkSession.createDataFrame([(0, None, 0.0, 0.0)], "step int, threshold double, fpr double, tpr double")
    return origin.unionByName(pts)


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact trapezoid area under the ROC curve, with ``n_pos`` and ``n_neg``;
    NULL when a class is empty. A step's trapezoid needs only its own counts
    and running totals, so the area is one aggregate over the steps."""
    part = score_steps(df, label, score, keep_unscored=True).agg(*auc_aggregates())
    return part.select(auc_expression().alias("auc"), F.col("__P").cast("bigint").alias("n_pos"),
                       F.col("__N").cast("bigint").alias("n_neg"))
