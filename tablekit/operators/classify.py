"""Feature preparation and binary logistic regression with MLlib.

Encoding, fitting and scoring are MLlib pipeline stages, so the passes over
the rows (level counts, gradient aggregation) run distributed; only the
coefficient vector lives on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import keyed_uniform


def formula_columns(formula: str) -> list:
    """Columns named in an R-style formula ``y ~ a + b``."""
    lhs, rhs = formula.split("~")
    return [lhs.strip()] + [t.strip() for t in rhs.split("+") if t.strip() and t.strip() != "."]


def drop_incomplete(df: DataFrame, formula: str) -> DataFrame:
    """Rows with no NULL (or NaN) in any column of the formula."""
    return df.dropna(how="any", subset=formula_columns(formula))


def formula_encoder(formula: str) -> RFormula:
    """Numbers pass through; each string column is one-hot encoded with its
    levels in falling frequency (ties alphabetical) and the rarest dropped."""
    return RFormula(formula=formula, featuresCol="features", labelCol="label",
                    stringIndexerOrderType="frequencyDesc", handleInvalid="error")


def formula_features(df: DataFrame, formula: str, keep=()) -> DataFrame:
    """``features`` (array of doubles) and ``label`` for the complete rows,
    with the encoding learned from those rows."""
    data = drop_incomplete(df, formula)
    model = formula_encoder(formula).fit(data)
    out = model.transform(data)
    return out.select(*keep, vector_to_array("features").alias("features"), F.col("label").cast("double"))


def train_test_split(df: DataFrame, key: str, train_fraction: float = 0.7, seed: int = 0,
                     name: str = "split") -> DataFrame:
    """Tag each row ``train`` or ``test`` by a keyed hash of its key, so the
    split is reproducible and independent of partitioning."""
    u = keyed_uniform(seed, key)
    return df.withColumn(name, F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def logistic_estimator(max_iter: int = 500, tol: float = 1e-12) -> LogisticRegression:
    """Binary logistic regression with intercept and no penalty, iterated to
    the maximum-likelihood optimum."""
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
                              fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial")


def logistic_fit(train: DataFrame, formula: str, **kw) -> PipelineModel:
    """Fit encoder and model on the training rows (levels counted there)."""
    data = drop_incomplete(train, formula)
    return Pipeline(stages=[formula_encoder(formula), logistic_estimator(**kw)]).fit(data)


def feature_names(model: PipelineModel, data: DataFrame) -> list:
    """Names of the encoded features, read from the encoder's output schema
    (``c1_<level>`` for indicators); no job runs."""
    meta = model.stages[0].transform(data).schema["features"].metadata.get("ml_attr", {})
    attrs = [a for group in meta.get("attrs", {}).values() for a in group]
    return [a["name"] for a in sorted(attrs, key=lambda a: a["idx"])]


def logistic_coefficients(model: PipelineModel, data: DataFrame) -> DataFrame:
    """``(term, estimate)`` rows: the intercept and one per feature."""
    lr = model.stages[-1]
    names = feature_names(model, data)
    rows = [("intercept", float(lr.intercept))] + [(n, float(v)) for n, v in zip(names, lr.coefficients.toArray())]
    return data.sparkSession.createDataFrame(rows, "term string, estimate double")


def category_levels(model: PipelineModel) -> dict:
    """The levels of each text column that training saw, the rarest last."""
    levels = {}
    for stage in model.stages[0]._java_obj.pipelineModel().stages():
        if stage.getClass().getSimpleName() == "StringIndexerModel":
            names = [stage.getInputCol()] if stage.isSet(stage.getParam("inputCol")) else list(stage.getInputCols())
            levels |= {c: list(x) for c, x in zip(names, stage.labelsArray())}
    return levels


def logistic_score(model: PipelineModel, df: DataFrame, keep=(), threshold: float = 0.5) -> DataFrame:
    """The input rows (``keep`` columns) with the positive-class
    ``probability`` and the 0/1 ``prediction`` (probability > threshold). A
    level that no training row had is scored like the rarest one, whose
    indicators are all 0."""
    given = df.withColumn("__tk_row", F.struct("*"))
    known = {c: F.when(F.col(c).isNull() | F.col(c).isin(levels), F.col(c)).otherwise(F.lit(levels[-1]))
             for c, levels in category_levels(model).items()}
    out = model.transform(given.withColumns(known)).select("__tk_row.*", "probability")
    p = vector_to_array("probability")[1]
    return out.select(*keep, p.alias("probability"), (p > F.lit(threshold)).cast("int").alias("prediction"))


def classification_report(scored: DataFrame, label: str = "label", score: str = "probability",
                          threshold: float = 0.5, by: list | tuple = ()) -> DataFrame:
    """Rows, exact ROC area, accuracy, precision and recall at ``threshold``
    (prediction = score > threshold), per ``by`` group, from one pass over
    the counts per distinct score."""
    from .metrics import auc_aggregates, auc_expression, score_steps
    run = score_steps(scored, label, score, by, keep_unscored=True)
    above = F.col("t") > F.lit(threshold)
    agg = run.groupBy(*by).agg(
        *auc_aggregates(),
        F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).alias("fp"))
    tp, fp, P, N = (F.col(c).cast("double") for c in ("tp", "fp", "__P", "__N"))
    tn, fn = N - fp, P - tp
    return agg.select(*by, (P + N).cast("bigint").alias("n"), auc_expression().alias("auc"),
                      F.try_divide(tp + tn, P + N).alias("accuracy"), F.try_divide(tp, tp + fp).alias("precision"),
                      F.try_divide(tp, tp + fn).alias("recall"))


def cross_validation_scores(data: DataFrame, formula: str, key: str, n_folds: int = 5, seed: int = 0) -> DataFrame:
    """``(fold, label, probability)`` of every row, scored by a model that was fitted on the
    other folds. The fold comes from a keyed hash of the row's key. ``data`` must hold
    complete rows only; it is read once for each pass of each fit, so store it first.
    A fold without any other rows to learn from has no probabilities."""
    rows = data.withColumn("fold", F.floor(keyed_uniform(seed, key) * n_folds).cast("int"))
    label = F.col(formula_columns(formula)[0]).alias("label")
    folds = [r.fold for r in rows.select("fold").distinct().collect()]
    if len(folds) < 2:
        return rows.select("fold", label, F.lit(None).cast("double").alias("probability"))
    parts = []
    for fold in sorted(folds):
        model = logistic_fit(rows.where(F.col("fold") != fold), formula, tol=1e-9)
        parts.append(logistic_score(model, rows.where(F.col("fold") == fold), keep=("fold", label)).drop("prediction"))
    return reduce(DataFrame.union, parts)


def prepared_rows(df: DataFrame, formula: str, key: str, train_fraction: float = 0.7, seed: int = 0) -> DataFrame:
    """The complete rows of the formula's columns with their key and split,
    written once to the shared folder: fitting and evaluating pass over the
    rows many times, and each pass then reads this compact table instead of
    recomputing the input."""
    from ..session import materialize_shared
    cols = [key] + [c for c in formula_columns(formula) if c != key]
    data = drop_incomplete(train_test_split(df.select(*cols), key, train_fraction, seed), formula)
    return materialize_shared(data, "model_rows")


def save_model(model: PipelineModel, spark, path: str | None = None) -> str:
    """Save encoder and model to ``path``, a new folder, or to one that goes
    with the session; returns the folder, for ``PipelineModel.load``."""
    from ..session import delete_at_exit, scratch_path
    target = path or scratch_path(spark, "model")
    model.save(target)
    if path is None:
        delete_at_exit(spark, target)
    return target


def classification_workflow(df: DataFrame, formula: str, key: str, train_fraction: float = 0.7, seed: int = 0,
                            threshold: float = 0.5):
    """Split by a keyed hash, fit the encoder and model on the training
    rows, and report quality on both splits. Returns ``(model, report)``."""
    data = prepared_rows(df, formula, key, train_fraction, seed)
    model = logistic_fit(data.where(F.col("split") == "train"), formula)
    label = formula_columns(formula)[0]
    scored = logistic_score(model, data, keep=("split", F.col(label).alias("label")), threshold=threshold)
    return model, classification_report(scored, "label", "probability", threshold, by=["split"])
