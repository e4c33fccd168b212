"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target size. A document is first taken as many whole times
as the ratio of target to source size allows; what is left of the ratio is its
inclusion probability for one copy more. Those copies go to the documents with
the lowest rank, the odds of a random number over the odds of inclusion, until
the source's target is reached. The random number is a hash of the document,
so that reruns and retried tasks agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.skew import broadcast_limit
from ..session import materialize_shared

#: Slices of the rank in which sizes are summed; only the documents of one slice are put in order.
SLICES = 4096
_PLAN_ROW_BYTES = 200


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.0, cap: float = 3.0) -> DataFrame:
    """Add ``target`` to ``sizes (source, source_size)``: ``share`` of all sizes
    split by ``weights (source, weight)``, no target above ``cap`` times its
    source's size, and the excess split again by weight until none is.

    With sources in ascending order of the share at which they reach their cap,
    the capped ones come first, so one ordered pass over the sources (a row
    each) settles all. A source without weight, or with one of 0, gets 0.
    """
    weighted = sizes.join(weights, sizes.source.eqNullSafe(weights.source), "left").select(
        sizes.source, "source_size", F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("double").alias("weight"))
    most = F.col("source_size") * F.lit(float(cap))
    full = F.when(F.col("weight") > 0, most / F.col("weight")).otherwise(F.lit(float("inf")))
    ordered = Window.orderBy("full", F.col("source").asc_nulls_last())
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    later = ordered.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.try_divide(F.sum("source_size").over(everything) * F.lit(float(share))
                         - F.coalesce(F.sum(F.when(F.col("weight") > 0, most)).over(earlier), F.lit(0.0)),
                         F.sum("weight").over(later))
    # each capped source raises the level for those after it, and the first one under its cap ends that
    settled = F.max("level").over(everything)
    return (weighted.withColumn("full", full).withColumn("level", level)
            .withColumn("target", F.when(F.col("weight") == 0, 0.0)
                        .otherwise(F.least(most, F.coalesce(settled, F.lit(float("inf"))) * F.col("weight"))))
            .select("source", "source_size", "target"))


def _draw(id_col: str, text_col: str, seed: int) -> Column:
    """A number between 0 and 1 from a hash of the document."""
    return (F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _with_plan(rows: DataFrame, plan: DataFrame, source_col: str, draw: Column) -> DataFrame:
    """Add the source's row of ``plan`` (but its name), the whole copies of each document, and
    its rank for one more with the slice that is in. The rank is ``odds / (1 + odds)``, which
    has the order of the odds and lies within 0 and 1; NULL where no more copies are due."""
    if plan.count() * _PLAN_ROW_BYTES <= broadcast_limit(rows):  # else there are so many sources that none is hot
        plan = F.broadcast(plan)
    joined = rows.join(plan.withColumnRenamed("source", "_source"), F.col(source_col).eqNullSafe(F.col("_source"))).drop("_source")
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    chance = ratio - F.floor(ratio)
    odds = (draw / (1 - draw)) / (chance / (1 - chance))
    return joined.withColumn("_whole", F.floor(ratio)).withColumn(
        "_rank", F.when(chance > 0, odds / (1 + odds))).withColumn("_slice", F.floor(F.col("_rank") * SLICES))


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, cap: float = 3.0, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``(source, source_size, target, last)`` for each source of ``docs``: its
    words, the words a mix is to take, and the rank up to which documents get
    one copy more. ``weights`` has ``source`` and ``weight``; see ``source_targets``.

    Sizes are summed by slices of the rank, so that only the documents of the
    slice in which a source reaches its target are put in order.
    """
    rows = materialize_shared(docs.select(
        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), _draw(id_col, text_col, seed).alias("draw")),
        "sizes")
    plan = materialize_shared(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                                             weights, share, cap), "source-targets")
    ranked = _with_plan(rows, plan, "source", F.col("draw")).where("_rank is not null").withColumn(
        "spare", F.col("target") - F.col("_whole") * F.col("source_size"))
    sliced = ranked.groupBy("source", "_slice").agg(F.sum("size").alias("words"), F.first("spare").alias("spare"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("_slice"))
    reached = materialize_shared(sliced.withColumn("upto", running).where("upto >= spare").groupBy("source").agg(
        F.min(F.struct(F.col("_slice").alias("slice"), F.expr("upto - words").alias("before"))).alias("reached")), "slices")

    open_ = ranked.join(reached.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("reached.slice")))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0))
    taken = F.col("reached.before") + upto - F.col("size") / 2 <= F.col("spare")
    ends = open_.withColumn("taken", taken).groupBy(F.col("source").alias("_source")).agg(F.struct(
        F.first("reached.slice").alias("slice"),
        F.coalesce(F.max(F.when(F.col("taken"), F.col("_rank"))), F.lit(-1.0)).alias("rank")).alias("last"))
    return materialize_shared(plan.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"), "mix")


def add_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source", seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes
    each document, by the plan that ``plan_mix`` made of the same documents.

    The words taken from a source differ from its target by half a document at
    most. No document is taken more than the plan's ``cap`` times, rounded up.
    NULL is a source of its own. Texts without words are taken by rank like
    others. Rows equal in id and text come and go together. Columns of ``docs``
    with the names of the new ones are replaced. An empty table stays empty.
    """
    kept = docs.drop(*(c for c in ("source_size", "target", "copies", "last") if c not in (id_col, text_col, source_col)))
    extra = (F.col("_slice") < F.col("last.slice")) | (F.col("_slice") == F.col("last.slice")) & (F.col("_rank") <= F.col("last.rank"))
    return _with_plan(kept, plan, source_col, _draw(id_col, text_col, seed)).withColumn(
        "copies", (F.col("_whole") + F.coalesce(extra, F.lit(False)).cast("int")).cast("bigint")).drop(
        "_whole", "_rank", "_slice", "last")


def take_copies(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own
    columns only, whatever their names. See ``add_copies`` for NULLs and repeated rows."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    planned = add_copies(rows, plan_mix(docs, weights, **options)).where("copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*")
