"""Weights of the nodes of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize_shared
from .skew import hot_keys, salted_join


def link_rank(links: DataFrame, source: str, target: str, damping: float = 0.85, tolerance: float = 1e-4,
              max_steps: int = 200) -> DataFrame:
    """``(node_id, n_in, weight)`` for every id in either column: how often a
    reader ends there who follows a random link with probability ``damping``
    and else, or where no link leads on, goes to any node.

    Repeated links count once and links of a node to itself not at all; rows
    with a NULL end are left out. Weights are improved until none changes by
    more than the share ``tolerance``. Each step is stored, so a lost executor
    costs one step at most, and nodes with very many links are spread over tasks.
    """
    ends = links.select(F.col(source).alias("source"), F.col(target).alias("target")).dropna().distinct()
    ends = materialize_shared(ends, "links")
    edges = ends.where("source <> target")
    n_out = edges.groupBy(F.col("source").alias("node_id")).agg(F.count(F.lit(1)).alias("n_out"))
    n_in = edges.groupBy(F.col("target").alias("node_id")).agg(F.count(F.lit(1)).alias("n_in"))
    ids = ends.select(F.explode(F.array("source", "target")).alias("node_id")).distinct()
    nodes = materialize_shared(ids.join(n_out, "node_id", "left").join(n_in, "node_id", "left").fillna(0), "nodes")
    n_nodes, n_ends = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("n_out") == 0)).first()
    hot = hot_keys(nodes.withColumnRenamed("node_id", "source"), ["source"], "n_out")
    weights, at_ends = nodes.withColumn("weight", F.lit(1 / max(n_nodes, 1))), n_ends / max(n_nodes, 1)
    for _ in range(max_steps if n_nodes else 0):
        shares = weights.where("n_out > 0").select(F.col("node_id").alias("source"), (F.col("weight") / F.col("n_out")).alias("share"))
        given = salted_join(edges, shares, ["source"], hot).groupBy(F.col("target").alias("node_id")).agg(F.sum("share").alias("given"))
        everyone = (1 - damping + damping * at_ends) / n_nodes
        weights = materialize_shared(weights.join(given, "node_id", "left").select(
            "node_id", "n_out", "n_in", F.col("weight").alias("before"),
            (F.lit(everyone) + damping * F.coalesce("given", F.lit(0.0))).alias("weight")), "weights")
        change, at_ends = weights.agg(F.max(F.abs(F.col("weight") / F.col("before") - 1)),
                                      F.coalesce(F.sum(F.when(F.col("n_out") == 0, F.col("weight"))), F.lit(0.0))).first()
        if change <= tolerance:
            break
    return weights.select("node_id", "n_in", "weight")
