"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize_shared


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node reachable.

    Returns ``(node, component)``. Each round takes the smallest label among
    a node's neighbours and then the label of that label, so long chains
    shorten geometrically. Labels are written to the shared folder once a
    round. Only the number of changed labels reaches the driver. Edges with a
    NULL end are ignored; repeated edges and loops do no harm; an empty table
    gives an empty result.
    """
    edges = materialize_shared(edges.select("a", "b"), "links")  # read twice below
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize_shared(both.dropna().distinct(), "edges")
    labels = materialize_shared(both.groupBy(F.col("a").alias("node"))
                                .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        heard = (both.join(labels, both.b == labels.node).groupBy("a")
                 .agg(F.min("component").alias("heard")))
        lower = labels.join(heard, labels.node == heard.a).select(
            "node", F.col("component").alias("old"), F.least("component", "heard").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("onward"))
        updated = materialize_shared(lower.join(jump, "via").select(
            "node", F.least("via", "onward").alias("component"), "old"), "labels")
        changed = updated.where("component <> old").limit(1).count()
        labels = updated.select("node", "component")
        if not changed:
            return labels
