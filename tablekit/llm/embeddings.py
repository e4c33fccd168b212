"""Near-duplicate embeddings by a forest of random-projection trees.

A tree splits the vectors again and again at the median of their projection on
a random direction. Vectors near a median go to both sides, so that close ones
are rarely parted, and several trees leave hardly any pair without a common
leaf. Where the median runs through a dense group the cut moves aside, and a
group that every cut would part stays whole. Vectors are compared within leaves only, all with all, in blocks of
bounded size, and a pair counts in the first leaf that it shares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize_shared
from .components import connected_components

_PAIRS_AT_ONCE = 1 << 22
_CUTS = 0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9
_PROBED = 500  # vectors of a node whose close pairs are looked at
_FEW_PAIRS = 50  # close pairs that tell nothing about a cut
_PARTED = 0.1  # share of close pairs that a cut may part


def _cut(probed: np.ndarray, projected: np.ndarray, overlap: float, threshold: float) -> np.ndarray | None:
    """Where the right side begins, the middle, and where the left side ends, for
    the most even cut that parts few close pairs; None if there is none."""
    a, b = np.nonzero(np.triu(probed @ probed.T >= threshold, 1))
    for share in _CUTS:
        low, mid, high = np.quantile(projected, [share - overlap, share, share + overlap])
        least, most = np.minimum(projected[a], projected[b]), np.maximum(projected[a], projected[b])
        if len(a) < _FEW_PAIRS or np.mean((least <= low) & (most > high)) <= _PARTED:
            return np.array([low, mid, high])
    return None


class Forest:
    """Trees fitted on a sample: a direction for each level, and for each node
    the projections up to which a vector goes left and beyond which it goes right."""

    def __init__(self, sample: np.ndarray, n_trees: int, depth: int, overlap: float, threshold: float, seed: int):
        rng = np.random.default_rng(seed)
        self.depth = depth
        self.directions = rng.standard_normal((n_trees, depth, sample.shape[1]))
        # a node without a cut sends all to the left, where the next direction is tried
        self.left_upto = np.full((n_trees, 2 ** depth), np.inf)
        self.right_from = np.full((n_trees, 2 ** depth), np.inf)
        for tree in range(n_trees):
            nodes = {1: np.arange(len(sample))}
            for level in range(depth):
                projected = sample @ self.directions[tree, level]
                below = {}
                for node, rows in nodes.items():
                    cut = _cut(sample[rows[:_PROBED]], projected[rows], overlap, threshold) if len(rows) else None
                    if cut is None:
                        below[2 * node] = rows
                        continue
                    self.right_from[tree, node], mid, self.left_upto[tree, node] = cut
                    below[2 * node] = rows[projected[rows] <= mid]
                    below[2 * node + 1] = rows[projected[rows] > mid]
                nodes = below

    def leaves(self, vectors: np.ndarray) -> list[list[int]]:
        """The leaves of each vector over all trees, numbered across trees, ascending."""
        out: list[list[int]] = [[] for _ in vectors]
        for tree in range(len(self.directions)):
            rows, nodes = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for level in range(self.depth):
                projected = (vectors @ self.directions[tree, level])[rows]
                left = projected <= self.left_upto[tree, nodes]
                right = (projected > self.right_from[tree, nodes]) | ~left
                rows = np.concatenate((rows[left], rows[right]))
                nodes = np.concatenate((2 * nodes[left], 2 * nodes[right] + 1))
            for row, leaf in zip(rows.tolist(), ((tree << self.depth) + nodes - 2 ** self.depth).tolist()):
                out[row].append(leaf)
        return [sorted(x) for x in out]


def _members(codes: np.ndarray, leaf: int) -> dict[int, np.ndarray]:
    """The rows in each leaf before ``leaf``."""
    rows, at = np.nonzero((codes >= 0) & (codes < leaf))
    found = codes[rows, at]
    order = np.argsort(found, kind="stable")
    leaves, starts = np.unique(found[order], return_index=True)
    return dict(zip(leaves.tolist(), np.split(rows[order], starts[1:])))


def _forget_shared(close: np.ndarray, codes_a: np.ndarray, codes_b: np.ndarray, leaf: int) -> None:
    """Clear the pairs that have a leaf before ``leaf`` in common."""
    a, b = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
    across = _members(codes_b[b], leaf)
    for earlier, rows in _members(codes_a[a], leaf).items():
        if earlier in across:
            close[np.ix_(a[rows], b[across[earlier]])] = False


def _padded(codes: pd.Series) -> np.ndarray:
    out = np.full((len(codes), max(map(len, codes))), -1, np.int64)
    for i, row in enumerate(codes):
        out[i, :len(row)] = row
    return out


def _compare(threshold: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Compare the vectors of a block with each other, or those of two blocks across."""
    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        leaf, _, _, first, second = key
        frame = frame.sort_values("id", ignore_index=True)
        unit = np.stack(frame["vector"]).astype(np.float64)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        ids, copies, codes = frame["id"].to_numpy(), frame["copies"].to_numpy(), _padded(frame["leaves"])
        side = np.flatnonzero(frame["block"] == first), np.flatnonzero(frame["block"] == second)
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        step = max(_PAIRS_AT_ONCE // max(len(side[1]), 1), 1)
        for i in range(0, len(side[0]), step):
            rows = side[0][i:i + step]
            close = unit[rows] @ unit[side[1]].T >= threshold
            if first == second:
                close &= rows[:, None] < side[1]
            _forget_shared(close, codes[rows], codes[side[1]], leaf)
            a, b = np.nonzero(close)
            a, b = rows[a], side[1][b]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64) + np.bincount(b, copies[a], len(ids)).astype(np.int64)
            while len(a):  # join the labels of what is linked
                low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
                apart = low < high
                a, b = a[apart], b[apart]
                np.minimum.at(label, high[apart], low[apart])
                while (label[label] != label).any():
                    label = label[label]
        linked = links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked], "linked_to": ids[label[linked]]})
    return run


def _valid(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label", n_trees: int = 8,
                           leaf_size: int = 2000, overlap: float = 0.05, fit_rows: int = 50_000,
                           block_size: int = 4000, seed: int = 0) -> DataFrame:
    """``(id_col, n_links, component_id)`` for every row: how many others with an
    equal label have a cosine of ``threshold`` or more, and the smallest id
    reachable over such links.

    Exact copies of a vector are compared once and counted as many. The trees
    are fitted on ``fit_rows`` vectors at most, the ones with the lowest hashes;
    every vector is indexed. Vectors of each length have trees of their own and
    link among themselves. Leaves that stay larger than ``block_size`` are
    compared block by block, without loss. A NULL label, and a vector that is
    NULL, zero, or has NULL, NaN or infinite parts, links with nothing. Ids must be unique. An empty table gives no rows.
    """
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    usable = rows.where(F.col("label").isNotNull() & F.col("id").isNotNull() & _valid(F.col("vector")))
    distinct = materialize_shared(usable.groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count("id").alias("copies")), "vectors")
    forests = {}
    for length, n in distinct.groupBy(F.size("vector")).count().where(F.col("count") > leaf_size).collect():
        sample = distinct.where(F.size("vector") == length).orderBy(F.xxhash64("id", F.lit(seed))).limit(fit_rows)
        fitted = np.stack(sample.select("vector").toPandas()["vector"]).astype(np.float64)
        fitted /= np.linalg.norm(fitted, axis=1, keepdims=True)
        depth = min(ceil(log2(n / leaf_size)), int(log2(max(len(fitted) / 8, 1))))
        forests[length] = Forest(fitted, n_trees if depth else 1, depth, overlap, threshold, seed)
    shared = table.sparkSession.sparkContext.broadcast(forests)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, part in frame.groupby(frame["vector"].map(len)):
                if length not in shared.value:
                    yield part.assign(leaves=[[0]] * len(part))
                    continue
                unit = np.stack(part["vector"]).astype(np.float64)
                yield part.assign(leaves=shared.value[length].leaves(unit / np.linalg.norm(unit, axis=1, keepdims=True)))

    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    indexed = materialize_shared(distinct.mapInPandas(
        index, f"label {kinds['label']}, vector {kinds['vector']}, id {kinds['id']}, copies bigint, leaves array<int>"),
        "indexed-vectors")
    placed = indexed.withColumn("length", F.size("vector")).withColumn("leaf", F.explode("leaves"))
    blocks = placed.groupBy("leaf", "length", "label").agg(F.ceil(F.count("id") / block_size).alias("blocks"))
    # each vector goes to the comparisons of its block with every block of the leaf
    own = placed.join(blocks, ["leaf", "length", "label"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "leaf", "length", "label", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        "block", "id", "copies", "vector", "leaves")
    found = materialize_shared(met.groupBy("leaf", "length", "label", "first", "second").applyInPandas(
        _compare(threshold), f"id {kinds['id']}, links bigint, linked_to {kinds['id']}"), "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = connected_components(found.select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    groups = distinct.join(links, "id", "left").join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return rows.join(groups, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
