"""Link weights, label means and cross-validation against NumPy and plain Python, and number formats."""

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from tablekit.functions.strings import str_format
from tablekit.operators import centroids
from tablekit.operators.graphs import link_rank
from tablekit.plans.models import observation_feature_choice


def solved_weights(links):
    nodes = sorted({x for link in links if None not in link for x in link})
    pairs = {(a, b) for a, b in links if None not in (a, b) and a != b}
    at = {x: i for i, x in enumerate(nodes)}
    follow = np.zeros((len(nodes), len(nodes)))
    for a, b in pairs:
        follow[at[b], at[a]] = 1
    out = follow.sum(axis=0)
    follow = np.where(out > 0, follow / np.maximum(out, 1), 1 / len(nodes))
    weights = np.linalg.solve(np.eye(len(nodes)) - 0.85 * follow, np.full(len(nodes), 0.15 / len(nodes)))
    return {x: (sum(b == x for _, b in pairs), weights[at[x]]) for x in nodes}


def test_link_weights_solve_their_equations(spark):
    rng = np.random.default_rng(3)
    links = [(f"n{a}", f"n{b}") for a, b in rng.integers(0, 40, (90, 2))] + [("n1", f"leaf{i}") for i in range(30)]
    links += [("alone", "alone"), ("n1", None), ("a", "b"), ("b", "a"), ("c", "a")] + links[:5]
    got = {r.node_id: (r.n_in, r.weight) for r in link_rank(spark.createDataFrame(links, "x string, y string"), "x", "y").collect()}
    expected = solved_weights(links)
    assert got.keys() == expected.keys() and sum(w for _, w in got.values()) == pytest.approx(1)
    for node, (n_in, weight) in expected.items():
        assert got[node] == (n_in, pytest.approx(weight, rel=1e-3))


def test_no_links(spark):
    assert link_rank(spark.createDataFrame([], "x string, y string"), "x", "y").count() == 0


@pytest.mark.parametrize("at_once", [10_000, 2])
def test_label_similarities(spark, monkeypatch, at_once):
    monkeypatch.setattr(centroids, "_LABELS_AT_ONCE", at_once)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=3).tolist(), int(i % 5)) for i in range(40)]
    odd = [(50, None, 1), (51, [1.0, 2.0], 1), (52, [0.0, 0.0, 0.0], 2), (53, [math.nan, 1.0, 1.0], 3), (54, [1.0, None, 1.0], 3), (55, [math.inf, 1.0, 1.0], 9)]
    table = spark.createDataFrame([*rows, *odd, (56, [1.0, 2.0, 3.0], None)], "id int, e array<double>, label int")
    got = {r.id: tuple(r)[1:] for r in centroids.label_similarities(table, "id", "e", "label", width=3).collect()}
    means = {c: np.mean([v for _, v, x in rows if x == c], axis=0) for c in range(5)}
    cosine = lambda v, m: np.dot(v, m) / np.linalg.norm(v) / np.linalg.norm(m)
    for i, v, label in [*rows, (56, [1.0, 2.0, 3.0], None)]:
        all_ = {c: cosine(v, m) for c, m in means.items()}
        nearest = max(all_, key=all_.get)
        own = None if label is None else pytest.approx(all_[label], abs=1e-8)
        assert got[i] == (label, own, nearest, pytest.approx(all_[nearest], abs=1e-8))
    assert all(got[i] == (label, None, None, None) for i, _, label in odd)


def test_feature_choice(spark, small_dir, tmp_path):
    rows = observation_feature_choice(spark, small_dir, str(tmp_path / "model")).collect()
    assert [(r.feature_set, r.fold) for r in rows] == [(s, f) for s in ("plain", "log") for f in range(5)]
    mean = {s: np.mean([r.auc for r in rows if r.feature_set == s]) for s in ("plain", "log")}
    assert {r.feature_set for r in rows if r.chosen} == {max(mean, key=mean.get)} and (tmp_path / "model").exists()


def test_doubles_are_rounded_as_stored(spark):
    values = [1.005, 0.125, -0.125, 2.675, 1.115, 0.375, 1234567.895, -1.005, 0.0, 5e-324, 99.995, 1e14 + 0.5]
    got = spark.createDataFrame([(v,) for v in values], "x double").select(str_format("%.2f", "x").alias("s")).collect()
    assert [float(r.s) for r in got] == [float(Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP)) for v in values]
