"""Mixes against a plain reckoning of the targets, on made-up documents."""

import random
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from tablekit.llm.mixing import add_copies, plan_mix, take_copies, word_count


def mix_sources(docs, weights):
    return add_copies(docs, plan_mix(docs, weights)).withColumn("size", word_count(F.col("text")))


def targets(sizes, weights, cap):
    """Share by weight; hold sources above their cap at it and share the rest again."""
    left, open_ = sum(sizes.values()), set(sizes)
    out = {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > cap * sizes[s]}
        if not over:
            return out | {s: level * weights[s] for s in open_}
        out |= {s: cap * sizes[s] for s in over}
        left -= sum(out[s] for s in over)
        open_ -= over
    return out


def test_words_taken_come_near_the_targets(spark):
    rng = random.Random(3)
    share = {"a": 900, "b": 20, "c": 300, "d": 5, None: 60}
    docs = [(i, "w " * rng.choice([0, 1, 5, 40, 200]), s) for s, n in share.items() for i in range(n)]
    docs += [(-1, None, "a"), (-2, "", "e")]
    weights = {"a": 5.0, "b": 2.0, "c": 1.0, "d": 5.0, "e": 2.0, None: 1.0}
    table = spark.createDataFrame(docs, "doc_id bigint, text string, source string").selectExpr("*", "1 as size", "2 as target")
    rows = mix_sources(table, spark.createDataFrame(list(weights.items()), "source string, weight double")).collect()
    assert len(rows) == len(docs)
    sizes, taken, copies, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        copies[r.source, r.doc_id] += r.copies
        assert 0 <= r.copies <= 3 and r.source_size >= r.size
    assert target == pytest.approx(targets(sizes, weights, 3))
    assert all(abs(taken[s] - target[s]) <= 100 for s in sizes)
    counts = take_copies(table, spark.createDataFrame(list(weights.items()), "source string, weight double")).groupBy("source", "doc_id").count()
    assert {r[:2]: r[2] for r in counts.collect()} == {(r.source, r.doc_id): n for r in rows if (n := copies[r.source, r.doc_id])}
    again = mix_sources(table.repartition(5), spark.createDataFrame(list(weights.items()), "source string, weight double"))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows))


def test_empty_and_wordless(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    assert {(r.doc_id, r.size, r.target, r.copies) for r in mix_sources(docs, weights).collect()} == {
        (1, 0, 0.0, 0), (2, 0, 0.0, 0)}
    assert mix_sources(docs.limit(0), weights).count() == 0
