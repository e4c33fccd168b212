"""Tables stored between the steps of a job."""

import os

import pytest

from tablekit.session import materialize_shared, shared_dir, store_steps


def stored(spark, name):
    folder = shared_dir(spark).removeprefix("file:")
    return [f for f in os.listdir(folder) if f.startswith(name)]


def test_steps_release_what_they_read(spark):
    seen = []

    def step(df):
        seen.append((len(stored(spark, "chain-step")), len(stored(spark, "chain-inner"))))
        inner = materialize_shared(df.selectExpr("id + 1 as id"), "chain-inner")
        return inner.union(inner)

    before = materialize_shared(spark.range(3), "chain-input")
    result = store_steps(before, [("chain-step", step)] * 3)
    assert seen == [(0, 0), (1, 0), (1, 0)]
    assert len(stored(spark, "chain-step")) == 1 and not stored(spark, "chain-inner")
    assert sorted(r.id for r in result.collect()) == [3] * 8 + [4] * 8 + [5] * 8
    assert before.count() == 3


def test_chain_within_a_step(spark):
    double = lambda df: df.union(df)
    result = store_steps(spark.range(2), [
        ("outer-step", lambda df: store_steps(df, [("inner-step", double)] * 2)), ("outer-step", double)])
    assert result.count() == 16
    assert not stored(spark, "inner-step") and len(stored(spark, "outer-step")) == 1


def test_failed_step_ends_the_chain(spark):
    def fail(df):
        raise ValueError("no result")

    with pytest.raises(ValueError):
        store_steps(spark.range(2), [("failing-step", fail)])
    kept = materialize_shared(spark.range(2), "after-failure")
    store_steps(spark.range(1), [("later-step", lambda df: df)])
    assert kept.count() == 2
