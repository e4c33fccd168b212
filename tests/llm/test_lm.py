"""The language model against plain counts, on made-up texts."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from tablekit.llm import lm
from tablekit.llm.elias_fano import Ascending, encode


def test_ascending_numbers_round_trip():
    rng = np.random.default_rng(0)
    for values in ([], [0], [5, 5, 5], [2**63 + 7], rng.integers(0, 2**63, 5000), rng.integers(0, 300, 5000), np.arange(70_000)):
        values = np.sort(np.array(values, np.uint64))
        read = Ascending(np.frombuffer(encode(values), np.uint8))
        assert read.n == len(values) and (read[np.arange(len(values))] == values).all()
        if len(values):
            asked = np.concatenate((values, values + np.uint64(1), values // np.uint64(2)))
            zeros = np.zeros(len(asked), np.int64)
            assert (read.successor(zeros, zeros + len(values), asked) == np.searchsorted(values, asked)).all()


def tokens(text):
    return [*"".join(c.lower() if c.isascii() else c for c in text or "").split(), None]


def test_scores_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(lm, "_SHARD_BYTES", 4000)
    rng = random.Random(1)
    words = ["The", "the", "a", "Ünd", "cat", "sat", *(f"w{i}" for i in range(40))]
    texts = [" ".join(rng.choices(words, [30, 30, 9, 5, 5, 5] + [1] * 40, k=rng.randrange(60))) for _ in range(150)]
    seen, asked = [*texts[:100], None], [*texts, None, "", "never met", texts[0]]
    docs = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string").selectExpr("*", "1 as id", "1 as shard")
    model = lm.train(docs(seen))
    got = {r.doc_id: r for r in lm.score(docs(asked).repartition(3), model, mu=20.0).collect()}

    singles = Counter(t for x in seen for t in tokens(x))
    pairs = Counter(p for x in seen for p in zip(["<"] + tokens(x), tokens(x)))
    follows = singles + Counter({"<": len(seen)})
    every = sum(singles.values()) + len(singles) + 1
    assert (model.n_tokens, model.n_words) == (sum(singles.values()), len(singles)) and len(got) == len(asked)
    for i, text in enumerate(asked):
        one = {t: (singles[t] + 1) / every for t in tokens(text)}
        base = sum(log10(one[t]) for t in tokens(text))
        full = sum(log10((pairs[p] + 20 * one[p[1]]) / (follows[p[0]] + 20)) for p in zip(["<"] + tokens(text), tokens(text)))
        assert got[i].base_score == pytest.approx(base) and got[i].score == pytest.approx(full, rel=1e-3)
        assert (got[i].n_tokens, got[i].n_known) == (len(one := tokens(text)), sum(t in singles for t in one))


def test_no_training_text_and_no_text(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id bigint, text string")
    model = lm.train(docs.limit(0))
    assert {(r.doc_id, r.n_tokens, r.n_known) for r in lm.score(docs, model).collect()} == {(1, 3, 0), (None, 1, 0)}
    assert lm.score(docs.limit(0), model).count() == 0
