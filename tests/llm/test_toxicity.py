"""Restored words and toxicity scores, on made-up texts with a made-up insult."""

import random

import pyarrow as pa
import pytest

from tablekit.llm.toxicity import Restorer, add_toxicity, count_trigrams, fit

WORDS = "the garden was full of apples and pears when summer came to our small village near the sea".split()


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    text = lambda extra: " ".join(draw.sample(WORDS, 12) + extra + draw.choices(WORDS, k=5)) + "."
    return [(i, text([draw.choice(["grobnik", "splotter"])] if i % 4 == 0 else []), int(i % 4 == 0)) for i in range(400)]


@pytest.fixture(scope="module")
def model(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return fit(table, table)


@pytest.mark.parametrize("seen", ["gr0bnik", "g r o b n i k", "grooobnik", "GROBNIK!!", "grobn1k", "g.r.o.b.n.i.k", "grobnik", "$plotter", "5pl0tt3r"])
def test_disguised_words_score_like_plain_ones(model, seen):
    plain, hidden, clean = model.score(pa.array([f"the apples {w} came." for w in ("grobnik", seen, "pears")]))
    assert clean < 0.1 < 0.9 < hidden and abs(plain - hidden) < 0.1


def test_likeliest_path_is_found(spark):
    docs = spark.createDataFrame([("hello all hello", ), ("1 2 3", ), (None, )], "text string")
    counts = count_trigrams(docs)
    assert counts["hel"] == 2 and counts["ll "] == 1 and counts["  h"] == 1 and counts["1 2"] == 1
    restorer = Restorer(counts)
    assert [restorer.restore(w) for w in ("he1lo", "helllllo", "h3ll0", "h e l l o", "hello", "1")] == ["hello"] * 5 + ["1"]
    for context in ("he", "zz", " h"):
        assert sum(2.718281828459045 ** restorer.log_p(context, c) for c in restorer.one) <= 1.0001


def test_odd_rows(spark, model):
    rows = [(1, None), (2, ""), (None, "grobnik"), (3, "pears"), (3, "pears"), (4, "grobnik " * 50_000), (5, "!!! 111 $$$"), (6, "中文 \U0001f600")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as score", "2 as toxic")
    found = add_toxicity(table, model).collect()
    assert sorted((r.doc_id or 0, r.score >= 0.5) for r in found) == [
        (0, True), (1, False), (2, False), (3, False), (3, False), (4, True), (5, False), (6, False)]
    assert add_toxicity(table.limit(0), model).count() == 0


def test_labels_of_one_kind(spark, rows):
    docs = spark.createDataFrame(rows[:20], "doc_id long, text string, toxic int")
    scores = lambda labels: {r.score for r in add_toxicity(docs, fit(docs, labels)).collect()}
    assert scores(docs.where("toxic = 1")) == {1.0}
    assert scores(docs.where("toxic = 0")) == scores(docs.limit(0)) == {0.0}
