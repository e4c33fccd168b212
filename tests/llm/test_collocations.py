"""Phrases against a plain count of every stretch of words, on made-up texts."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablekit.llm import collocations


def counted(rows, min_count=3, absorbed=80, max_words=4):
    """By language: every phrase that is kept, with (a, l, r, n, score)."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = {}
    for lang, seen in counts.items():
        often = {p: a for p, a in seen.items() if a >= min_count and len(p) > 1}
        inside = {p[i:i + k] for p in often for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * often[p] >= absorbed * seen[p[i:i + k]]}
        for p, a in often.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p)))
                out[lang, " ".join(p)] = a, seen[p[:k]], seen[p[k:]], totals[lang], score
    return out


@pytest.mark.parametrize("side", [4, 1024])
def test_equals_a_plain_count(spark, side):
    draw = random.Random(5)
    words = ["New", "york", "city", "of", "the", "rain", "É", "é", "a b", "x-y", "12"]
    text = lambda: "".join(draw.choice(words[:draw.choice((3, 11))]) + draw.choice([" "] * 9 + ["\t ", ", ", ".\n", "\r\n"]) for _ in range(60))
    rows = [(draw.choice(["en", "fr", None, "und"]), text()) for _ in range(80)]
    rows += [("en", None), ("en", ""), (None, " \n\t"), ("de", "ja " * 5), ("en", "new york " * 3000)] + rows[:3]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as a", "2 as id").repartition(5)
    found = collocations.find_phrases(docs, min_count=3, side=side).collect()
    assert {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in found} == counted(rows)
    assert len(found) == len(counted(rows))


def test_best_phrases_of_each_language(spark):
    rows = [("en", p, a, 5, 5, 9, s) for p, a, s in (("b c", 4, 7), ("a b", 4, 7), ("c d", 5, 7), ("d e", 1, 1))]
    table = spark.createDataFrame(rows + [("fr", "é a", 1, 1, 1, 1, 1)], "lang string, phrase string, a long, l long, r long, n long, score long")
    found = collocations.best_phrases(table, 3).orderBy("lang", "rank").collect()
    assert [(r.lang, r.rank, r.phrase) for r in found] == [("en", 1, "c d"), ("en", 2, "a b"), ("en", 3, "b c"), ("fr", 1, "é a")]


def test_no_texts(spark):
    docs = spark.createDataFrame([("en", "one two")], "lang string, text string")
    assert collocations.find_phrases(docs.limit(0)).count() == collocations.find_phrases(docs).count() == 0


def test_adding_up_pairs_needs_little_memory():
    rng = np.random.default_rng(1)
    pairs = rng.integers(0, 200_000, 300_000) << 32 | rng.integers(0, 200_000, 300_000)
    counter, weights = collocations.Tiles(side=1024, min_count=1, n_buckets=1), np.ones(len(pairs), np.int64)
    tracemalloc.start()
    try:
        found, sums = counter.add_up(pairs, weights)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (found == np.unique(pairs)).all() and sums.sum() == len(pairs)
    assert peak < 75 * len(pairs)  # bytes
