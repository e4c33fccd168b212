"""Quality on stored labels, and the model's arithmetic on made-up counts."""

import random
from collections import Counter

import numpy as np
import pytest

from tablekit.llm import quality
from tablekit.sources.tables import table_path


def by_definition(texts, order):
    """Interpolated modified Kneser-Ney from dictionaries, for characters after a context."""
    grams = Counter(("^" * (order - 1) + t + "^")[i:i + order] for t in texts for i in range(len(t) + 1))
    levels = [grams]
    while len(next(iter(levels[-1]))) > 1:
        levels.append(Counter(g[1:] for g in levels[-1]))

    def probability(gram):
        if not gram:
            return 1 / (len(set("".join(texts))) + 2)
        counts = levels[order - len(gram)]
        n = [0] + [sum(c == i for c in counts.values()) for i in (1, 2, 3, 4)]
        part = n[1] / max(n[1] + 2 * n[2], 1)
        discount = lambda c: min(max(min(c, 3) - (min(c, 3) + 1) * part * n[min(c, 3) + 1] / max(n[min(c, 3)], 1), 0), 3) if c else 0
        after = [c for g, c in counts.items() if g[:-1] == gram[:-1]]
        if not after:
            return probability(gram[1:])
        return (counts[gram] - discount(counts[gram]) + sum(map(discount, after)) * probability(gram[1:])) / sum(after)
    return probability


@pytest.mark.parametrize("order", [2, 3, 4])
def test_probabilities_follow_the_definition(order):
    texts = ["abracadabra", "a bad cab", "", "\u4e2d\u6587\u4e2d", "aaaa"]
    letters = sorted(set("".join(texts)))
    kinds = np.zeros(0x110000, np.uint16)
    kinds[[ord(c) for c in letters]] = np.arange(len(letters)) + 2
    seen, times = np.unique(np.concatenate([quality._ngrams(t, kinds, order) for t in texts]), return_counts=True)
    model, plain = quality.KneserNey(seen, times, order, len(letters) + 2), by_definition(texts, order)
    code = lambda gram: sum((1 if c == "^" else int(kinds[ord(c)])) << 16 * i for i, c in enumerate(reversed(gram)))
    for context in ("abr", "^^^", "zzz", "\u6587\u4e2da", "a b"):
        grams = [context[4 - order:] + c for c in [*letters, "^", "z"]]
        found = model.probability(np.array([code(g) for g in grams], np.uint64).view(np.int64))
        assert np.allclose(found, [plain(g) for g in grams]) and np.isclose(found.sum(), 1)


@pytest.mark.parametrize("letters", ["的一是不了人我在有他这中大来上个国到说们为子和你地出道也时年得就那要下以生会自着去之过家学对可她里后小么心多天而能好都然没日于起还发成事只作当想看文无开手十用主行方又如前所本见经头面公同三已老从动两长", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي", "अआइईउऊएऐओऔकखगघचछजझटठडढणतथदधनपफबभमयरलवशषसहािीुूेैोौं्"])
def test_junk_of_any_script_is_surprising(spark, letters):
    draw = random.Random(1)
    # made-up words of the script, common ones first
    words = ["".join(draw.choices(letters, k=draw.randint(2, 5))) for _ in range(150)]
    text = lambda: " ".join(words[min(int(draw.expovariate(0.03)), 149)] for _ in range(80))
    junk = lambda: " ".join("".join(draw.choices(letters, k=4)) for _ in range(80))
    rows = [(i, text(), "x") for i in range(120)] + [(i, junk(), "x") for i in range(120, 140)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    scores = {r.doc_id: r.surprise for r in quality.add_quality(docs, quality.fit(docs, docs.where("doc_id < 80"))).collect()}
    assert max(scores[i] for i in range(80, 120)) < min(scores[i] for i in range(120, 140))


def test_held_out_junk_goes_and_good_texts_stay(spark, mid_dir):
    docs = spark.read.parquet(table_path(mid_dir, "documents"))
    labels = spark.read.parquet(table_path(mid_dir, "labels"))
    model = quality.fit(docs, labels.where("quality = 1 and doc_id % 2 = 0"), fit_rows=500)
    held_out = quality.add_quality(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id")
    kept = {r.quality: r.kept for r in held_out.selectExpr("quality", "double(keep) k").groupBy("quality").agg({"k": "avg"})
            .toDF("quality", "kept").collect()}
    assert kept[1] > 0.95 and kept[0] < 0.4


def test_odd_rows(spark):
    rows = [(i, "some plain words that are usual here", "en", 1.0) for i in range(20)]
    rows += [(50, None, "en", 0.0), (51, "", None, 0.0), (52, "some plain words", "xx", 0.0), (53, "¤#" * 100_000, "en", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, _low double").selectExpr("*", "1 as keep")
    model = quality.fit(docs, docs.where("doc_id < 20"), tail=0.0, steady=2000)
    got = {r.doc_id: r.keep for r in quality.add_quality(docs, model).collect() if r.doc_id < 20 or r.doc_id == 53}
    assert got == dict.fromkeys(range(20), True) | {53: False}
    everything = quality.add_quality(docs, quality.fit(docs, docs.limit(0)))
    assert everything.where("keep").count() == len(rows) and everything.columns == [*docs.columns[:4], "surprise", "keep"]
    assert quality.add_quality(docs.limit(0), model).count() == 0


def test_limits_come_from_all_trusted_texts(spark):
    rng = np.random.default_rng(3)
    letters, often = list("etaoinshrdlucmfwypvbgkjqxz"), 0.8 ** np.arange(26)
    # made-up words; the texts of "b" differ more from each other than those of "a"
    draw = lambda n: " ".join("".join(rng.choice(letters, 5, p=often / often.sum())) for _ in range(n))
    rows = [(i, draw(60), "a") for i in range(300)]
    rows += [(i, draw(60 - i % 60) + " again" * (i % 60), "b") for i in range(300, 600)]
    rows += [(i, draw(60), "rare") for i in range(600, 604)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    limits = {r.lang: r.high - r.low for r in quality.fit(docs, docs, fit_rows=40, tail=0.02).limits.collect()}
    assert limits.keys() == {"a", "b", "rare"} and limits["b"] > 2 * limits["a"]


def test_every_trusted_text_teaches_the_model(spark):
    # made-up texts, each with a character of its own; the last 20 are not trusted
    rows = [(i, chr(0x4E00 + i) * 9 + " and plain words", "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = quality.fit(docs, docs.where("doc_id < 40"), order=2)
    pair = lambda i: np.array([int(model.kinds[0x4E00 + i]) << 16 | int(model.kinds[0x4E00 + i])])
    best = [max(m.probability(pair(i))[0] for m in model.ngrams) for i in range(60)]
    assert min(best[:40]) > 0.5 and max(best[40:]) < 0.1
