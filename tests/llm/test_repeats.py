"""Removed repeats against a count of every stretch, on made-up texts."""

import random
from collections import Counter

import numpy as np

from tablekit.llm import repeats


def by_counting(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = {j for i in range(len(d) - length + 1) if seen[d[i:i + length]] > 1 for j in range(i, i + length)}
        runs = sum(j - 1 not in gone for j in gone)
        out.append((len(d), len(gone), runs, bytes(b for j, b in enumerate(d) if j not in gone)))
    return out


def test_suffix_array_orders_suffixes():
    rng = random.Random(0)
    for letters in (b"a", b"ab", b"abcd\xff\x00"):
        for n in (1, 2, 7, 60):
            text = bytes(rng.choices(letters, k=n))
            got = repeats.suffix_array(np.frombuffer(text, np.uint8), n)
            assert got.tolist() == sorted(range(n), key=lambda i: text[i:])


def test_removed_bytes_match_a_full_count(spark, monkeypatch):
    rng = random.Random(6)
    draw = lambda n: "".join(rng.choices("abcdefghij éñ\n", k=n))
    shared = [draw(n) for n in (60, 79, 80, 81, 130, 400)]
    texts = [draw(rng.randrange(90)) + rng.choice(shared) + draw(rng.randrange(90)) + rng.choice(shared[:3]) for _ in range(60)]
    texts += [None, "", "x" * 79, "y" * 80, "z" * 500, texts[0], texts[0], texts[1][:-3] + "!!!", draw(140_000) + shared[5]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as begin", "2 as doc")
    want = sorted(zip((r[0] for r in rows), by_counting([r[1] for r in rows], 80)), key=repr)
    for crowd in (400, 4):
        monkeypatch.setattr(repeats, "_CROWD", crowd)
        got = [(r[0], (*r[1:4], bytes(r[4]))) for r in repeats.remove_repeats(docs, length=80).collect()]
        assert sorted(got, key=repr) == want
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_shared_passages_count_from_400_bytes(spark):
    draw = random.Random(9)
    text = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    shared = {n: text(n) for n in (399, 400, 420)}
    # made-up documents that have one passage in common, between letters that differ
    rows = [(2 * n + i, text(600) + "?!"[i] + passage + "!?"[i] + text(500)) for n, passage in shared.items() for i in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs, length=400).collect()}
    assert found == {2 * n + i: n if n >= 400 else 0 for n in shared for i in (0, 1)}
