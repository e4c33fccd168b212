"""Benchmark hits against a search for every window, on made-up texts."""

import random
import re

from tablekit.llm.contamination import benchmark_hits, drop_contaminated


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_every_window(docs, items, window):
    out = []
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            passage = words_of(passage)
            n = min(window, len(passage))
            for i in range(len(passage) - n + 1 if n else 0):
                for j in range(len(words) - n + 1):
                    if words[j:j + n] == passage[i:i + n]:
                        hit.update(range(j, j + n))
                        found.add(item)
        out.append((doc, len(words), sorted(hit), sorted(found)))
    return sorted(out, key=repr)


def test_hits_match_a_full_search(spark):
    rng = random.Random(5)
    draw = lambda n: " ".join(rng.choice(["a", "B", "çok", "d4", "e", "f."]) for _ in range(n))
    items = [(f"i{i}", draw(rng.choice([0, 2, 5, 10, 14, 30]))) for i in range(25)] + [("none", None), ("i3", "a a a")]
    docs = [(i, draw(rng.randrange(60))) for i in range(40)]
    docs += [(100 + i, f"{draw(9)} {items[i][1]}, {draw(20)}") for i in range(25)]
    docs += [(200, None), (201, ""), (202, "?! ..."), (203, (items[5][1] + " x ") * 500)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as item_id", "2 as hits")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for window, broadcast in ((10, "10m"), (6, "-1")):  # without broadcasts, frequent windows are spread over tasks
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        try:
            found = benchmark_hits(table, benchmark, window=window, gram=3)
            got = [(r.doc_id, r.n_words, list(r.hits), list(r.items)) for r in found.collect()]
            kept = drop_contaminated(table, benchmark, window=window, gram=3).collect()
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        expected = by_every_window(docs, items, window)
        assert sorted(got, key=repr) == expected
        assert sorted(r.doc_id for r in kept) == sorted(doc for doc, _, hits, _ in expected if not hits)
        assert not kept or list(kept[0].asDict()) == table.columns


def test_each_row_has_its_own_hits_whatever_its_id(spark):
    items = [("i", "a b c d e f"), ("j", "g h i j k l")]
    docs = [(None, "x a b c d e f"), (None, "g h i j k l"), (None, "clean"), (1, "a b c d e f g h i j k l"), (1, "clean too"), (1, "clean too")]
    table, benchmark = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id string, text string")
    found = benchmark_hits(table, benchmark, window=6, gram=3)
    got = [(r.doc_id, r.n_words, list(r.hits), list(r.items)) for r in found.collect()]
    assert sorted(got, key=repr) == by_every_window(docs, items, 6)
    assert sorted(r.text for r in drop_contaminated(table, benchmark, window=6, gram=3).collect()) == ["clean", "clean too", "clean too"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [r.hits for r in benchmark_hits(docs, none).collect()] == [[], []]
    assert benchmark_hits(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
