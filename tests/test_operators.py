"""Operators on small tables built here, including awkward rows: NULLs,
NaN, ties, empty lists, constant groups and hot keys."""

from __future__ import annotations

import datetime as dt
import decimal
import itertools
import json
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablekit.functions import arrays as A
from tablekit.functions import maps as M
from tablekit.functions import strings as S
from tablekit.functions.numeric import case_buckets
from tablekit.functions.vectors import vec_dot
from tablekit.operators import aggregates as agg
from tablekit.operators import calendars as cal
from tablekit.operators import matrices as MX
from tablekit.operators import missing as nul
from tablekit.operators import relational as rel
from tablekit.operators import text as TX
from tablekit.operators import windows as W
from tablekit.operators.metrics import roc_auc, roc_curve
from tablekit.sources.generate import linspace_table


def test_sequence_number_matches_brute_force_and_ignores_partitioning(spark):
    rnd = random.Random(7)
    # one hot key holds about a third of the rows
    rows = [(i, "hot" if rnd.random() < 0.35 else f"k{rnd.randint(0, 30)}", rnd.randint(0, 50)) for i in range(3000)]
    rows.append((3000, None, 5))
    rows.append((3001, None, None))
    base = spark.createDataFrame(rows, "id long, g string, t int")
    want = {}
    for key in sorted({r[1] for r in rows}, key=lambda k: (k is None, k)):
        grp = sorted([r for r in rows if r[1] == key], key=lambda r: (r[2] is not None, r[2] or 0, r[0]))
        for pos, r in enumerate(grp, 1):
            want[r[0]] = pos
    for parts in (1, 7):
        df = base.repartition(parts)
        got = {r["id"]: r["n"] for r in W.sequence_number(df, ["t", "id"], ["g"], name="n", n_ranges=5).collect()}
        assert got == want
    glob = {r["id"]: r["i"] for r in W.row_index(base.repartition(3), ["id"], name="i", n_ranges=4).collect()}
    assert glob == {r[0]: r[0] + 1 for r in rows}


def test_purchase_running_counts_small_case(spark):
    names = ["Ann", "Ann", "Ann", "Bo", "Bo", "Cy", "Ann", "Ann"]
    items = ["pen", "ink", "pen", "ink", "pen", "cup", "pen", "box"]
    df = spark.createDataFrame(list(zip(range(8), names, items)), "line_id long, buyer string, item string")
    out = W.running_count(df, ["buyer"], ["line_id"], name="a")
    out = W.running_count(out, ["item"], ["line_id"], name="b")
    out = W.running_count(out, ["buyer", "item"], ["line_id"], name="c")
    got = sorted(out.collect(), key=lambda r: r["line_id"])
    assert [r["a"] for r in got] == [1, 2, 3, 1, 2, 1, 4, 5]
    assert [r["b"] for r in got] == [1, 1, 2, 2, 3, 1, 4, 1]
    assert [r["c"] for r in got] == [1, 1, 2, 1, 1, 1, 3, 1]


def test_calendar_cases(spark):
    df = spark.createDataFrame([(1, dt.date(2023, 1, 1), dt.date(2023, 3, 1)), (2, dt.date(2023, 3, 5), None),
                                (3, dt.date(2023, 5, 2), dt.date(2023, 4, 1))], "span_id long, s date, e date")
    months = cal.month_periods(df, "s", "e").orderBy("span_id", "month_no").collect()
    assert [(r["period_start"], r["period_end"]) for r in months] == [
        (dt.date(2023, 1, 1), dt.date(2023, 1, 31)), (dt.date(2023, 2, 1), dt.date(2023, 2, 28)),
        (dt.date(2023, 3, 1), dt.date(2023, 3, 31))]
    assert cal.month_periods(df, "s", "e", include_end=False).count() == 2
    weeks = spark.createDataFrame([(1, dt.date(2023, 1, 2), dt.date(2023, 1, 16)),
                                   (2, dt.date(2023, 1, 2), dt.date(2023, 1, 2))], "span_id long, s date, e date")
    got = cal.week_periods(weeks, "s", "e").orderBy("week_no").collect()
    assert [(r["period_start"], r["period_end"]) for r in got] == [
        (dt.date(2023, 1, 2), dt.date(2023, 1, 8)), (dt.date(2023, 1, 9), dt.date(2023, 1, 15))]
    spans = spark.createDataFrame([(1, dt.date(2023, 1, 1), dt.date(2024, 6, 30))], "span_id long, s date, e date")
    lab = {r["label"]: r["week_start"] for r in cal.numbered_week_calendar(spans, "s", "e").collect()}
    assert lab["2023-01"] == dt.date(2022, 12, 26) and lab["2023-52"] == dt.date(2023, 12, 18)
    assert dt.date(2023, 12, 25) not in lab.values()
    assert lab["2024-01"] == lab["2024-02"] == dt.date(2024, 1, 1)
    # the %U week of 2024-06-30 (a Sunday) is 26, so weeks 0..25 of 2024 are kept
    assert max(k for k in lab if k.startswith("2024")) == "2024-26"


def test_case_buckets_null_and_bounds(spark):
    df = spark.createDataFrame([(0.1,), (0.7,), (1.0,), (1.2999,), (1.3,), (None,), (-5.0,)], "x double")
    cuts = [(0.1, True, "A"), (0.7, True, "B"), (1.0, True, "C"), (1.3, False, "D")]
    got = [r[0] for r in df.select(case_buckets("x", cuts, "E")).collect()]
    assert got == ["A", "B", "C", "D", "E", "E", "A"]
    got = [r[0] for r in df.select(case_buckets("x", cuts, "E", null_label="?")).collect()]
    assert got[5] == "?"


SLICES = [None, -7, -3, -1, 0, 1, 3, 9]
STEPS = [None, 2, 3, -1, -2]


@pytest.mark.parametrize("c", STEPS)
def test_string_and_list_slices_match_lists(spark, c):
    # made-up strings, including empty, one letter and non-ASCII text
    words = ["", "a", "ab", "çşğıİöü", "hello world", "x" * 12]
    df = spark.createDataFrame([(i, w, list(w)) for i, w in enumerate(words)], "i int, s string, a array<string>")
    exprs, cases = [], []
    for k, (a, b) in enumerate(itertools.product(SLICES, SLICES)):
        step = c or 1
        exprs += [S.str_slice("s", a, b, step).alias(f"s{k}"), A.arr_slice("a", a, b, step).alias(f"a{k}")]
        cases.append((a, b))
    for r in df.select("s", *exprs).collect():
        w = r["s"]
        for k, (a, b) in enumerate(cases):
            assert r[f"s{k}"] == w[a:b:c], (w, a, b, c)
            assert r[f"a{k}"] == list(w)[a:b:c], (w, a, b, c)


def test_string_functions_match_str(spark):
    # made-up texts with tabs, newlines and non-breaking spaces
    texts = ["", "  the cat\tis here.\n", "this is is isis", "and, then, and, more", " x y ", "the"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "s string")
    cols = [S.str_find("s", "is"), S.str_find("s", "is", 3), S.str_find("s", "is", -4), S.str_count("s", "is"),
            S.str_count("s", "is", 1, 9), S.str_strip("s"), S.str_split("s"), S.str_split("s", ", ", 1),
            S.str_starts_with("s", "th", 0, 3), S.str_ends_with("s", ".", None, None), S.str_char_at("s", -2)]
    for r in df.select("s", *cols).collect():
        s = r[0]
        if s is None:
            assert all(v is None for v in r[1:])
            continue
        assert list(r[1:]) == [s.find("is"), s.find("is", 3), s.find("is", -4), s.count("is"), s[1:9].count("is"),
                               s.strip(), s.split(), s.split(", ", 1), s[0:3].startswith("th"), s.endswith("."),
                               s[-2] if len(s) >= 2 else None]
    out = S.str_chars_rows(spark.createDataFrame([(1, "abc", "xy"), (2, "", "q")], "id int, a string, b string"),
                           "a", "b", keep=("id",)).collect()
    assert [(r["id"], r["pos"], r["a"], r["b"]) for r in out] == [(1, 0, "a", "x"), (1, 1, "b", "y")]


def test_str_format(spark):
    df = spark.createDataFrame([("ab", 3, 0.125, None), (None, None, None, "z")], "a string, n long, x double, b string")
    got = [r[0] for r in df.select(S.str_format("%s|%d|%.2f|%2$d|%s|%%", "a", "n", "x", "b")).collect()]
    assert got == ["ab|3|0.13|3|null|%", "null|null|null|null|z|%"]


def test_list_edits_match_lists(spark):
    lists = [[], ["a"], ["a", "b", "a"], [None, "b", None], ["x", "y", "z", "y"]]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lists)] + [(99, None)], "i int, t array<string>")
    for r in df.select("t", A.arr_insert("t", -1, "N").alias("ins"), A.arr_remove_first("t", "y").alias("rm"),
                       A.arr_remove_first("t", F.lit(None).cast("string")).alias("rmn"),
                       A.arr_index("t", "a").alias("ix"), A.arr_count("t", "a").alias("ct"),
                       A.arr_contains("t", "q").alias("has"), A.arr_set("t", -1, "L").alias("set")).collect():
        t = r["t"]
        if t is None:
            assert r["ins"] is None and r["rm"] is None
            continue
        ins = list(t)
        ins.insert(-1, "N")
        rm = list(t)
        if "y" in rm:
            rm.remove("y")
        rmn = list(t)
        if None in rmn:
            rmn.remove(None)
        st = list(t)
        if st:
            st[-1] = "L"
        assert (r["ins"], r["rm"], r["rmn"], r["ix"], r["ct"], r["has"], r["set"]) == \
            (ins, rm, rmn, t.index("a") if "a" in t else None, t.count("a"), "q" in t, st)


def test_map_functions(spark):
    schema = "i int, e array<struct<key:string,value:string>>"
    rows = [(1, [("a", "1"), ("b", None), ("a", "3")]), (2, []), (3, [("c", "x")])]
    df = spark.createDataFrame(rows, schema).withColumn("m", M.map_build("e"))
    got = {r["i"]: r for r in df.select("i", "m", M.map_update("m", {"b": "9", "z": "0"}).alias("u"),
                                        *[c.alias(n) for c, n in zip(M.map_pop("m", "a"), ("pv", "pr"))]).collect()}
    assert got[1]["m"] == {"a": "3", "b": None}
    assert got[1]["u"] == {"a": "3", "b": "9", "z": "0"}
    assert got[1]["pv"] == "3" and got[1]["pr"] == {"b": None}
    assert got[2]["m"] == {} and got[2]["pv"] is None


def test_word_counts_fixture(spark):
    # made-up noisy text
    text = "The cat, the CAT! and... the dog? Dog; dog: is for fish-fish (fish) are of"
    df = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    counts = {r["word"]: r["n"] for r in TX.word_counts(TX.tokenize(df, "text")).collect()}
    assert counts["the"] == 3 and counts["cat"] == 2 and counts["dog"] == 3 and counts["fish"] == 3
    top = [(r["word"], r["n"], r["rank"]) for r in TX.top_words(df, "text", 3).orderBy("rank").collect()]
    assert top == [("dog", 3, 1), ("fish", 3, 2), ("cat", 2, 3)]


def test_missing_value_rules(spark):
    rows = [(1, "a", 1.5, 30), (2, None, float("nan"), None), (None, None, None, None), (4, "", 2.0, 45)]
    df = spark.createDataFrame(rows, "id long, s string, h double, age long")
    assert nul.drop_null_any(df).count() == 2
    assert nul.drop_null_all(df).count() == 3
    assert nul.drop_null_thresh(df, 3).count() == 2
    filled = {r["id"]: r for r in nul.impute_mean(df, ["h", "age"]).collect()}
    assert filled[2]["h"] == 1.75 and filled[2]["age"] == 37  # 37.5 truncated
    counts = {r[0]: r[1] for r in nul.null_counts(df).collect()}
    assert counts == {"id": 1, "s": 2, "h": 2, "age": 2}
    assert nul.filter_present(df, "s").count() == 1


def test_stats_profiles(spark):
    df = spark.createDataFrame([(1.0, 2.0, "a"), (2.0, 4.0, "a"), (3.0, 6.5, None), (None, 1.0, "b"),
                                (float("nan"), 3.0, "b")], "x double, y double, c string")
    r = agg.column_stats(df, "x").first()
    assert (r["n"], r["min_value"], r["max_value"], r["mean_value"], r["sum_value"]) == (3, 1.0, 3.0, 2.0, 6.0)
    q = {r["column_name"]: r for r in agg.describe_quartiles(df, ["x", "y"]).collect()}
    assert (q["x"]["q25"], q["x"]["q50"], q["x"]["q75"]) == (1.5, 2.0, 2.5)
    assert q["y"]["q50"] == 3.0 and q["y"]["q25"] == 2.0
    card = {r[0]: r[1] for r in agg.category_cardinality(df, ["c"]).collect()}
    assert card == {"c": 3}
    ct = {r[0]: r for r in agg.crosstab(df, "c", "c", ["a", "b", None]).collect()}
    assert ct["null"]["null"] == 1 and ct["a"]["a"] == 2 and ct["a"]["b"] == 0


def test_roc_small_case(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.8), (0, 0.1), (1, None)], "label int, score double")
    pts = [(r["step"], r["fpr"], r["tpr"]) for r in roc_curve(df).orderBy("step").collect()]
    assert pts == [(0, 0.0, 0.0), (1, 0.0, 1 / 3), (2, 0.5, 2 / 3), (3, 1.0, 2 / 3)]
    auc = roc_auc(df).first()
    # steps give 0.5 * (1/3 + 2/3) / 2 + 0.5 * 2/3 = 0.5833..., then the unscored row closes to (1, 1)
    assert abs(auc["auc"] - (0.25 + 1 / 3)) < 1e-12 and auc["n_pos"] == 3 and auc["n_neg"] == 2


def test_vectors_and_matrices(spark):
    df = spark.createDataFrame([([1, 2, 3], [4, 5, 6]), ([1, None], [1, 1]), ([1], [1, 2])], "a array<long>, b array<long>")
    assert [r[0] for r in df.select(vec_dot("a", "b")).collect()] == [32, None, None]
    m = spark.createDataFrame([(0, 0, list(range(7, 14))), (0, 1, list(range(17, 24)))],
                              "matrix_id long, row_idx int, vals array<long>")
    red = {(r["axis"], r["idx"]): r for r in MX.matrix_reduce(m).collect()}
    assert red[("all", None)]["total"] == 210 and red[("all", None)]["mean"] == 15.0
    assert abs(red[("all", None)]["var_pop"] - 29.0) < 1e-9
    assert red[("row", 0)]["total"] == 70 and red[("row", 1)]["total"] == 140
    assert red[("row", 0)]["std_pop"] == 2.0 and red[("row", 1)]["std_pop"] == 2.0
    eye = MX.matrix_constant(spark, 3, 3, identity=True)
    assert sorted(r["vals"] for r in eye.collect()) == [[0.0, 0.0, 1.0], [0.0, 1.0, 0.0], [1.0, 0.0, 0.0]]
    sym = MX.matrix_symmetric(eye.select("matrix_id", "row_idx", F.col("vals").cast("array<long>").alias("vals")))
    assert sym.first()["symmetric"] is True
    shifted = MX.matrix_broadcast(m, [7.0] * 7, "-").orderBy("row_idx").collect()
    assert shifted[0]["vals"] == [float(x) for x in range(0, 7)]
    pts = linspace_table(spark, 0.0, 1.0, 5).orderBy("id").collect()
    assert [r["x"] for r in pts] == [0.0, 0.25, 0.5, 0.75, 1.0]


def test_stack_with_offsets_and_clean_table(spark):
    a = spark.createDataFrame([(0, "x"), (1, "y")], "row_id long, v string")
    b = spark.createDataFrame([(0, "z")], "row_id long, v string")
    assert sorted(r["row_id"] for r in rel.stack_rows_with_ids(a, b).collect()) == [0, 1, 2]
    # made-up listing rows with NaN in a number and a text column
    houses = spark.createDataFrame([("h1", 100.0, 3, "3+1"), ("h2", float("nan"), 4, "2+1"), ("h3", 80.0, 5, "1+1"),
                                    ("h4", 90.0, None, "4+1")], "name string, size double, price long, rooms string")
    out = rel.clean_table(houses, drop=["rooms"], rename={"name": "house"}, assign={"floor": "price + 1"})
    assert sorted((r["house"], r["floor"]) for r in out.collect()) == [("h1", 4), ("h3", 6)]


def test_salted_join_equals_plain_join(spark):
    from tablekit.operators.skew import skew_safe_join
    rnd = random.Random(3)
    # one id holds about a third of the rows; some ids have no match, some rows repeat
    big = [(0 if rnd.random() < 0.33 else rnd.randint(1, 60), float(i)) for i in range(2000)]
    big += big[:50] + [(None, 1.0)]
    small = [(k, f"name{k}") for k in range(0, 50)] + [(None, "nobody")]
    b = spark.createDataFrame(big, "id long, price double")
    s = spark.createDataFrame(small, "id long, name string")
    for threshold in ("-1", "10MB"):  # the salted path, then the broadcast path
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            for how in ("inner", "left"):
                got = skew_safe_join(b, s, ["id"], how, share=0.05, salts=7)
                want = b.join(s, ["id"], how)
                assert got.count() == want.count()
                assert got.exceptAll(want.select(*got.columns)).count() == 0
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_arrow_export_refuses_large_tables(spark):
    from tablekit.sources.arrow import TooManyRows, arrow_export
    df = spark.range(0, 100)
    with pytest.raises(TooManyRows):
        arrow_export(df, 99)
    assert len(arrow_export(df, 100)) == 100


def test_merge_load_is_idempotent(spark, odd_dir, tmp_path):
    from tablekit.sources.tables import read_table
    from tablekit.streaming.merge import load_purchase_lines
    lines = read_table(spark, odd_dir, "purchase_lines")
    target = str(tmp_path / "target")
    first = lines.where(F.col("line_id") % 2 == 0)
    load_purchase_lines(spark, first, target)
    load_purchase_lines(spark, first, target)
    out = load_purchase_lines(spark, lines, target)
    out = load_purchase_lines(spark, lines, target)
    want = lines.distinct().withColumn("bought_month", F.trunc(F.col("bought_at").cast("date"), "month"))
    assert out.count() == out.select("line_id").distinct().count() == want.count()
    assert out.exceptAll(want.select(*out.columns)).count() == 0
    assert any(p.name.startswith("bought_month=") for p in (tmp_path / "target").iterdir())


def test_whitespace_split_with_maxsplit(spark):
    # made-up texts with mixed whitespace
    texts = ["  a  b\tc  ", "one", "", "   ", "x y", "a b c d e"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for k in (0, 1, 2, 4):
        got = [r[0] for r in df.select(S.str_split("s", None, k)).collect()]
        assert got == [t.split(None, k) for t in texts], k


def test_label_encoding_and_stop_word_table(spark):
    df = spark.createDataFrame([("M",), ("F",), ("m",), (None,), ("X",)], "g string")
    small = [r[0] for r in rel.encode_labels(df, ["g"], {"M": 0, "F": 1}, suffix="_code").select("g_code").collect()]
    big_map = {f"k{i}": i for i in range(300)}
    big_map.update({"M": 0, "F": 1})
    big = {r["g"]: r["g_code"] for r in rel.encode_labels(df, ["g"], big_map, suffix="_code").collect()}
    assert small == [0, 1, None, None, None]
    assert big == {"M": 0, "F": 1, "m": None, None: None, "X": None}
    words = spark.createDataFrame([("the",), ("is",)], "w string")
    toks = spark.createDataFrame([("the",), ("cat",), ("is",), ("cat",)], "word string")
    assert sorted(r[0] for r in TX.remove_stopwords(toks, "word", words).collect()) == ["cat", "cat"]


def test_matrix_slice(spark):
    m = spark.createDataFrame([(1, i, [i * 10 + j for j in range(5)]) for i in range(6)] + [(2, 0, [1, 2])],
                              "matrix_id long, row_idx int, vals array<long>")
    got = {(r["matrix_id"], r["row_idx"]): r["block"] for r in MX.matrix_slice(m, -2, None, -3, -1).collect()}
    assert got == {(1, 4): [42, 43], (1, 5): [52, 53], (2, 0): [1, 2][-3:-1]}
    cell = MX.matrix_slice(m, 2, 3, 1, 2).where("matrix_id = 1").collect()
    assert [(r["row_idx"], r["block"]) for r in cell] == [(2, [21])]


def test_vector_arithmetic_shapes(spark):
    from tablekit.functions.vectors import vec_arith, vec_cast, vec_math
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [10.0, 20.0, 30.0], [2.0])], "a array<double>, b array<double>, c array<double>")
    r = df.select(vec_arith("a", "+", F.col("b")).alias("s"), vec_arith("a", "*", F.col("c")).alias("m"),
                  vec_arith("a", "*", 3).alias("k"), vec_math("a", "log").alias("l"),
                  vec_cast("a", "int").alias("i")).first()
    assert r["s"] == [11.0, 22.0, 33.0] and r["m"] == [2.0, 4.0, 6.0] and r["k"] == [3.0, 6.0, 9.0]
    assert r["l"][0] == 0.0 and r["i"] == [1, 2, 3]
    bad = spark.createDataFrame([([1.0, 2.0], [1.0, 2.0, 3.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception):
        bad.select(vec_arith("a", "+", F.col("b"))).collect()


def test_sources_and_small_operators(spark, tmp_path):
    from tablekit.sources.csv import csv_scan_numeric, csv_sink
    from tablekit.sources.generate import random_columns, range_table
    from tablekit.sources.tables import table_inferred
    from tablekit.sources.arrow import materialize
    t = table_inferred(spark, {"a": [1, 2, None], "b": [float("nan"), 2.5, 1.0]})
    assert [tuple(r) for r in t.orderBy(F.col("a").asc_nulls_last()).collect()] == [(1, None), (2, 2.5), (None, 1.0)]
    assert [r[0] for r in table_inferred(spark, ["x y", "z"]).collect()] == ["x y", "z"]
    # a made-up numeric text file with a bad cell and an empty cell
    path = tmp_path / "nums"
    path.mkdir()
    (path / "part.csv").write_text("1,0,1.5,2\n1,1,x,\n2,0,7\n")
    loose = {(r[0], r[1]): r[2] for r in csv_scan_numeric(spark, str(path), key_columns=("m", "i"), strict=False).collect()}
    assert loose == {(1, 0): [1.5, 2.0], (1, 1): [None, None], (2, 0): [7.0]}
    filled = csv_scan_numeric(spark, str(path), key_columns=("m", "i"), strict=False, fill=0.0).collect()
    assert sorted(tuple(r[2]) for r in filled)[0] == (0.0, 0.0)
    with pytest.raises(Exception):
        csv_scan_numeric(spark, str(path), key_columns=("m", "i"), strict=True).collect()
    out = str(tmp_path / "out")
    csv_sink(t.fillna(0), out)
    assert spark.read.option("header", True).csv(out).count() == 3
    gen = random_columns(range_table(spark, 0, 2000), [{"name": "u", "kind": "uniform", "seed": 1},
                                                       {"name": "z", "kind": "normal", "seed": 2},
                                                       {"name": "k", "kind": "int", "seed": 3, "low": 5, "high": 15}])
    st = gen.agg(F.min("u"), F.max("u"), F.avg("z"), F.min("k"), F.max("k")).first()
    assert 0 <= st[0] and st[1] < 1 and abs(st[2]) < 0.15 and st[3] >= 5 and st[4] <= 14
    with materialize(gen) as cached:
        assert cached.is_cached and cached.count() == 2000
    assert not gen.is_cached


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, "b", None)], "id long, s string, x double")
    assert rel.select_by_type(df, "numeric").columns == ["id", "x"]
    assert rel.select_by_type(df, "string").columns == ["s"]
    assert rel.rename_columns(df, suffix="_1").columns == ["id_1", "s_1", "x_1"]
    assert rel.rename_columns(df, names=["p", "q", "r"]).columns == ["p", "q", "r"]
    with pytest.raises(ValueError):
        rel.rename_columns(df, {"nope": "x"})
    got = rel.derive_columns(df, {"y": "x * 2", "z": F.col("id") + 1}).orderBy("id").collect()
    assert (got[0]["y"], got[0]["z"], got[1]["y"]) == (4.0, 2, None)
    assert [r["id"] for r in rel.head_rows(df, 1, [F.col("id").desc()]).collect()] == [2]
    values = spark.createDataFrame([(1, "first"), (2, "second")], "pos long, label string")
    att = rel.attach_by_position(df, ["id"], values).orderBy("id").collect()
    assert [r["label"] for r in att] == ["first", "second"]
    with pytest.raises(ValueError):
        rel.attach_by_position(df, ["id"], values.limit(1))
    arr = spark.createDataFrame([([1, 2, 3, 4],)], "a array<long>")
    u = arr.select(A.arr_unpack("a", head=1, tail=1).alias("u")).first()["u"]
    assert (u["h0"], u["rest"], u["t0"]) == (1, [2, 3], 4)
    rec = spark.createDataFrame([((1, "x"),)], "r struct<a:int,b:string>")
    assert A.record_fields(rec, "r").columns == ["a", "b"]
    assert A.record_fields(rec, "r", as_array=True).first()["r"] == ["1", "x"]
    m = spark.range(1).select(M.map_from_pairs(["k", "k", "j"], ["1", "2", "3"]).alias("m")).first()["m"]
    assert m == {"k": "2", "j": "3"}


def test_sequence_number_splits_a_hot_order_value(spark):
    rnd = random.Random(11)
    # a third of the rows share one timestamp-like value; ids break the ties
    rows = [(i, 500 if rnd.random() < 0.34 else rnd.randint(0, 1000), "g" if i % 3 else "h") for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, t long, g string").repartition(5)
    got = {r["id"]: r["n"] for r in W.sequence_number(df, ["t", "id"], name="n", n_ranges=12).collect()}
    want = {r[0]: k for k, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), 1)}
    assert got == want
    got = {r["id"]: r["n"] for r in W.sequence_number(df, ["t", "id"], ["g"], name="n", n_ranges=12).collect()}
    want = {}
    for key in ("g", "h"):
        for k, r in enumerate(sorted([r for r in rows if r[2] == key], key=lambda r: (r[1], r[0])), 1):
            want[r[0]] = k
    assert got == want
    ranged = W.with_range(df, ["t", "id"], W.order_splits(df, ["t", "id"], 12, 4000), 12)
    assert ranged.where("t = 500").select(W._BUCKET).distinct().count() > 4


ORDER_KEYS = {  # each with a tie-breaker where values repeat; made up
    "string": lambda r: r.choice(["", "Z", "a", "ab", "é", "\U0001f600", "b" * 40]) + str(r.randrange(400)),
    "decimal(38,9)": lambda r: decimal.Decimal(r.randrange(-10**30, 10**30)) / 10**9,
    "timestamp": lambda r: dt.datetime(2024, 1, 1) + dt.timedelta(microseconds=r.randrange(10**12)),
    "date": lambda r: dt.date(2000, 1, 1) + dt.timedelta(days=r.randrange(500)),
    "double": lambda r: r.choice([float("inf"), -1e300, 0.5, float(r.randrange(9))]),
    "binary": lambda r: bytes(r.choices(range(256), k=2)),
    "boolean": lambda r: r.random() < 0.5,
    "struct<a:string,b:int>": lambda r: (r.choice("xyz"), r.randrange(50)),
}


@pytest.mark.parametrize("kind", ORDER_KEYS)
def test_rows_are_numbered_by_keys_of_any_type(spark, kind):
    draw = random.Random(3)
    rows = [(i, None if draw.random() < 0.05 else ORDER_KEYS[kind](draw), draw.choice("pq")) for i in range(3000)]
    df = spark.createDataFrame(rows, f"id long, k {kind}, g string").repartition(4)
    got = W.running_counts(df, [("all", []), ("own", ["g"])], ["k", "id"], n_ranges=9)
    globally, in_group = Window.orderBy("k", "id"), Window.partitionBy("g").orderBy("k", "id")
    off = got.withColumn("a", F.row_number().over(globally)).withColumn("b", F.row_number().over(in_group))
    assert off.where("a <> all or b <> own").count() == 0 and got.count() == 3000
    sizes = W.with_range(df, ["k", "id"], W.order_splits(df, ["k", "id"], 9, 3000), 9).groupBy(W._BUCKET).count().collect()
    assert max(r["count"] for r in sizes) <= 2 * 3000 / 9


def test_tables_are_paired_by_text_order(spark):
    left = spark.createDataFrame([("pear", 1), ("Apple", 2), (None, 3), ("apple", 4)], "name string, x int")
    right = spark.createDataFrame([(b, v) for b, v in ((b"b", 10), (b"a", 20), (b"c", 30))], "code binary, y int")
    pairs = rel.positional_join(left, right, ["name"], ["code"]).collect()
    assert sorted((r["x"], r["y"]) for r in pairs) == [(2, 10), (3, 20), (4, 30)]
    values = spark.createDataFrame([(i, i * 100) for i in range(1, 5)], "pos long, v int")
    assert {(r["x"], r["v"]) for r in rel.attach_by_position(left, ["name"], values).collect()} == {(3, 100), (2, 200), (4, 300), (1, 400)}


def test_characters_are_code_points(spark):
    # made-up strings with characters outside the basic plane
    words = ["a\U0001F600b", "\U0001F600", "", "çİ\n"]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = [tuple(r) for r in df.select(S.str_chars("s"), S.str_length("s"), S.str_slice("s", None, None, -1),
                                       S.str_slice("s", None, None, 2), S.str_char_at("s", 1)).collect()]
    assert got == [(list(w), len(w), w[::-1], w[::2], w[1] if len(w) > 1 else None) for w in words]


def test_salted_join_with_map_columns(spark):
    from tablekit.operators.skew import salted_join
    big = spark.createDataFrame([(0, {"a": "1"}), (0, {"b": "2"}), (1, {})], "id long, m map<string,string>")
    small = spark.createDataFrame([(0, "x"), (1, "y")], "id long, v string")
    got = salted_join(big, small, ["id"], [(0,)], salts=4)
    assert sorted((r["id"], r["v"]) for r in got.collect()) == [(0, "x"), (0, "x"), (1, "y")]


@pytest.mark.parametrize("sketch_size", [8, 200, 8192, None])
def test_exact_quantiles(spark, sketch_size, monkeypatch):
    if sketch_size is None:  # brackets that miss their ranks cost a pass more, not the result
        monkeypatch.setattr(agg, "_brackets", lambda df, cols, *_: ({"x": 700, "y": 700, "z": 100}, {c: [(1.0, 2.0)] for c in cols}))
    rnd = random.Random(5)
    # a hot value fills a third of x; y is spread out; z is mostly missing
    rows = [(7.0 if rnd.random() < 0.33 else rnd.random() * 100, rnd.gauss(0, 1), None if i % 7 else float(i))
            for i in range(700)]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    got = {r["column_name"]: r for r in agg.exact_quantiles(df, ["x", "y", "z"], [0.1, 0.5, 0.9],
                                                            sketch_size=sketch_size or 8192).collect()}

    def q(vals, p):
        vals = sorted(vals)
        pos = p * (len(vals) - 1)
        lo = math.floor(pos)
        return vals[lo] + (pos - lo) * (vals[min(lo + 1, len(vals) - 1)] - vals[lo])
    for k, c in enumerate("xyz"):
        vals = [r[k] for r in rows if r[k] is not None]
        assert got[c]["n"] == len(vals)
        for i, p in enumerate((0.1, 0.5, 0.9)):
            assert abs(got[c][f"q{i}"] - q(vals, p)) < 1e-9, (c, p)


def test_salted_join_collapsing_copies(spark):
    from tablekit.operators.skew import skew_safe_join
    # a third of the rows are copies of one row of a hot id
    big = [(0, 1.0)] * 400 + [(i % 30, float(i)) for i in range(800)]
    b = spark.createDataFrame(big, "id long, price double")
    s = spark.createDataFrame([(k, f"n{k}") for k in range(20)], "id long, name string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for how in ("inner", "left"):
            got = skew_safe_join(b, s, ["id"], how, salts=5, collapse_copies=True)
            want = b.join(s, ["id"], how)
            assert got.columns == want.columns
            assert got.count() == want.count()
            assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
