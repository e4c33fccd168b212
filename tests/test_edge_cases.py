"""Inputs that the stored tables happen not to hold; all rows are made up."""

from __future__ import annotations

import datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tablekit.functions.json import json_field
from tablekit.operators import aggregates, classify, matrices, metrics, relational
from tablekit.operators.windows import _BUCKET, order_splits, range_boundaries, with_range, _with_range
from tablekit.plans import models, reports, segments
from tablekit.plans.files import enrich_price_file


def test_ranges_stay_even_with_many_of_them(spark):
    ids = spark.range(1_000_000)
    cuts = range_boundaries(ids, "id", 400)
    largest = _with_range(ids, "id", cuts).groupBy(_BUCKET).count().agg(F.max("count")).first()[0]
    assert len(cuts) == 399 and largest <= 2 * 1_000_000 / 400
    ranged = with_range(ids, ["id"], order_splits(ids, ["id"], 400, 1_000_000), 400)
    assert ranged.groupBy(_BUCKET).count().agg(F.max("count")).first()[0] <= 2 * 1_000_000 / 400


def test_csv_gives_every_text_back(spark, tmp_path):
    texts = [" lead", "trail ", "", None, 'a "quote"', "back\\slash\\", "a,b", "two\nlines", '\\"', "\t"]
    rows = [(i, t, None, "x", datetime.date(2020, 1, 1), 1.5) for i, t in enumerate(texts)]
    accounts = spark.createDataFrame(rows, "id bigint, account_name string, region_code string, status string, "
                                           "opened_on date, credit_limit double")
    spark.range(len(texts)).selectExpr("id", "1.0D as price").write.option("header", True).csv(str(tmp_path / "prices"))
    out = enrich_price_file(spark, str(tmp_path / "prices"), accounts, str(tmp_path / "out"))
    assert [r.account_name for r in out.orderBy("id").collect()] == texts


def test_json_amounts(spark):
    docs = {'{"price": {"amount": 5}} tail': "", '{"price": {"tax": {"rate": 1.0}, "amount": 590.90}}': "590.90",
            '{"price": {"note": "a } b", "amount": 1.10}}': "1.10", '{"price": {"amount": 7.00, "x": {}}}': "7.00",
            '{"price": {"note": "\\"amount\\": 3", "amount": 4.0}}': "4.0", '[1]': "", '{"price": {"amount": 2}}, {}': ""}
    table = spark.createDataFrame([(d,) for d in docs], "data string")
    assert {r[0]: r[1] for r in table.select("data", json_field("data")).collect()} == docs


def test_level_that_training_never_saw(spark, tmp_path):
    rows = [(i, float(i % 7), "AB"[i % 3 == 0], int(i % 7 + i % 3 > 4)) for i in range(300)]
    train = spark.createDataFrame(rows, "id int, x double, c string, y int")
    path = classify.save_model(classify.logistic_fit(train, "y ~ x + c"), spark, str(tmp_path / "model"))
    asked = spark.createDataFrame([(1, 2.0, "new"), (2, 2.0, "B"), (3, 2.0, "A")], "id int, x double, c string")
    got = {r.id: r for r in classify.logistic_score(PipelineModel.load(path), asked, keep=("id", "c")).collect()}
    assert got[1].probability == got[2].probability != got[3].probability and got[1].c == "new"


def test_roc_starts_at_the_origin(spark):
    scored = spark.createDataFrame([(1, 0.5), (1, 0.7)], "label int, score double")
    assert metrics.roc_curve(scored).where("step = 0").first()[1:] == (None, 0.0, 0.0)


def test_empty_and_infinite(spark):
    empty = spark.createDataFrame([], "a string, b string")
    assert sorted(map(tuple, aggregates.category_cardinality(empty).collect())) == [("a", 0), ("b", 0)]
    table = spark.createDataFrame([(float("inf"),), (1.0,), (float("inf"),)], "x double")
    assert aggregates.exact_quantiles(table, ["x"], [0.0, 1.0]).select("q0", "q1").first()[:] == (1.0, float("inf"))


def test_binarize_and_encode(spark):
    table = spark.createDataFrame([("41d",), ("50F",), (" 41.5 ",), ("4e2",), ("x",), (None,)], "t string")
    assert [r.t for r in relational.binarize_columns(table, 40, ["t"]).collect()] == [0, 0, 1, 1, 0, 0]
    for size in (3, 1000):
        codes = {f"k{i}": i for i in range(size)}
        out = relational.encode_labels(spark.createDataFrame([("k1", "z")], "g string, z string"), ["g"], codes)
        assert out.dtypes == [("g", "int"), ("z", "string")] and out.first()[:] == (1, "z")


def test_join_keeps_columns_of_the_same_name(spark):
    left, right = spark.createDataFrame([(1, "a")], "g int, z string"), spark.createDataFrame([(1, "b")], "g int, z string")
    assert relational.using_join(left, right, ["g"]).select("g", "z", "z_right").first()[:] == (1, "a", "b")


def test_unequal_matrices_cannot_stand_side_by_side(spark):
    rows = spark.createDataFrame([(1, 0, [1]), (1, 1, [2])], "matrix_id bigint, row_idx int, vals array<bigint>")
    assert matrices.matrix_hstack(rows, rows).count() == 2
    with pytest.raises(Exception, match="without a partner"):
        matrices.matrix_hstack(rows, rows.where("row_idx = 0")).collect()


def test_message_report(spark, tmp_path):
    docs = ['{"status": {"label": "ok"}, "price": {"currency": "EUR", "amount": 5}}', '{"price": {"amount": "12.50"}}',
            '{"price": {"currency": 7, "amount": 1.5}}', '{"price": {"amount": "1e3"}}', '{"price": {"amount": null}}', '{"price": {',
            '""price"": 1', None, '{"price": {"amount": true}}']
    spark.createDataFrame(list(enumerate(docs)) * 2, "msg_id int, data string").write.parquet(str(tmp_path / "status_messages.parquet"))
    got = {tuple(r) for r in reports.message_amount_report(spark, str(tmp_path)).collect()}
    assert got == {("EUR", "ok", 1, 5.0), (None, None, 2, 14.0)}


def test_saved_model_scores_again(spark, small_dir, tmp_path):
    first = reports.saved_model_batch_scores(spark, small_dir, str(tmp_path / "model"))
    rows = spark.read.parquet(f"{small_dir}/observations.parquet")
    again = classify.logistic_score(PipelineModel.load(str(tmp_path / "model")), rows.dropna(subset=classify.formula_columns(models.FORMULA)[1:]), keep=("obs_id",))
    assert first.count() == rows.count()
    assert first.where("probability is not null").exceptAll(again).count() == 0 == again.exceptAll(first).count()


def test_visit_statistics(spark, small_dir):
    visits = segments.simulated_visits(spark, small_dir).toPandas()
    assert abs(visits["minutes_off"].mean()) < 0.15 and (visits["parcel"] == "heavy").mean() < 0.35
    got = segments.synthetic_join_band_stats(spark, small_dir).toPandas()
    for (pace, parcel), group in visits.groupby(["pace", "parcel"]):
        rows = got[(got.pace == pace) & (got.parcel == parcel)].sort_values("place")
        best = group.sort_values(["minutes_off", "id"], ascending=[False, True])["id"].head(2)
        assert rows["id"].tolist() == best.tolist() and set(rows["n"]) == {len(group)}
        assert rows["mean_off"].iloc[0] == pytest.approx(group["minutes_off"].mean())


def test_small_helpers(spark):
    table = spark.createDataFrame([(2, "b", 1.005), (1, "a", None)], "i int, s string, x double")
    assert relational.drop_columns(relational.sort_rows(relational.filter_expr(table, "i > 0"), ["i"]), ["x"]).first()[:] == (1, "a")
    assert aggregates.row_count(relational.stack_rows(table, relational.select_columns(table, ["x", "s", "i"]))).first()[0] == 4


def test_messages_that_only_look_readable(spark, tmp_path):
    body = '{"price": {"amount": %s, "currency": "EUR"}, "status": {"label": "ok"}}'
    texts = [(1, body % 2), (2, body % 3 + " tail"), (3, body % '"5\\n"'), (4, body % '"7.5"'), (5, body % 1), (5, body % 1 + " "), (6, None)]
    rows = [(i, datetime.datetime(2024, 1, 1), t) for i, t in texts]
    spark.createDataFrame(rows, "msg_id long, received_at timestamp_ntz, data string").write.parquet(str(tmp_path / "status_messages.parquet"))
    found = reports.message_amount_report(spark, str(tmp_path)).collect()
    assert [(r["currency"], r["status"], r["n_messages"], r["amount_sum"]) for r in found] == [("EUR", "ok", 3, 10.5)]
