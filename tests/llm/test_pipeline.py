"""The whole pipeline over stored tables."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

import corpus_pipeline
from tablekit.sources.tables import table_path


def test_stages_keep_columns_and_only_drop_or_repeat(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(table_path(folder, "documents"))
        before = docs.count()
        for name, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, folder).persist()
            assert after.columns == docs.columns, name
            assert 0.5 * before < after.count() and after.join(docs, "doc_id", "left_anti").count() == 0
            docs, before = after, after.count()
        tokens = corpus_pipeline.to_tokens(spark, docs, folder)
        assert tokens.count() == before


def test_one_row_of_each_group_stays(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(50))
    rows = [(None, text("a")), (None, text("b")), (None, text("c")), (1, text("c")), (1, text("c")), (2, text("c")),
            (3, text("d")), (3, text("e")), (None, text("f")), (None, text("f"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "7 as _row", "8 as key", "9 as number")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text[0], r.doc_id) for r in kept.collect()) == [
        ("a", None), ("b", None), ("c", 1), ("d", 3), ("e", 3), ("f", None)]


def test_columns_of_any_name_and_empty_tables(spark, small_dir):
    names = ["_row", "_low", "_lang", "target", "last", "copies", "copy", "row", "number", "keep", "surprise", "size", "rank"]
    docs = spark.read.parquet(table_path(small_dir, "documents"))
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names])
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, rows, small_dir)
            assert after.columns == docs.columns, name
            changed = [F.col(n) != F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names]
            assert after.where(reduce(Column.__or__, changed)).count() == 0, name
            assert (after.count() == 0) == (rows is not docs)
    assert corpus_pipeline.to_tokens(spark, docs.limit(0), small_dir).count() == 0
