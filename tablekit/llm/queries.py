"""The corpus jobs over the stored tables: each applies one operator with its
production parameters to a whole table and derives a compact result."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import delete_at_exit, scratch_path
from ..sources.tables import table_path
from . import collocations, contamination, embeddings, lm, mixing, quality, repeats, simhash, tokens, toxicity, whitening


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group: three-word
    shingles, three differing bits."""
    groups = simhash.near_duplicate_groups(_read(spark, base_dir, "documents"), n_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie inside ten consecutive benchmark
    words, and a digest of the items they come from."""
    found = contamination.benchmark_hits(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def _ids_crc32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ids, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_pylist()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents encoded to token files, and each document's place, length
    and checksum as read back from them."""
    path = scratch_path(spark, "token-files")
    tokens.write_token_files(_read(spark, base_dir, "documents"), path, tokens.default_tokenizer())
    delete_at_exit(spark, path)
    return tokens.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        _ids_crc32, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def source_weights(docs: DataFrame, cycle: tuple = (5, 2, 1)) -> DataFrame:
    """Weights dealt to the sources of ``docs`` in turn, by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return docs.select("source").distinct().withColumn("weight", F.get(weights, place % len(cycle)))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, as large as
    the corpus, with weights 5, 2 and 1 in turn and three copies at most."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text", "source")
    mix = mixing.add_copies(docs, mixing.plan_mix(docs, source_weights(docs), share=1.0, cap=3.0))
    size = mixing.word_count(F.col("text"))
    return mix.withColumn("size", size).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's links and group among those with its label, at a cosine of 0.93."""
    found = embeddings.near_duplicate_vectors(_read(spark, base_dir, "embeddings"), threshold=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def held_out_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document scored by a language model that learned from six of seven,
    chosen by a checksum of their ids."""
    docs = _read(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = lm.train(docs.where(~held_out))
    return lm.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The surprise of every document and whether it reads like the trusted ones."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    trusted = _read(spark, base_dir, "labels").where("quality = 1")
    return quality.add_quality(docs, quality.fit(docs, trusted)).drop("text")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses to strings of 400 bytes that also start elsewhere,
    and a digest of what it keeps."""
    found = repeats.remove_repeats(_read(spark, base_dir, "documents"), length=400)
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's eight leading whitened components, one row each. The
    exact deviation is NULL where it does not fit 64 bits."""
    vectors = _read(spark, base_dir, "embeddings").select(
        "vec_id", whitening.fixed_point(F.col("embedding"), scale=1024, offset=100_000).alias("vector"))
    found = whitening.whiten(vectors, n_components=8)
    return found.select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.expr("try_cast(deviation as bigint)").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", F.col("place")).alias("explained"), "identity_error")


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    found = collocations.find_phrases(_read(spark, base_dir, "documents"), max_words=4, min_count=30, absorbed=80)
    return collocations.best_phrases(found, 2000).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of four in five, chosen
    by a checksum of their ids."""
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _read(spark, base_dir, "labels").where(~held_out()))
    return toxicity.add_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
