"""From raw documents to training tokens, in five stages.

Every stage reads what the one before it kept, and its result is stored as
Parquet. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import contamination, mixing, quality, queries, simhash, tokens
from tablekit.session import delete_at_exit, materialize_shared, scratch_path, store_steps
from tablekit.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not read like the ones labelled as good. NULL and
    empty texts stay, repeated rows are judged alike, and without labels all stay."""
    trusted = spark.read.parquet(table_path(sf_dir, "labels")).where("quality = 1").select("doc_id")
    rows = docs.select("text", "lang", F.struct("*").alias("row"))
    return quality.add_quality(rows, quality.fit(docs, trusted)).where("keep").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose fingerprints are linked, keep one row: that with the
    smallest id, any one of several with that id, and one without an id only if
    all are. NULL and empty texts are linked with each other."""
    rows = materialize_shared(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered-documents")
    key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "number")
    groups = simhash.near_duplicate_groups(rows.select(key.alias("key"), "row.text"), id_col="key", n_words=3, max_bits=3)
    first = materialize_shared(groups.where("key.number = component_id.number").select("key.number"), "kept-rows")
    # never by broadcast, which would suit small corpora only
    return rows.join(first.hint("shuffle_merge"), "number", "left_semi").select("row.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.
    NULL texts stay; repeated rows stay or go together."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return contamination.drop_contaminated(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the target weights of its source ask for.
    NULL is a source; rows equal in id and text are taken equally often."""
    return mixing.take_copies(docs, queries.source_weights(docs))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return their rows, one for each document, in
    order of their ids. A NULL text holds the end id alone; no document gives no rows."""
    path = scratch_path(spark, "training-tokens")
    tokens.write_token_files(docs, path, tokens.default_tokenizer())
    delete_at_exit(spark, path)
    return tokens.read_token_files(spark, path)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``. What a stage read and stored goes once its result is written."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return store_steps(docs, [(name.replace(" ", "-"), lambda docs, stage=stage: stage(spark, docs, sf_dir))
                              for name, stage in STAGES])
