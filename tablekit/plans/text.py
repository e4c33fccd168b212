"""Word counts and string work on ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import strings as S
from ..operators import text as TX
from ..sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent words after cleaning and stop-word removal."""
    return TX.top_words(_lines(spark, base_dir), "text", 5)


_TOKENS_SQL = """
SELECT unnest(string_split(regexp_replace(lower(text), '[!-/:-@\\[-`{-~]', ' ', 'g'), ' ')) AS word
FROM text_lines WHERE text IS NOT NULL
"""

WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({_TOKENS_SQL}) WHERE word <> '' GROUP BY word"

TOP_WORDS_SQL = f"""
SELECT word, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM (
    SELECT word, count(*) AS n FROM ({_TOKENS_SQL})
    WHERE word <> '' AND word NOT IN ('is', 'and', 'are', 'of', 'for', 'the') GROUP BY word))
WHERE rank <= 5
"""

WORD_INITIAL_GROUPS_SQL = f"""
SELECT substr(word, 1, 1) AS initial, word, count(*) AS n FROM ({_TOKENS_SQL})
WHERE word <> '' AND word NOT IN ('is', 'and', 'are', 'of', 'for', 'the') GROUP BY word
"""


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every normalized token, stop words included."""
    return TX.word_counts(TX.tokenize(_lines(spark, base_dir), "text"))


def word_initial_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned word with its first character and its count."""
    return TX.words_by_initial(_lines(spark, base_dir), "text")


def string_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length, containment, prefix, suffix, first position and counts of
    fixed substrings in each line."""
    t = F.col("text")
    return _lines(spark, base_dir).select(
        "line_id", S.str_length(t).alias("n_chars"), S.str_contains(t, "the").alias("has_the"),
        S.str_starts_with(t, "the").alias("starts_the"), S.str_ends_with(t, ".").alias("ends_dot"),
        S.str_find(t, "and").alias("pos_and"), S.str_count(t, "is").alias("n_is"),
        S.str_count(t, "is", 0, 100).alias("n_is_head"))


def whitespace_strip_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strip outer whitespace; split on whitespace runs and on ', ' (at most 3 parts)."""
    t = F.col("text")
    return _lines(spark, base_dir).select(
        "line_id", S.str_strip(t).alias("stripped"), S.str_split(t).alias("words"),
        S.str_split(t, ", ", maxsplit=2).alias("comma_parts"))
