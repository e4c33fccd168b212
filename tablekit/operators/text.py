"""Word counts over a text column.

Texts are lower-cased, ASCII punctuation becomes a space, and tokens are the
non-empty pieces between space characters. Tokens are exploded and counted
with a grouped aggregate (partial counts before the shuffle), so a frequent
word never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_shared
from .relational import top_k

# The 32 ASCII punctuation characters.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Stop words removed by default.
STOP_WORDS = ["is", "and", "are", "of", "for", "the"]

_PUNCT_CLASS = "[" + "".join("\\" + ch for ch in PUNCTUATION) + "]"


def normalize_text(c) -> Column:
    """Lower case (locale independent), each ASCII punctuation mark replaced
    by a space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(c), _PUNCT_CLASS, " ")


def tokenize(df: DataFrame, column: str, name: str = "word", keep=(), any_whitespace: bool = False) -> DataFrame:
    """One row per non-empty token of the normalized text. Tokens split on
    the space character only, unless ``any_whitespace``."""
    sep = r"(?U)\s" if any_whitespace else " "
    parts = F.split(normalize_text(column), sep)
    return df.where(F.col(column).isNotNull()).select(*keep, F.explode(parts).alias(name)).where(
        F.length(name) > 0)


def remove_stopwords(df: DataFrame, column: str = "word", words=None) -> DataFrame:
    """Drop stop words: a list becomes a set literal in the plan; a
    DataFrame of words (one column) is removed with an anti-join."""
    if isinstance(words, DataFrame):
        table = words.select(words.columns[0]).withColumnRenamed(words.columns[0], "__tk_stop").distinct()
        return df.join(table, df[column] == table["__tk_stop"], "left_anti")
    words = STOP_WORDS if words is None else list(words)
    return df.where(~F.col(column).isin(words))


def word_counts(df: DataFrame, column: str = "word", name: str = "n") -> DataFrame:
    """Occurrences of each token."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def _frequent_words(tokens: DataFrame, k: int, tracked: int) -> DataFrame | None:
    """Exact counts of words that surely include the ``k`` most frequent ones, or
    None if the summaries can't tell. Each task keeps a summary of its frequent
    words; merged, they miss no word by more than a known share of all tokens."""
    listed = min(20 * k, tracked)
    summary = tokens.agg(F.count("word").alias("n"), F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("s"))
    n, found = summary.select("n", F.expr(f"approx_top_k_estimate(s, {listed})")).first()
    if not found:
        return None
    counts = checkpoint_shared(word_counts(tokens.where(F.col("word").isin([f["item"] for f in found]))))
    least = [r["n"] for r in counts.orderBy(F.desc("n")).limit(k).collect()][-1]
    missed = 3.5 * n / tracked + (found[-1]["count"] if len(found) == listed else 0)
    return counts if len(found) >= k and least > missed else None


def top_words(df: DataFrame, text_column: str, k: int = 5, stopwords=None, tracked: int = 1 << 16) -> DataFrame:
    """The ``k`` most frequent words, ties by word ascending, ranked 1..k.

    Candidates come from summaries of ``tracked`` words, and only they are counted
    and shuffled. All words are counted where that can't settle the order, as when
    rare words tie for the last place."""
    tokens = remove_stopwords(tokenize(df, text_column), "word", stopwords)
    counts = _frequent_words(tokens, k, tracked)
    counts = word_counts(tokens) if counts is None else counts
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k, name="rank").select(
        "word", "n", F.col("rank").cast("int"))


def words_by_initial(df: DataFrame, text_column: str, stopwords=None) -> DataFrame:
    """Each distinct word with its first character and its count. Words are
    grouped per initial as rows, never gathered into one list per initial."""
    tokens = remove_stopwords(tokenize(df, text_column), "word", stopwords)
    counts = word_counts(tokens)
    return counts.select(F.substring("word", 1, 1).alias("initial"), "word", "n")
