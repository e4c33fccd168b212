"""Text quality by the perplexity of a character n-gram model.

The model is interpolated modified Kneser-Ney, trained on texts known to be
good. Menus, symbol noise and broken encodings surprise it, endless repetition
bores it. All trusted texts are counted, in two halves by a hash of the text,
and each half is scored by what the other one taught. So no text meets a model
that has seen it, and the limits on both sides are quantiles, by language, of
all trusted texts. A language with few of them has the limits around its
median that all languages share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize_shared

_BITS = 16  # for each character of an n-gram, so that four fit one integer
_EDGE, _RARE = 1, 0  # the edge of a text, and characters that no trusted text has
_CODE_POINTS = 0x110000
_TEXTS_AT_ONCE = 200
_COUNTED_AT_ONCE = 1 << 21  # characters
_PLACES = 4  # decimals of the surprise that is compared with the limits
_BEYOND = 5  # trusted texts that must lie beyond a limit for a language to have its own


def _code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)


def _ngrams(text: str | None, kinds: np.ndarray, order: int) -> np.ndarray:
    """The number of each n-gram of a text, one for each character and the end."""
    edge = np.full(order - 1, _EDGE, np.uint64)
    padded = np.concatenate((edge, kinds[_code_points(text)].astype(np.uint64), np.full(1, _EDGE, np.uint64)))
    n = len(padded) - order + 1
    out = np.zeros(n, np.uint64)
    for i in range(order):
        out = out << np.uint64(_BITS) | padded[i:i + n]
    return out.view(np.int64)


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the values of each distinct key; ``keys`` ascend."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(values, starts)


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities of n-grams of ``order``
    characters, with three discounts for each length from its counts of counts.
    Every seen n-gram has an entry; there is no limit on the characters."""

    def __init__(self, ngrams: np.ndarray, times: np.ndarray, order: int, n_kinds: int):
        self.uniform, self.levels = 1 / n_kinds, []
        ngrams = ngrams.view(np.uint64)
        order_ = np.argsort(ngrams)
        ngrams, times = ngrams[order_], times[order_].astype(float)
        for length in range(order, 0, -1):
            once, twice, thrice, four = ((times == i).sum() for i in (1, 2, 3, 4))
            part = once / max(once + 2 * twice, 1)
            discounts = np.array([0.0, *(np.clip(i - (i + 1) * part * more / max(fewer, 1), 0, i)
                                         for i, fewer, more in ((1, once, twice), (2, twice, thrice), (3, thrice, four)))])
            discount = discounts[np.minimum(times, 3).astype(int)]
            before = ngrams >> np.uint64(_BITS)
            contexts, total = _sums(before, times)
            left = _sums(before, discount)[1] / total
            at = np.searchsorted(contexts, before)
            self.levels.append((length, ngrams, (times - discount) / total[at], contexts, left))
            # a shorter n-gram counts the characters that it follows
            shorter = np.sort(ngrams & np.uint64((1 << _BITS * (length - 1)) - 1))
            ngrams, times = _sums(shorter, np.ones(len(shorter)))

    def probability(self, ngrams: np.ndarray) -> np.ndarray:
        """The probability of the last character of each n-gram after the others."""
        found, ngrams = np.full(len(ngrams), self.uniform), ngrams.view(np.uint64)

        def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where(keys[at] == wanted, values[at], missing)

        for length, seen, own, contexts, left in reversed(self.levels):
            part = ngrams & np.uint64((1 << _BITS * length) - 1)
            found = look_up(seen, own, part, 0) + look_up(contexts, left, part >> np.uint64(_BITS), 1) * found
        return found


def _half(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(2))


def _count(texts: DataFrame, numbers: Callable[[str | None], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each of the ``numbers`` of a text occurs in all texts of each
    half, for a table ``(half, text)``: halves, numbers and counts."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for half, part in frame.groupby("half")["text"]:
                held, size = [], 0
                for left, text in zip(range(len(part) - 1, -1, -1), part):
                    held.append(numbers(text))
                    size += len(held[-1])
                    if size >= _COUNTED_AT_ONCE or not left:
                        found, times = np.unique(np.concatenate(held), return_counts=True)
                        yield pd.DataFrame({"half": half, "n": found, "times": times})
                        held, size = [], 0

    rows = texts.mapInPandas(run, "half bigint, n bigint, times bigint").groupBy("half", "n").agg(F.sum("times").alias("times")).toArrow()
    half, n, times = (rows[c].to_numpy() for c in ("half", "n", "times"))
    return half, n, times


@dataclass
class QualityModel:
    """Probabilities of n-grams for the texts of each half, the usual bits of a character, and the limits by language."""

    kinds: np.ndarray
    ngrams: list[KneserNey]
    usual: float
    limits: DataFrame  # lang, low, high
    low: float
    high: float
    order: int
    steady: int

    def surprise(self, text: Column) -> Column:
        """Mean bits for each character, as if ``steady`` usual ones came first, so
        that a few odd letters do not condemn a short text."""
        spark = self.limits.sparkSession
        shared = spark.sparkContext.broadcast((self.kinds, self.ngrams))
        usual, order, steady = self.usual, self.order, self.steady

        @F.pandas_udf("double")
        def bits_of(texts: pd.Series, halves: pd.Series) -> pd.Series:
            (kinds, models), out = shared.value, np.zeros(len(texts))
            for half, model in enumerate(models):
                rows = np.flatnonzero(halves == half)
                for i in range(0, len(rows), _TEXTS_AT_ONCE):
                    here = rows[i:i + _TEXTS_AT_ONCE]
                    codes = [_ngrams(t, kinds, order) for t in texts.iloc[here]]
                    places, distinct = pd.factorize(np.concatenate(codes))
                    bits = -np.log2(model.probability(distinct))[places]
                    sizes = np.array([len(c) for c in codes])
                    sums = np.add.reduceat(bits, np.cumsum(sizes) - sizes)
                    out[here] = (sums + steady * usual) / (sizes + steady)
            return pd.Series(out)
        return bits_of(text, _half(text))


def fit(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        fit_rows: int | None = None, tail: float = 0.002, order: int = 4, steady: int = 200) -> QualityModel:
    """Learn from all texts whose id is in ``trusted (id_col)``. ``tail`` is the
    share of them beyond the limit on either side. ``fit_rows`` has the n-grams
    of only so many ids counted, those with the lowest hashes; the limits come
    from all trusted texts in any case."""
    ids = trusted.select(F.col(id_col).alias("id")).dropna().distinct()
    learned = ids.orderBy(F.xxhash64("id")).limit(fit_rows) if fit_rows else ids
    texts = docs.select(F.col(id_col).alias("id"), _half(F.col(text_col)).alias("half"), F.col(text_col).alias("text"))

    # numbers for the characters of all texts, so that only one pass needs to know which ones are trusted
    _, characters, times = _count(texts.select(F.lit(0).cast("bigint").alias("half"), "text"), _code_points)
    common = characters[np.lexsort((characters, -times))][:(1 << _BITS) - 2]
    kinds = np.full(_CODE_POINTS, _RARE, np.uint16)
    kinds[common] = np.arange(len(common)) + 2
    # always a merge: the ids grow with the texts
    halves, ngrams, times = _count(texts.join(learned.hint("merge"), "id", "left_semi").select("half", "text"),
                                   lambda t: _ngrams(t, kinds, order))
    n_kinds = len(np.setdiff1d(ngrams & ((1 << _BITS) - 1), (_EDGE, _RARE))) + 2
    learnt = [KneserNey(ngrams[halves == i], times[halves == i], order, n_kinds) if (halves == i).any() else None for i in (0, 1)]
    # the half that did not teach it; if all trusted texts are in one half, that one
    models = [m for m in (learnt[1] or learnt[0], learnt[0] or learnt[1]) if m]
    bits = sum(-(times[halves == i] * np.log2(m.probability(ngrams[halves == i]))).sum() for i, m in enumerate(models))
    usual = float(bits / times.sum()) if models else 0.0

    model = QualityModel(kinds, models, usual, docs.select(lang_col), -np.inf, np.inf, order, steady)
    # scored before the join, so that no text is shuffled; rounded, so that exact quantiles hold few different values
    every = materialize_shared(docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.round(
        model.surprise(F.col(text_col)), _PLACES).alias("surprise")), "scores")
    scored = materialize_shared(every.join(ids, "id", "left_semi"), "trusted-scores")
    by_language = materialize_shared(scored.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"), F.median("surprise").alias("middle"), F.percentile("surprise", tail).alias("low"),
        F.percentile("surprise", 1 - tail).alias("high")), "language-quantiles")
    apart = scored.join(F.broadcast(by_language.select("lang", "middle")), "lang").select(
        F.round(F.col("surprise") - F.col("middle"), _PLACES).alias("apart"))
    below, above = apart.agg(F.percentile("apart", tail), F.percentile("apart", 1 - tail)).first()
    if below is not None:
        model.low, model.high = usual + below, usual + above
    own = F.col("n") * tail >= _BEYOND
    model.limits = materialize_shared(by_language.where("lang is not null").select(
        "lang", F.round(F.when(own, F.col("low")).otherwise(F.col("middle") + F.lit(below)), _PLACES).alias("low"),
        F.round(F.when(own, F.col("high")).otherwise(F.col("middle") + F.lit(above)), _PLACES).alias("high")), "quality-limits")
    return model


def add_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", lang_col: str = "lang",
                score: str = "surprise", keep: str = "keep") -> DataFrame:
    """Add ``score``, the bits of surprise for each character (the logarithm of
    the perplexity), and ``keep``, whether they lie within the limits.

    A language without trusted texts, NULL included, has limits around the
    model's usual surprise; without any trusted text everything is kept. NULL and empty texts
    are unsurprising and stay. Columns with the names of the two new ones are
    replaced. Repeated rows each get the same answer; an empty table stays empty.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in (score, keep)]).alias("row"))
    scored = rows.withColumn("bits", model.surprise(F.col("row")[text_col]))
    within = F.round("bits", _PLACES).between(F.coalesce("low", F.lit(float(model.low))), F.coalesce("high", F.lit(float(model.high))))
    return scored.join(F.broadcast(model.limits), F.col("row")[lang_col] == F.col("lang"), "left").select(
        "row.*", F.col("bits").alias(score), within.alias(keep))
