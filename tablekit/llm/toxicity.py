"""Toxicity scores of texts whose words may be disguised.

A word may hide behind digits and signs that look like letters, behind repeated
letters, or behind spaces between its letters. Each such word is read as a
lattice of what its characters may stand for, and the likeliest path under a
character trigram model of the corpus is restored (Viterbi). Restored words are
scored by the short stretches of letters that tell toxic texts from others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize_shared

#: Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
_DISGUISED = re.compile(r"(.)\1|[" + re.escape("".join(LOOKALIKES)) + "]")
_SPACED = re.compile(r"(?<!\S)\S(?:[ ._*-]\S){2,}(?!\S)")
_MAYBE_SPACED = r"(^|\s)\S([ ._*-]\S){2,}(\s|$)"
_BETWEEN_WORDS = "[\\s.,;:?\"'()\\[\\]]"
_GAPS = " ._*-"
_LOOKALIKE, _REPEATED, _SPACE = -1.0, -3.0, -1.0  # log odds of each disguise
_GRAM = 5
_CACHED_WORDS = 300_000
_TEXTS_AT_ONCE = 500


class Restorer:
    """Restores words under a trigram model, ``counts`` of three characters each."""

    def __init__(self, counts: dict[str, int]):
        pairs, singles, after = Counter(), Counter(), Counter()
        for gram, n in counts.items():
            after[gram[:2]] += n
            pairs[gram[1:]] += n
            singles[gram[2]] += n
        total, kinds = sum(singles.values()) + 1, len(singles) + 1
        before = Counter()
        for pair, n in pairs.items():
            before[pair[0]] += n
        self.one = {c: (n + 1) / (total + kinds) for c, n in singles.items()}
        self.rare = 1 / (total + kinds)
        self.two = {p: (n + 5 * self.one[p[1]]) / (before[p[0]] + 5) for p, n in pairs.items()}
        self.three = {g: log((n + 5 * self.two[g[1:]]) / (after[g[:2]] + 5)) for g, n in counts.items()}
        self.before, self.after = dict(before), dict(after)

    def log_p(self, context: str, c: str) -> float:
        """Log probability of ``c`` after two characters, interpolated with shorter contexts."""
        known = self.three.get(context + c)
        if known is not None:
            return known
        two = self.two.get(context[1] + c)
        if two is None:
            two = 5 * self.one.get(c, self.rare) / (self.before.get(context[1], 0) + 5)
        return log(5 * two / (self.after.get(context, 0) + 5))

    def restore(self, text: str) -> str:
        """The likeliest text behind ``text``, a word or letters with gaps between them."""
        text = re.sub(r"(.)\1{2,}", r"\1\1", text)  # no word needs three in a row
        paths = {"  ": (0.0, "")}
        for i, c in enumerate(text):
            ways = [(c, 0.0), *((x, _LOOKALIKE) for x in LOOKALIKES.get(c, ""))]
            if i and c == text[i - 1]:
                ways.append(("", _REPEATED))
            elif c in _GAPS:
                ways.append(("", _SPACE))
            longer: dict[str, tuple[float, str]] = {}
            for context, (score, out) in paths.items():
                for x, odds in ways:
                    total = score + odds + (self.log_p(context, x) if x else 0)
                    end = context[1] + x if x else context
                    if end not in longer or total > longer[end][0]:
                        longer[end] = total, out + x
            paths = longer
        return max((score + self.log_p(end, " "), out) for end, (score, out) in paths.items())[1]


def count_trigrams(docs: DataFrame, text_col: str = "text", kept: int = 200_000) -> dict[str, int]:
    """How often three characters follow each other in all lower-cased texts,
    white space as one space. The ``kept`` most frequent ones are returned; rarer
    ones are as unlikely as their shorter contexts say."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = pd.Series(dtype=np.int64)
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                texts = pc.utf8_lower(batch.column(0).slice(i, _TEXTS_AT_ONCE).drop_null())
                text = "  ".join(["", *pc.replace_substring_regex(texts, r"\s+", " ").to_pylist(), ""])
                c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
                found = pd.Series(c[:-2] << 42 | c[1:-1] << 21 | c[2:]).value_counts(sort=False)
                seen = seen.add(found, fill_value=0).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(seen.index.to_numpy(np.int64)), pa.array(seen.to_numpy())], ["gram", "n"])

    grams = docs.select(text_col).mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    code = (1 << 21) - 1
    return {chr(r.gram >> 42) + chr(r.gram >> 21 & code) + chr(r.gram & code): r.n
            for r in grams.orderBy(F.desc("n"), "gram").limit(kept).collect()}


class Marks:
    """Finds the stretches of letters in the restored words of texts; only those in ``known`` if given."""

    def __init__(self, restorer: Restorer, known: dict[str, int] | None = None):
        self.restorer, self.known = restorer, known
        self.of_word: dict[str, tuple[str, ...]] = {}

    def _word(self, word: str) -> tuple[str, ...]:
        bare = word.rstrip("!")
        if _DISGUISED.search(bare) and any(map(str.isalpha, bare)):
            bare = self.restorer.restore(bare)
        grams = []
        for part in bare.split():
            edged = f"^{part}$"
            grams += [edged[i:i + _GRAM] for i in range(max(len(edged) - _GRAM, 0) + 1)]
        return tuple(set(grams) if self.known is None else set(grams).intersection(self.known))

    def of_texts(self, texts: pa.Array) -> Iterator[set[str]]:
        """The marks in each text; a NULL text has none."""
        texts = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
        spaced = pc.match_substring_regex(texts, _MAYBE_SPACED)
        if pc.any(spaced).as_py():
            texts = pa.array([_SPACED.sub(lambda m: self.restorer.restore(m[0]), t) if s else t
                              for t, s in zip(texts.to_pylist(), spaced.to_pylist())], pa.large_string())
        lists = pc.split_pattern(pc.replace_substring_regex(texts, _BETWEEN_WORDS, " "), " ")
        words = pc.dictionary_encode(pc.list_flatten(lists))
        if len(self.of_word) > _CACHED_WORDS:
            self.of_word.clear()
        marks = []
        for word in words.dictionary.to_pylist():
            if word not in self.of_word:
                self.of_word[word] = self._word(word)
            marks.append(self.of_word[word])
        marked = np.fromiter(map(bool, marks), bool, len(marks))
        places, docs = words.indices.to_numpy(), pc.list_parent_indices(lists).to_numpy()
        hit = marked[places]
        places, docs = places[hit], docs[hit]
        ends = np.searchsorted(docs, np.arange(len(texts) + 1))
        for a, b in zip(ends, ends[1:]):
            yield set(chain.from_iterable(map(marks.__getitem__, set(places[a:b].tolist()))))


def _count_marks(restorer: Restorer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, toxic, every = Marks(restorer), Counter(), Counter()
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                labels = batch.column(1).slice(i, _TEXTS_AT_ONCE).to_pylist()
                for label, marks in zip(labels, reader.of_texts(batch.column(0).slice(i, _TEXTS_AT_ONCE))):
                    every.update(marks)
                    if label:
                        toxic.update(marks)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(every), pa.string()), pa.array([toxic[m] for m in every], pa.int64()), pa.array(list(every.values()), pa.int64())],
            ["mark", "toxic", "docs"])
    return run


class ToxicityModel:
    """Weights of marks; ``score`` gives the probability that texts are toxic."""

    def __init__(self, restorer: Restorer, weights: dict[str, float], base: float):
        self.restorer, self.weights, self.base = restorer, weights, base
        self.marks = None

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.marks is None:
            self.marks = Marks(self.restorer, self.weights)
        sums = [self.base + sum(map(self.weights.__getitem__, sorted(marks))) for marks in self.marks.of_texts(texts)]
        return (1 + np.tanh(np.array(sums) / 2)) / 2


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        fit_rows: int = 30_000, n_marks: int = 400, seed: int = 0) -> ToxicityModel:
    """Learn from ``labels (id_col, label_col)``, 1 for toxic and 0 for others.

    The character model counts all texts of ``docs``. Marks and their weights are
    learnt from about ``fit_rows`` labelled rows, chosen by a hash of their ids:
    the ``n_marks`` marks that differ most between the two labels, weighed by
    logistic regression. An id with several labels counts as toxic if one says
    so; NULL labels and ids are left out. With one kind of label only, or none,
    every text gets that share as its score, or 0.
    """
    spark = docs.sparkSession
    restorer = Restorer(count_trigrams(docs, text_col))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().groupBy("id").agg(
        F.max("label").alias("label"))
    n_labels = known.count()
    chosen = known.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(n_labels, 1))) < fit_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = materialize_shared(texts.join(F.broadcast(chosen), "id").select("text", "label"), "labelled-texts")
    n, n_toxic = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if n_toxic in (0, n):
        return ToxicityModel(restorer, {}, np.inf if n_toxic else -np.inf)

    shared = spark.sparkContext.broadcast(restorer)
    counted = sample.mapInArrow(lambda batches: _count_marks(shared.value)(batches), "mark string, toxic bigint, docs bigint")
    # chi-square of each mark against the label
    expected = F.col("docs") * (n_toxic / n)
    gain = F.pow(F.col("toxic") - expected, 2) / (expected * (1 - n_toxic / n) * (1 - F.col("docs") / (n + 1)))
    best = counted.groupBy("mark").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")).where("docs >= 3").orderBy(
        gain.desc(), "mark").limit(n_marks).collect()
    places = {r.mark: i for i, r in enumerate(best)}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Marks(shared.value, places)
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(i, _TEXTS_AT_ONCE)
                rows = np.zeros((part.num_rows, len(places)))
                for row, marks in zip(rows, reader.of_texts(part.column(0))):
                    row[[places[m] for m in marks]] = 1
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(list(rows), pa.list_(pa.float64()))], ["label", "marks"])

    points = materialize_shared(sample.mapInArrow(present, "label int, marks array<double>"), "marked-texts")
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(points.select("label", array_to_vector("marks").alias("features")))
    return ToxicityModel(restorer, dict(zip(places, model.coefficients.tolist())), float(model.intercept))


def add_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)``: the probability from 0 to 1 that each text is toxic.
    NULL and empty texts are scored by how common toxic texts without any mark
    are. NULL and repeated ids keep their rows. Other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(i, _TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(shared.value.score(part.column(1)))], [id_col, "score"])

    narrow = docs.select(F.col(id_col), F.col(text_col))
    return narrow.mapInArrow(run, f"`{id_col}` {narrow.schema[0].dataType.simpleString()}, score double")
