"""A bigram language model in a compact trie, spread over shards.

The trie's first level holds the words, the second the words seen before each,
so that a shard has all it needs of a word. Both levels and the pointers
between them are Elias-Fano coded; the share that each predecessor has of a
word is quantised. With ``c`` for counts in training, ``N`` for all tokens and
``V`` for distinct ones, the probability of ``w`` after ``v`` is

    (c(v, w) + mu * p(w)) / (c(v) + mu)     where p(w) = (c(w) + 1) / (N + V + 1)

A shard adds up the numerators of its words and, for the word after each, the
denominators. Texts travel to the shards as packed n-grams and come back as a
sum for each document, so no task holds more than a shard of the corpus. Very
common words are split over all shards by the word before.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..session import materialize_shared
from .elias_fano import Ascending, encode

#: The token after the last word of a text, and the context of its first token.
END, BEGIN = np.uint64(xxh64_intdigest(b" end")), np.uint64(xxh64_intdigest(b" begin"))
_LOW32 = np.uint64(0xFFFFFFFF)
_TOKENS_AT_ONCE = 1 << 18
_SHARD_BYTES = 20 << 20  # of text
_STEPS = 3000.0  # of a quantised share for a factor of ten
#: What a shard adds up for each text.
_SUMS = {"n_tokens": np.uint32, "n_known": np.uint32, "base_score": np.float64, "score": np.float32}


def token_hashes(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased (A-Z) words between ASCII white space, and of the end."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    out = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    return np.append(out, END)


class _Ngrams:
    """The tokens of some texts with the word before each, in the order of shard, word and word before."""

    def __init__(self, texts: list[np.ndarray], n_shards: int, common: np.ndarray):
        token = np.concatenate(texts)
        doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        before = np.concatenate(([BEGIN], token[:-1]))
        before[1:][doc[1:] != doc[:-1]] = BEGIN
        words, word = np.unique(token, return_inverse=True)
        home = (words % np.uint64(n_shards)).astype(np.int64)
        shard = home[word]
        spread = np.isin(words, common)[word]
        shard[spread] = ((token[spread] ^ before[spread] >> np.uint64(7)) % np.uint64(n_shards)).astype(np.int64)
        node, at = np.unique(shard * len(words) + word, return_inverse=True)  # a word within a shard
        key = at.astype(np.uint64) << np.uint64(32) | before & _LOW32
        order = np.argsort(key)
        key, self.doc = key[order], doc[order]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        self.words, self.shard = words[node % len(words)], node // len(words)
        self.before = (key[first] & _LOW32).astype(np.uint32)
        self.counts = np.diff(np.append(first, len(key))).astype(np.uint32)
        self.pairs = np.bincount((key[first] >> np.uint64(32)).astype(np.int64), minlength=len(node)).astype(np.uint32)

    def by_shard(self) -> Iterator[tuple]:
        """``(shard, words, pairs of each, words before, counts, texts)`` as bytes."""
        pair_ends = np.concatenate(([0], np.cumsum(self.pairs, dtype=np.int64)))
        token_ends = np.concatenate(([0], np.cumsum(self.counts, dtype=np.int64)))
        cuts = np.flatnonzero(np.diff(self.shard, prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            p, q = pair_ends[a], pair_ends[b]
            docs = self.doc[token_ends[p]:token_ends[q]].astype(np.uint32)
            yield (int(self.shard[a]), *(x.tobytes() for x in (
                self.words[a:b], self.pairs[a:b], self.before[p:q], self.counts[p:q], docs)))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and token hashes of texts with about ``_TOKENS_AT_ONCE`` tokens at a time."""
    for batch in batches:
        ids, texts, start, size = batch.column(0), [], 0, 0
        for i, text in enumerate(batch.column(1)):
            texts.append(token_hashes(text.as_py()))
            size += len(texts[-1])
            if size >= _TOKENS_AT_ONCE or i + 1 == len(ids):
                yield ids.slice(start, len(texts)), texts
                texts, start, size = [], i + 1, 0


@dataclass
class BigramModel:
    """A trained model: ``shards`` has a row with a part of the trie for each shard."""

    shards: DataFrame
    n_shards: int
    common: np.ndarray  # words split over all shards, and their counts
    common_counts: np.ndarray
    n_tokens: int
    n_words: int
    n_texts: int


def _merge(common: np.ndarray):
    """Put the n-grams of a shard together and write its part of the trie."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        join = lambda c, kind: np.frombuffer(b"".join(frame[c]), kind)
        node_words, pairs = join("words", np.uint64), join("pairs", np.uint32)
        words, rank = np.unique(node_words, return_inverse=True)
        key = np.repeat(rank.astype(np.uint64), pairs) << np.uint64(32) | join("before", np.uint32)
        order = np.argsort(key)
        key, counts = key[order], join("counts", np.uint32)[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        key, counts = key[first], np.add.reduceat(counts, first)
        pointers = np.searchsorted(key, np.arange(len(words) + 1, dtype=np.uint64) << np.uint64(32))
        totals = np.add.reduceat(counts, pointers[:-1])
        shares = np.rint(-np.log10(counts / np.repeat(totals, np.diff(pointers))) * _STEPS).astype(np.uint16)
        own = dict(zip(words.tolist(), totals.tolist()))
        return pd.DataFrame([{
            "shard": frame["shard"][0], "words": encode(words), "totals": totals.tobytes(),
            "pointers": encode(pointers.astype(np.uint64)), "before": encode(key), "shares": shares.tobytes(),
            "n_tokens": int(counts.sum()), "n_words": int((~np.isin(words, common)).sum()),
            "common": [own.get(w, 0) for w in common.tolist()]}])
    return run


def _common_words(docs: DataFrame, n_shards: int) -> np.ndarray:
    """Words that would fill half a shard or more alone, fewer than twice the number of shards.

    They are counted in texts drawn from the whole table, a sixteenth of it. Such a
    word has tens of thousands of occurrences there, so none is missed in a large
    corpus. Only how evenly the shards are filled depends on the draw.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _pieces(batches):
            words, counts = np.unique(np.concatenate(texts), return_counts=True)
            often = counts * n_shards * 8 > counts.sum()  # the others may be left out of a sum that only nears the limit
            yield pa.RecordBatch.from_arrays([pa.array([*words[often].view(np.int64).tolist(), None], pa.int64()),
                                              pa.array([*counts[often].tolist(), int(counts.sum())], pa.int64())], ["word", "n"])

    counts = materialize_shared(docs.sample(1 / 16, seed=0).mapInArrow(count, "word bigint, n bigint")
                                .groupBy("word").agg(F.sum("n").alias("n")), "common-words")
    total = counts.where("word is null").agg(F.sum("n")).first()[0] or 0
    found = counts.where("word is not null").where(F.col("n") * n_shards * 2 > total).select("word").collect()
    return np.sort(np.array([r.word for r in found], np.int64).view(np.uint64))


def train(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> BigramModel:
    """Count every bigram of every text of ``docs``. NULL texts count as empty;
    an empty table gives a model that knows no word."""
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    n_texts, size = narrow.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    n_shards = max(ceil((size or 0) / _SHARD_BYTES), 2)
    common = _common_words(narrow, n_shards)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _pieces(batches):
            columns = list(zip(*_Ngrams(texts, n_shards, common).by_shard()))[:-1]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                                             ["shard", "words", "pairs", "before", "counts"])

    packed = narrow.mapInArrow(pack, "shard int, words binary, pairs binary, before binary, counts binary")
    shards = materialize_shared(packed.groupBy("shard").applyInPandas(
        _merge(common), "shard int, words binary, totals binary, pointers binary, before binary, shares binary, "
                        "n_tokens bigint, n_words bigint, common array<bigint>"), "bigram-trie")
    n_tokens, n_words = shards.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    totals = {r.pos: r.n for r in shards.select(F.posexplode("common")).groupBy("pos").agg(F.sum("col").alias("n")).collect()}
    common_counts = np.array([totals.get(i, 0) for i in range(len(common))], np.int64)
    return BigramModel(shards, n_shards, common, common_counts, n_tokens or 0,
                       (n_words or 0) + int((common_counts > 0).sum()), n_texts)


class _Shard:
    """A part of the trie, read from a mapped file that goes when it is closed."""

    def __init__(self, row: pd.Series):
        def mapped(data: bytes) -> np.ndarray:
            if not data:
                return np.zeros(0, np.uint8)
            with tempfile.TemporaryFile() as file:
                file.write(data)
                file.flush()
                return np.memmap(file, np.uint8, "r")
        self.words, self.pointers, self.before = (Ascending(mapped(row[c])) for c in ("words", "pointers", "before"))
        self.totals, self.shares = mapped(row["totals"]).view(np.int64), mapped(row["shares"]).view(np.uint16)

    def find(self, words: np.ndarray, pairs: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each word, and of each of its pairs with a word before."""
        zeros = np.zeros(len(words), np.int64)
        at = self.words.successor(zeros, zeros + self.words.n, words)
        at = np.minimum(at, self.words.n - 1)
        known = self.words[at] == words
        totals = np.where(known, self.totals[at], 0)
        begin = np.where(known, self.pointers[at], 0).astype(np.int64)
        end = np.where(known, self.pointers[at + 1], 0).astype(np.int64)
        begin, end = np.repeat(begin, pairs), np.repeat(end, pairs)
        target = np.repeat(at.astype(np.uint64), pairs) << np.uint64(32) | before
        found = self.before.successor(begin, end, target)
        inside = np.flatnonzero(found < end)
        inside = inside[self.before[found[inside]] == target[inside]]
        counts = np.zeros(len(before))
        counts[inside] = 10 ** (self.shares[found[inside]] / -_STEPS) * np.repeat(totals, pairs)[inside]
        return totals, counts


def _look_up(model: BigramModel, mu: float):
    """For the n-grams of some texts in a shard, sums for each text."""
    common, common_counts, every = model.common, model.common_counts, _all_tokens(model)

    def run(key: tuple, asked: pd.DataFrame, trie: pd.DataFrame) -> pd.DataFrame:
        shard = _Shard(trie.iloc[0]) if len(trie) else None
        out = []
        for row in asked.itertuples():
            if row.ids is not None:
                out.append((row.piece, row.ids, None, *[None] * len(_SUMS)))
                continue
            words, pairs = np.frombuffer(row.words, np.uint64), np.frombuffer(row.pairs, np.uint32)
            before, counts = np.frombuffer(row.before, np.uint32), np.frombuffer(row.counts, np.uint32)
            totals, seen = np.zeros(len(words), np.int64), np.zeros(len(before))
            if shard:
                totals, seen = shard.find(words, pairs, before)
            spread = np.isin(words, common)
            totals[spread] = common_counts[np.searchsorted(common, words[spread])]
            total = np.repeat(totals, pairs)
            # every token but the end is also what the next one follows
            follows = np.where(np.repeat(words == END, pairs), 0, np.log10(total + mu))
            values = (np.ones(len(total)), total > 0, np.log10(total + 1),
                      np.log10(seen + mu * (total + 1) / every) - follows)
            texts, at = np.unique(np.frombuffer(row.texts, np.uint32), return_inverse=True)
            sums = [np.bincount(at, np.repeat(v, counts)).astype(kind) for v, kind in zip(values, _SUMS.values())]
            out.append((row.piece, None, texts.tobytes(), *(x.tobytes() for x in sums)))
        return pd.DataFrame(out, columns=["piece", "ids", "texts", *_SUMS])
    return run


def _all_tokens(model: BigramModel) -> float:
    return float(model.n_tokens + model.n_words + 1)


def _add_up(frame: pd.DataFrame) -> pd.DataFrame:
    """A row for each text of a piece, from its sums in all shards."""
    ids = next(x for x in frame["ids"] if x is not None)
    frame = frame[frame["texts"].notna()]
    texts = np.frombuffer(b"".join(frame["texts"]), np.uint32)
    return pd.DataFrame({"id": ids} | {
        c: np.bincount(texts, np.frombuffer(b"".join(frame[c]), kind), len(ids)) for c, kind in _SUMS.items()})


def score(docs: DataFrame, model: BigramModel, mu: float = 500.0, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens, n_known, base_score, score)`` for each document.

    ``score`` is the model's log10 probability of the text and its end;
    ``base_score`` the sum of ``log10 p(w)``; ``n_known`` the tokens seen in
    training. NULL texts count as empty and have the end alone. Repeated rows
    each give a row. Other columns are not read. An empty table gives no rows.
    """
    narrow = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    n_shards, common = model.n_shards, model.common

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, (ids, texts) in enumerate(_pieces(batches)):
            shards, *columns = zip(*_Ngrams(texts, n_shards, common).by_shard())
            piece = TaskContext.get().partitionId() << 32 | n
            # the ids travel along with the n-grams of some shard
            yield pa.RecordBatch.from_arrays(
                [pa.array([piece] * (len(shards) + 1)), pa.array([*shards, n % n_shards], pa.int32()),
                 *(pa.array([*c, None], pa.binary()) for c in columns),
                 pa.array([None] * len(shards) + [ids.to_pylist()], pa.list_(pa.string()))],
                ["piece", "shard", "words", "pairs", "before", "counts", "texts", "ids"])

    packed = narrow.mapInArrow(pack, "piece bigint, shard int, words binary, pairs binary, before binary, counts binary, "
                                     "texts binary, ids array<string>")
    sums = packed.groupBy("shard").cogroup(model.shards.drop("common").groupBy("shard")).applyInPandas(
        _look_up(model, mu), "piece bigint, ids array<string>, texts binary, " + ", ".join(f"{c} binary" for c in _SUMS))
    found = sums.where("piece is not null").groupBy("piece").applyInPandas(
        _add_up, "id string, n_tokens bigint, n_known bigint, base_score double, score double")
    start = float(np.log10(model.n_texts + mu))
    return found.select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_tokens", "n_known",
        (F.col("base_score") - F.col("n_tokens") * float(np.log10(_all_tokens(model)))).alias("base_score"),
        (F.col("score") - start).alias("score"))
