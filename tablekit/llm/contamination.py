"""Finding benchmark passages in documents by winnowing.

The fingerprint of ``window`` consecutive words is the smallest hash of the
k-grams inside. Neighbouring windows mostly share theirs, and a window that
occurs in two texts has the same one in both. The fingerprints of documents and
benchmark are joined as tables, together with the words around them, which
shows which windows are really shared; no shared window is missed.

A bitmap with a bit for each benchmark fingerprint, of 64 MB at most, goes to
every task, so that few windows of clean documents get into the join. When a
benchmark is too large for it, more of them do, and the result stays the same.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.skew import skew_safe_join
from ..session import materialize_shared

#: A word is a run of a-z, 0-9 and non-ASCII characters; A-Z count as a-z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_WORDS_AT_ONCE = 1 << 18
_ROWS_AT_ONCE = 1 << 15
_BITMAP_BITS = 1 << 15, 1 << 29  # at least and at most


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` word hashes."""
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = (out ^ words[i:len(words) - n + 1 + i]) * _SPREAD
        out ^= out >> np.uint64(29)
    return out


class _Texts:
    """The words of some texts, one text after the other."""

    def __init__(self, texts: list[list[bytes]]):
        self.words = list(chain.from_iterable(texts))
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.text = np.repeat(np.arange(len(texts)), self.sizes)
        self.hashes = np.fromiter(map(xxh64_intdigest, self.words), np.uint64, len(self.words))

    def windows(self, n: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the runs of ``n`` words within a text start, and their fingerprints."""
        if len(self.words) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        gram = min(gram, n)
        hashes = gram_hashes(self.hashes, gram)
        least = hashes[:len(self.words) - n + 1].copy()
        for i in range(1, n - gram + 1):
            np.minimum(least, hashes[i:i + len(least)], out=least)
        starts = np.flatnonzero(self.text[:len(least)] == self.text[n - 1:])
        return starts, least[starts]

    def places(self, n: int, starts: np.ndarray, prints: np.ndarray) -> dict[tuple, list[int]]:
        """Where in its text each ``(text, fingerprint, words)`` starts."""
        found = defaultdict(list)
        text = self.text[starts]
        for i, p, start, at in zip(text.tolist(), prints.view(np.int64).tolist(), starts.tolist(),
                                   (starts - self.begins[text]).tolist()):
            found[i, p, b" ".join(self.words[start:start + n])].append(at)
        return found


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, _Texts]]:
    """Ids and words of texts with about ``_WORDS_AT_ONCE`` words at a time."""
    for batch in batches:
        ids, texts, start, size = batch.column(0), [], 0, 0
        for i, text in enumerate(batch.column(1)):
            texts.append((text.as_py() or b"").translate(_WORD_BYTES).split())
            size += len(texts[-1])
            if size >= _WORDS_AT_ONCE or i + 1 == len(ids):
                yield ids.slice(start, len(texts)), _Texts(texts)
                texts, start, size = [], i + 1, 0


def _benchmark_windows(benchmark: DataFrame, window: int, gram: int, id_col: str, text_col: str) -> DataFrame:
    """``(print, words, size, items)``: every different window of the benchmark and
    the items that hold it. An item of fewer words is one window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _pieces(batches):
            for n in sorted({min(window, s) for s in texts.sizes.tolist()} - {0}):
                starts, prints = texts.windows(n, gram)
                if n < window:
                    whole = texts.sizes[texts.text[starts]] == n
                    starts, prints = starts[whole], prints[whole]
                for a in range(0, len(starts), _ROWS_AT_ONCE):
                    some = slice(a, a + _ROWS_AT_ONCE)
                    items, keys, words = zip(*texts.places(n, starts[some], prints[some]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, pa.int64()), pa.array(words, pa.binary()), pa.array([n] * len(keys), pa.int32()),
                         ids.take(pa.array(items))], ["print", "words", "size", "item"])

    rows = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col).cast("binary"))
    found = rows.mapInArrow(run, "print bigint, words binary, size int, item string")
    return materialize_shared(found.groupBy("print", "words", "size").agg(F.collect_set("item").alias("items")),
                              "benchmark-windows")


def _bitmap(windows: DataFrame) -> np.ndarray:
    """A bit for each fingerprint, at its lowest binary digits; 16 bits for each window if these are not too many."""
    least, most = _BITMAP_BITS
    size = min(max(1 << (windows.count() * 16).bit_length(), least), most)
    bit = F.col("print").bitwiseAND(F.lit(size - 1)) + 1
    parts = windows.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros((size // least, least // 8), np.uint8)
    for row in parts.toLocalIterator():
        out[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def _candidates(bitmap: np.ndarray, sizes: list[int], gram: int) -> Callable:
    """A row with the number of words for each document, and one for each different
    window in it whose fingerprint the benchmark may have."""
    def may_occur(prints: np.ndarray) -> np.ndarray:
        bit = (prints & np.uint64(len(bitmap) * 8 - 1)).astype(np.int64)
        return bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 != 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "id", "n_words", "print", "words", "starts"]
        kinds = [pa.int64(), pa.binary(), pa.list_(pa.int32())]
        row = TaskContext.get().partitionId() << 40
        for ids, texts in _pieces(batches):
            n_docs = len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(range(row, row + n_docs), pa.int64()), ids, pa.array(texts.sizes),
                                              *(pa.nulls(n_docs, k) for k in kinds)], names)
            for n in sizes:
                starts, prints = texts.windows(n, gram)
                maybe = may_occur(prints)
                starts, prints = starts[maybe], prints[maybe]
                for a in range(0, len(starts), _ROWS_AT_ONCE):
                    places = texts.places(n, starts[a:a + _ROWS_AT_ONCE], prints[a:a + _ROWS_AT_ONCE])
                    docs, *keys = zip(*places)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row + i for i in docs], pa.int64()), pa.nulls(len(docs), ids.type),
                         pa.nulls(len(docs), pa.int64()), *map(pa.array, (*keys, places.values()), kinds)], names)
            row += n_docs
    return run


def _shared_windows(docs: DataFrame, benchmark: DataFrame, window: int, gram: int, item_id_col: str,
                    item_text_col: str) -> tuple[DataFrame, DataFrame]:
    """For ``docs`` of ``(id, text)``: ``(row, id, n_words)`` of each document, and ``(row, id, starts,
    size, items)`` of the windows that it shares with the benchmark, where ``id`` is NULL."""
    known = _benchmark_windows(benchmark, window, gram, item_id_col, item_text_col)
    sizes = sorted(r.size for r in known.select("size").distinct().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _candidates(bitmap.value, sizes, gram)(batches)

    # stored, so that a document keeps its row number when a task is repeated
    found = materialize_shared(docs.select("id", F.col("text").cast("binary")).mapInArrow(
        run, f"row bigint, id {docs.schema['id'].dataType.simpleString()}, n_words bigint, print bigint, words binary, "
             "starts array<int>"), "window-candidates")
    asked = found.where("words is not null").select("row", "print", "words", "starts")
    return found.where("words is null").select("row", "id", "n_words"), skew_safe_join(asked, known, ["print", "words"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5, id_col: str = "doc_id",
                   text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, hits, items)`` for each document: the positions of the
    words inside any occurrence of ``window`` consecutive benchmark words, and
    the ids, as sorted distinct strings, of the items these come from.

    An item of fewer words is one window as a whole. NULL and wordless texts
    hit nothing; items with a NULL id count under an empty one. Rows with
    a NULL or repeated id each give a row. Either table may be empty.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows, shared = _shared_windows(narrow, benchmark, window, gram, item_id_col, item_text_col)
    covered = F.flatten(F.transform("starts", lambda s: F.sequence(s, s + F.col("size") - 1)))
    together = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c))))
    hits = shared.select("row", F.array_distinct(covered).alias("hits"), "items").groupBy("row").agg(
        together("hits").alias("hits"), together("items").alias("items"))
    none = lambda c, kind: F.coalesce(c, F.array().cast(kind)).alias(c)
    return rows.join(hits, "row", "left").select(
        F.col("id").alias(id_col), "n_words", none("hits", "array<int>"), none("items", "array<string>"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5, text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that ``benchmark_hits`` finds no hit in.
    Rows are told apart by a digest of their text, so equal texts go together."""
    digest = F.md5(text_col)
    rows, shared = _shared_windows(docs.select(digest.alias("id"), F.col(text_col).alias("text")), benchmark, window, gram,
                                   item_id_col, item_text_col)
    found = rows.join(shared.select("row").distinct(), "row", "left_semi").select(F.col("id").alias("digest")).distinct()
    return docs.select(F.struct("*").alias("row"), digest.alias("digest")).join(found, "digest", "left_anti").select("row.*")
