"""Phrases whose words occur together more often than apart.

Words, and then phrases, are numbered by falling frequency. The pairs of
neighbours fall into square tiles of the table of all number pairs. A tile with
many pairs is counted in a dense array, a sparse one as a sorted list of cells.
Pairs that are frequent enough get numbers of their own, and two that overlap
by all but one word are the next longer phrase, so each length is counted like
the one before. Tasks hold one chunk of texts or one
bucket of tiles at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.windows import top_n_per_group
from ..session import materialize_shared

_CHUNK_BYTES = 10 << 20
_TEXTS_AT_ONCE = 200
_BUCKETS = 256
_MERGED_AT_ONCE = 64  # parts of a bucket that one task adds up
_PAIRS_AT_ONCE = 1 << 19
_BREAK = " \n "  # no word holds a line break


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(numbers, np.int64).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.int64)


def _packed_steps(ascending: np.ndarray) -> bytes:
    return _packed(np.diff(ascending, prepend=0))


def _unpacked_steps(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data))


def _joined(flow: np.ndarray) -> np.ndarray:
    """Numbers in text order, with each run of breaks (-1) made one."""
    return flow[np.append(True, (flow[1:] >= 0) | (flow[:-1] >= 0))] if len(flow) else flow


def _words(texts: pa.Array) -> pa.DictionaryArray:
    """The lower-cased words of all texts in order, with a line break between pieces and texts."""
    text = pc.replace_substring_regex(pc.ascii_lower(texts.cast(pa.large_string())), r"[.,;:!?\n-\r]", _BREAK)
    ended = pc.binary_join_element_wise(pc.replace_substring(text, "\t", " "), *[pa.scalar(x, pa.large_string()) for x in (_BREAK, "")])
    words = pc.list_flatten(pc.split_pattern(ended, " "))
    return pc.dictionary_encode(words.filter(pc.not_equal(words, "")))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each language in each chunk of texts: its distinct words with
    their counts, and the places of its words among these in text order."""
    chunk, size, held = TaskContext.get().partitionId() << 32, 0, {}

    def rows() -> Iterator[pa.RecordBatch]:
        nonlocal chunk
        for lang, texts in held.items():
            words = _words(pa.concat_arrays(texts))
            places = words.indices.to_numpy()
            counts = np.bincount(places, minlength=len(words.dictionary))
            is_break = pc.equal(words.dictionary, "\n").to_numpy(zero_copy_only=False)
            counts[is_break] = 0
            flow = _joined(np.where(is_break[places], -1, places))
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk]), pa.array([lang]), pa.array([int(counts.sum())]),
                 pa.ListArray.from_arrays([0, len(counts)], words.dictionary.cast(pa.string())),
                 pa.ListArray.from_arrays([0, len(counts)], pa.array(counts)), pa.array([_packed(flow)])], ["chunk", "lang", "n_words", "words", "counts", "flow"])
            chunk += 1
            del words, places, flow
        pa.default_memory_pool().release_unused()  # idle workers keep what they hold

    for batch in batches:
        for i in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            langs, texts = (c.slice(i, _TEXTS_AT_ONCE) for c in batch.columns)
            langs = langs.dictionary_encode()
            for place, lang in enumerate(langs.dictionary.to_pylist()):
                held.setdefault(lang, []).append(texts.filter(pc.equal(langs.indices, place)))
            size += texts.nbytes
            if size >= _CHUNK_BYTES:
                yield from rows()
                size, held = 0, {}
    yield from rows()


def _numbered(table: DataFrame, *order: str | Column) -> DataFrame:
    """``table`` with ``id``, counted from 0 in ``order``. Only a row for each
    sorted part is summed up in one place."""
    ids = materialize_shared(table.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at")), "numbered")
    before = F.expr("coalesce(sum(size) over (order by part rows between unbounded preceding and 1 preceding), 0)")
    offsets = ids.groupBy("part").agg(F.count(F.lit(1)).alias("size")).select("part", before.alias("before"))
    return ids.join(F.broadcast(offsets), "part").withColumn("id", F.col("at") + F.col("before")).drop("part", "at", "before")


def _lists(column: pa.ListArray, *fields: str) -> Iterator[list[np.ndarray]]:
    """For each row of a column of struct lists, an array of each field."""
    ends, values = column.offsets.to_numpy(), [column.values.field(f).to_numpy() for f in fields]
    for a, b in zip(ends, ends[1:]):
        yield [v[a:b] for v in values]


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flows of places among a chunk's words to flows of these words' numbers."""
    for batch in batches:
        for chunk, data, (places, numbers) in zip(*(c.to_pylist() for c in batch.columns[:2]), _lists(batch.column(2), "place", "id")):
            flow = _unpacked(data)
            ids = np.full(max(flow.max(initial=-1), places.max(initial=-1)) + 2, -1)
            ids[places] = numbers  # the last stays -1, for breaks
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([_packed(_joined(ids[flow]))])], ["chunk", "flow"])


def _pairs(flow: np.ndarray) -> np.ndarray:
    """Each number with the next in one integer; -1 where one of them is a break."""
    return np.where((flow[1:] >= 0) & (flow[:-1] >= 0), flow[:-1] << 32 | flow[1:], -1)


def _rows(names: list[str], *columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if c and isinstance(c[0], bytes) else pa.int64()) for c in columns], names)


@dataclass
class Tiles:
    """Counts of number pairs by squares of ``side`` times ``side`` cells. Tiles are
    dealt to ``n_buckets`` buckets, which tasks exchange as packed lists."""

    side: int
    min_count: int
    n_buckets: int

    def add_up(self, pairs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs, ascending, with the sums of their weights."""
        place, tiles = pd.factorize((pairs >> 32) // self.side << 32 | (pairs & 0xFFFFFFFF) // self.side)
        many = np.bincount(place, minlength=len(tiles)) * 16 >= self.side ** 2
        found, sums = [], []
        for tile in np.flatnonzero(many):  # a dense array addressed by cell
            here = place == tile
            corner_a, corner_b = tiles[tile] // (1 << 32) * self.side, tiles[tile] % (1 << 32) * self.side
            a, b = np.divmod(pairs[here], 1 << 32)
            dense = np.bincount((a - corner_a) * self.side + b - corner_b, weights[here], self.side ** 2)
            cells = np.flatnonzero(dense)
            found.append(corner_a + cells // self.side << 32 | corner_b + cells % self.side)
            sums.append(dense[cells].astype(np.int64))
            del here, a, b, dense, cells
        sparse = np.flatnonzero(~many[place])
        del place
        sparse = sparse[np.argsort(pairs[sparse])]  # a sorted list of cells
        cells = pairs[sparse]
        starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[:len(cells)])
        found.append(cells[starts])
        sums.append(np.add.reduceat(weights[sparse], starts) if len(starts) else cells)
        del sparse, cells, starts
        found, sums = np.concatenate(found), np.concatenate(sums)
        order = np.argsort(found)
        return found[order], sums[order]

    def total(self, parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """``add_up`` of many lists of pairs and weights, a few at a time."""
        pairs, counts, n = [], [], 0
        for more, weights in parts:
            pairs.append(more)
            counts.append(weights)
            n += len(more)
            if n > _PAIRS_AT_ONCE:
                only, sums = self.add_up(np.concatenate(pairs), np.concatenate(counts))
                pairs, counts, n = [only], [sums], 0
        return self.add_up(np.concatenate(pairs), np.concatenate(counts)) if len(pairs) != 1 or n else (pairs[0], counts[0])

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The neighbours in each chunk with their counts, one row for each bucket."""
        for batch in batches:
            for chunk, flow in zip(*batch.columns):
                chunk, flow = chunk.as_py(), _unpacked(flow.as_py())
                parts = (_pairs(flow[i:i + _PAIRS_AT_ONCE + 1]) for i in range(0, max(len(flow), 1), _PAIRS_AT_ONCE))
                pairs, counts = self.total((p[p >= 0], np.ones((p >= 0).sum(), np.int64)) for p in parts)
                bucket = ((pairs >> 32) // self.side * 1_000_003 + (pairs & 0xFFFFFFFF) // self.side) % self.n_buckets
                order = np.argsort(bucket, kind="stable")
                buckets, starts = np.unique(bucket[order], return_index=True)
                parts = [[pack(x) for x in np.split(values[order], starts[1:])]
                         for pack, values in ((_packed_steps, pairs), (_packed, counts))]
                if len(buckets):
                    yield _rows(["bucket", "chunk", "pairs", "counts"], buckets.tolist(), [chunk] * len(buckets), *parts)

    def merged(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
        """The summed counts of each ``(bucket, chunk)``, whose rows follow each other."""
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for key, parts in groupby(rows, key=lambda row: row[:2]):
            yield key, *self.total((_unpacked_steps(pairs), _unpacked(counts)) for _, _, pairs, counts in parts)

    def combine(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bucket, chunk), pairs, counts in self.merged(batches):
            yield _rows(["bucket", "chunk", "pairs", "counts"], [bucket], [chunk], [_packed_steps(pairs)], [_packed(counts)])

    def frequent(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bucket, _), pairs, counts in self.merged(batches):
            pairs, counts = pairs[counts >= self.min_count], counts[counts >= self.min_count]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), bucket)), *map(pa.array, (pairs >> 32, pairs & 0xFFFFFFFF, counts))],
                                             ["bucket", "a", "b", "n"])


def _frequent_pairs(tiles: DataFrame, n_chunks: int, counter: Tiles) -> DataFrame:
    """``(bucket, a, b, n)`` for neighbours that occur often enough. The parts of a
    bucket are added up in groups, then groups of these, so none meets all parts in one task."""
    keys = "bucket", "chunk"
    while n_chunks > 1:
        n_chunks = ceil(n_chunks / _MERGED_AT_ONCE)
        tiles = tiles.withColumn("chunk", F.pmod(F.xxhash64("chunk"), F.lit(n_chunks))).repartition(*keys).sortWithinPartitions(*keys)
        if n_chunks > 1:
            tiles = tiles.mapInArrow(counter.combine, tiles.schema)
    return tiles.mapInArrow(counter.frequent, "bucket bigint, a bigint, b bigint, n bigint")


def _known_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a chunk's pairs in a bucket, those that are frequent, with their numbers."""
    for batch in batches:
        found = []
        for pairs, (known, ids) in zip(batch.column(1).to_pylist(), _lists(batch.column(2), "pair", "id")):
            here = np.isin(known, _unpacked_steps(pairs))
            found.append(_packed(np.concatenate((known[here], ids[here]))))
        if found:
            yield _rows(["chunk", "found"], batch.column(0).to_pylist(), found)


def _number_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flows of numbers to flows of the numbers of each one and the next."""
    for batch in batches:
        for chunk, flow, found in zip(*(c.to_pylist() for c in batch.columns)):
            known, ids = np.concatenate([_unpacked(x).reshape(2, -1) for x in found], axis=1)
            order = np.argsort(known)
            known, ids = np.append(known[order], -2), np.append(ids[order], -1)
            pairs = _pairs(_unpacked(flow))
            at = np.searchsorted(known[:-1], pairs)
            yield _rows(["chunk", "flow"], [chunk], [_packed(_joined(np.where(known[at] == pairs, ids[at], -1)))])


def _longer_flows(flows: DataFrame, tiles: DataFrame, phrases: DataFrame) -> DataFrame:
    pair = F.shiftleft(F.col("a"), 32).bitwiseOR(F.col("b"))
    known = phrases.groupBy("bucket").agg(F.collect_list(F.struct(pair.alias("pair"), "id")).alias("known"))
    found = tiles.join(known, "bucket").select("chunk", "pairs", "known").mapInArrow(
        _known_pairs, "chunk bigint, found binary").groupBy("chunk").agg(F.collect_list("found").alias("found"))
    return flows.join(found, "chunk").select("chunk", "flow", "found").mapInArrow(_number_pairs, "chunk bigint, flow binary")


def find_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 4, min_count: int = 30,
                 absorbed: int = 80, side: int = 1024) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` for every phrase of 2 to ``max_words``
    words that occurs ``min_count`` times in texts of its language.

    A phrase lies between two of ``.,;:!?`` and line breaks; its words are
    separated by spaces and tabs, and A-Z are lower-cased. ``a`` counts the
    phrase, ``n`` all words of the language. ``l`` and ``r`` count the two parts
    at the cut where ``score``, ``2000000 * a / (l + r)`` rounded down, is
    lowest, the first of several such cuts. A phrase is left out if a longer one
    around it occurs at least ``absorbed`` percent as often. Tiles have ``side``
    cells along a side. Up to two billion different phrases of each length may
    occur so often.

    A NULL language counts as ``und``; a NULL text is empty. Repeated rows count
    each time. Other columns are not read. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chunks = materialize_shared(texts.mapInArrow(
        _chunks, "chunk bigint, lang string, n_words bigint, words array<string>, counts array<bigint>, flow binary"), "word-chunks")
    n_chunks = chunks.count()
    words = chunks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy(
        "lang", F.col("w.words").alias("phrase")).agg(F.sum("w.counts").alias("n")).where(F.col("n") >= min_count)
    phrases = _numbered(words, "lang", F.desc("n"), "phrase").select(
        "id", "lang", "phrase", "n", F.array("n").alias("heads"), F.array("n").alias("tails"))
    known = chunks.select("chunk", "lang", F.posexplode("words").alias("place", "phrase")).join(phrases, ["lang", "phrase"]).groupBy(
        "chunk").agg(F.collect_list(F.struct("place", "id")).alias("known"))
    flows = chunks.select("chunk", "flow").join(known, "chunk").mapInArrow(_number_words, "chunk bigint, flow binary")

    counter, lengths = Tiles(side, min_count, max(_BUCKETS, n_chunks // 4)), []
    for length in range(2, max_words + 1):
        flows = materialize_shared(flows, "flows")
        tiles = materialize_shared(flows.mapInArrow(
            counter.count, "bucket bigint, chunk bigint, pairs binary, counts binary"), "tiles")
        # the phrase without its last and without its first word
        first = phrases.select(F.col("id").alias("a"), "lang", F.col("phrase").alias("start"), "heads")
        last = phrases.select(F.col("id").alias("b"), F.substring_index("phrase", " ", -1).alias("end"), "tails")
        pairs = _frequent_pairs(tiles, n_chunks, counter).join(first, "a").join(last, "b").select(
            "bucket", "a", "b", "lang", F.concat_ws(" ", "start", "end").alias("phrase"), "n",
            F.array_append("heads", F.col("n")).alias("heads"), F.array_append("tails", F.col("n")).alias("tails"))
        phrases = _numbered(pairs, "lang", F.desc("n"), "a", "b")
        around = phrases.select(F.explode(F.array("a", "b")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("longer"))
        if lengths:
            lengths[-1] = lengths[-1].join(around, "id", "left").where(
                F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("n"))).drop("longer")
        lengths.append(phrases)
        if length < max_words:
            flows = _longer_flows(flows, tiles, phrases)

    size = F.size("heads")
    total = lambda k: F.get("heads", k - 1) + F.get("tails", size - k - 1)
    cut = lambda k: F.struct(F.expr("cast(n as decimal(20, 0)) * 2000000").alias("top"), total(k).alias("below"), k.alias("k"))
    cuts = F.transform(F.sequence(F.lit(1), size - 1), cut)
    found = reduce(DataFrame.unionByName, lengths).withColumn("cuts", cuts).withColumn("cut", F.expr(
        "array_min(transform(cuts, c -> struct(c.top div c.below as score, c.k as k)))"))
    spoken = chunks.groupBy("lang").agg(F.sum("n_words").alias("all_words"))
    return found.join(F.broadcast(spoken), "lang").select(
        "lang", "phrase", F.col("n").alias("a"), F.get("heads", F.col("cut.k") - 1).alias("l"),
        F.get("tails", size - F.col("cut.k") - 1).alias("r"), F.col("all_words").alias("n"), F.col("cut.score").alias("score"))


def best_phrases(phrases: DataFrame, n: int = 2000) -> DataFrame:
    """The ``n`` phrases of each language with the highest scores, with their ``rank`` from 1."""
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    return top_n_per_group(phrases, ["lang"], order, n, name="rank")
