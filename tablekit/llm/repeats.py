"""Removing long passages that occur elsewhere, found with suffix arrays.

A suffix array needs the texts it compares in one place. To get them there,
every stretch of ``length`` bytes is known by an anchor, the 32-byte string with
the smallest hash in it, which is the same wherever the stretch occurs. The
stretches that follow each other and share an anchor make a block. Only blocks
whose anchor occurs twice are compared: equal ones by their hashes, and
different ones with the same anchor by a suffix array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..session import materialize_shared

GRAM = 32
_CHUNK = 1 << 16  # positions within a chunk fit 16 bits
_BASE = 0x9E3779B97F4A7C15
_ARRAY_BYTES = 1 << 19  # of text in one suffix array
_CROWD = 3000  # different blocks with one anchor, beyond which they are compared by hashes

_POWERS = np.full(_CHUNK + 1, _BASE, np.uint64)
_INVERSE = np.full(_CHUNK + 1, pow(_BASE, -1, 1 << 64), np.uint64)
_POWERS[0] = _INVERSE[0] = 1
_POWERS, _INVERSE = np.multiply.accumulate(_POWERS), np.multiply.accumulate(_INVERSE)


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position of at most ``_CHUNK`` bytes."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(text * _INVERSE[:len(text)], dtype=np.uint64)))
    out = (sums[GRAM:] - sums[:-GRAM]) * _POWERS[:len(text) - GRAM + 1]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ out >> np.uint64(32)


def blocks(text: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """Begin, end and anchor of each run of stretches of ``length`` bytes that share an anchor."""
    width = length - GRAM + 1
    for begin in range(0, max(len(text) - length + 1, 0), _CHUNK - length + 1):
        hashes = gram_hashes(text[begin:begin + _CHUNK])
        n = len(hashes)
        # the leftmost smallest hash, by minima up to and from the edges of equal parts
        keyed = np.full(-(-n // width) * width, np.uint64(2**64 - 1))
        keyed[:n] = hashes & np.uint64(2**64 - _CHUNK) | np.arange(n, dtype=np.uint64)
        parts = keyed.reshape(-1, width)
        upto = np.minimum.accumulate(parts, axis=1).ravel()
        onward = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(onward[:n - width + 1], upto[width - 1:n]) & np.uint64(_CHUNK - 1)
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        last = np.append(first[1:], len(least)) - 1
        yield from zip((begin + first).tolist(), (begin + last + length).tolist(),
                       hashes[least[first].astype(np.int64)].view(np.int64).tolist())


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The order of all suffixes, right in their first ``depth`` bytes, in two stages.

    Suffixes smaller than their successor are sorted directly. The others follow
    from a scan of the buckets of equal first bytes in ascending order: what
    stands before a suffix in its place is next in the bucket of its own first byte.
    """
    n, data = len(text), text.tobytes()
    rise = np.sign(np.diff(text.astype(np.int16), append=-1))
    following = np.minimum.accumulate(np.where(rise != 0, np.arange(n), n)[::-1])[::-1]
    smaller = rise[following] > 0
    direct = np.flatnonzero(smaller)
    start = text[direct].astype(np.int32) * 256 + text[direct + 1]
    order = np.argsort(start, kind="stable")
    groups = np.split(direct[order], np.flatnonzero(np.diff(start[order])) + 1)  # few keys at a time
    direct = np.concatenate([np.array(sorted(g.tolist(), key=lambda i: data[i:i + depth + 1]), np.int64) for g in groups])
    direct = np.split(direct, np.searchsorted(text[direct], np.arange(1, 256)))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))  # before the end, which is the smallest
    out = []
    for byte in range(256):
        placed = waiting[byte]
        last = np.concatenate(placed) if placed else np.zeros(0, np.int64)
        bucket = [last]
        while len(last):  # runs of the same byte
            last = last[last > 0] - 1
            last = last[(text[last] == byte) & ~smaller[last]]
            bucket.append(last)
        done = np.concatenate((*bucket, direct[byte]))
        out.append(done)
        before = done[done > 0] - 1
        before = before[~smaller[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        firsts, starts = np.unique(text[before], return_index=True)
        for first, part in zip(firsts.tolist(), np.split(before, starts[1:])):
            waiting[first].append(part)
    return np.concatenate(out)


def _spans(starts: np.ndarray, length: int) -> list[int]:
    """What stretches from ascending ``starts`` cover, as begin, end, begin, end ..."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    begins, ends = starts[np.concatenate(([0], gap + 1))], starts[np.concatenate((gap, [-1]))] + length
    return np.stack((begins, ends), axis=1).ravel().tolist()


def repeated_within(texts: list[bytes], length: int) -> list[list[int]]:
    """For each text, what is covered by stretches of ``length`` bytes that also
    start elsewhere in any of them."""
    data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
    order = suffix_array(np.frombuffer(data, np.uint8), length)
    owner = np.searchsorted(ends, order, side="right")
    order = order[order + length <= ends[owner]]
    as_next = np.zeros(len(order) + 1, bool)  # whether a suffix shares ``length`` bytes with the one before
    for i in range(0, len(order) - 1, _CHUNK):
        at = order[i:i + _CHUNK + 1].tolist()
        as_next[i + 1:i + len(at)] = [data[a:a + length] == data[b:b + length] for a, b in zip(at, at[1:])]
    found = np.sort(order[as_next[1:] | as_next[:-1]])
    return [_spans(found[a:b] - begin, length) for begin, a, b in zip(
        ends - [len(t) for t in texts], np.searchsorted(found, ends - [len(t) for t in texts]), np.searchsorted(found, ends))]


def _bytes(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode("utf-8", "surrogatepass")


def _table(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


_LONG, _SPANS = pa.int64(), pa.list_(pa.int32())


def _find_blocks(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = _bytes(text)
                rows += [(doc, a, b - a, anchor, xxh64_intdigest(data[a:b]) - (1 << 63))
                         for a, b, anchor in blocks(np.frombuffer(data, np.uint8), length)]
            yield _table(rows, dict.fromkeys(("doc", "begin", "size", "anchor", "block"), _LONG))
    return run


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks listed beside a text."""
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
            data = _bytes(text)
            rows += [(w["anchor"], w["block"], w["crowd"], data[w["begin"]:w["begin"] + w["size"]]) for w in wanted]
        yield _table(rows, {"anchor": _LONG, "block": _LONG, "crowd": pa.bool_(), "data": pa.binary()})


def _compare(length: int) -> Callable:
    """Compare blocks that come in the order of their anchors, some anchors at a time."""
    def result(rows: list) -> pa.RecordBatch:
        spans = repeated_within([r[2] for r in rows], length)
        return _table([(r[0], r[1], s) for r, s in zip(rows, spans)], {"anchor": _LONG, "block": _LONG, "spans": _SPANS})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > _ARRAY_BYTES and row[0] != rows[-1][0]:
                    yield result(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield result(rows)
    return run


def _all_stretches(length: int) -> Callable:
    """A hash of every stretch of a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, block, data in zip(*(c.to_pylist() for c in batch.columns)):
                yield _table([(anchor, block, s, xxh64_intdigest(data[s:s + length]) - (1 << 63))
                              for s in range(len(data) - length + 1)],
                             dict.fromkeys(("anchor", "block", "start", "stretch"), _LONG))
    return run


def _crowd_spans(crowd: DataFrame, length: int) -> DataFrame:
    """The same for anchors with so many different blocks that one task should
    not hold them: every stretch is counted by its hash."""
    stretches = materialize_shared(crowd.select("anchor", "block", "data").mapInArrow(
        _all_stretches(length), "anchor bigint, block bigint, start bigint, stretch bigint"), "stretches")
    twice = materialize_shared(stretches.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                               "repeated-stretches")
    return stretches.join(twice, ["anchor", "stretch"]).groupBy("anchor", "block").agg(F.flatten(F.collect_list(
        F.array(F.col("start").cast("int"), (F.col("start") + length).cast("int")))).alias("spans"))


def _remove(spans: list[int], data: bytes) -> tuple[bytes, int, int]:
    """What is left of ``data``, and how many bytes and separate runs went."""
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, spans[0::2], 1)
    np.add.at(edge, spans[1::2], -1)
    gone = np.cumsum(edge[:-1]) > 0
    runs = int(gone[:1].sum() + (np.diff(gone.astype(np.int8)) > 0).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_removed, n_spans, kept)`` for each document: its text
    as UTF-8 without every byte that lies in a string of ``length`` bytes which
    also starts anywhere else, in the same document or another.

    Stretches may overlap, and all are judged on the text as it was. ``kept`` is
    binary, as a cut may divide a character. NULL texts count as empty. Rows equal
    in id and text are copies of each other and lose all that is long enough.
    Other columns are not read. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("doc", F.xxhash64("id", "text"))
    found = materialize_shared(rows.select("doc", "text").mapInArrow(
        _find_blocks(length), "doc bigint, begin bigint, size bigint, anchor bigint, block bigint"), "blocks")
    again = materialize_shared(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "anchors")
    found = materialize_shared(found.join(again, "anchor", "left_semi"), "blocks-to-compare")

    kinds = materialize_shared(found.groupBy("anchor", "block", "size").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "begin")).alias("first")), "different-blocks")
    several = materialize_shared(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "mixed-anchors")
    wanted = kinds.join(several, "anchor").groupBy("first.doc").agg(F.collect_list(F.struct(
        "anchor", "block", (F.col("kinds") > _CROWD).alias("crowd"), "first.begin", "size")).alias("wanted"))
    texts = materialize_shared(rows.select("doc", "text").join(wanted, "doc").select("text", "wanted").mapInArrow(
        _cut_out, "anchor bigint, block bigint, crowd boolean, data binary"), "block-texts")
    compared = texts.where("not crowd").select("anchor", "block", "data").repartition("anchor").sortWithinPartitions(
        "anchor").mapInArrow(_compare(length), "anchor bigint, block bigint, spans array<int>")
    whole = kinds.where("n > 1").select("anchor", "block", F.array(F.lit(0), F.col("size").cast("int")).alias("spans"))
    spans = materialize_shared(compared.where(F.size("spans") > 0).union(whole).union(
        _crowd_spans(texts.where("crowd"), length)), "repeated-spans")

    moved = F.transform("spans", lambda x: x + F.col("begin").cast("int"))
    by_doc = found.join(spans, ["anchor", "block"]).groupBy("doc").agg(F.flatten(F.collect_set(moved)).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = []
            for text, gone in zip(batch.column(1), batch.column(2).to_pylist()):
                data = _bytes(text)
                kept, removed, runs = _remove(gone or [], data)
                left.append((len(data), removed, runs, kept))
            out = _table(left, {"n_bytes": _LONG, "n_removed": _LONG, "n_spans": _LONG, "kept": pa.binary()})
            yield pa.RecordBatch.from_arrays([batch.column(0), *out.columns], ["id", *out.schema.names])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(by_doc, "doc", "left").select("id", "text", "spans").mapInArrow(
        cut, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("id", id_col)
