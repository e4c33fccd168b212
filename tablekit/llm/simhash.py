"""SimHash fingerprints and near-duplicate groups by bit distance.

Two fingerprints at most ``max_bits`` bits apart are found by meeting in the
middle: each emits the fingerprints around it within half that distance, and
two that are close emit one in common. A half of an odd distance is rounded
up for fingerprints with an even number of set bits and down for the others,
which suffices because fingerprints an odd distance apart differ in that
parity. Where it is rounded up, the outermost variants flip bits within one
half of the word only: of ``2h + 1`` differing bits, ``h + 1`` always share a
half. No pair within the distance is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations, groupby, repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..session import materialize_shared
from .components import connected_components

BITS = 64
_CHUNK = 1 << 17  # shingles whose bits are counted at once
_VARIANTS_AT_ONCE = 1 << 22


def fingerprint(text: str | None, n_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    than ``n_words`` words is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - n_words + 1, 1)
    spans = map(slice, starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(seed)), np.uint64, n)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, n, _CHUNK):
        votes += np.unpackbits(hashes[i:i + _CHUNK].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view(np.int64)[0])


def add_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_words: int = 3) -> DataFrame:
    """``(id, fp)`` for every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), n_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fp"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, f"id {narrow.schema['id'].dataType.simpleString()}, fp bigint")


def _signed(bits: Iterable[int]) -> int:
    """The 64-bit integer with these bits set."""
    return int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))


def flip_masks(max_bits: int) -> tuple[list[int], list[int]]:
    """The bit flips applied to fingerprints of even and of odd parity."""
    near = max_bits // 2
    inner = [_signed(c) for k in range(near + 1) for c in combinations(range(BITS), k)]
    if max_bits % 2 == 0:
        return inner, inner
    halves = (range(BITS // 2), range(BITS // 2, BITS))
    outer = [_signed(c) for c in chain.from_iterable(combinations(half, near + 1) for half in halves)]
    return inner + outer, inner


def _links(variant: np.ndarray, fp: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs of fingerprints that emitted the same variant, one star for each such
    variant. Its centre is the fingerprint closest to the variant; only when all
    are farther than half the distance is nothing linked, and any of those that
    are close also meet nearer by."""
    ordered = np.sort(variant)
    met = np.isin(variant, ordered[1:][ordered[1:] == ordered[:-1]])
    variant, fp = variant[met], fp[met]
    away = np.bitwise_count((variant ^ fp).view(np.uint64))
    order = np.lexsort((fp, away, variant))
    variant, fp, away = variant[order], fp[order], away[order]
    first = np.append(True, variant[1:] != variant[:-1])[:len(variant)]
    star = np.cumsum(first) - 1
    centre = fp[first][star]
    linked = ~first & (away[first][star] <= max_bits // 2)
    linked &= np.bitwise_count((centre ^ fp).view(np.uint64)) <= max_bits
    return np.unique(np.stack([centre[linked], fp[linked]]), axis=1)


class Blocks:
    """Splits the space of fingerprints into ``2**n`` blocks, by the parities of
    ``n`` groups of bits. The variants of a fingerprint fall into few blocks, so
    it is sent once to each of these and its variants are made there."""

    def __init__(self, n: int, max_bits: int):
        self.max_bits = max_bits
        groups = [[b for b in range(BITS) if b * n // BITS == g] for g in range(n)]
        self.groups = [_signed(g) for g in groups]
        self.masks = []  # for fingerprints of even and odd parity: the flips that lead from their block to another
        for masks in flip_masks(max_bits):
            masks = np.array(masks, np.int64)
            steps = self.block(masks)
            self.masks.append({step: masks[steps == step] for step in np.unique(steps).tolist()})

    def block(self, fp: np.ndarray) -> np.ndarray:
        parity = lambda bits: np.bitwise_count((fp & np.int64(bits)).view(np.uint64)) % 2
        return sum(parity(bits).astype(np.int64) << i for i, bits in enumerate(self.groups))

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each block with all fingerprints that have variants there."""
        for batch in batches:
            fp = batch.column(0).to_numpy()
            odd = np.bitwise_count(fp.view(np.uint64)) % 2
            own, there, sent = self.block(fp), [], []
            for parity, masks in enumerate(self.masks):
                for step in masks:
                    there.append(own[odd == parity] ^ step)
                    sent.append(fp[odd == parity])
            there, sent = np.concatenate(there), np.concatenate(sent)
            order = np.argsort(there, kind="stable")
            blocks, starts = np.unique(there[order], return_index=True)
            packed = [x.tobytes() for x in np.split(sent[order], starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(packed, pa.binary())], ["block", "fps"])

    def meet(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between the fingerprints in each block whose variants meet there."""
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for block, sent in groupby(rows, key=lambda row: row[0]):
            fp = np.concatenate([np.frombuffer(x, np.int64) for _, x in sent])
            steps, odd = self.block(fp) ^ block, np.bitwise_count(fp.view(np.uint64)) % 2
            groups = [(fp[(odd == parity) & (steps == step)], flips)
                      for parity, masks in enumerate(self.masks) for step, flips in masks.items()]
            parts = sum(len(x) * len(flips) for x, flips in groups) // _VARIANTS_AT_ONCE + 1
            for part in range(parts):
                variants, origins = [], []
                for x, flips in groups:
                    variant = (x[:, None] ^ flips).ravel()
                    here = variant % parts == part
                    variants.append(variant[here])
                    origins.append(np.repeat(x, len(flips))[here])
                a, b = _links(np.concatenate(variants), np.concatenate(origins), self.max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3, n_blocks: int | None = None) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of ``fingerprints (fp)``
    that join all within ``max_bits`` bits of each other, directly or through
    others. A variant meets at most as many fingerprints as surround it, so no
    group grows with the data. There are 256 blocks, or more if a block would
    hold more variants than a task takes at once."""
    distinct = materialize_shared(fingerprints.select("fp").distinct(), "distinct-fingerprints")
    if n_blocks is None:
        n_variants = distinct.count() * max(map(len, flip_masks(max_bits)))
        n_blocks = max(256, n_variants // _VARIANTS_AT_ONCE)
    blocks = Blocks(ceil(log2(n_blocks)), max_bits)
    return (distinct.mapInArrow(blocks.send, "block bigint, fps binary").repartition("block").sortWithinPartitions("block")
            .mapInArrow(blocks.meet, "a bigint, b bigint").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n_words: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """``(id_col, fp, component_id)``: the smallest id among all documents
    reachable over links of at most ``max_bits`` differing bits.

    Exact copies share a fingerprint and are compared once. NULL and blank
    texts have fingerprint 0 and link like any other. Rows with a NULL id get
    their group's smallest id (NULL if it has none). Repeated rows each give a
    row. Other columns of ``docs`` are not read. An empty table gives no rows.
    """
    prints = materialize_shared(add_fingerprints(docs, id_col, text_col, n_words), "fingerprints")
    smallest = prints.groupBy("fp").agg(F.min("id").alias("smallest"))
    labels = connected_components(fingerprint_links(prints, max_bits))
    grouped = smallest.join(labels.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "smallest", F.coalesce("component", "fp").alias("component"))
    grouped = materialize_shared(grouped, "fingerprint-groups")
    roots = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_print = materialize_shared(grouped.join(roots, "component").select("fp", "component_id"), "fingerprint-roots")
    return prints.join(by_print, "fp").select(F.col("id").alias(id_col), "fp", "component_id")
