"""Token-id files: documents encoded once and kept as Parquet list columns.

The files hold one row per document in id order, with the ids as a
dictionary-encoded list and the position within the part as delta-encoded
numbers. Row groups and pages are kept small and carry page indexes, so a
reader that wants a few documents, or only the lengths, reads little else.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
}
_BYTES_AT_ONCE = 4 << 20


#: The character that stands for each byte in a byte-level vocabulary: printable ones for themselves.
_PRINTED = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}


class WordCache(dict):
    """Token ids of texts, as bytes of 32-bit integers, word by word.

    A byte-level tokenizer that splits texts by its own pattern never merges
    across a single space or line break between two other characters. Such texts
    are the encodings of their words, each with what stands before it, and most
    words recur. Plain words go straight to the tokenizer's model; a text in
    which white space meets white space is encoded as a whole.
    """

    def __init__(self, path: str, max_words: int = 50_000):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer, self.max_words = Tokenizer.from_file(path), max_words
        self.model = self.tokenizer.model
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not spec.get("normalizer")
                        and not any(t["content"].isalpha() or not t["content"].strip(punctuation) or " " in t["content"] or t["lstrip"] or t["rstrip"]
                                    or t["single_word"] for t in spec["added_tokens"]))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _piece(self, text: str, space: str = "") -> bytes:
        """The ids of what the pattern leaves in one piece."""
        if not text.isascii() or text == "\n":
            text = text.encode("utf-8", "surrogatepass").decode("latin-1").translate(_BYTE_CHARS)
        return array("I", [t.id for t in self.model.tokenize(space + text)]).tobytes()

    def _add(self, words: list[str]) -> None:
        """Encode words as ``encode`` splits them: after a space unless they start with white space."""
        space, line = chr(_BYTE_CHARS[32]), self._piece("\n")
        stops: dict[str, bytes] = {"": b""}
        other = []
        tokenize, known = self.model.tokenize, self.get
        for word in words:
            if word.isalpha():
                if word not in self:
                    marked = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARS)
                    self[word] = array("I", [t.id for t in tokenize(space + marked)]).tobytes()
                continue
            before, bare = (word[0], word[1:]) if word[0] in " \n" else ("", word)
            letters = bare.rstrip(punctuation)
            if not letters.isalpha():
                other.append(word)
                continue
            ids = None if before else known(letters)
            if ids is None:
                ids = self._piece(letters, "" if before else space)
                if not before:
                    self[letters] = ids
            stop = bare[len(letters):]
            if stop not in stops:
                stops[stop] = self._piece(stop)
            self[word] = (line if before == "\n" else b"") + ids + stops[stop]
        texts = [w[1:] if w[0] == " " else w if w[0] == "\n" else " " + w for w in other]
        self.update(zip(other, self._ids(texts)))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word or not texts:
            return self._ids(texts)
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " \n"), " ")
        starts, distinct = split.offsets.to_numpy().copy(), pc.dictionary_encode(split.values)
        words, places = distinct.dictionary.to_numpy(zero_copy_only=False).tolist(), distinct.indices.to_numpy().copy()
        # the first word has no space before it in the text; one marks it here
        first = places[starts[:-1]]
        places[starts[:-1]] = len(words) + np.arange(len(texts))
        words += [" " + words[i] for i in first]
        del split, distinct
        pa.default_memory_pool().release_unused()  # many tasks share a machine
        if len(self) > self.max_words:
            recurring = {w: self[w] for w in self.keys() & words}
            self.clear()
            self.update(recurring)
        self._add([w for w in words if w not in self and w and not w[-1].isspace()])
        known = list(map(self.get, words))
        missing = np.zeros(len(words), bool)
        if None in known:
            missing = np.array([x is None for x in known])
            known = [x or b"" for x in known]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), np.frombuffer(b"".join(known), np.uint32))
        ids = lists.take(pa.array(places)).flatten().to_numpy()
        ends = np.append(0, np.cumsum(sizes[places]))[starts]
        whole = np.logical_or.reduceat(missing[places], starts[:-1])
        return [self._ids([text])[0] if by_text else ids[a:b].tobytes() for text, by_text, a, b in zip(texts, whole, ends, ends[1:])]


@lru_cache(1)
def _loaded(path: str, changed: int) -> WordCache:
    return WordCache(path)


def _word_cache(path: str) -> WordCache:
    """The cache for a tokenizer file, loaded once by each worker, however many tasks it runs."""
    return _loaded(path, os.stat(path).st_mtime_ns)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``(id, text)`` with about four megabytes of text, or one text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(int(np.searchsorted(sizes, before + _BYTES_AT_ONCE, "right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, add ``end_id`` and write the ids in ascending id
    order to the new folder ``path``.

    Columns: ``id_col, part, part_start, n_tokens, ids``. A NULL text counts as
    empty and so holds the end id alone; a NULL id comes first; rows with the
    same id stay next to each other in the order of their texts. Strings of
    special tokens in a text become these tokens. Other columns of ``docs`` are
    not written. An empty table gives a folder without rows.
    """
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _word_cache(tokenizer_file)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for ids, texts in (part.columns for part in _slices(batch)):
                found = [x + end for x in cache.encode([t or "" for t in texts.to_pylist()])]
                sizes = np.array([len(x) // 4 for x in found])
                ends = start + np.cumsum(sizes)
                values = np.frombuffer(b"".join(found), np.int32)
                lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), values)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([part] * len(found), pa.int32()), pa.array(ends - sizes), pa.array(sizes), lists],
                    ["id", "part", "part_start", "n_tokens", "ids"])
                start = int(ends[-1])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    (narrow.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(run, f"id {kind}, part int, part_start bigint, n_tokens bigint, ids array<int>")
     .withColumnRenamed("id", id_col).write.options(**WRITE_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_token_files`` with ``start``, the number of ids
    in all documents before each. Only a row for each written part is summed up
    in one place."""
    tokens = spark.read.parquet(path)
    sizes = tokens.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.expr("coalesce(sum(size) over (order by part rows between unbounded preceding and 1 preceding), 0)")
    offsets = F.broadcast(sizes.select("part", before.alias("before")))
    return tokens.join(offsets, "part").withColumn("start", F.col("part_start") + F.col("before")).drop(
        "part", "part_start", "before")


def default_tokenizer() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
