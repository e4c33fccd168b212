"""Token files against encoding each whole text, on made-up texts."""

import os
import random
import shutil

from tokenizers import Tokenizer

from tablekit.llm.tokens import WordCache, _word_cache, default_tokenizer, read_token_files, write_token_files

PIECES = ["word", "Words,", " ", "  ", "\n", " \n", "\t", " ", "it's", "42", "çé", "日本", "<|endoftext|>", "\0b", "🙂", "."]


def test_word_by_word_equals_whole():
    rng = random.Random(2)
    texts = ["".join(rng.choice(PIECES) + rng.choice(["", " "]) for _ in range(rng.randrange(12))) for _ in range(3000)]
    whole = Tokenizer.from_file(default_tokenizer())
    got = WordCache(default_tokenizer(), max_words=50).encode(texts)
    assert [list(memoryview(x).cast("I")) for x in got] == [
        x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]


def test_round_trip_of_odd_rows(spark, tmp_path):
    rows = [(i, f"text {i} " * (i % 7), 0) for i in range(300, 0, -1)] + [(None, "null id", 1), (5, None, 2), (5, None, 2),
                                                                     (900, "long " * 50_000, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, part int")
    write_token_files(docs, str(tmp_path / "a"), default_tokenizer(), end_id=7)
    got = sorted(read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(default_tokenizer())
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert [(r.doc_id, list(r.ids)) for r in got] == [
        (d, whole.encode(t or "", add_special_tokens=False).ids + [7]) for d, t, _ in want]
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:i]) for i in range(len(got))]
    write_token_files(docs.limit(0), str(tmp_path / "b"), default_tokenizer())
    assert read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_a_worker_loads_each_tokenizer_file_once(tmp_path):
    path = str(shutil.copyfile(default_tokenizer(), tmp_path / "tokenizer.json"))
    first = _word_cache(path)
    assert _word_cache(path) is first
    os.utime(path, ns=(1, 1))
    assert _word_cache(path) is not first
