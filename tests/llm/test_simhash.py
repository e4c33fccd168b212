"""SimHash groups against all pairs, on made-up texts and random bits."""

import random

import numpy as np
import xxhash

from tablekit.llm import simhash
from tablekit.llm.components import connected_components


def groups_by_all_pairs(prints, max_bits):
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_fingerprint_by_definition():
    for text in ("", " \t\n", "One", "a B", "The cat sat on the mat the cat sat", "ünï code\x0bİ words here"):
        words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) & (2**64 - 1) == want
    assert simhash.fingerprint(None) == 0


def test_links_find_every_close_pair(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    prints = {c for c in centres}
    for c in centres:
        for _ in range(12):
            c ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(c)
    prints = sorted(int(np.array(p, np.uint64).view(np.int64)) for p in prints)
    for max_bits in (2, 3):
        links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints * 2], "fp bigint"), max_bits)
        rows = links.collect()
        assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= max_bits for r in rows)
        found = {r.node: r.component for r in connected_components(links).collect()}
        want = groups_by_all_pairs(prints, max_bits)
        assert [found.get(p, p) for p in prints] == [prints[r] for r in want]


def test_groups_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(5000))
    rows = [(5, "same text here now", 1), (3, "Same  text\there now", 1), (9, None, 2), (8, "", 2), (8, "", 2),
            (None, "only one", 3), (7, long, 4), (6, long + " more", 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fp int")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {(5, 3), (3, 3), (9, 8), (8, 8), (None, None), (7, 6), (6, 6)}
    assert simhash.near_duplicate_groups(docs).count() == len(rows)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).selectExpr("id + 1 as a", "id as b").union(
        spark.createDataFrame([(500, 501), (501, 500), (600, 600), (None, 3)], "a bigint, b bigint"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500, 600: 600}
