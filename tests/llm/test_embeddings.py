"""Vector groups against all pairs, on made-up vectors."""

import numpy as np

from tablekit.llm.embeddings import near_duplicate_vectors


def by_all_pairs(rows, threshold):
    usable = [(i, np.array(v, float) / np.linalg.norm(np.array(v, float)), y) for i, v, y in rows
              if y is not None and v is not None and None not in v and np.isfinite(v).all() and any(v)]
    links, root = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    pairs = [(i, j) for n, (i, a, x) in enumerate(usable) for j, b, y in usable[:n] if x == y and a @ b >= threshold]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            if root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    return {i: (links[i], root[i]) for i in links}


def test_forest_finds_nearly_all_links(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((150, 16))
    near = [c + rng.standard_normal(16) * rng.choice([0.05, 0.2, 0.3]) for c in centres for _ in range(4)]
    dense = [centres[0] + rng.standard_normal(16) * 0.02 for _ in range(150)]
    vectors = [*centres, *near, *dense, *dense[:40]]
    rows = [(i, np.float32(v).tolist(), int(i % 3 == 0)) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    want = by_all_pairs(rows, 0.93)
    # one leaf in blocks is exact; a forest of small leaves misses little
    for size, block, least in ((10_000, 60, 1.0), (100, 50, 0.97)):
        found = near_duplicate_vectors(table, leaf_size=size, block_size=block).collect()
        got = {r.vec_id: (r.n_links, r.component_id) for r in found}
        assert len(found) == len(rows) and all(got[i][0] <= want[i][0] for i in got)
        assert sum(g[0] for g in got.values()) >= least * sum(w[0] for w in want.values())
        assert np.mean([got[i] == want[i] for i in got]) >= (1.0 if least == 1 else 0.85)


def test_vectors_that_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None), (6, None, 1),
            (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1), (9, [inf, 1.0], 1), (10, [None, 1.0], 1), (11, [], 1), (12, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").selectExpr("*", "1 as id", "2 as block")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (2, 1)} | {i: (0, i) for i in range(4, 13)}
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_a_dense_group_keeps_its_links(spark):
    rng = np.random.default_rng(8)
    centre = rng.standard_normal(32)
    vectors = np.concatenate((rng.standard_normal((4000, 32)), centre + rng.standard_normal((2000, 32)) * 0.22))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum() - len(unit)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, label int")
    found = near_duplicate_vectors(table, leaf_size=60, block_size=1000).agg({"n_links": "sum"}).first()[0]
    assert 0.95 * want <= found <= want


def test_each_length_links_among_itself(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0, 0.0], 1), (5, [1.0, 0.0, 0.0], 1), (6, [3.0, 0.1, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (2, 4), 5: (2, 4), 6: (2, 4)}
