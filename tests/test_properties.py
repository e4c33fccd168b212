"""Property tests on generated small tables: the exact ROC area equals the
pairwise (Mann-Whitney) count with ties as one half, and running positions
equal a plain sort, whatever the partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablekit.operators.metrics import roc_auc
from tablekit.operators.windows import sequence_number

ROWS = st.lists(st.tuples(st.integers(0, 1), st.one_of(st.none(), st.integers(0, 6).map(lambda x: x / 6))),
                min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_auc_is_the_pairwise_probability(spark, rows):
    df = spark.createDataFrame(rows, "label int, score double")
    got = roc_auc(df).first()
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    assert (got["n_pos"], got["n_neg"]) == (len(pos), len(neg))
    if not pos or not neg:
        assert got["auc"] is None
        return
    # an unscored row ranks below every scored row and ties with other unscored rows
    def key(s):
        return -1.0 if s is None else s
    want = sum((key(a) > key(b)) + 0.5 * (key(a) == key(b)) for a in pos for b in neg) / (len(pos) * len(neg))
    assert abs(got["auc"] - want) < 1e-12


KEYED = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 5)), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(KEYED, st.integers(1, 5), st.integers(1, 6))
def test_running_positions_equal_a_sort(spark, rows, parts, ranges):
    data = [(i, g, t) for i, (g, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g string, t int").repartition(parts)
    got = {r["id"]: r["n"] for r in sequence_number(df, ["t", "id"], ["g"], name="n", n_ranges=ranges).collect()}
    want = {}
    for key in {g for _, g, _ in data}:
        for k, r in enumerate(sorted([r for r in data if r[1] == key], key=lambda r: (r[2], r[0])), 1):
            want[r[0]] = k
    assert got == want
