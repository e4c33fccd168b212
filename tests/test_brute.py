"""Jobs checked against plain (or NumPy) computations of the same
result on the small and odd tables."""

from __future__ import annotations

import hashlib
import json
import math
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablekit.plans import accounts, bags, matrix, messages, models, observations, purchases, survey, text

from .oracle import norm

WHICH = ["small_dir", "odd_dir"]


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def expect(items):
    return sorted((tuple(norm(x) for x in r) for r in items), key=repr)


def py_slice(seq, a=None, b=None, c=None):
    return None if seq is None else seq[a:b:c]


@pytest.mark.parametrize("which", WHICH)
def test_tag_element_access(spark, request, which):
    base = request.getfixturevalue(which)
    want = []
    for r in table(base, "record_bags"):
        t = r["tags"]
        if t is None:
            want.append((r["bag_id"],) + (None,) * 9)
            continue
        n = len(t)
        want.append((r["bag_id"], n, t[0] if n else None, t[-1] if n else None, t[1:3], t[0] if n else None,
                     t[1:], t[-1] if n else None, t[:-1], ", ".join(x for x in t if x is not None)))
    assert rows(bags.tag_element_access(spark, base)) == expect(want)


@pytest.mark.parametrize("which", WHICH)
def test_tag_membership(spark, request, which):
    base = request.getfixturevalue(which)
    data = table(base, "record_bags")
    counts = {}
    for r in data:
        for x in r["tags"] or []:
            if x is not None:
                counts[x] = counts.get(x, 0) + 1
    x = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    want = []
    for r in data:
        t = r["tags"]
        if t is None:
            want.append((r["bag_id"], None, None, None))
        else:
            want.append((r["bag_id"], x in t, t.count(x), t.index(x) if x in t else None))
    assert rows(bags.tag_membership(spark, base)) == expect(want)


@pytest.mark.parametrize("which", WHICH)
def test_tag_edits(spark, request, which):
    base = request.getfixturevalue(which)
    want = []
    for r in table(base, "record_bags"):
        t = r["tags"]
        if t is None:
            want.append((r["bag_id"],) + (None,) * 6)
            continue
        ins = list(t)
        ins.insert(1, "ins")
        rep = list(t)
        if rep:
            rep[0] = "first"
        rem = list(t)
        if rem:
            rem.remove(t[-1])
        want.append((r["bag_id"], t + ["new", "more"], ins, rep, rem, t * 2, t * 0))
    assert rows(bags.tag_edits(spark, base)) == expect(want)


def _code_point_sort(t):
    return sorted([x for x in t if x is not None]) + [x for x in t if x is None]


@pytest.mark.parametrize("which", WHICH)
def test_nums_sort_filter(spark, request, which):
    base = request.getfixturevalue(which)
    want = []
    for r in table(base, "record_bags"):
        u, t = r["nums"], r["tags"]
        want.append((r["bag_id"], u[::-1], sorted(u), [e * e for e in u if e % 2 == 0], [e for e in u if e > 100],
                     None if t is None else _code_point_sort(t)))
    assert rows(bags.nums_sort_filter(spark, base)) == expect(want)


@pytest.mark.parametrize("which", WHICH)
def test_tags_nums_zip(spark, request, which):
    base = request.getfixturevalue(which)
    want = []
    for r in table(base, "record_bags"):
        t, u = r["tags"], r["nums"]
        if t is None:
            want.append((r["bag_id"], None, None, None, None))
            continue
        pairs = list(zip(t, u))
        distinct = list(dict.fromkeys(pairs))
        want.append((r["bag_id"], pairs, distinct, [p[0] for p in pairs], [p[1] for p in pairs]))
    assert rows(bags.tags_nums_zip(spark, base)) == expect(want)


def _dict(entries):
    d = {}
    for e in entries:
        d[e["key"]] = e["value"]
    return d


@pytest.mark.parametrize("which", WHICH)
def test_entry_jobs(spark, request, which):
    base = request.getfixturevalue(which)
    data = table(base, "record_bags")
    fields, maps, lookup, items, upd = [], [], [], [], []
    for r in data:
        e, b = r["entries"], r["bag_id"]
        first = e[0] if e else None
        fields.append((b, first and first["key"], first and first["value"],
                       [first["key"], first["value"]] if first else None, len(e)))
        d = _dict(e)
        maps.append((b, d, len(d)))
        lookup.append((b, d["color"] if "color" in d else "none", "size" in d))
        items += [(b, k, v) for k, v in d.items()]
        u = dict(d)
        u.update({"tier": "gold", "extra": "x"})
        popped = d.get("color")
        without = {k: v for k, v in d.items() if k != "color"}
        keys = list(d)
        last_k = keys[-1] if keys else None
        upd.append((b, list(u.items()), popped, list(without.items()), last_k, d[last_k] if keys else None,
                    [(k, d[k]) for k in keys[:-1]]))
    assert rows(bags.entry_record_fields(spark, base)) == expect(fields)
    assert rows(bags.entries_to_map(spark, base)) == expect(maps)
    assert rows(bags.entry_lookup(spark, base)) == expect(lookup)
    assert rows(bags.entry_items_rows(spark, base)) == expect(items)
    assert rows(bags.entry_update_pop(spark, base)) == expect(upd)


def _count(s, sub):
    return s.count(sub)


@pytest.mark.parametrize("which", WHICH)
def test_string_search_and_split(spark, request, which):
    base = request.getfixturevalue(which)
    search, split = [], []
    for r in table(base, "text_lines"):
        s, i = r["text"], r["line_id"]
        if s is None:
            search.append((i,) + (None,) * 7)
            split.append((i, None, None, None))
            continue
        search.append((i, len(s), "the" in s, s.startswith("the"), s.endswith("."), s.find("and"), s.count("is"),
                       s[0:100].count("is")))
        ws = re.compile(r"\s+", re.UNICODE)
        stripped = re.sub(r"^\s+|\s+$", "", s)
        split.append((i, stripped, [w for w in ws.split(s) if w], s.split(", ", 2)))
    assert rows(text.string_search(spark, base)) == expect(search)
    assert rows(text.whitespace_strip_split(spark, base)) == expect(split)


@pytest.mark.parametrize("which", WHICH)
def test_account_label_and_listing_edits(spark, request, which):
    base = request.getfixturevalue(which)
    from decimal import ROUND_HALF_UP, Decimal

    def two(x):
        return "null" if x is None else str(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

    def s(x):
        return "null" if x is None else str(x)
    want = [(r["id"], f"{s(r['account_name'])} #{r['id']} limit {two(r['credit_limit'])} ({s(r['status'])})")
            for r in table(base, "account_rows")]
    assert rows(accounts.account_label_format(spark, base)) == expect(want)
    want = []
    for r in table(base, "house_listings"):
        d, h, rc = r["district"], r["house_name"], r["room_count"]
        want.append((r["listing_id"], d and d.upper(), h and h.lower(), rc and rc.replace("+", " plus "),
                     None if d is None or h is None else f"{d}/{h}"))
    assert rows(accounts.listing_text_edits(spark, base)) == expect(want)


def _json_amount(data):
    """Reference extraction with the standard library (made-up test of intent)."""
    if data is None:
        return ""
    try:
        doc = json.loads(data, parse_float=str, parse_int=str)
    except ValueError:
        return ""
    if not isinstance(doc, dict):
        return ""
    price = doc.get("price")
    if not isinstance(price, dict) or price.get("amount") is None:
        return ""
    a = price["amount"]
    return a if isinstance(a, str) else json.dumps(a)


@pytest.mark.parametrize("which", WHICH + ["mid_dir"])
def test_message_price_amount(spark, request, which):
    base = request.getfixturevalue(which)
    want = [(r["msg_id"], r["received_at"], _json_amount(r["data"])) for r in table(base, "status_messages")]
    assert rows(messages.message_price_amount(spark, base)) == expect(want)


@pytest.mark.parametrize("which", WHICH)
def test_vector_jobs(spark, request, which):
    base = request.getfixturevalue(which)
    data = table(base, "matrix_rows")
    elem, mask = [], []
    for r in data:
        v, k = r["vals"], (r["matrix_id"], r["row_idx"])
        if v is None:
            elem.append(k + (None,) * 5)
            mask.append(k + (None,) * 4)
            continue
        elem.append(k + ([None if e is None else 2 * e + 1 for e in v],
                         [None if e is None or e < 0 else math.sqrt(e) for e in v],
                         [None if e is None or e <= 0 else math.log(e) for e in v],
                         [None if e is None else (e if e >= 0 else 0) for e in v],
                         [None if e is None else float(e) for e in v]))
        mask.append(k + ([None if e is None else e > 50 for e in v], [e for e in v if e is not None and e > 50],
                         [i for i, e in enumerate(v) if e is not None and e > 50],
                         [v[i] if i < len(v) else None for i in (0, 2, 4)]))
    assert rows(matrix.vector_elementwise(spark, base)) == expect(elem)
    assert rows(matrix.vector_mask_gather(spark, base)) == expect(mask)


def _matrices(data):
    m = {}
    for r in data:
        m.setdefault(r["matrix_id"], {})[r["row_idx"]] = r["vals"]
    return m


@pytest.mark.parametrize("which", WHICH)
def test_matrix_jobs(spark, request, which):
    base = request.getfixturevalue(which)
    mats = _matrices(table(base, "matrix_rows"))
    dots, reshape, center, sym, red = [], [], [], [], []
    for mid, rws in mats.items():
        for i, v in rws.items():
            if i + 1 in rws:
                w = rws[i + 1]
                ok = v is not None and w is not None and len(v) == len(w) and None not in v and None not in w
                dots.append((mid, i, sum(a * b for a, b in zip(v, w)) if ok else None))
        present = [v for v in rws.values() if v is not None]
        widths = {len(v) for v in present}
        if len(present) == len(rws) and len(widths) == 1:
            cells = [e for i in sorted(rws) for e in rws[i]]
            if len(cells) % 4 == 0:
                reshape += [(mid, k // 4, k % 4, e) for k, e in enumerate(cells)]
        cols = {}
        for v in present:
            for j, e in enumerate(v):
                if e is not None:
                    cols.setdefault(j, []).append(e)
        means = {j: sum(x) / len(x) for j, x in cols.items()}
        for i, v in rws.items():
            if v is not None:
                center.append((mid, i, [None if e is None or j not in means else e - means[j] for j, e in enumerate(v)]))
        n = len(rws)
        maxw = max(widths) if widths else None
        if maxw == n and set(rws) == set(range(n)):
            def cell(i, j):
                v = rws.get(i)
                return v[j] if v is not None and j < len(v) else None
            keys = {(i, j) for i, v in rws.items() if v is not None for j in range(len(v))}
            keys |= {(j, i) for i, j in keys}
            ok = all(cell(i, j) is not None and cell(j, i) is not None
                     and abs(cell(i, j) - cell(j, i)) <= 1e-8 + 1e-5 * abs(cell(j, i)) for i, j in keys)
            sym.append((mid, n, ok))

        def st(xs):
            m = sum(xs) / len(xs)
            var = sum((x - m) ** 2 for x in xs) / len(xs)
            return (len(xs), sum(xs), m, var, math.sqrt(var), max(xs))
        allx = [e for v in present for e in v if e is not None]
        if allx:
            red.append((mid, "all", None) + st(allx))
        red += [(mid, "column", j) + st(x) for j, x in cols.items()]
        for i, v in rws.items():
            xs = [e for e in (v or []) if e is not None]
            if xs:
                red.append((mid, "row", i) + st(xs))
    assert rows(matrix.row_dot_products(spark, base)) == expect(dots)
    assert rows(matrix.matrix_reshape(spark, base)) == expect(reshape)
    assert rows(matrix.matrix_column_center(spark, base)) == expect(center)
    assert rows(matrix.matrix_symmetry_check(spark, base)) == expect(sym)
    assert rows(matrix.matrix_reductions(spark, base)) == expect(red)


def _u(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) / 2 ** 32


@pytest.mark.parametrize("which", WHICH)
def test_keyed_random_columns(spark, request, which):
    from decimal import ROUND_HALF_UP, Decimal
    base = request.getfixturevalue(which)
    want = []
    for r in table(base, "observations"):
        i = r["obs_id"]
        z = math.sqrt(-2 * math.log(1 - _u(2, i))) * math.cos(2 * math.pi * _u(3, i))
        z_abs = abs(float(Decimal(10 * z).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))
        want.append((i, _u(1, i), z, z_abs, "A" if _u(4, i) < 0.3 else "B", 5 + math.floor(10 * _u(5, i))))
    assert rows(observations.keyed_random_columns(spark, base)) == expect(want)


def _ranks_ok(values, q, p, eps=0.001):
    xs = sorted(values)
    n = len(xs)
    lo = sum(1 for x in xs if x < q)
    hi = sum(1 for x in xs if x <= q)
    return q in xs and lo - eps * n <= p * n <= hi + eps * n + 1


@pytest.mark.parametrize("which", WHICH)
def test_approximate_quantiles_are_within_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    lines = {r["line_id"]: r for r in table(base, "purchase_lines")}
    by_item = {}
    for r in lines.values():
        by_item.setdefault(r["item"], []).append(r["price"])
    for r in purchases.approx_price_quantiles(spark, base).collect():
        prices = [x for x in by_item[r["item"]] if x is not None]
        assert r["n"] == len(prices)
        if not prices:
            assert r["q50"] is None
            continue
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert _ranks_ok(prices, q, p)
    people = table(base, "survey_people")
    out = survey.impute_median_columns(spark, base).collect()
    assert len(out) == len(people)
    for col in ("height", "age"):
        vals = [r[col] for r in people if r[col] is not None and not (isinstance(r[col], float) and math.isnan(r[col]))]
        missing = len(people) - len(vals)
        fills = [o[col] for o in out]
        assert None not in fills or not vals
        extra = sorted(fills)
        # the fill value is the one value whose count grew by the number of missing cells
        counts = {}
        for x in extra:
            counts[x] = counts.get(x, 0) + 1
        before = {}
        for x in vals:
            before[x] = before.get(x, 0) + 1
        grown = [x for x in counts if counts[x] - before.get(x, 0) == missing]
        assert any(_ranks_ok(vals, g, 0.5) for g in grown)


def _newton_logistic(X, y, iters=50):
    beta = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ beta))
        W = p * (1 - p)
        step = np.linalg.solve(X.T @ (X * W[:, None]), X.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def _design(base):
    obs = [r for r in table(base, "observations")
           if all(r[c] is not None and not (isinstance(r[c], float) and math.isnan(r[c]))
                  for c in ["y", "c1", "c2"] + observations.FEATURES)]
    train = [r for r in obs if _u(0, r["obs_id"]) < 0.7]

    def levels(col):
        counts = {}
        for r in train:
            counts[r[col]] = counts.get(r[col], 0) + 1
        return [k for k, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))][:-1]
    lv = {c: levels(c) for c in ("c1", "c2")}

    def x(r):
        return [1.0] + [r[c] for c in observations.FEATURES] + [float(r[c] == l) for c in ("c1", "c2") for l in lv[c]]
    names = ["intercept"] + observations.FEATURES + [f"{c}_{l}" for c in ("c1", "c2") for l in lv[c]]
    return obs, train, x, names


def test_logistic_fit_reaches_the_optimum(spark, mid_dir):
    obs, train, x, names = _design(mid_dir)
    X = np.array([x(r) for r in train])
    y = np.array([r["y"] for r in train], dtype=float)
    beta = _newton_logistic(X, y)
    got = {r["term"]: r["estimate"] for r in models.logistic_coefficients(spark, mid_dir).collect()}
    assert set(got) == set(names)
    for n, b in zip(names, beta):
        assert abs(got[n] - b) <= 1e-3 * max(abs(b), 1e-3), (n, got[n], b)
    scores = {r["obs_id"]: r for r in models.logistic_scores(spark, mid_dir).collect()}
    test = [r for r in obs if _u(0, r["obs_id"]) >= 0.7]
    assert set(scores) == {r["obs_id"] for r in test}
    for r in test[:200]:
        p = 1 / (1 + math.exp(-np.dot(x(r), beta)))
        assert abs(scores[r["obs_id"]]["probability"] - p) < 1e-4


def test_classifier_report_matches_brute_force(spark, mid_dir):
    report = {r["split"]: r for r in models.observation_classifier(spark, mid_dir).collect()}
    obs, train, x, names = _design(mid_dir)
    beta = _newton_logistic(np.array([x(r) for r in train]), np.array([r["y"] for r in train], dtype=float))
    for split in ("train", "test"):
        part = [r for r in obs if (_u(0, r["obs_id"]) < 0.7) == (split == "train")]
        p = [1 / (1 + math.exp(-np.dot(x(r), beta))) for r in part]
        y = [r["y"] for r in part]
        pos = [s for s, t in zip(p, y) if t == 1]
        neg = [s for s, t in zip(p, y) if t == 0]
        auc = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
        tp = sum(1 for s, t in zip(p, y) if s > 0.5 and t == 1)
        fp = sum(1 for s, t in zip(p, y) if s > 0.5 and t == 0)
        fn = sum(1 for s, t in zip(p, y) if s <= 0.5 and t == 1)
        r = report[split]
        assert r["n"] == len(part)
        assert abs(r["auc"] - auc) < 0.002
        assert abs(r["precision"] - tp / (tp + fp)) < 0.01 and abs(r["recall"] - tp / (tp + fn)) < 0.01


def test_formula_features(spark, small_dir):
    obs = [r for r in table(small_dir, "observations")
           if all(r[c] is not None and not (isinstance(r[c], float) and math.isnan(r[c]))
                  for c in ["y", "c1", "c2"] + observations.FEATURES)]

    def levels(col):
        counts = {}
        for r in obs:
            counts[r[col]] = counts.get(r[col], 0) + 1
        return [k for k, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))][:-1]
    lv = {c: levels(c) for c in ("c1", "c2")}
    want = [(r["obs_id"], [r[c] for c in observations.FEATURES]
             + [float(r[c] == l) for c in ("c1", "c2") for l in lv[c]], float(r["y"])) for r in obs]
    assert rows(models.formula_features(spark, small_dir)) == expect(want)


def test_principal_components_and_least_squares(spark, mid_dir):
    emb = np.array([r["embedding"] for r in table(mid_dir, "embeddings")], dtype=np.float32).astype(float)
    vals, vecs = np.linalg.eigh(np.cov(emb, rowvar=False))
    order = np.argsort(vals)[::-1][:5]
    got = sorted(matrix.principal_components(spark, mid_dir).collect(), key=lambda r: r["component"])
    for r, k in zip(got, order):
        v = vecs[:, k]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert abs(r["variance"] - vals[k]) <= 1e-6 * vals[k]
        assert np.allclose(r["loading"], v, atol=1e-5)
    obs = [r for r in table(mid_dir, "observations")
           if all(r[c] is not None and not math.isnan(r[c]) for c in ("normal1", "normal2", "normal3"))]
    A = np.array([[r["normal1"], r["normal3"]] for r in obs])
    b = np.array([r["normal2"] for r in obs])
    sol = np.linalg.lstsq(A, b, rcond=None)[0]
    got = {r["term"]: r["estimate"] for r in observations.least_squares_fit(spark, mid_dir).collect()}
    assert abs(got["normal1"] - sol[0]) < 1e-6 * max(1, abs(sol[0]))
    assert abs(got["normal3"] - sol[1]) < 1e-6 * max(1, abs(sol[1]))


@pytest.mark.parametrize("which", WHICH)
def test_week_calendars_follow_datetime(spark, request, which):
    import datetime as dt
    from tablekit.plans import calendars
    base = request.getfixturevalue(which)
    want = []
    for r in table(base, "date_spans"):
        s, e = r["start_date"], r["end_date"]
        if e is None:
            continue
        cut = int(e.strftime("%U"))
        for y in range(s.year, e.year + 1):
            for w in range(52):
                if y == e.year and w >= cut:
                    continue
                if w == 0:
                    jan1 = dt.date(y, 1, 1)
                    start = jan1 - dt.timedelta(days=jan1.weekday())
                else:
                    start = dt.datetime.strptime(f"{y}-{w}-1", "%Y-%W-%w").date()
                want.append((r["span_id"], f"{y}-{w + 1:02d}", start, start + dt.timedelta(days=6)))
    assert rows(calendars.numbered_week_calendar(spark, base)) == expect(want)
    labels = {r["line_id"]: r["week_u"] for r in purchases.purchase_date_labels(spark, base).collect()}
    for r in table(base, "purchase_lines")[:500]:
        assert labels[r["line_id"]] == int(r["bought_at"].strftime("%U"))


@pytest.mark.parametrize("which", WHICH)
def test_embedding_centering(spark, request, which):
    base = request.getfixturevalue(which)
    data = [r for r in table(base, "embeddings") if r["embedding"] is not None]
    emb = np.array([r["embedding"] for r in data], dtype=np.float32).astype(float)
    mean = emb.mean(axis=0)
    got = {r["vec_id"]: r["centered"] for r in matrix.embedding_centering(spark, base).collect()}
    assert set(got) == {r["vec_id"] for r in data}
    for r, e in zip(data, emb):
        assert np.allclose(got[r["vec_id"]], e - mean, atol=1e-9)
