"""Source divergence, whitening and exact search against brute-force versions, and on odd input.

All texts and vectors here are made up for the tests.
"""

import re
from collections import Counter

import numpy as np
import pytest

from forumlake.llm import exact_search
from forumlake.llm.source_divergence import UNIT, source_divergence
from forumlake.llm.whitening import whiten

DOCS = "doc_id long, text string, lang string, source string, term string, i string, n long"
VECTORS = "vec_id long, embedding array<double>, x string, key long, rank string"


def vectors_of(spark, rows):
    """Vectors with extra columns named as the operators' own."""
    return spark.createDataFrame([(i, v if v is None else list(map(float, v)), "x", None, "y") for i, v in rows], VECTORS)


def expected_divergence(docs, least_docs, top):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    words = [(lang or "", source or "", re.findall("[a-z\x80-\U0010ffff]+", (text or "").translate(lower))) for text, lang, source in docs]
    out = set()
    for lang in {w[0] for w in words}:
        in_docs = Counter(t for a, _, ws in words if a == lang for t in set(ws))
        kept = [t for t, n in in_docs.items() if n >= least_docs]

        def shares(source=None, lang=lang, kept=kept):
            counts = Counter(t for a, s, ws in words if a == lang and source in (None, s) for t in ws)
            total = sum(counts[t] for t in kept) + len(kept)
            return counts, {t: 1 + UNIT * (counts[t] + 1) // total for t in kept}

        sources = {s: shares(s) for s in {w[1] for w in words if w[0] == lang}}
        whole = shares()[1]
        for s, (counts, p) in sources.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, (_, q) in sources.items() if o != s]
            terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if counts[t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                for rank, (value, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most], 1):
                    out.add((lang, s, part, item, value, rank))
    return out


def test_source_divergence_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    words = ["Apple", "pear's", "café", "ÉCOLE", "日本", "plum", "fig-tree", "x1y", "Zebra", "don t"]
    docs = []
    for i in range(90):
        source = "abc"[i % 3] if i % 7 else None
        picked = rng.choice(words, rng.integers(0, 15), p=np.roll(np.arange(1, 11) / 55, i % 3))
        docs.append((" ".join(picked), ["en", "de", None][i % 5 % 3], source))
    docs += [(None, "en", "empty"), ("", None, None), ("once only", "xx", "a"), ("1 2 3", "xx", "b"), ("apple " * 50_000, "en", "a")]
    docs += [docs[0]] * 4
    table = spark.createDataFrame([(i, *d, "z", "z", 1) for i, d in enumerate(docs)], DOCS)
    for least_docs, top in ((3, 200), (2, 2)):
        got = source_divergence(table, least_docs, top).collect()
        want = expected_divergence(docs, least_docs, top)
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert {(r["item"], r["value"]) for r in got if r["lang"] == "xx"} == {("a", 0), ("b", 0)}
    assert source_divergence(table.limit(0)).count() == 0


BAD = [None, [np.nan, *[1.0] * 5], [np.inf, *[1.0] * 5]]


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_matches_numpy(spark, weigh_copies):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(80, 6)) * [3, 2, 1.5, 1, 0.5, 0.2] + 1
    rows = np.concatenate([base, np.repeat(base[:1], 60, axis=0), base[:5]])
    table = vectors_of(spark, [*enumerate(rows), *((900 + i, v) for i, v in enumerate(BAD)), (None, rows[3])])
    x = np.floor(64 * rows).astype(int) + 1_000_000
    fit = np.concatenate([x, x[3:4]]) if weigh_copies else np.unique(x, axis=0)
    cov = np.cov(fit.T, bias=True)
    values, axes = (a[..., ::-1] for a in np.linalg.eigh(cov))
    got = whiten(table, components=4, weigh_copies=weigh_copies).collect()
    assert len(got) == 4 * (len(rows) + 1)
    for r in got:
        i, j = 3 if r["vec_id"] is None else r["vec_id"], r["component"] - 1
        assert r["n"] == len(fit)
        assert r["deviation"] == sum(int(len(fit) * a - s) ** 2 for a, s in zip(x[i], fit.sum(axis=0), strict=True))
        assert abs(r["whitened"]) == pytest.approx(abs((x[i] - fit.mean(axis=0)) @ axes[:, j] / values[j] ** 0.5), abs=1e-8)
        assert r["explained"] == pytest.approx(values[j] / np.trace(cov)) and r["identity_error"] < 1e-9


def test_whitening_of_little(spark):
    assert whiten(vectors_of(spark, [])).count() == 0
    assert whiten(vectors_of(spark, [(1, [1, 2]), (2, [1, 2]), (3, None)])).count() == 0
    assert whiten(vectors_of(spark, [(1, []), (2, [])])).count() == 0
    flat = whiten(vectors_of(spark, [(1, [1, 2]), (2, [3, 2]), (3, [5])])).collect()  # the last is filled up with a zero
    assert len(flat) == 6 and all(r["identity_error"] < 1e-9 for r in flat)
    huge = whiten(vectors_of(spark, [(i, [1e300 * (-1) ** i, i]) for i in range(400)])).collect()
    assert {r["deviation"] for r in huge} == {None} or all(r["deviation"] > 0 for r in huge)


def best(rows, asked, k):
    """Scores in Python's whole numbers, each id ranked by the best of its vectors."""
    out = set()
    for q in {i for i, _ in asked}:
        scores = {}
        for _, a in (x for x in asked if x[0] == q):
            for i, v in rows:
                if i != q:
                    scores[i] = max(scores.get(i, -(10**30)), sum(int(x) * int(y) for x, y in zip(a, v, strict=True)))
        out |= {(q, n, i, s) for n, (i, s) in enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k], 1)}
    return out


@pytest.mark.parametrize("spread", [0.2, 3, 4000])
def test_search_matches_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", 100)
    monkeypatch.setattr(exact_search, "BATCH", 7)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(260, 6)) * spread
    rows = [*enumerate(base), *((300 + i, base[20]) for i in range(60)), (20, base[20]), (21, base[40]), (400, [0] * 6)]
    whole = [(i, np.floor(64 * np.asarray(v))) for i, v in rows]
    table = vectors_of(spark, rows + [(500 + 20 * i, v) for i, v in enumerate(BAD)] + [(None, base[0])])
    got = exact_search.top_matches(table, table.where("vec_id % 20 = 0"), k=9).collect()
    want = best(whole, [x for x in whole if x[0] % 20 == 0], 9)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_search_of_little(spark):
    few = vectors_of(spark, [(0, [1, 2]), (1, [1]), (2, []), (3, None)])
    got = exact_search.top_matches(few, few.where("vec_id = 0"), scale=1).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1), (0, 2, 2, 0)]
    assert exact_search.top_matches(few, few.limit(0)).count() == exact_search.top_matches(few.limit(0), few).count() == 0
    assert exact_search.top_matches(few.where("vec_id = 0"), few.where("vec_id = 0")).count() == 0
