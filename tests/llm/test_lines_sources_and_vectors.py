"""Repeated lines, source divergence and whitening against brute-force versions."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from saleskit.llm import repeated_lines, whitening
from saleskit.llm.source_divergence import source_divergence

DOCUMENT = "doc_id long, text string, lang string, source string, line string, version int, n long, term string"


def documents(spark, rows, partitions=4):
    """Documents with columns whose names also occur inside the operators."""
    return spark.createDataFrame([(*r, "x", 1, 2, "y") for r in rows], DOCUMENT).repartition(partitions)


def plain_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def without_repeated_lines(rows):
    def key(line):
        return plain_lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        repeated = [len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and (-1 if doc_id is None else doc_id) != max(holders[key(x)]) for x in lines]
        result.append((doc_id, len(lines), sum(repeated), "\n".join(x for x, gone in zip(lines, repeated, strict=True) if not gone)))
    return Counter(result)


@pytest.mark.parametrize("common", [1, 10_000])
def test_repeated_lines_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_lines, "COMMON_LINES", common)
    rng = random.Random(3)
    pool = ["Accept All Cookies To Go On", "  accept all cookies to go on\r", "ÉCOUTEZ la radio du matin", "écoutez la radio du matin", "short", "", "\t"]
    pool += [f"line number {i} of the pool" for i in range(12)]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 9)))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "\n\n"), (53, "line number 1 of the pool"), (None, "line number 1 of the pool\nown"), (None, "line number 2 of the pool")]
    rows += [(7, "line number 3 of the pool\nanother version"), rows[0], (54, "\n".join([*["line number 4 of the pool"] * 3000, "end"]))]
    found = repeated_lines.drop_repeated_lines(documents(spark, [(*r, None, None) for r in rows])).collect()
    assert Counter(map(tuple, found)) == without_repeated_lines(rows)


def test_lines_of_an_empty_table(spark):
    assert repeated_lines.drop_repeated_lines(documents(spark, [])).collect() == []


def plain_divergence(rows, top):
    counts, holders, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", plain_lower(text))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
    result = set()
    for lang, names in sources.items():
        kept = [t for t, n in holders[lang].items() if n >= 3]
        share = lambda n, total, v=len(kept): 1 + 10**9 * (n + 1) // (total + v)
        total = {s: sum(counts[lang, s][t] for t in kept) for s in names}
        p = {s: {t: share(counts[lang, s][t], total[s]) for t in kept} for s in names}
        q = {t: share(sum(counts[lang, s][t] for s in names), sum(total.values())) for t in kept}
        for s in names:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in names - {s}]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return result


def test_source_divergence_equals_brute_force(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("word", "Größe", "ñandú", "x") for b in "abcdefghijklmnopqrst"]
    rows = []
    for i in range(150):
        weights = [1 / (1 + (j * (i % 5 + 1)) % 17) for j in range(len(words))]
        rows.append((" ".join(rng.choices(words, weights, k=rng.randrange(60))) + "; end-of 3rd.", ("de", "en", None)[i % 3], f"s{i % 5}" if i % 4 else "s0"))
    rows += [(None, "de", "silent"), ("", None, None), ("only here", "xx", "one"), ("nothing kept", "yy", "a"), ("at all", "yy", "b"), *[("same text", "en", "s1")] * 40]
    found = source_divergence(documents(spark, [(i, *r) for i, r in enumerate(rows)]), top_terms=25).collect()
    assert {tuple(r) for r in found} == plain_divergence(rows, 25)
    assert len(found) == len({(r.lang, r.source, r.part, r.item) for r in found})


def test_divergence_of_an_empty_table(spark):
    assert source_divergence(documents(spark, [])).collect() == []


def vectors(spark, rows):
    return whitening.whole_vectors(spark.createDataFrame([(i, v, None) for i, v in rows], "vec_id long, embedding array<float>, x int").repartition(3))


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(300, 6)) @ np.diag([4, 2, 1, 0.5, 0.3, 0]) + 3).astype(np.float32)
    data[:, 5] = 0.25  # never varies
    rows = [*enumerate(data.tolist()), (900, data[0].tolist()), (901, data[0].tolist())]
    unusable = [(1000, None), (1001, []), (1002, [1.0] * 5 + [None]), (1003, [math.nan] * 6), (1004, [math.inf] * 6), (1005, [1.0, 2.0]), (1006, [1e30] * 6)]
    found = vectors(spark, [*rows, *unusable])
    model = whitening.fit_whitening(found, most=4)
    whole = {i: [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for i, v in rows}
    distinct = np.array(sorted({*map(tuple, whole.values())}))
    n, sums = len(distinct), distinct.sum(axis=0).tolist()
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert (model.n, model.sums) == (n, sums)
    assert np.allclose(model.variances, variances[::-1][:4], rtol=1e-10)
    assert np.allclose(np.abs((model.components * directions[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-10)
    assert model.total_variance == pytest.approx(variances.sum())
    assert whitening.identity_error(found, model) < 1e-10
    whitened = {r.vec_id: r for r in whitening.whiten(found, model).collect()}
    assert whitened.keys() == whole.keys()
    for i, x in whole.items():
        assert whitened[i].deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True))
        assert np.allclose(whitened[i].whitened, (np.array(x) - np.array(sums) / n) @ model.components / np.sqrt(model.variances))
    assert len(whitening.fit_whitening(found).variances) == 5


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.fit_whitening(vectors(spark, [])) is None
    assert whitening.fit_whitening(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])])) is None


def test_deviations_beyond_64_bits_stay_exact():
    model = whitening.Whitening(10**9, [10**15, 0], np.eye(2), np.ones(2), 2.0)
    assert model.deviations(np.array([[10**6 + 7, 3]])) == [(7 * 10**9) ** 2 + (3 * 10**9) ** 2]
