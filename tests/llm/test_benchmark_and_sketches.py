"""Benchmark search and document sketches against brute-force versions."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from saleskit.llm import decontamination, document_sketches


def best_similarity(text, item):
    words, wanted = decontamination.words_of(text), decontamination.words_of(item)
    runs = lambda w: Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    own, best = runs(wanted), 0.0
    for start in range(max(len(words) - len(wanted), 0) + 1):
        there = runs(words[start : start + len(wanted)])
        if union := sum((own | there).values()):
            best = max(best, sum((own & there).values()) / union)
    return best


def test_benchmark_items_equal_brute_force(spark):
    rng = random.Random(6)
    some = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    items = {i: some(60) for i in range(5)}
    texts = {}
    for i, words in items.items():
        changed = [*words]
        changed[3] = "other"
        half = words[:30] + some(30)
        texts |= {10 * i: [*some(80), *words, *some(40)], 10 * i + 1: [*some(20), *changed], 10 * i + 2: half, 10 * i + 3: some(200)}
    texts = {i: " ".join(w).upper() + "." for i, w in texts.items()} | {900: None, 901: "", 902: "..."}
    items = {i: " ".join(w) for i, w in items.items()} | {77: None, 78: ""}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    expected = {(d, i): s for d, t in texts.items() for i, w in items.items() if t and w and (s := best_similarity(t, w)) >= 0.8}
    assert len(expected) == 10
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_items(docs, benchmark).collect()}
    assert found == pytest.approx(expected)
    left = decontamination.without_items(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == texts.keys() - {d for d, _ in expected}


def test_short_items_are_found_inside_texts(spark):
    texts = {1: "It is said: the Blue, whale! sings. The blue whale", 2: "the blue", 3: "whale the blue", 4: "blue whale", 5: "Answer", 6: "no answers here", 7: None, 8: "the answer, then"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, "the blue whale"), (2, "answer"), (3, "the blue whale"), (2, "answer"), (2, "the answer then")], "item_id long, text string")
    found = sorted(tuple(r) for r in decontamination.find_items(docs, items).collect())
    assert found == [(1, 1, 1.0, 3, 3), (1, 3, 1.0, 3, 3), (5, 2, 1.0, 0, 1), (8, 2, 1.0, 0, 3)]
    assert sorted(r.doc_id for r in decontamination.without_items(docs, items).collect()) == [2, 3, 4, 6, 7]


def test_empty_benchmark_or_corpus(spark):
    docs = spark.createDataFrame([(1, "some words that stand here alone")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some words that stand here alone")], "item_id long, text string")
    assert decontamination.find_items(docs, benchmark.where("false")).isEmpty()
    assert decontamination.find_items(docs.where("false"), benchmark).isEmpty()
    assert decontamination.without_items(docs, benchmark.where("false")).count() == 1


def test_edited_texts_and_likeness(spark):
    rng = random.Random(9)
    line = lambda: " ".join(f"w{rng.randrange(900)}" for _ in range(6)) + "\n"
    texts = {i: "".join(line() for _ in range(rng.randrange(1, 120))) for i in range(0, 60, 2)}
    texts |= {61: None, 63: "", 65: "é🙂x", 67: texts[0], 69: texts[0], 71: "abc"}
    found = {r.doc_id: r for r in document_sketches.compare_with_edited(spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(3)).collect()}
    assert found.keys() == texts.keys()
    ids = sorted(texts)
    for doc_id, after in zip(ids, [*ids[1:], ids[0]], strict=True):
        row, text = found[doc_id], texts[doc_id] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + (texts[after] or "")[:quarter]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        if len(text) > 1000:
            assert row.near_edited > 0.5
        if text == (texts[after] or ""):
            assert row.near_next == 1
        elif len(text) > 1000:
            assert row.near_next < 0.2
    assert found[67].fingerprint == found[0].fingerprint == found[69].fingerprint
    assert len({r.fingerprint for r in found.values()}) == len({t or "" for t in texts.values()})


def test_unchanged_parts_show_in_any_script_and_in_long_lines(spark):
    rng = random.Random(10)
    some = lambda letters, n: "".join(rng.choices(letters, k=n))
    # made-up texts: sentences that end in consonants, Cyrillic and Chinese characters, and lines without any end
    texts = {1: " ".join(some("bcdfg ", 40) + "." for _ in range(40)), 2: " ".join(some("жопланикра ", 40) + "." for _ in range(40))}
    texts |= {3: "".join(some("天地玄黄宇宙洪荒", 30) + "。" for _ in range(40)), 4: some("天地玄黄宇宙洪荒日月", 2000), 5: some("abcdefgh ", 2000), 6: some("🙂🙃é", 900)}
    found = document_sketches.compare_with_edited(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    assert all(r.near_edited > 0.5 for r in found)
    pieces = spark.createDataFrame([*texts.items()], "doc_id long, text string").select("text", document_sketches.paragraphs(F.col("text")).alias("pieces"))
    assert all("".join(r.pieces).encode("latin-1").decode() == r.text for r in pieces.collect())


def test_likeness_equals_that_of_the_plain_digest_sets(spark):
    rng = random.Random(12)
    some = lambda n: "".join(rng.choices("abcdefghijklmnoprstuvwy  ", k=n)) + ". "
    shared = "".join(some(50) for _ in range(400))
    texts = {0: shared, 1: shared[:9000] + some(900), 2: some(30_000), 3: None, 4: "", 5: "ab" * 3000, 6: some(200), 7: shared[5000:] + some(9)}
    ids = [*texts]
    pairs = []
    for doc_id, after in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, other = texts[doc_id] or "", texts[after] or ""
        pairs.append((doc_id, text, text[: len(text) - len(text) // 4] + other[: len(text) // 4], other))
    plain = spark.createDataFrame(pairs, "doc_id long, own string, edited string, next string")
    expected = {}
    for row in plain.select("doc_id", *[document_sketches.paragraph_digests(F.col(c)).alias(c) for c in ("own", "edited", "next")]).collect():
        likeness = lambda a, b: 1 - len({*a} ^ {*b}) / (len(a) + len(b)) if a or b else 1.0
        expected[row.doc_id] = likeness(row.own, row.edited), likeness(row.own, row.next)
    found = document_sketches.compare_with_edited(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.near_edited, r.near_next) for r in found} == {i: pytest.approx(e) for i, e in expected.items()}


def test_no_documents_have_no_sketches(spark):
    assert document_sketches.compare_with_edited(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
