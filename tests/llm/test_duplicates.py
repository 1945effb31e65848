"""Near-duplicate groups and repeated passages against brute-force versions."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from saleskit.llm import near_duplicates, repeated_passages
from saleskit.llm.components import connected_components


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_a_chain_a_star_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 140)]
    found = connected_components(spark.createDataFrame([*chain, *star, (5, 5), (0, 1), (None, 3), (200, 200)], "a long, b long")).collect()
    groups = {}
    for row in found:
        groups.setdefault(row.component, set()).add(row.node)
    assert sorted(map(sorted, groups.values())) == [list(range(61)), list(range(100, 140))]


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "one", "ONE", "É é", *["copy of the same text"] * 20]
    for _ in range(12):
        base = rng.choices(words, k=400)
        texts += [" ".join(base), " ".join([*base, "more"]), " ".join(["Less", *base[1:]])]
    rows = [(3 * i + 1, t, 0) for i, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = smallest_reachable(prints, links)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, component_id long").repartition(4)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (prints[i], expected[i]) for i in prints}
    assert len(found) == len(rows)


def test_large_shards_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TREE_SIZE", 5)
    rng = random.Random(1)
    bases = [rng.getrandbits(63) for _ in range(4)]
    values = sorted({b ^ 1 << rng.randrange(12) ^ 1 << rng.randrange(12) for b in bases for _ in range(15)})
    links = [(r.a, r.b) for r in near_duplicates.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3).collect()]
    near = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 3]
    assert smallest_reachable(values, links) == smallest_reachable(values, near)


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a b c d", "x"), (2, "a b c d", "y"), (None, "other words stand here", None), (4, None, "z"), (4, "", "z")]
    left = near_duplicates.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert left.columns == ["doc_id", "text", "source"]
    assert sorted(r.text or "" for r in left.collect()) == ["", "a b c d", "other words stand here"]


def without_repeats(texts):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        raw = (texts[doc_id] or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(raw[i : i + 100])
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        result[doc_id] = (len(raw), sum(gone), len(re.findall(b"\1+", gone)), kept)
    return result


def passages():
    rng = random.Random(7)
    text = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    shared, long = text(150), text(900)
    texts = {i: text(80) + shared + text(rng.randrange(200)) for i in range(2, 40)}
    return texts | {
        1: None,
        50: "",
        51: "a" * 1500,
        52: "a" * 99,
        53: "ab" * 400 + "a" * 130,
        54: long,
        55: long,
        56: long[300:] + long[:450],
        57: long[:99] + "!" + long[100:199],
        58: text(40_000) + long[100:201] + shared,
    }


def test_removed_repeats_equal_brute_force(spark):
    texts = passages()
    df = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, n_bytes int").repartition(5)
    found = repeated_passages.remove_repeats(df).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == without_repeats(texts)


def test_columns_that_look_like_row_numbers_stay(spark):
    same = "the same text of nine words in three rows"
    df = spark.createDataFrame([(i // 2, same, 10 - i, -i) for i in range(3)], "doc_id long, text string, _row long, row_number long")
    assert [(r._row, r.row_number) for r in near_duplicates.one_of_each_group(df.coalesce(1)).collect()] == [(10, 0)]
    assert sorted((r._row, r.row_number) for r in repeated_passages.remove_repeats(df).collect()) == [(8, -2), (9, -1), (10, 0)]


def test_common_grams_are_dealt_out_without_losing_repeats(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "TOGETHER", 3)
    texts = passages()
    found = repeated_passages.remove_repeats(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == without_repeats(texts)


def test_suffix_ranks_order_prefixes():
    symbols = np.random.default_rng(3).integers(1, 4, 300)
    ranks = repeated_passages.prefix_ranks(symbols, len(symbols))
    suffixes = [symbols[i:].tolist() for i in range(len(symbols))]
    assert sorted(range(len(symbols)), key=lambda i: ranks[i]) == sorted(range(len(symbols)), key=lambda i: suffixes[i])


def test_too_many_symbols_for_one_array_are_refused():
    with pytest.raises(ValueError):
        repeated_passages.prefix_ranks(np.ones(repeated_passages.MOST_SYMBOLS, np.int64), 1)


def test_rows_without_an_own_id_are_told_apart(spark):
    rng = random.Random(12)
    one, other = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(2))
    rows = [(None, one), (None, one), (None, "x" + one), (7, other), (7, other), (8, one + other)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(bytes(r.kept).decode() for r in found if len(r.kept) > 1) == sorted([one, other])


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).isEmpty()
    assert repeated_passages.remove_repeats(none).isEmpty()
