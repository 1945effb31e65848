"""Benchmark items found in documents, by SimHash windows and multi-index Hamming blocks.

A window of a text is as long as the benchmark item it is held against. Only
windows that hold one of the benchmark's five-word shingles can be similar
enough, so only these get a SimHash fingerprint. Fingerprints within the
radius agree with an item's in one of nine blocks but for two bits at most, so
one table per block returns all such items. The exact weighted similarity of
the shingles then decides. Items of fewer words are found word by word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from saleskit.llm.common import small_batches

WORD = re.compile(r"\w+")
SHINGLE = 5
#: Bits by which fingerprints may differ. At a similarity of 0.8 they differ in about 10 of 64, hardly ever in more than this.
RADIUS = 18
BLOCKS = [(64 * i // 9, 64 * (i + 1) // 9) for i in range(9)]
#: Bytes of benchmark texts that travel to the tasks at a time; a larger benchmark takes several passes.
TOGETHER = 32 << 20


def words_of(text: str | None) -> list[str]:
    """Lower-case words without punctuation."""
    return WORD.findall(text.lower()) if text else []


def shingles(words: list[str]) -> list[int]:
    """Hashes of all runs of five words."""
    return [xxh64_intdigest(" ".join(run)) for run in zip(*(words[i:] for i in range(SHINGLE)), strict=False)]


class HammingIndex:
    """Finds all of a set of fingerprints within the radius, by tables over blocks of bits."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        self.tables = []
        for start, stop in BLOCKS:
            table = defaultdict(list)
            flips = [sum(1 << b for b in own) for n in range(RADIUS // len(BLOCKS) + 1) for own in combinations(range(stop - start), n)]
            for i, value in enumerate((fingerprints >> np.uint64(start) & np.uint64((1 << stop - start) - 1)).tolist()):
                for flip in flips:
                    table[value ^ flip].append(i)
            self.tables.append({k: np.array(v) for k, v in table.items()})

    def near(self, fingerprint: int) -> list[int]:
        """Places of all fingerprints within the radius."""
        found = [t[b] for t, (start, stop) in zip(self.tables, BLOCKS, strict=True) if (b := fingerprint >> start & (1 << stop - start) - 1) in t]
        if not found:
            return []
        found = np.unique(np.concatenate(found))
        return found[np.bitwise_count(self.fingerprints[found] ^ np.uint64(fingerprint)) <= RADIUS].tolist()


class Benchmark:
    """Items with what the search needs, by their length in words."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.exact: dict[tuple[str, ...], list[int]] = defaultdict(list)
        self.items: list[tuple[int, int, Counter]] = []
        for item_id, text in items:
            words = words_of(text)
            if len(words) >= SHINGLE:
                self.items.append((item_id, len(words), Counter(shingles(words))))
            elif words:
                self.exact[tuple(words)].append(item_id)
        self.number = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for _, text in items for w in words_of(text)))}
        self.of: dict[int, set[int]] = defaultdict(set)  # shingle -> lengths of its items
        for _, length, own in self.items:
            for s in own:
                self.of[s].add(length)
        run = lambda words: self._run([self.number[w] for w in words])
        runs = {run(words[i : i + SHINGLE]) for _, text in items for words in [words_of(text)] for i in range(len(words) - SHINGLE + 1)}
        self.runs = np.array(sorted(runs), np.uint64)
        self.short = {n: np.array(sorted(run(words) for words in self.exact if len(words) == n), np.uint64) for n in {len(words) for words in self.exact}}
        self.index = {}
        for length in {n for _, n, _ in self.items}:
            own = [i for i, item in enumerate(self.items) if item[1] == length]
            prints = np.array([_simhash(_bits(list(self.items[i][2].elements())).sum(axis=0), length - SHINGLE + 1) for i in own], np.uint64)
            self.index[length] = own, HammingIndex(prints)

    @staticmethod
    def _run(numbers):
        """One 64-bit key of some word numbers in a row."""
        return reduce(lambda key, n: (key * 0x9E3779B97F4A7C15 + n) & 0xFFFFFFFFFFFFFFFF, numbers, 0)

    def numbers(self, texts: list[list[str]]) -> np.ndarray:
        """Numbers of all words in a row, 0 for words that the benchmark lacks."""
        get = self.number.get
        return np.array([get(w, 0) for t in texts for w in t], np.uint64)

    @staticmethod
    def hits(ids: np.ndarray, sizes: np.ndarray, runs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, place and index in ``runs`` of every run of ``length`` words that is among ``runs``."""
        if len(ids) < length or not len(runs):
            return (np.empty(0, np.int64),) * 3
        known = ids > 0
        n = len(ids) - length + 1
        at = np.flatnonzero(reduce(np.logical_and, (known[i : i + n] for i in range(length))))
        key = np.zeros(len(at), np.uint64)
        for i in range(length):
            key = key * np.uint64(0x9E3779B97F4A7C15) + ids[at + i]
        found = np.minimum(np.searchsorted(runs, key), len(runs) - 1)
        same = runs[found] == key
        at, found = at[same], found[same]
        ends = np.cumsum(sizes)
        text = np.searchsorted(ends, at, "right")
        inside = at + length <= ends[text]
        return text[inside], (at - ends[text] + sizes[text])[inside], found[inside]

    def short_items(self, texts: list[list[str]], ids: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item_id, 1.0, first word, words) of the first place of each item of fewer words than a shingle."""
        for length, runs in self.short.items():
            text, place, run = self.hits(ids, sizes, runs, length)
            _, firsts = np.unique(text * len(runs) + run, return_index=True)
            for t, p in zip(text[firsts].tolist(), place[firsts].tolist(), strict=True):
                for item_id in self.exact.get(tuple(texts[t][p : p + length]), ()):
                    yield t, item_id, 1.0, p, length

    def matches(self, words: list[str], hits: list[int], similarity: float) -> list[tuple[int, float, int, int]]:
        """(item_id, similarity, first word, words) of the best window of each item that is similar enough."""
        first, last = max(0, hits[0] - max(self.index)), hits[-1] + max(self.index) + SHINGLE
        own = shingles(words[first:last])
        sums = np.concatenate([np.zeros((1, 64), np.int64), np.cumsum(_bits(own), axis=0, dtype=np.int64)])
        lengths: dict[int, set[int]] = defaultdict(set)  # length -> starts of windows that hold a hit
        for hit in hits:
            for length in self.of.get(own[hit - first], ()):
                n = min(length - SHINGLE + 1, len(own))
                lengths[length].update(range(max(0, hit - first - n + 1), min(hit - first, len(own) - n) + 1))
        best: dict[int, tuple[float, int, int]] = {}
        for length, starts in lengths.items():
            places, index = self.index[length]
            n = min(length - SHINGLE + 1, len(own))
            at = np.array(sorted(starts))
            prints = np.packbits(2 * (sums[at + n] - sums[at]) > n, axis=1, bitorder="little").view("<u8")[:, 0]
            for start, fingerprint in zip(at.tolist(), prints.tolist(), strict=True):
                near = index.near(fingerprint)
                window = Counter(own[start : start + n]) if near else None
                for i in near:
                    item_id, _, wanted = self.items[places[i]]
                    alike = sum((window & wanted).values()) / sum((window | wanted).values())
                    if alike >= similarity and alike > best.get(item_id, (0,))[0]:
                        best[item_id] = alike, first + start, n + SHINGLE - 1
        return [(item_id, *found) for item_id, found in best.items()]


def _bits(hashes: list[int]) -> np.ndarray:
    return np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)


def _simhash(counts: np.ndarray, n: int) -> int:
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def _passes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Benchmark items in shares of bounded size, each sent to the tasks."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    passes = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TOGETHER) + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    for i in range(passes):
        yield benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in items.where(part == i).collect()])


def _found(known: Benchmark, texts: list[str | None], similarity: float) -> list[tuple]:
    """(place of the text, item_id, similarity, first word, words) of every item found."""
    cut = [words_of(t) for t in texts]
    ids, sizes = known.numbers(cut), np.array([len(t) for t in cut], np.int64)
    rows = [*known.short_items(cut, ids, sizes)]
    text, place, _ = known.hits(ids, sizes, known.runs, SHINGLE)
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))[: len(text)].tolist()
    for a, b in zip(starts, [*starts[1:], len(text)], strict=False):
        rows += [(int(text[a]), *m) for m in known.matches(cut[text[a]], place[a:b].tolist(), similarity)]
    best = {row[:2]: row for row in sorted(rows, key=lambda row: (row[2], -row[3]))}
    return [*best.values()]


def find_items(df: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words) for every document and item it contains.

    An item counts as contained if some window of its length in words has a
    weighted Jaccard similarity of five-word shingles of ``similarity`` or
    more, each shingle weighted by how often it occurs; the row tells the
    best window. Items of fewer than five words count as
    contained where their words follow each other in the text. NULL and empty texts match nothing, repeated item
    ids count as one item, and rows that repeat a doc_id each give their rows.
    """
    docs = df.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = pa.schema([("doc_id", "int64"), ("item_id", "int64"), ("similarity", "float64"), ("first_word", "int64"), ("n_words", "int64")])

    def one_pass(sent: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Benchmark(sent.value)
            for batch in small_batches(batches, "text"):
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[i], *found) for i, *found in _found(known, batch.column("text").to_pylist(), similarity)]
                columns = list(zip(*rows, strict=True)) or [()] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        return docs.mapInArrow(run, "doc_id long, item_id long, similarity double, first_word long, n_words long")

    return reduce(DataFrame.union, map(one_pass, _passes(benchmark)))


def without_items(df: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Rows of ``df`` whose text contains no benchmark item, with all their columns; see ``find_items``."""

    def one_pass(docs: DataFrame, sent: Broadcast) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Benchmark(sent.value)
            for batch in small_batches(batches, "text"):
                clean = np.ones(batch.num_rows, bool)
                clean[[row[0] for row in _found(known, batch.column("text").to_pylist(), similarity)]] = False
                yield batch.filter(pa.array(clean))

        return docs.mapInArrow(run, docs.schema)

    return reduce(one_pass, _passes(benchmark), df)
