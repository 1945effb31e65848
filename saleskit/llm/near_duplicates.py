"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints within the radius agree on all bits of some combination of bit
blocks, so each distinct fingerprint goes to one shard per combination. Every
shard holds a BK-tree: children hang under the integer Hamming distance to
their parent, and a search follows only the edges within the radius of the
distance at hand. Shards travel to the tasks by shuffle, not by broadcast,
since their number grows with the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from saleskit.llm.common import ascii_lower_words, small_batches, stored, unused_name
from saleskit.llm.components import connected_components

#: Most fingerprints in one tree; a larger shard is searched as several trees, each pair of them once.
TREE_SIZE = 4096


def simhash(hashes: list[np.ndarray]) -> np.ndarray:
    """64-bit fingerprints: a bit is set if more than half of a row's hashes have it; no hashes give 0."""
    sizes = np.array([len(h) for h in hashes], np.int64)
    result = np.zeros(len(hashes), np.uint64)
    if filled := np.flatnonzero(sizes).tolist():
        bits = np.unpackbits(np.concatenate([hashes[i] for i in filled]).astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ends = np.cumsum(sizes[filled]).tolist()
        counts = np.stack([bits[a:b].sum(axis=0, dtype=np.int64) for a, b in zip([0, *ends], ends, strict=False)])
        result[filled] = np.packbits(2 * counts > sizes[filled][:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return result


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``words`` words; of the whole sequence if it is shorter."""
    found = ascii_lower_words(text)
    if not found:
        return np.empty(0, np.uint64)
    runs = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False)) if len(found) > words else [b" ".join(found)]
    return np.array([xxh64_intdigest(run, 42) for run in runs], np.uint64)


def fingerprints(df: DataFrame, words: int = 3, text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row over its whole text, the fingerprint as a signed 64-bit integer.

    Texts without words, NULL included, have fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 2 << 20):
            found = simhash([shingle_hashes(t, words) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return df.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def tree_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all values within ``radius`` bits of each other, directly or through others.

    One link for each value that joins a group, however many are near it.
    """
    group = {v: v for v in values}

    def top(v: int) -> int:
        while group[v] != v:
            group[v] = v = group[group[v]]
        return v

    links, children = [], {values[0]: {}}
    for value in values[1:]:
        waiting = [values[0]]
        while waiting:
            node = waiting.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius and (a := top(node)) != (b := top(value)):
                group[b] = a
                links.append((node, value))
            waiting += [c for d, c in children[node].items() if -radius <= d - distance <= radius]
        node = values[0]
        while (child := children[node].setdefault((node ^ value).bit_count(), value)) != value:
            node = child
        children[value] = {}
    return links


def bit_masks(radius: int) -> list[int]:
    """Masks of three of ``radius`` + 3 blocks of bits: values within the radius agree under one of them at least."""
    cuts = [64 * i // (radius + 3) for i in range(radius + 4)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return [signed(sum(own)) for own in combinations(blocks, 3)]


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints; all within ``radius`` bits get connected."""
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(bit_masks(radius))])
    keyed = distinct.select("fingerprint", F.inline(keys))
    shards = keyed.groupBy("mask", "bits").count().where("count > 1")
    trees = F.ceil(F.col("count") / TREE_SIZE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int")
    pairs = F.explode(F.expr("transform(sequence(0, trees - 1), t -> struct(least(t, own) AS first, greatest(t, own) AS second))"))
    members = (
        keyed.join(shards, ["mask", "bits"])
        .withColumn("trees", trees)
        .withColumn("own", own)
        .select("mask", "bits", "fingerprint", pairs.alias("pair"))
        .select("mask", "bits", "pair.first", "pair.second", "fingerprint")
    )
    tree = ["mask", "bits", "first", "second"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at = [], None
        for batch in batches:
            rows, links = batch.to_pydict(), []
            for *key, value in zip(*rows.values(), strict=True):
                if key != at:
                    links += tree_links(held, radius) if len(held) > 1 else []
                    held, at = [], key
                held.append(value & (1 << 64) - 1)
            yield _link_batch(links)
        yield _link_batch(tree_links(held, radius) if len(held) > 1 else [])

    return members.repartition(*tree).sortWithinPartitions(*tree).mapInArrow(run, "a long, b long")


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    both = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])


def near_duplicate_groups(df: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Two documents are linked if their fingerprints differ in at most
    ``radius`` bits; ``component_id`` is the smallest doc_id that links reach.
    Equal fingerprints meet in one aggregation first, so groups of copies of
    any size cost one entry. Texts without words (NULL too) share fingerprint
    0. Rows that repeat a doc_id each get a row; NULL ids count as no id when
    the smallest is sought.
    """
    marked = stored(fingerprints(df, words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(near_links(distinct, radius))
    linked = stored(components.join(distinct, components.node == distinct.fingerprint).select("fingerprint", "component", "first_id"), "linked")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = distinct.join(linked.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint", "left")
    return marked.join(groups.select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def one_of_each_group(df: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with the smallest doc_id.

    Where ids repeat or are missing, rows are numbered in a stored copy, and
    the first in that order stays.
    """
    total, different = df.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    rows, number = df, "doc_id"
    if different < total:
        number = unused_name(df, "row_number")
        rows = stored(df.withColumn(number, F.monotonically_increasing_id()), "numbered-texts")
    groups = near_duplicate_groups(rows.select(F.col(number).alias("doc_id"), "text"), words, radius)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(number))
    left = rows.join(first, number, "left_semi")
    return left if number == "doc_id" else left.drop(number)
