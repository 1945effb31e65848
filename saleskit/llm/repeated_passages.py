"""Removal of long passages that occur earlier in the corpus, by suffix arrays.

Every string of ``WINDOW`` bytes is found where it starts. Suffixes that may
share one are brought together: each string belongs to the segment around its
smallest 32-byte gram, so equal strings belong to segments with equal grams,
wherever they stand. Equal segments are one suffix class and need no further
comparison. All other segments that share a gram meet in one task, which sorts
their suffixes with a difference cover: triples at two of three places are
sorted and named, the names are ranked by recursion, the remaining suffixes
are merged in, and neighbours in that order are compared. Where a gram has more
segments than one array takes, its strings are dealt out and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleskit.llm.common import small_batches, stored

#: Bytes of a string that counts as repeated.
WINDOW = 100
GRAM = 32
#: Bytes of a text that are cut into segments at a time.
PIECE = 1 << 20
#: Bytes of segments that share a gram and are sorted together at most; more are dealt out by their strings.
TOGETHER = 1 << 19
#: Bytes of segments from which on a suffix array takes no further gram.
ARRAY_BYTES = 1 << 19
#: Symbols that a suffix array has fewer than, so that three names fit 64 bits.
MOST_SYMBOLS = 1 << 20
#: Tasks among which the segments of one gram are dealt.
SALTS = 16
NO_ID = -(2**63)
U = np.uint64


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * U(0x9E3779B97F4A7C15) ^ b + U(0x632BE59BD9B4E019)
    x ^= x >> U(29)
    x *= U(0xBF58476D1CE4E5B9)
    return x ^ x >> U(32)


def segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Segments of all strings of the texts: text, first start, number of starts, gram hash, content hash.

    The content covers all bytes of the segment's strings and the gram's place in them.
    """
    raw = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    long = ends - starts >= WINDOW
    if not long.any():
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, U),) * 2
    key, size = _mix(raw.astype(U), U(7)), 1
    while size < 64:
        key = _mix(key[: len(key) - size], key[size:])
        size *= 2
        if size == GRAM:
            gram = key
    last = len(raw) - WINDOW + 1
    # smallest gram of every string, the first one of equals: hash above, place below
    least = (gram << U(24)) | np.arange(len(gram), dtype=U)
    grams, size = WINDOW - GRAM + 1, 1
    while size * 2 <= grams:
        least = np.minimum(least[: len(least) - size], least[size:])
        size *= 2
    least = np.minimum(least[:last], least[grams - size :][:last])
    place = (least & U((1 << 24) - 1)).astype(np.int64)
    inside = np.zeros(last + 1, np.int64)
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, np.minimum(ends[long] - WINDOW + 1, last), -1)
    inside = np.cumsum(inside[:last]) > 0
    cut = np.append(True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1]))
    cut[starts[starts < last]] = True
    first = np.flatnonzero(cut)
    count = np.diff(np.append(first, last))
    first, count = first[inside[first]], count[inside[first]]
    place, length = place[first], count - 1 + WINDOW
    content = _mix(_mix(key[first], key[first + (length - 64) // 2]), _mix(key[first + length - 64], ((place - first) * 256 + length).astype(U)))
    text = np.searchsorted(ends, first, "right")
    return text, first - starts[text], count, gram[place], content


def prefix_ranks(symbols: np.ndarray, reach: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``reach`` symbols at least, with a difference cover modulo 3.

    Suffixes that differ in these symbols have ranks in their order; those
    that don't have ranks next to each other. Symbols are positive, 0 ends
    a string, and there are fewer than MOST_SYMBOLS.
    """
    n = len(symbols)
    if n >= MOST_SYMBOLS:
        raise ValueError(f"{n} symbols are too many for one suffix array")
    if n < 4:
        padded = [tuple(symbols[i:].tolist()) for i in range(n)]
        return np.array([sorted(padded).index(s) for s in padded], np.int64)
    text = np.append(symbols, [0, 0, 0]).astype(np.int64)
    base = int(text.max()) + 1
    one, two, rest = np.arange(1, n, 3), np.arange(2, n, 3), np.arange(0, n, 3)
    both = np.append(one, two)
    triples = (text[both] * base + text[both + 1]) * base + text[both + 2]
    order = np.argsort(triples)
    changed = np.append(True, triples[order[1:]] != triples[order[:-1]])
    names = np.empty(len(both), np.int64)
    names[order] = np.cumsum(changed)
    if reach > 3 and not changed.all():
        ranks = prefix_ranks(np.concatenate([names[: len(one)], [0], names[len(one) :]]), -(-reach // 3))
        names = np.delete(ranks, len(one)) + 1
    rank = np.zeros(n + 3, np.int64)
    rank[both] = names
    top = int(names.max()) + 1
    pair = lambda i: text[i] * top + rank[i + 1]
    triple = lambda i: (text[i] * base + text[i + 1]) * top + rank[i + 2]

    def smaller(values: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many of ``others``, which are in order, are smaller than each value."""
        order = np.argsort(values)
        found = np.empty(len(values), np.int64)
        found[order] = np.searchsorted(others, values[order])
        return found

    result = np.empty(n, np.int64)
    sampled = smaller(names, np.sort(names))
    rest_pairs, rest_triples = pair(rest), triple(rest)
    sorted_pairs = np.sort(rest_pairs)
    result[one] = sampled[: len(one)] + smaller(pair(one), sorted_pairs)
    result[two] = sampled[len(one) :] + smaller(triple(two), np.sort(rest_triples))
    result[rest] = smaller(rest_pairs, sorted_pairs) + smaller(rest_pairs, np.sort(pair(one))) + smaller(rest_triples, np.sort(triple(two)))
    return result


def repeated_strings(pieces: list[bytes], order: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings of the pieces that also start earlier in them: the piece and the place in its text of each.

    ``order`` and ``starts`` say where each piece stands: its text's place among
    all texts and its place in that text. No two pieces share a start.
    """
    raw = np.frombuffer(b"\0".join([*pieces, b"\0" * 8]), np.uint8)
    sizes = np.array([len(p) for p in pieces]) + 1
    begins = np.cumsum(sizes) - sizes
    symbols = raw[: sizes.sum()].astype(np.int64) + 1
    symbols[begins + sizes - 1] = 0
    counts = sizes - WINDOW
    piece = np.repeat(np.arange(len(pieces)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[piece] + offset
    ranked = np.argsort(prefix_ranks(symbols, WINDOW)[at], kind="stable")
    piece, offset, at = piece[ranked], offset[ranked], at[ranked]
    words = np.zeros(len(symbols), U)  # 8 bytes from each place on
    for i in range(8):
        words |= raw[i : i + len(symbols)].astype(U) << U(8 * i)
    same = np.ones(len(at) - 1, bool)
    for i in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        left = np.flatnonzero(same)
        same[left] = words[at[left] + i] == words[at[left + 1] + i]
    run = np.cumsum(np.append(True, ~same))
    start = starts[piece] + offset
    placed = np.lexsort((start, order[piece], run))
    later = np.append(False, np.diff(run[placed]) == 0)
    return piece[placed][later], start[placed][later]


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def _all_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments by gram; within a batch only the first of equal segments stays open, so copies meet as few rows."""
    for batch in small_batches(batches, "text", PIECE):
        texts = [t or b"" for t in batch.column("text").to_pylist()]
        ids, rows, many = batch.column("doc_id").to_numpy(), batch.column("_row").to_numpy(), len(texts) > 1
        for begin in range(0, max(len(texts[0]) - WINDOW + 1, 1), PIECE) if not many else (0,):
            text, start, count, gram, content = segments(texts if many else [texts[0][begin : begin + PIECE + WINDOW - 1]])
            own, row, at = ids[text], rows[text], (start + begin) << 7 | (count - 1)
            order = np.lexsort((at, row, own, content))
            own, row, at, gram, content = own[order], row[order], at[order], gram[order], content[order]
            copy = np.append(False, content[1:] == content[:-1])[: len(at)]
            gram = np.where(copy, _mix(row.view(U), at.view(U)), gram)  # copies go anywhere
            yield _batch(gram=gram.view(np.int64), content=content.view(np.int64), doc_id=own, _row=row, at=at, copy=copy)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of segments in order of gram, content and place: copies of an earlier one, and classes that share a gram with others."""
    names = ("gram", "content", "_row", "at")
    before = None  # first row of the last class, and whether its gram had another class before

    def out(rows: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        return _batch(gram=rows[0], _row=rows[2], at=rows[3], found=found)

    for batch in batches:
        rows, copy = np.stack([batch.column(c).to_numpy() for c in names]), batch.column("copy").to_numpy(zero_copy_only=False)
        yield out(rows[:, copy], np.ones(copy.sum(), bool))
        rows = rows[:, ~copy]
        if not rows.shape[1]:
            continue
        shared = False
        if before is not None:
            rows, shared = np.concatenate([before[0], rows], axis=1), before[1]
        new = np.append(True, (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1]))
        heads = np.flatnonzero(new)
        yield out(rows[:, ~new], np.ones((~new).sum(), bool))
        same = rows[0, heads[1:]] == rows[0, heads[:-1]]
        several = np.append(same, False) | np.append(shared, same)
        several[-1] = False
        opened = rows[:, heads[several]]
        yield out(opened, np.zeros(opened.shape[1], bool))
        before = rows[:, heads[-1:]], bool(same[-1]) if len(same) else shared
    if before is not None and before[1]:
        yield out(before[0], np.zeros(1, bool))


def _with_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed segments out of their texts, as part 0 of their gram; those of a very common gram string by string, each to a part of its own."""
    kinds = {"gram": pa.int64(), "part": pa.int64(), "doc_id": pa.int64(), "_row": pa.int64(), "at": pa.int64(), "piece": pa.binary()}

    def out(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    for batch in small_batches(batches, "text"):
        rows = []
        for doc_id, row, text, listed in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "_row", "text", "listed")], strict=True):
            for x in listed:
                start, count = x["at"] >> 7, (x["at"] & 127) + 1
                if x["common"]:
                    strings = [(i << 7, text[i : i + WINDOW]) for i in range(start, start + count)]
                    rows += [(x["gram"], crc32(string) + 1, doc_id, row, at, string) for at, string in strings]
                else:
                    rows.append((x["gram"], 0, doc_id, row, x["at"], text[start : start + count - 1 + WINDOW]))
            if len(rows) > 50_000:
                yield out(rows)
                rows = []
        yield out(rows)


def _sorted_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings among pieces that come in order of gram, part, content and place."""

    def found(rows: list[dict]) -> pa.RecordBatch:
        own, at = np.array([r["_row"] for r in rows], np.int64), np.array([r["at"] for r in rows], np.int64)
        order = np.empty(len(rows), np.int64)
        order[np.lexsort((own, [r["doc_id"] for r in rows]))] = np.arange(len(rows))
        first = {}  # pieces of one text have one place
        order = np.array([first.setdefault(r, o) for r, o in zip(own.tolist(), order.tolist(), strict=True)])
        piece, start = repeated_strings([r["piece"] for r in rows], order, at >> 7)
        placed = np.lexsort((start, piece))
        piece, start = piece[placed], start[placed]
        new = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (start[1:] != start[:-1] + 1))[: len(piece)])
        count = np.diff(np.append(new, len(piece)))
        return _batch(_row=own[piece[new]], at=start[new] << 7 | (count - 1))

    held, size, last, string = [], 0, None, None
    for batch in batches:
        copies = []
        for row in batch.to_pylist():
            if row["part"]:
                if (row["gram"], row["piece"]) == string:
                    copies.append((row["_row"], row["at"]))
                string = row["gram"], row["piece"]
                continue
            if size >= ARRAY_BYTES and row["gram"] != last:
                yield found(held)
                held, size = [], 0
            held.append(row)
            size += len(row["piece"]) + 1
            last = row["gram"]
        if copies:
            yield _batch(**dict(zip(("_row", "at"), np.array(copies, np.int64).T.copy(), strict=True)))
    if held:
        yield found(held)


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes that the listed strings cover; other columns stay as they are."""
    names = ["n_bytes", "n_removed", "n_spans", "kept"]
    for batch in small_batches(batches, "text"):
        rows = []
        texts = [t or b"" for t in batch.column("text").to_pylist()]
        for text, listed in zip(texts, batch.column("listed").to_pylist(), strict=True):
            at = np.sort(np.array(listed or (), np.int64))
            spans, kept, done = [], [], 0
            for start, stop in zip((at >> 7).tolist(), ((at >> 7) + (at & 127) + WINDOW).tolist(), strict=True):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(stop, spans[-1][1])
                else:
                    spans.append([start, stop])
            for start, stop in spans:
                kept.append(text[done:start])
                done = stop
            rows.append((len(text), sum(b - a for a, b in spans), len(spans), b"".join([*kept, text[done:]])))
        found = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (*[pa.int64()] * 3, pa.binary()), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("row"), *found], names=["row", *names])


def remove_repeats(df: DataFrame, text: str = "text") -> DataFrame:
    """Remove every byte that a string of 100 bytes covers which also starts earlier.

    Earlier means in a row with a smaller doc_id, or before in the same text.
    Returns every row with n_bytes, n_removed, n_spans (removed stretches) and
    kept, the remaining UTF-8 bytes, in place of the text and of columns that
    had these names. Texts are compared as they came
    in. NULL texts count as empty. NULL ids come before all others. Rows with
    the same id, or with none, follow each other in the order they are stored.
    """
    names = ("n_bytes", "n_removed", "n_spans", "kept")
    others = [f for f in df.schema.fields if f.name not in (text, *names)]
    row = F.struct(*[f.name for f in others]).alias("row")
    whole = stored(df.select(F.monotonically_increasing_id().alias("_row"), F.col(text).cast("binary").alias("text"), row), "numbered-texts", "zstd")
    rows = whole.select(F.coalesce(F.col("row.doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "_row", "text")
    found = rows.mapInArrow(_all_segments, "gram long, content long, doc_id long, _row long, at long, copy boolean")
    order = ("gram", "content", "doc_id", "_row", "at")
    compared = stored(found.repartition("gram").sortWithinPartitions(*order).mapInArrow(_compared, "gram long, _row long, at long, found boolean"), "segments")
    opened = compared.where("NOT found")
    size = F.col("at").bitwiseAND(F.lit(127)) + WINDOW + 1
    common = opened.groupBy("gram").agg(F.sum(size).alias("size")).where(F.col("size") > TOGETHER).select("gram", F.lit(True).alias("common"))
    # Common grams have many segments each, so these are spread over several tasks.
    common = common.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    salted = opened.withColumn("salt", F.pmod(F.xxhash64("_row", "at"), F.lit(SALTS)))
    listed = salted.join(common, ["gram", "salt"], "left").groupBy("_row").agg(F.collect_list(F.struct("gram", "at", F.coalesce("common", F.lit(False)).alias("common"))).alias("listed"))
    pieces = rows.join(listed, "_row").mapInArrow(_with_bytes, "gram long, part long, doc_id long, _row long, at long, piece binary")
    shared = pieces.repartition("gram", "part").sortWithinPartitions("gram", "part", "piece", "doc_id", "_row", "at").mapInArrow(_sorted_suffixes, "_row long, at long")
    repeats = compared.where("found").select("_row", "at").union(shared).groupBy("_row").agg(F.collect_list("at").alias("listed"))
    schema = T.StructType([T.StructField("row", T.StructType(others)), *[T.StructField(n, T.LongType()) for n in names[:3]], T.StructField("kept", T.BinaryType())])
    return whole.join(repeats, "_row", "left").mapInArrow(_without, schema).select("row.*", *names)
