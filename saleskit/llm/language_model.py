"""Scores of texts under a probabilistic suffix tree learned from the corpus.

The tree predicts each word from the longest retained state that ends the
words before it. Contexts of up to three words are candidates; one is retained
if its next-word distribution diverges enough from what its own suffix
predicts. Every distribution keeps part of its mass for words it has not seen
often and hands it to the next shorter state, down to the word counts of the
whole corpus. What those keep for unknown words is shared out by spelling: a
word gets the part that its letters are likely to follow each other.

The tree grows with the corpus, so it stays in tables. Texts are scored in
blocks. Every task holds the entries that are used most, up to a fixed number.
For the rarer ones a block asks each part of the tree with one sorted list of
keys, and gets back one list of values in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from saleskit.llm.common import small_batches, stored

#: Words of context at most.
DEPTH = 3
#: Symbol that ends a text. UTF-8 never holds this byte.
END = b"\xff"
#: Keys that a task holds before it counts them and sends them on.
TOGETHER = 3_000_000
#: Tokens of training text for each group of runs that one task counts.
GROUP_TOKENS = 1_000_000
#: Bits of a key that choose its place in a filter.
FILTER_BITS = 27
#: Entries of the tree that every task holds at most.
MOST_USED = 1 << 20
#: Rarer entries in each part of the tree, about.
PART_ENTRIES = 500_000
#: Kinds of entries: a word's count, log10 chance after a state, log10 weight of handing over.
COUNT, CHANCE, FALL_BACK = range(3)
U = np.uint64
#: Bytes whose words are hashed at a time.
PIECE = 1 << 20
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Turns white space and ends into spaces.
TO_SPACE = bytes.maketrans(b"\t\n\v\f\r" + END, b" " * 6)
#: A random number for each byte, none for white space, and the base of the polynomial that hashes a word with them.
BYTE_KEYS = np.where(SPACES, U(0), np.array([xxh3_64_intdigest(bytes([b])) for b in range(256)], U))
BASE = 0x9E3779B97F4A7C15


def joined_key(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Key of the runs that ``context`` starts and ``suffix`` ends, each one word shorter."""
    key = (context ^ context >> U(31)) * U(0x94D049BB133111EB) + suffix
    return key ^ key >> U(30)


def sequence_keys(own: np.ndarray, first: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to DEPTH + 1 words: whether the run that ends at each place is within one text, and its key."""
    levels = [(np.ones(len(own), bool), own * U(0xBF58476D1CE4E5B9))]
    for _ in range(DEPTH):
        valid, key = levels[-1]
        levels.append((np.roll(valid, 1) & ~first, joined_key(np.roll(key, 1), key)))
    return levels


def cut_words(texts: list[str | None]) -> tuple[bytes, np.ndarray]:
    """All texts in a row, with only A-Z put in lower case and ``END`` after each, and where each word starts; NULL has no words."""
    raw = b"".join([b" ", *((t or "").encode().lower() + b" " + END + b" " for t in texts)])
    space = SPACES[np.frombuffer(raw, np.uint8)]
    return raw, np.flatnonzero(space[:-1] & ~space[1:]) + 1


def word_keys(raw: bytes, starts: np.ndarray) -> np.ndarray:
    """A hash of each word, by a polynomial over its bytes."""
    data, edges = np.frombuffer(raw, np.uint8), np.append(starts, len(raw))
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(raw), PIECE)), len(starts)))
    longest = np.diff(edges[cuts]).max(initial=0)
    up, down = (np.cumprod(np.full(longest, base, U)) for base in (BASE, pow(BASE, -1, 1 << 64)))
    own = np.empty(len(starts), U)
    for a, b in pairwise(cuts.tolist()):
        piece, at = data[edges[a] : edges[b]], starts[a:b] - starts[a]
        own[a:b] = np.add.reduceat(BYTE_KEYS[piece] * up[: len(piece)], at) * down[at]
    own = (own ^ own >> U(32)) * U(0xD6E8FEB86659FD93)
    return own ^ own >> U(32)


def runs_of(raw: bytes, starts: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """``sequence_keys`` of the words that ``cut_words`` found, and each text's number of tokens."""
    ends = np.frombuffer(raw, np.uint8)[starts] == END[0]
    sizes = np.diff(np.flatnonzero(ends), prepend=-1)
    return sequence_keys(word_keys(raw, starts), np.roll(ends, 1)), sizes


def sorted_set(keys: np.ndarray) -> np.ndarray:
    """The different keys in order."""
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=~keys[:1]) != 0]


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bits at the places of all keys. Its size is fixed: more keys make it let more others pass, and none is ever held back."""
    place = F.call_function("shiftrightunsigned", "key", F.lit(64 - FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    found = keys.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(U)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> U(64 - FILTER_BITS)
    return (bits[place >> U(6)] >> (place & U(63)) & U(1)).astype(bool)


def spelling_chances(pairs: DataFrame) -> np.ndarray:
    """Log10 chance of each byte to follow each other one in a word, as a flat table of 256 x 256, from the ``n`` of pairs named by ``key``."""
    found = pairs.select("key", "n").toArrow()
    counts = np.full(1 << 16, 0.01)
    counts[found["key"].to_numpy()] += found["n"].to_numpy()
    counts = counts.reshape(256, 256)
    return np.log10(counts / counts.sum(axis=1, keepdims=True)).ravel()


def _byte_pairs(words: list[bytes]) -> np.ndarray:
    """Each byte of the words with the one before it, a space around each word included."""
    raw = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(np.int64)
    return raw[:-1] << 8 | raw[1:]


def spelled(words: list[bytes], chances: np.ndarray) -> np.ndarray:
    """Log10 chance of each word's spelling, its end included."""
    starts = np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
    return np.add.reduceat(chances[_byte_pairs(words)], starts)


def _letter_pairs(raw: bytes) -> np.ndarray:
    """``_byte_pairs`` of all words in texts that ``cut_words`` put in a row, without their ends."""
    data = np.frombuffer(raw.translate(TO_SPACE), np.uint8)
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    # without the pairs of two spaces, all others are those of words one space apart
    return pairs[pairs != 0x2020]


def count_words(train: DataFrame) -> DataFrame:
    """(letters, key, n) of whole texts: words and ends by their key, and where ``letters`` is set, pairs of bytes in words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(1 << 16, np.int64)

        def counted(letters: bool, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(n), letters)), pa.array(keys.view(np.int64)), pa.array(n)], names=["letters", "key", "n"])

        def keys() -> Iterator[np.ndarray]:
            nonlocal pairs
            for batch in small_batches(batches, "text"):
                raw, starts = cut_words(batch.column("text").to_pylist())
                pairs += np.bincount(_letter_pairs(raw), minlength=1 << 16)
                yield runs_of(raw, starts)[0][0][1][None]

        for held in _held(keys()):
            yield counted(False, *np.unique(held[0], return_counts=True))
        found = np.flatnonzero(pairs)
        yield counted(True, found, pairs[found])

    found = train.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "letters boolean, key long, n long")
    return found.groupBy("letters", "key").agg(F.sum("n").alias("n"))


def _held(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Join arrays of columns until they hold ``TOGETHER`` entries."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += part.size
        if size >= TOGETHER:
            yield np.concatenate(held, axis=1)
            held, size = [], 0
    if size:
        yield np.concatenate(held, axis=1)


def packed_numbers(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, all first bytes before all second ones, since high bytes are mostly alike."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked_numbers(packed: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size * 8, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(kind).ravel()


def packed_sorted(numbers: np.ndarray) -> bytes:
    """Compressed unsigned numbers, each as its distance from the one before it."""
    return packed_numbers(np.diff(numbers, prepend=U(0)))


def unpacked_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpacked_numbers(packed, U))


def packed_repeats(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit numbers of which many are equal: each different one once, and where it stands."""
    different, places = np.unique(numbers, return_inverse=True)
    table = packed_sorted(different.view(U))
    return len(table).to_bytes(8, "little") + table + packed_numbers(places.astype(np.int64))


def unpacked_repeats(packed: bytes, kind: type) -> np.ndarray:
    end = 8 + int.from_bytes(packed[:8], "little")
    return unpacked_sorted(packed[8:end]).view(kind)[unpacked_numbers(packed[end:], np.int64)]


def count_runs(train: DataFrame, length: int, shorter: DataFrame, known: Broadcast, tokens: int, least: int) -> DataFrame:
    """(key, context, suffix, n) of the runs of ``length`` words that occur ``least`` times in whole texts.

    ``context`` is the key without the last word and ``suffix`` the one without
    the first; runs of which either is not in the filter ``known`` are left out.
    Most runs occur once, so what a task has counted is sent as packed arrays
    in which a context stands once before all its suffixes. Runs are grouped by
    context; those of contexts that would fill a group alone go by suffix.
    """
    groups = tokens // GROUP_TOKENS + 1
    # at most ``groups`` contexts can be as frequent as this
    frequent = shorter.where(F.col("n") >= tokens / groups).select("key").toArrow()["key"].to_numpy().view(U)

    def runs(texts: list[str | None]) -> np.ndarray:
        levels, _ = runs_of(*cut_words(texts))
        before = levels[length - 2][1]
        held = may_hold(known.value, before)
        at = np.flatnonzero(levels[length - 1][0] & held & np.roll(held, 1))
        return np.stack([before[at - 1], before[at]])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for context, suffix in _held(runs(batch.column("text").to_pylist()) for batch in small_batches(batches, "text")):
            _, where, n = np.unique(joined_key(context, suffix), return_index=True, return_counts=True)
            context, suffix = context[where], suffix[where]
            by = np.where(np.isin(context, frequent), suffix, context)
            group = ((by * U(0x9E3779B97F4A7C15) >> U(32)) % U(groups)).astype(np.int64)
            order = np.lexsort((context, group))
            context, suffix, n, group = context[order], suffix[order], n[order], group[order]
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                own = context[start:stop]
                first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                sizes = np.diff(np.append(first, len(own)))
                packed = packed_sorted(own[first]), packed_numbers(sizes), packed_repeats(suffix[start:stop]), packed_numbers(n[start:stop])
                arrays = [pa.array([x], pa.binary()) for x in packed]
                yield pa.RecordBatch.from_arrays([pa.array(group[start : start + 1]), *arrays], names=["group", "contexts", "sizes", "suffixes", "counts"])

    def merge(packed: pa.Table) -> pa.Table:
        whole = lambda name, unpacked, *kind: np.concatenate([unpacked(x, *kind) for x in packed[name].to_pylist()])
        context = np.repeat(whole("contexts", unpacked_sorted), whole("sizes", unpacked_numbers, np.int64))
        suffix = whole("suffixes", unpacked_repeats, U)
        keys = joined_key(context, suffix)
        order = np.argsort(keys)
        first = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]]))
        n = np.add.reduceat(whole("counts", unpacked_numbers, np.int64)[order], first)
        at = order[first[n >= least]]
        columns = [keys[at].view(np.int64), context[at].view(np.int64), suffix[at].view(np.int64), n[n >= least]]
        return pa.table(columns, names=["key", "context", "suffix", "n"])

    packed = train.select(F.col("text").cast("string").alias("text")).mapInArrow(
        pack, "group long, contexts binary, sizes binary, suffixes binary, counts binary"
    )
    return packed.groupBy("group").applyInArrow(merge, "key long, context long, suffix long, n long")


def retained_states(runs: DataFrame, shorter: DataFrame, divergence: float, length: int) -> tuple[DataFrame, DataFrame]:
    """Runs of one length with the probability ``p`` of their last word, and the contexts that are retained as states.

    A context is retained by its divergence from its suffix, in nats over all
    its occurrences; otherwise ``p`` is what the suffix predicts. ``log_p`` is
    set for the words of retained states only. ``fall_back`` is the log10
    weight with which a state hands over to its suffix.
    """
    table = (
        runs.join(shorter.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
        .join(shorter.select(F.col("key").alias("suffix"), F.col("p").alias("shorter")), "suffix")
        .select("key", "context", "n", "total", "shorter", ((F.col("n") - 0.5) / F.col("total")).alias("own"))
    )
    table = stored(table, f"runs-of-{length}")
    sums = table.groupBy("context").agg(
        F.first("total").alias("total"),
        (1 - F.sum("own")).alias("rest"),
        F.greatest(1 - F.sum("shorter"), F.lit(1e-9)).alias("rest_shorter"),
        F.sum(F.expr("total * own * ln(own / shorter)")).alias("nats"),
    )
    kept = sums.where(F.expr("nats + total * rest * ln(rest / rest_shorter)") >= divergence)
    states = stored(kept.select(F.col("context").alias("key"), F.col("total").alias("n"), F.expr("log10(rest / rest_shorter)").alias("fall_back")), f"states-of-{length - 1}")
    known = table.join(states.select(F.col("key").alias("context"), "fall_back"), "context", "left")
    p = F.when(F.col("fall_back").isNotNull(), F.col("own"))
    return stored(known.select("key", "n", F.coalesce(p, "shorter").alias("p"), F.log10(p).alias("log_p")), f"chances-of-{length}"), states


def most_used(tree: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Split a tree into its entries of highest ``n``, up to ``MOST_USED``, and all others; also return how many others there are."""
    step = F.floor(F.log2("n") * 8)
    sizes = dict(tree.groupBy(step.alias("step")).count().collect())
    held, lowest = 0, max(sizes, default=0) + 1
    for at in sorted(sizes, reverse=True):
        if held + sizes[at] > MOST_USED:
            break
        held += sizes[at]
        lowest = at
    return tree.where(step >= lowest), tree.where(step < lowest), sum(sizes.values()) - held


def by_kind(entries: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Keys in order and their values, for each kind of entry."""
    kinds, keys, values = entries["kind"].to_numpy(), entries["key"].to_numpy().view(U), entries["value"].to_numpy()
    order = np.lexsort((keys, kinds))
    cuts = np.searchsorted(kinds[order], range(FALL_BACK + 2))
    return [(keys[order[a:b]], values[order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def look_up(wanted: np.ndarray, *tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The value of each key in the last table that has it, NaN where none has."""
    found = np.full(len(wanted), np.nan)
    order = np.argsort(wanted)  # a search in order finds its neighbours in the cache
    wanted = wanted[order]
    for keys, values in tables:
        if len(keys):
            i = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = np.flatnonzero(keys[i] == wanted)
            found[order[hit]] = values[i[hit]]
    return found


def packed_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def score_texts(df: DataFrame, train: DataFrame, least: int = 4, divergence: float = 20.0) -> DataFrame:
    """Score whole texts of ``df`` by a tree and word counts learned from all of ``train``.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability by smoothed word
    counts alone) and score (by the tree). Runs of words that occur ``least``
    times form the tree, however large the corpus is. NULL texts count as
    empty: one end. Rows that repeat a doc_id each get a row.
    """
    send = df.sparkSession.sparkContext.broadcast
    counts = stored(count_words(train), "word-counts")
    words = counts.where("NOT letters").select("key", "n")
    tokens, distinct, once, twice = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.expr("n = 1")), F.count_if(F.expr("n = 2"))).first()
    divisor = float(np.log10(tokens + 0.5 * (distinct + 1)))
    # absolute discounting: each known word gives up a part of one count to the unknown
    discount = once / (once + 2 * twice) if once and twice else 0.5
    unknown = max(discount * distinct, 0.5) / max(tokens, 1)

    entry = lambda kind, value: (F.lit(kind).alias("kind"), "key", "n", F.col(value).cast("double").alias("value"))
    tree = words.select(*entry(COUNT, "n"))
    shorter = words.where(F.col("n") >= least).withColumn("p", (F.col("n") - discount) / float(max(tokens, 1)))
    chances = send(spelling_chances(counts.where("letters")))
    for length in range(2, DEPTH + 2):
        runs = count_runs(train, length, shorter, send(key_filter(shorter)), tokens, least)
        shorter, states = retained_states(runs, shorter, divergence, length)
        tree = tree.union(shorter.where("log_p IS NOT NULL").select(*entry(CHANCE, "log_p"))).union(states.select(*entry(FALL_BACK, "fall_back")))
    often, seldom, size = most_used(tree)
    held = send(by_kind(often.select("kind", "key", "value").toArrow()))
    others = send(key_filter(seldom.where(F.col("kind") != COUNT)))
    contexts = send(key_filter(tree.where(F.col("kind") == FALL_BACK)))
    # the first bits of a key name its part of the tree, so a sorted list of keys is in order of parts
    shift = 64 - max(1, (size // PART_ENTRIES).bit_length())

    def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(small_batches(batches, "text")):
            block = TaskContext.get().partitionId() << 32 | i
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "rows": pa.array([packed_rows(batch)], pa.binary())})

    def rows_of(block: pa.Table) -> pa.Table:
        return pa.ipc.open_stream(block["rows"][0].as_buffer()).read_all()

    def wanted(levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Keys in order that the rarer entries may have: a run's chance needs a state before it."""
        words = sorted_set(levels[0][1])
        keys, after_state = [words[np.isnan(look_up(words, held.value[COUNT]))]], np.zeros(len(levels[0][1]), bool)
        for valid, key in levels:
            state = valid & may_hold(contexts.value, key)
            at = np.flatnonzero(valid & (state | after_state))
            keys.append(key[at[may_hold(others.value, key[at])]])
            after_state = np.roll(state, 1)
        return sorted_set(np.concatenate(keys))

    def ask(block: pa.Table) -> pa.Table:
        keys = wanted(runs_of(*cut_words(rows_of(block)["text"].to_pylist()))[0])
        parts, first = np.unique(keys >> U(shift), return_index=True)
        lists = [packed_sorted(keys[a:b]) for a, b in pairwise([*first.tolist(), len(keys)])]
        return pa.table({"part": parts.astype(np.int64), "block": np.full(len(parts), block["block"][0].as_py()), "keys": pa.array(lists, pa.binary())})

    def answer(asked: pa.Table, entries: pa.Table) -> pa.Table:
        count, chance, fall_back = by_kind(entries)
        values = []
        for packed in asked["keys"]:
            keys = unpacked_sorted(packed.as_py())
            values.append([packed_repeats(look_up(keys, *tables)) for tables in ((count, chance), (fall_back,))])
        columns = [pa.array([v[i] for v in values], pa.binary()) for i in range(2)]
        return pa.table([asked["block"], asked["part"], *columns], names=["block", "part", "own", "fall_back"])

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        texts = rows_of(block)
        raw, starts = cut_words(texts["text"].to_pylist())
        levels, sizes = runs_of(raw, starts)
        keys, answers = wanted(levels), answers.sort_by("part")
        own, fall_backs = ((keys, np.concatenate([np.empty(0), *(unpacked_repeats(x.as_py(), float) for x in answers[c])])) for c in ("own", "fall_back"))
        found = lambda kind, keys: look_up(keys, fall_backs if kind == FALL_BACK else own, held.value[kind])
        n = np.nan_to_num(found(COUNT, levels[0][1]))
        log_p, to_root = np.zeros(len(n)), np.ones(len(n), bool)
        for depth in range(DEPTH, 0, -1):
            at = np.flatnonzero(levels[depth][0] & to_root)
            at = at[may_hold(contexts.value, levels[depth - 1][1][at - 1])]
            fall_back = found(FALL_BACK, levels[depth - 1][1][at - 1])
            at, fall_back = at[~np.isnan(fall_back)], fall_back[~np.isnan(fall_back)]
            chance = found(CHANCE, levels[depth][1][at])
            log_p[at] += np.where(np.isnan(chance), fall_back, chance)
            to_root[at[~np.isnan(chance)]] = False
        by_count = np.log10(np.where(n > 0, (n - discount) / max(tokens, 1), unknown))
        new = np.flatnonzero(n == 0)
        if len(new):
            by_count[new] += spelled([raw[a:b].rstrip() for a, b in zip(starts[new].tolist(), np.append(starts, len(raw))[new + 1].tolist(), strict=True)], chances.value)
        log_p[to_root] += by_count[to_root]
        doc = np.repeat(np.arange(len(sizes)), sizes)
        total = lambda each: np.bincount(doc, each, len(sizes))
        columns = [texts["doc_id"], sizes, total(n > 0).astype(np.int64), np.full(len(sizes), tokens), total(np.log10(n + 0.5)) - sizes * divisor, total(log_p)]
        return pa.table(columns, names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    rows = df.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # both uses of the blocks group them alike, so Spark shuffles them once
    blocks = rows.mapInArrow(in_blocks, "block long, rows binary").groupBy("block")
    asked = blocks.applyInArrow(ask, "part long, block long, keys binary")
    parts = seldom.select(F.call_function("shiftrightunsigned", "key", F.lit(shift)).alias("part"), "kind", "key", "value")
    answers = asked.groupBy("part").cogroup(parts.groupBy("part")).applyInArrow(answer, "block long, part long, own binary, fall_back binary")
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(score, schema)
