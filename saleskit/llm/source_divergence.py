"""How the sources of each language differ in their use of words.

A term's share of a source depends only on how often it occurs there, so the
terms of a source fall into few levels of equal count. Each level is a set of
term numbers, kept as bits; AND and a bit count give how many terms two
sources hold at any two levels, and the divergence is worked out once per
pair of levels and not per term. Terms that a source lacks need no set: they
are what the other levels leave. Terms are dealt into blocks, so that levels
stay few and no task holds a whole vocabulary.

Shares are whole numbers, parts of 1,000,000,000, and all results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleskit.llm.common import small_batches, stored

#: Shares are parts of this number, plus one.
WHOLE = 1_000_000_000
#: Terms that share a block on average.
BLOCK_TERMS = 1024
#: Distinct terms that a task counts before it passes the counts on.
HELD_TERMS = 400_000
#: Words of 64 bits that one AND of level sets makes at most.
CELL_WORDS = 1 << 22

# Upper-case letters to lower case, every other ASCII character to a space; bytes of other characters stay.
_LETTERS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))

_COUNTS = "lang string, source string, term string, n long, documents long"


def term_counts(df: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """(lang, source, term, n, documents): occurrences of every term, and documents that hold it, per language and source.

    Terms are runs of letters A-Z, put in lower case, and of characters
    outside ASCII. NULL counts as an empty string in every column.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def passed_on() -> Iterator[pa.RecordBatch]:
            for group, (found, holding) in counts.items():
                terms = pa.array(found, pa.binary()).cast(pa.string())
                documents = pa.array(map(holding.__getitem__, found), pa.int64())
                columns = [*(pa.repeat(pa.scalar(g, pa.string()), len(terms)) for g in group), terms, pa.array(found.values(), pa.int64()), documents]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "documents"])
            counts.clear()

        for batch in small_batches(batches, "text"):
            for *group, value in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
                found, holding = counts[tuple(group)]
                terms = value.encode().translate(_LETTERS).split()
                found.update(terms)
                holding.update(set(terms))
            if sum(len(found) for found, _ in counts.values()) > HELD_TERMS:
                yield from passed_on()
        yield from passed_on()

    text_or_empty = lambda c, name: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
    return df.select(text_or_empty(lang, "lang"), text_or_empty(source, "source"), text_or_empty(text, "text")).mapInArrow(run, _COUNTS)


def share(n: int, total: int, terms: int) -> int:
    """Smoothed share of a term that occurs ``n`` times in ``total``, of ``terms`` different ones; without any terms nothing uses it."""
    return 1 + WHOLE * (n + 1) // max(total + terms, 1)


def level_sets(numbers: np.ndarray, counts: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """The different counts of a source, and for each the numbers of its terms as bits in 64-bit words.

    Count 0 comes first and keeps an empty set, since what it holds follows from the others.
    """
    levels, which = np.unique(np.concatenate([[0], counts]), return_inverse=True)
    bits = np.zeros((len(levels), -(-max(terms, 1) // 64) * 64), bool)
    bits[which[1:], numbers] = True
    return levels, np.packbits(bits, axis=1).view(np.uint64)


def joint_cells(own: np.ndarray, others: np.ndarray, starts: np.ndarray, terms: int) -> np.ndarray:
    """How many of ``terms`` terms one source holds at each of its levels and others at each of theirs.

    ``starts`` gives the rows of ``others`` where a source begins. Non-zero
    levels are counted by AND, and the zero levels take what is left.
    """
    step = max(1, CELL_WORDS // own.size)
    cells = np.concatenate([np.bitwise_count(own[:, None] & others[i : i + step]).sum(axis=2, dtype=np.int64) for i in range(0, len(others), step)], axis=1)
    sizes = np.bitwise_count(others).sum(axis=1, dtype=np.int64)
    sizes[starts] = terms - np.add.reduceat(sizes, starts)
    cells[:, starts] = np.bitwise_count(own).sum(axis=1, dtype=np.int64)[:, None] - np.add.reduceat(cells, starts, axis=1)
    cells[0] = sizes - cells[1:].sum(axis=0)
    return cells


def block_divergences(totals: list[int], vocabulary: int, held: list[tuple[np.ndarray, np.ndarray]], terms: int) -> np.ndarray:
    """Divergence of every source from every other, summed over the ``terms`` terms of a block.

    ``held`` has the term numbers and counts of each source, ``totals`` its
    occurrences of all terms, and ``vocabulary`` is their number. With shares
    up to 1,000,000,000 every sum fits 64 bits.
    """
    sets = [level_sets(*h, terms) for h in held]
    shares = [np.array([share(int(c), total, vocabulary) for c in levels], np.int64) for total, (levels, _) in zip(totals, sets, strict=True)]
    starts = np.cumsum([0, *(len(levels) for levels, _ in sets[:-1])])
    others, q = np.concatenate([bits for _, bits in sets]), np.concatenate(shares)
    rows = [(joint_cells(bits, others, starts, terms) * ((p[:, None] - q) ** 2 // q)).sum(axis=0) for p, (_, bits) in zip(shares, sets, strict=True)]
    return np.stack([np.add.reduceat(r, starts) for r in rows])


def compare_block(table: pa.Table) -> pa.Table:
    """(lang, source, item, value) for every pair of sources, from the term counts of one block and one row without a term for each source."""
    rows = table.sort_by([("source", "ascending"), ("term", "ascending")])
    is_term = rows.column("term").is_valid().to_numpy(zero_copy_only=False)
    terms, numbers = np.unique(rows.column("term").drop_null().to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
    sources = rows.filter(pa.array(~is_term))
    names = sources.column("source").to_pylist()
    # The row without a term comes last within its source, so it ends the source's terms.
    ends = np.cumsum(is_term)[~is_term][:-1]
    held = [*zip(np.split(numbers, ends), np.split(rows.column("n").to_numpy()[is_term], ends), strict=True)]
    values = block_divergences(sources.column("total").to_pylist(), sources.column("terms")[0].as_py(), held, len(terms))
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    names = pa.array(names, pa.string())
    lang = pa.repeat(sources.column("lang")[0], len(a))
    return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(values[a, b])], names=["lang", "source", "item", "value"])


def _share(n: Column, total: Column, terms: Column) -> Column:
    wide = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", (wide(n) + 1) * F.lit(WHOLE), wide(total) + wide(terms)) + 1


def _ranked(df: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(df: DataFrame, min_documents: int = 3, top_terms: int = 200, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` has one row per ordered pair of a language's sources, with
    the divergence of the first from the other summed over the language's
    terms. Part ``term`` has, for every source, the ``top_terms`` terms that
    it uses more than the language as a whole does. Ranks start at 1 with the
    largest value; ties go by the item's bytes.

    Only terms count that ``min_documents`` rows of the language hold. NULL
    counts as an empty string; repeated rows count each; sources without any
    term are compared all the same. An empty table gives an empty result.
    """
    by_term = term_counts(df, lang, source, text).repartition("lang", "term")
    by_term = by_term.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    everywhere = Window.partitionBy("lang", "term")
    by_term = by_term.select(
        "lang", "term", "source", "n",
        F.sum("documents").over(everywhere).alias("documents"),
        F.sum("n").over(everywhere).alias("lang_n"),
        (F.row_number().over(everywhere.orderBy("source")) == 1).alias("first"),
    )
    kept = stored(by_term.where(F.col("documents") >= min_documents).drop("documents"), "term-counts")

    name = lambda c, to: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(to)
    groups = df.select(name(lang, "lang"), name(source, "source")).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("own"))
    groups = groups.join(totals, ["lang", "source"], "left").fillna(0)
    whole = Window.partitionBy("lang")
    groups = groups.withColumns({"terms": F.sum("own").over(whole), "lang_total": F.sum("total").over(whole)}).drop("own")
    groups = stored(groups.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS)).cast("int")), "source-totals")

    dealt = kept.join(groups, ["lang", "source"])
    rows = dealt.select("lang", "source", "total", "terms", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "term", "n")
    every_block = groups.select("lang", "source", "total", "terms", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"))

    pairs = rows.unionByName(every_block).groupBy("lang", "block").applyInArrow(compare_block, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    p, q = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    shares = dealt.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    terms = shares.select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    return _ranked(pairs, "pair").unionByName(_ranked(terms, "term").where(F.col("rank") <= top_terms))
