"""Document fingerprints as invertible Bloom lookup sketches of paragraphs.

Every paragraph's digest is added to one cell in each of four tables; a cell
keeps a count and the XOR of its digests. Two sketches subtract cell by cell,
what both texts share cancels out, and peeling cells that hold one digest
recovers the paragraphs that differ. Where too many differ for one sketch, the
digests are dealt to more sketches and peeled again, until all are recovered.
Everything is built from Spark's own functions, row by row, so no digest
crosses a shuffle but those of the next document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleskit.llm.common import stored

#: A cut by content: after four bytes that leave 0, 1, 2 and 0 when divided by 3.
#: Such bytes occur in every script, and the cuts come back soon after any change.
CUT = "".join("[" + "".join(f"\\x{b:02x}" for b in range(rest, 256, 3)) + "]" for rest in (0, 1, 2, 0))
#: A paragraph in bytes: up to the end of a line or a cut by content, or 256 bytes where none comes.
PARAGRAPH = rf"(?s).{{0,252}}?(?:\n|{CUT})|.{{1,256}}"
TABLES, SLOTS = 4, 16
CHECK_BITS = 24
ROUNDS = 12
#: Digests that one sketch of TABLES * SLOTS cells holds when a retry deals them out.
PER_SKETCH = 24
#: Retries, each of which deals the digests out anew. The first ones double the number of sketches.
RETRIES, DOUBLED = 32, 6
NO_ID = -(2**63)


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _bits(digest: Column, shift: int, mask: int) -> Column:
    return F.call_function("shiftrightunsigned", digest, F.lit(shift)).bitwiseAND(F.lit(mask))


def _check(digest: Column) -> Column:
    """Low 24 bits that a single digest has and the XOR of several hardly ever."""
    return F.xxhash64(_bits(digest, CHECK_BITS, -1)).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))


def paragraphs(text: Column) -> Column:
    """A text's paragraphs in order, each byte of their UTF-8 as one character."""
    return F.regexp_extract_all(F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(PARAGRAPH), F.lit(0))


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs; an empty text has none."""
    own = lambda p: F.xxhash64(p).bitwiseAND(F.lit(-1 << CHECK_BITS))
    return F.transform(F.array_distinct(F.transform(paragraphs(text), own)), lambda d: d.bitwiseOR(_check(d)))


def _slot(digest: Column, shift: Column | int) -> Column:
    """Slot of a digest in the table that takes the four bits from ``shift`` on."""
    shift = F.lit(shift) if isinstance(shift, int) else shift
    return F.call_function("shiftrightunsigned", digest, shift).bitwiseAND(F.lit(SLOTS - 1))


def _cell(n: Column, digests: Column, *place: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), digests.alias("x"), *place)


def signed(digests: Column, sign: int) -> Column:
    """Digests as entries of a sketch: 1 adds them, -1 takes them away."""
    return F.transform(digests, lambda d: _cell(F.lit(sign), d))


def sketch(entries: Column) -> Column:
    """Cells of a set of entries, table after table."""
    none = _cell(F.lit(0), F.lit(0).cast("long"))
    add = lambda a, e: _cell(a["n"] + e["n"], a["x"].bitwiseXOR(e["x"]))
    slots = F.sequence(F.lit(0).cast("long"), F.lit(SLOTS - 1).cast("long"))
    table = lambda own, shift: F.transform(slots, lambda s: F.aggregate(F.filter(own, lambda e: _slot(e["x"], shift) == s), none, add))
    return _once(entries, lambda own: F.concat(*[table(own, CHECK_BITS + 4 * t) for t in range(TABLES)]))


def subtract(one: Column, other: Column) -> Column:
    """Cells of what only one of two sketches holds."""
    return F.zip_with(one, other, lambda a, b: _cell(a["n"] - b["n"], a["x"].bitwiseXOR(b["x"])))


def peel(cells: Column) -> Column:
    """Number of digests recovered from a difference, or NULL if some stay hidden."""
    placed = lambda c, i: _cell(c["n"], c["x"], (F.shiftright(i, 4) * 4 + CHECK_BITS).alias("shift"), (i % SLOTS).cast("long").alias("slot"))
    filled = lambda cells: F.filter(cells, lambda c: (c["n"] != 0) | (c["x"] != 0))
    single = lambda c: (F.abs(c["n"]) == 1) & (c["x"].bitwiseAND(F.lit((1 << CHECK_BITS) - 1)) == _check(c["x"]))
    minus = lambda c, e: _cell(c["n"] - e["n"], c["x"].bitwiseXOR(e["x"]), c["shift"], c["slot"])

    def step(state: Column, _: Column) -> Column:
        without = lambda own: filled(F.transform(state["cells"], lambda c: F.aggregate(F.filter(own, lambda e: _slot(e["x"], c["shift"]) == c["slot"]), c, minus)))
        next_state = lambda own: F.struct(without(own).alias("cells"), (state["found"] + F.size(own)).alias("found"), (F.size(own) > 0).alias("more"))
        found = F.array_distinct(F.transform(F.filter(state["cells"], single), lambda c: _cell(c["n"], c["x"])))
        return F.when(state["more"], _once(found, next_state)).otherwise(state)

    start = F.struct(filled(F.transform(cells, placed)).alias("cells"), F.lit(0).alias("found"), F.lit(True).alias("more"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.when(F.size(s["cells"]) == 0, s["found"]))


def peel_dealt(one: Column, other: Column, attempt: Column) -> Column:
    """Number of digests that only one of two sets holds, by as many sketches as they may need, or NULL if some stay hidden.

    The digests are dealt to groups of sketches first and to the sketches of
    each group then, so that long texts do not pass all their digests once a sketch.
    """
    wanted = F.ceil((F.size(one) + F.size(other)) * F.pow(F.lit(2), F.least(attempt, F.lit(DOUBLED))) / PER_SKETCH)

    def deal(many: Column) -> Column:
        groups = F.ceil(F.sqrt(many))
        place = lambda e: F.pmod(F.xxhash64(e["x"], attempt), many)
        of_group = lambda g: _once(
            F.filter(F.concat(signed(one, 1), signed(other, -1)), lambda e: place(e) % groups == g),
            lambda own: F.transform(F.sequence(g, many - 1, groups), lambda s: peel(sketch(F.filter(own, lambda e: place(e) == s)))),
        )
        found = F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), groups - 1), of_group))
        return F.aggregate(found, F.lit(0), lambda a, n: a + n)

    return _once(wanted, deal)


def differing(one: Column, other: Column, one_cells: Column, other_cells: Column) -> Column:
    """Number of digests that only one of two texts has: from their fingerprints, or from more sketches where these hold too few cells."""
    retries = F.sequence(F.lit(0), F.lit(RETRIES - 1))
    return F.aggregate(retries, peel(subtract(one_cells, other_cells)), lambda found, attempt: F.coalesce(found, peel_dealt(one, other, attempt)))


def sketch_text(cells: Column) -> Column:
    """A sketch as text: 4 hexadecimal digits of count and 16 of digests a cell."""
    digits = lambda c: F.concat(F.lpad(F.hex(c["n"].bitwiseAND(F.lit(65535))), 4, "0"), F.lpad(F.hex(c["x"]), 16, "0"))
    return F.array_join(F.transform(cells, digits), "")


def next_ids(df: DataFrame) -> DataFrame:
    """(doc_id, next_id, n_chars) of every distinct id in ascending order; the first follows the last.

    Ids are sorted in ranges; only one row a range is needed to link them.
    """
    sizes = df.groupBy("doc_id").agg(F.max("n_chars").alias("n_chars"))
    ranges = stored(sizes.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "ordered-ids")
    firsts = ranges.groupBy("range").agg(F.min("doc_id").alias("first"))
    after = firsts.selectExpr("range", "coalesce(lead(first) OVER (ORDER BY range), min(first) OVER ()) AS first_after")
    following = ranges.selectExpr("*", "lead(doc_id) OVER (PARTITION BY range ORDER BY doc_id) AS following")
    return following.join(F.broadcast(after), "range").select("doc_id", F.coalesce("following", "first_after").alias("next_id"), "n_chars")


def compare_with_edited(df: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version, and say how alike they are.

    In the edited version the last quarter of the code points is replaced by
    as many from the start of the document with the next larger doc_id (the
    first one follows the last), or by all it has. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next:
    the share of paragraphs that the text has in common with the edited and
    with the next text. NULL texts count as empty, and two empty texts are
    alike. NULL ids come first, as one id. Rows that repeat an id are
    followed by the next larger one; if that repeats, by its smallest text.
    """
    docs = df.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = stored(next_ids(docs.select("doc_id", F.length("text").alias("n_chars"))), "next-ids")
    before = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before_id"), "n_chars")
    heads = (
        docs.join(before, "doc_id")
        .select(F.col("before_id").alias("doc_id"), F.struct(F.expr("left(text, n_chars div 4)").alias("head"), paragraph_digests(F.col("text")).alias("next")).alias("after"))
        .groupBy("doc_id")
        .agg(F.min("after").alias("after"))
    )
    edited = F.expr("concat(left(text, length(text) - length(text) div 4), left(after.head, length(text) div 4))")
    texts = docs.join(heads, "doc_id").select("doc_id", "text", edited.alias("edited"), F.col("after.next").alias("next"))
    digests = texts.select(
        "doc_id", F.length("text").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), paragraph_digests(F.col("text")).alias("own"), paragraph_digests(F.col("edited")).alias("edited"), "next"
    )
    drawn = digests.withColumns({f"{c}_cells": sketch(signed(F.col(c), 1)) for c in ("own", "edited", "next")})
    total = lambda c: F.size("own") + F.size(c)
    near = lambda c: F.when(total(c) == 0, 1.0).otherwise(1 - differing(F.col("own"), F.col(c), F.col("own_cells"), F.col(f"{c}_cells")) / total(c))
    return drawn.select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"),
        "n_chars",
        "edited_sha256",
        sketch_text(F.col("own_cells")).alias("fingerprint"),
        sketch_text(F.col("edited_cells")).alias("edited_fingerprint"),
        near("edited").alias("near_edited"),
        near("next").alias("near_next"),
    )
