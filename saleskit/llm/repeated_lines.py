"""Remove lines that many documents share, such as menus, notices and footers.

Every line is normalised and hashed, documents are counted per hash, and the
lines of hashes that reach the threshold go, except in one document. What is
left of a document is put together again by position. All of it is built-in
Spark functions; texts cross the network once, and hashes stand for the lines
in every other shuffle.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleskit.llm.common import stored

#: Characters stripped at both ends of a line.
WHITE_SPACE = " \t\n\v\f\r"
#: A line is common if its share of all lines is above one in this many; so there are fewer common lines than this.
COMMON_LINES = 10_000

_LINE = ["hash_1", "hash_2"]


def line_key(line: Column) -> Column:
    """What two lines have in common to count as the same: the stripped line with only A-Z put in lower case."""
    stripped = F.btrim(line, F.lit(WHITE_SPACE))
    # In ASCII text, lower() changes A-Z alone and is much faster than translate().
    is_ascii = F.octet_length(stripped) == F.length(stripped)
    return F.when(is_ascii, F.lower(stripped)).otherwise(F.translate(stripped, ascii_uppercase, ascii_lowercase))


def drop_repeated_lines(df: DataFrame, min_length: int = 20, min_documents: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept) of every row, ``kept`` being the text without its repeated lines.

    A line goes if its key has ``min_length`` characters and stands in
    ``min_documents`` documents, unless the document has the largest id of
    those that hold it. A NULL or empty text is one empty line; a text that
    loses all its lines is empty. Rows with the same id are one document, and
    so are rows without an id, which comes before all others. Other columns
    are ignored. An empty table gives an empty result.
    """
    lines = F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\n", -1)
    # The hash of the text tells rows with the same id apart; equal rows lose the same lines.
    docs = df.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text).cast("string")).alias("version"), lines.alias("lines"))
    keyed = docs.select("doc_id", "version", F.posexplode("lines").alias("position", "line")).where(F.length("line") >= min_length)
    keyed = keyed.select("doc_id", "version", "position", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_length)
    hashes = [F.xxhash64("key").alias("hash_1"), F.xxhash64(F.lit(1), "key").alias("hash_2")]
    found = stored(keyed.select("doc_id", "version", "position", *hashes), "lines")

    documents = F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))
    counted = found.groupBy(*_LINE).agg(F.count(F.lit(1)).alias("occurrences"), documents.alias("documents"), F.max("doc_id").alias("keeper"))
    repeated = stored(counted.where(F.col("documents") >= min_documents).drop("documents"), "repeated-lines")

    is_common = F.col("occurrences") * COMMON_LINES > found.count()
    common = F.broadcast(repeated.where(is_common))
    rare = found.join(common, _LINE, "left_anti").join(repeated.where(~is_common), _LINE)
    hits = found.join(common, _LINE).unionByName(rare).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    dropped = hits.groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of")).agg(F.collect_list("position").alias("dropped"))

    joined = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    cut = joined.select("doc_id", "lines", F.when(F.col("dropped").isNotNull(), left).alias("left"))
    kept = F.transform("left", lambda i: F.col("lines")[i])
    return cut.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("left").isNull(), 0).otherwise(F.size("lines") - F.size("left")).cast("long").alias("n_dropped"),
        F.array_join(F.coalesce(kept, F.col("lines")), "\n").alias("kept"),
    )
