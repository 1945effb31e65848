"""Reader of the raw CSV export files.

Fields in double quotes may hold separators, doubled quotes and line breaks,
so a record can span several physical lines. A quote opens a quoted field
only where a field begins; anywhere else it is data, as in ``6" pipe``. The
reader keeps the file name and the line each record starts on, which Spark's
CSV source does not expose, and sets malformed records (any other number of
fields than the columns) aside with their raw text instead of failing the load.

How it runs: files are read as lines with Spark's text source, so a large
file is split across many tasks like any other input. Whether a line begins
inside a quoted field depends on all lines before it, but what a line makes of
either beginning does not: it keeps it, turns it round, or ends the same way
whatever came before. These effects are put together in two levels: first
inside a block of lines (a file split, or a fixed run of line numbers), then
over the blocks of a file, of which each counts as one row. No task ever holds
a whole file, so one huge export file spreads over as many tasks as its size
needs. Everything stays in built-in Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleskit.functions.columns import join_lines
from saleskit.schema import SEQ, TEXT_COLUMNS

_BOM = "\ufeff"


@dataclass(frozen=True)
class Dialect:
    """How export files are written: the options of a load.

    ``first_row`` is the line on which the data starts; lines before it
    (titles, column names) are skipped. ``encoding`` is one that Spark can
    decode, such as UTF-8, ISO-8859-1, UTF-16LE or UTF-16BE; a byte-order mark
    is skipped. Bytes that another encoding than UTF-8 does not allow stop the
    load with an error.
    """

    first_row: int = 2
    separator: str = ","
    line_end: str = "\n"
    encoding: str = "UTF-8"

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError("the separator must be one character other than a quote or line break")

    @property
    def field(self) -> str:
        """Pattern of one field: quoted, with doubled quotes inside and perhaps text after it, or bare."""
        other = f"[^{re.escape(self.separator)}]"
        return f'(?:"(?:[^"]++|"")*+"{other}*+|(?!"){other}*+)'

    @property
    def open_at_end(self) -> str:
        """Pattern of text whose last field is quoted and not closed."""
        return f'\\A(?:{self.field}{re.escape(self.separator)})*+"(?:[^"]++|"")*+\\z'


RECORD_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
)
MALFORMED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("raw_text", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass(frozen=True)
class ExportRead:
    """Well-formed records and the malformed ones set aside."""

    records: DataFrame
    malformed: DataFrame


def _field_value(raw: Column) -> Column:
    """Unquote a raw field; an empty field, quoted or not, is NULL."""
    inner = F.replace(F.regexp_extract(raw, r'(?s)\A"((?:[^"]++|"")*+)"', 1), F.lit('""'), F.lit('"'))
    after = F.regexp_replace(raw, r'(?s)\A"(?:[^"]++|"")*+"', "")
    return F.nullif(F.when(raw.startswith('"'), F.concat(inner, after)).otherwise(raw), F.lit(""))


# Lines per block when numbered lines are grouped into records.
BLOCK_LINES = 1 << 16

_KEY = ["_path", "_block"]


def _earlier_blocks():
    return Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)


def _turned(state: Column, turns: Column) -> Column:
    return (state + turns) % 2


def _records(lines: DataFrame, numbered: bool, dialect: Dialect) -> DataFrame:
    """Records from lines carrying _path (file key), file_name, _block,
    _order (line order inside a block) and line, plus line_no if ``numbered``.

    Blocks must follow one another in file order when sorted by _block, and a
    file's first block is number 0. Without ``numbered`` the line number is
    counted from the block sizes.
    """
    in_block = Window.partitionBy(*_KEY).orderBy("_order")
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = F.regexp_replace("line", f"\\A{_BOM}", "")
    lines = lines.withColumn("_position", F.row_number().over(in_block))
    skipped = (F.col("_block") == 0) & (F.col("_position") < dialect.first_row)
    lines = lines.withColumn("line", F.when((F.col("_block") == 0) & (F.col("_position") == 1), line).otherwise(F.col("line")))
    # 1 where the line ends inside a quoted field, if it began outside and if it began inside one.
    ends = lambda text: F.when(skipped, 0).otherwise(text.rlike(dialect.open_at_end).cast("int"))
    has_quote = F.col("line").contains('"') | skipped
    lines = lines.withColumns(
        {
            "_outside": F.when(has_quote, ends(F.col("line"))).otherwise(0),
            "_inside": F.when(has_quote, ends(F.concat(F.lit('"'), F.col("line")))).otherwise(1),
        }
    )
    lines = lines.withColumn("_turns", F.sum(F.when(F.col("_outside") > F.col("_inside"), 1).otherwise(0)).over(upto))
    # The last line that ends the same way either way, and the turns up to it.
    fixed = F.when(F.col("_outside") == F.col("_inside"), F.struct(F.col("_outside").alias("state"), F.col("_turns").alias("turns")))
    lines = lines.withColumn("_fixed", F.last(fixed, ignorenulls=True).over(upto))
    lines = lines.withColumn("_after", F.when(F.col("_fixed").isNotNull(), _turned(F.col("_fixed.state"), F.col("_turns") - F.col("_fixed.turns"))))

    last = lambda c: F.max_by(c, "_position")
    blocks = lines.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("_n"), last("_after").alias("_end"), last("_turns").alias("_turned"))
    order = Window.partitionBy("_path").orderBy("_block")
    blocks = blocks.withColumn("_all_turned", F.sum("_turned").over(order))
    end = F.when(F.col("_end").isNotNull(), F.struct(F.col("_end").alias("state"), F.col("_all_turned").alias("turns")))
    earlier = _earlier_blocks()
    blocks = blocks.withColumns({"_known": F.last(end, ignorenulls=True).over(earlier), "_lines_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0))})
    turned_before = F.col("_all_turned") - F.col("_turned") - F.coalesce("_known.turns", F.lit(0))
    offsets = blocks.select(*_KEY, "_lines_before", _turned(F.coalesce("_known.state", F.lit(0)), turned_before).alias("_begin"))

    marked = lines.join(offsets, _KEY)
    if not numbered:
        marked = marked.withColumn("line_no", F.col("_lines_before") + F.col("_position"))
    after = F.coalesce("_after", _turned(F.col("_begin"), F.col("_turns")))
    marked = marked.withColumn("_starts", F.coalesce(F.lag(after).over(in_block), F.col("_begin")) == 0)
    start_line = F.when(F.col("_starts"), F.col("line_no"))
    marked = marked.withColumn("_local_start", F.max(start_line).over(upto))
    # A block whose first lines continue a record started earlier takes the
    # last start of the blocks before it.
    carried = (
        marked.groupBy(*_KEY)
        .agg(F.max(start_line).alias("_last_start"))
        .select(*_KEY, F.max("_last_start").over(earlier).alias("_carried"))
    )
    located = marked.join(carried, _KEY).withColumn("_start", F.coalesce(F.col("_local_start"), F.col("_carried")))
    records = located.groupBy("_path", "file_name", "_start").agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
    text = F.array_join(F.transform("_lines", lambda x: x["line"]), dialect.line_end)
    records = records.select("file_name", F.col("_start").alias("line_no"), F.regexp_replace(text, r"\r\z", "").alias("record"))
    return records.where((F.col("line_no") >= dialect.first_row) & (F.col("record") != ""))


def split_records(lines: DataFrame, block_lines: int = BLOCK_LINES, dialect: Dialect = Dialect()) -> DataFrame:
    """Group numbered lines (file_name, line_no, line) into CSV records.

    Output: file_name, line_no (first line of the record) and record (its
    lines joined by the line end, the final CR removed), without blank lines
    and lines before the data. Lines are handled in blocks of ``block_lines``
    consecutive line numbers, so a file of any length spreads over many tasks.
    """
    blocked = lines.select(
        F.col("file_name").alias("_path"),
        "file_name",
        F.floor((F.col("line_no") - 1) / F.lit(block_lines)).alias("_block"),
        F.col("line_no").alias("_order"),
        "line_no",
        "line",
    )
    return _records(blocked, True, dialect)


def parse_records(records: DataFrame, columns: tuple[str, ...] = TEXT_COLUMNS, dialect: Dialect = Dialect()) -> ExportRead:
    """Split records into text fields; other than ``len(columns)`` fields is malformed."""
    separator = re.escape(dialect.separator)
    padded = F.concat(F.col("record"), F.lit(dialect.separator))
    fields = records.withColumns(
        {
            "_fields": F.regexp_extract_all(padded, F.lit(f"({dialect.field}){separator}"), 1),
            "_closed": ~F.col("record").rlike(dialect.open_at_end),
        }
    )
    ok = F.col("_closed") & (F.size("_fields") == len(columns))
    good = fields.where(ok).select("file_name", "line_no", *[_field_value(F.col("_fields")[i]).alias(c) for i, c in enumerate(columns)])
    bad = fields.where(~ok).select(
        "file_name",
        "line_no",
        F.col("record").alias("raw_text"),
        F.when(F.col("_closed"), F.concat(F.lit("fields: "), F.size("_fields").cast("string"))).otherwise(F.lit("unbalanced quotes")).alias("reason"),
    )
    return ExportRead(good, bad)


def numbered_lines(files: DataFrame) -> DataFrame:
    """(file_name, content) to (file_name, line_no, line), 1-based, split on LF."""
    exploded = files.select("file_name", F.posexplode(F.split("content", "\n", -1)).alias("_pos", "line"))
    return exploded.select("file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def parse_export_files(files: DataFrame) -> ExportRead:
    """(file_name, content) rows, one per whole file, to text records.

    For inputs that already hold each file as one value (such as a file
    stream); output records carry file_name and line_no (the line the
    record starts on).
    """
    return parse_records(split_records(numbered_lines(files)))


def export_records(spark: SparkSession, path: str, dialect: Dialect = Dialect()) -> DataFrame:
    """Every data record of the export files under ``path``:
    file_name, line_no (first line of the record) and record."""
    value = F.col("value") if dialect.encoding.upper() in ("UTF-8", "UTF8") else F.decode(F.col("value").cast("binary"), dialect.encoding)
    lines = (
        spark.read.option("lineSep", dialect.line_end)
        .option("encoding", dialect.encoding)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.input_file_block_start().alias("_block"),
            # Rows of one split are read in file order, so this id orders
            # the lines inside a block.
            F.monotonically_increasing_id().alias("_order"),
            value.alias("line"),
        )
    )
    return _records(lines, False, dialect)


def read_export(spark: SparkSession, path: str, dialect: Dialect = Dialect()) -> ExportRead:
    """Read every export file under ``path`` into 13 text columns."""
    return parse_records(export_records(spark, path, dialect), dialect=dialect)


def staged_from_export(records: DataFrame) -> DataFrame:
    """Export records as staged rows; the load position is (file_name, line_no)."""
    return records.select(F.struct("file_name", "line_no").alias(SEQ), *TEXT_COLUMNS)


def with_joined_address(records: DataFrame) -> DataFrame:
    """Address lines joined into one, keyed by file and line."""
    return records.select("file_name", "line_no", join_lines("customer_address").alias("customer_address"))
