"""Writers of the cleaned table and its layouts: plain Parquet in a new folder.

A write never replaces or removes files; see ``saleskit.sources.tables`` for
tables that a later run replaces.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleskit.schema import CLEANED_SCHEMA

MONTH = "purchase_month"
#: Ranges that customers and dates are each cut into; a power of two.
GRID = 32
CELL = "_cell"


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate or output tables.

    It lies under the session's ``spark.checkpoint.dir``, the folder every
    executor shares; there is no fallback to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by all executors")
    return fresh(root.rstrip("/"), name)


def fresh(folder: str, name: str) -> str:
    """Path of a folder below ``folder`` that no other run writes to."""
    return f"{folder}/{name}-{uuid.uuid4().hex}"


def conform(df: DataFrame) -> DataFrame:
    """Select the 13 cleaned columns in order, with their cleaned types.

    A value that does not fit, such as a stored 64-bit id above the 32-bit
    range, stops the write with an error.
    """
    return df.select(*[F.col(f.name).cast(f.dataType) for f in CLEANED_SCHEMA.fields])


def write_cleaned(cleaned: DataFrame, path: str) -> None:
    """Store cleaned rows under the cleaned schema."""
    conform(cleaned).write.parquet(path)


def write_by_month(cleaned: DataFrame, path: str, column: str = "purchase_date") -> None:
    """Store cleaned rows with one folder per purchase month (its first day).

    Rows of a month are brought together first, so the number of files follows
    the data's size and not the number of tasks; Spark splits large months.
    """
    by_month(cleaned, column).write.partitionBy(MONTH).parquet(path)


def by_month(cleaned: DataFrame, column: str = "purchase_date") -> DataFrame:
    """Cleaned rows with their purchase month, those of a month brought together."""
    return conform(cleaned).withColumn(MONTH, F.trunc(F.col(column), "month")).hint("rebalance", MONTH)


def read_date_range(
    spark: SparkSession, path: str, date_from: datetime.date, date_to: datetime.date, column: str = "purchase_date"
) -> DataFrame:
    """Rows of a month-partitioned table dated from ``date_from`` to ``date_to``.

    The month predicate prunes partition folders before any file is opened;
    the date predicate is then pushed into the Parquet scan.
    """
    month_from = date_from.replace(day=1)
    return spark.read.parquet(path).where(
        F.col(MONTH).between(F.lit(month_from), F.lit(date_to))
        & F.col(column).between(F.lit(date_from), F.lit(date_to))
    ).drop(MONTH)


def write_clustered(cleaned: DataFrame, path: str, column: str = "customer_id", tiebreak: str = "transaction_id") -> None:
    """Store cleaned rows range-partitioned and sorted by ``column``.

    Each file then covers a narrow range of ``column`` and its Parquet
    min/max statistics let a point lookup skip the others. The range key
    includes ``tiebreak`` so that a hot value (such as the walk-in customer)
    is split over several files instead of landing in a single task.
    """
    conform(cleaned).repartitionByRange(F.col(column), F.col(tiebreak)).sortWithinPartitions(column, tiebreak).write.parquet(path)


def read_one(spark: SparkSession, path: str, value: int, column: str = "customer_id") -> DataFrame:
    """Rows of a clustered table whose ``column`` equals ``value``."""
    return spark.read.parquet(path).where(F.col(column) == F.lit(value))


def write_grid(
    cleaned: DataFrame, path: str, number: str = "customer_id", date: str = "purchase_date", tiebreak: str = "transaction_id", files: int | None = None
) -> None:
    """Store cleaned rows once so that lookups by a number or by a date range skip most files.

    Both columns are cut into ranges that hold equally many rows, which lays
    a grid over the table. A curve that winds through the grid (the bits of
    both range numbers interleaved) orders the cells, so every file covers a
    small block of them: few numbers and few dates. The rows of a value that
    fills many ranges, such as the walk-in customer, still differ by date and
    spread over several files. ``files`` sets the number of files; otherwise
    it follows the data's size.
    """
    rows = conform(cleaned).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        in_grid_order(rows, number, date, tiebreak, files).drop(CELL).write.parquet(path)
    finally:
        rows.unpersist()


def in_grid_order(rows: DataFrame, number: str, date: str, tiebreak: str, files: int | None = None) -> DataFrame:
    """``rows`` in the order of ``write_grid``, with their cell's place on the curve.

    The place is a column of its own, as a sort works out a key that is an
    expression again for every two rows that it compares.
    """
    axes = [F.col(number), F.unix_date(date)]
    shares = [i / GRID for i in range(1, GRID)]
    cuts = rows.agg(*[F.percentile_approx(a, shares).alias(f"cuts_{i}") for i, a in enumerate(axes)]).first()
    ranges = [sum((F.coalesce(a > b, F.lit(False)).cast("int") for b in sorted({*(found or [])})), F.lit(0)) for a, found in zip(axes, cuts, strict=True)]
    bits = range(GRID.bit_length() - 1)
    curve = sum((F.shiftleft(F.shiftright(r, i).bitwiseAND(F.lit(1)), 2 * i + k) for i in bits for k, r in enumerate(ranges)), F.lit(0))
    order = [CELL, number, date, tiebreak]
    placed = rows.withColumn(CELL, curve)
    laid_out = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    return laid_out.sortWithinPartitions(*order)
