"""Profiles of staged rows and counts over the cleaning stages.

Each profile is a single aggregation: many measures in one ``agg`` are one
scan with partial aggregation on the map side, whatever the number of
columns measured.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleskit.functions import columns as C
from saleskit.operators.dedup import raw_key
from saleskit.schema import SEQ, TEXT_COLUMNS


def _count_where(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _sum_where(cond) -> F.Column:
    """Like a count, but NULL over no rows."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Single-row frames (such as global aggregates) as one row.

    Each frame becomes one scalar subquery returning a struct of its
    columns; every field reads the same subquery, which Spark runs once.
    """
    cols = []
    for f in frames:
        packed = f.select(F.struct(*f.columns).alias("s")).scalar()
        cols += [packed[c].alias(c) for c in f.columns]
    return frames[0].sparkSession.range(1).select(*cols)


def row_count(df: DataFrame, name: str = "total_rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def missing_profile(raw: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """One row: per column, the number of NULL, empty or spaces-only values."""
    return raw.agg(*[_sum_where(C.is_blank(c)).alias(f"null_{c}") for c in columns])


def load_profile(raw: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Row count and missing values per column, in one pass."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[_sum_where(C.is_blank(c)).alias(f"null_{c}") for c in columns],
    )


def duplicate_keys(raw: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Raw ids (trailing spaces removed) seen more than once, with counts."""
    return (
        raw.groupBy(raw_key(key).alias(key))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def conflicting_duplicates(raw: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Per repeated raw id: its row count and the number of distinct variants
    over the 13 text columns (NULL equal to NULL, text compared exactly).

    Two aggregations, both with partial aggregation before their shuffles:
    first the distinct variants per id with their counts, then per id.
    """
    variants = raw.groupBy(raw_key(key).alias("_key"), *[F.col(c) for c in TEXT_COLUMNS]).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        variants.groupBy(F.col("_key").alias(key))
        .agg(F.sum("_n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("occurrences") > 1)
    )


def value_frequencies(raw: DataFrame, column: str) -> DataFrame:
    """Rows per distinct raw text of ``column``, compared exactly."""
    return raw.groupBy(column).agg(F.count(F.lit(1)).alias("cnt"))


def invalid_emails(raw: DataFrame) -> DataFrame:
    """Staged rows whose email is not NULL and holds no '@'."""
    return raw.where(~F.col("email").contains("@")).select(SEQ, "transaction_id", "email")


def negative_quantities(raw: DataFrame) -> DataFrame:
    """Staged rows whose quantity reads as a whole number below 0."""
    return raw.where(C.safe_int("quantity") < 0).select(SEQ, "transaction_id", "quantity", "total_amount")


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in the given order (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def remaining_negative(valid: DataFrame, signed: DataFrame) -> DataFrame:
    """Negative quantities among valid rows before and after the return repair."""
    before = valid.agg(_count_where(F.col("quantity") < 0).alias("negative_before"))
    after = signed.agg(_count_where(F.col("quantity") < 0).alias("remaining_negative_qty"))
    return side_by_side(before, after)


def remaining_nulls(cleaned: DataFrame) -> DataFrame:
    """NULLs left in seven cleaned columns (NULL counts over no rows)."""
    measures = {
        "null_names": "customer_name",
        "null_emails": "email",
        "null_category": "category",
        "null_payment": "payment_method",
        "null_status": "delivery_status",
        "null_price": "price",
        "null_total": "total_amount",
    }
    return cleaned.agg(*[_sum_where(F.col(c).isNull()).alias(n) for n, c in measures.items()])


def row_count_comparison(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Staged and cleaned row counts side by side (two global aggregates)."""
    return side_by_side(row_count(raw, "raw_rows"), row_count(cleaned, "cleaned_rows"))


def out_of_range_dates(
    cleaned: DataFrame,
    as_of: datetime.date | None = None,
    min_date: datetime.date = datetime.date(2000, 1, 1),
    column: str = "purchase_date",
) -> DataFrame:
    """Cleaned rows dated after ``as_of`` or before ``min_date``; bounds valid."""
    upper = F.current_date() if as_of is None else F.lit(as_of)
    c = F.col(column)
    return cleaned.where((c > upper) | (c < F.lit(min_date))).select("transaction_id", column)


def primary_key_violations(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Typed key values that occur more than once."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def load_delays(staged: DataFrame, loaded_at: str = "loaded_at", source: str = "source_file") -> DataFrame:
    """Staged rows per export file and delay, the days from purchase to load in UTC."""
    days = F.datediff(C.utc_day(loaded_at), C.safe_date("purchase_date"))
    delay = F.when(days.isNull(), "no date").when(days < 0, "before purchase").when(days == 0, "same day")
    for most in (30, 120, 400):
        delay = delay.when(days <= most, f"up to {most} days")
    return staged.groupBy(source, delay.otherwise("later").alias("delay")).agg(F.count(F.lit(1)).alias("cnt"))
