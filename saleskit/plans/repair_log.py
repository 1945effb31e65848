"""Audit trail of the cleaning: what it changed in the rows it kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleskit.functions import columns as C
from saleskit.plans.cleaning import Cleaning
from saleskit.schema import SEQ, TEXT_COLUMNS, Rules

#: Columns whose changes are logged, and how their staged text reads before any repair.
READINGS = {
    "email": C.blank_to_null,
    "category": C.blank_to_null,
    "price": lambda c: C.safe_decimal(c, 10, 2),
    "quantity": C.safe_int,
    "total_amount": lambda c: C.safe_decimal(c, 12, 2),
    "payment_method": C.blank_to_null,
    "delivery_status": C.blank_to_null,
}


def cleaned_with_text(staged: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Cleaned rows whose load position also holds the staged text of the logged columns."""
    position = F.struct(SEQ, *READINGS)
    return Cleaning(staged.select(position.alias(SEQ), *TEXT_COLUMNS), rules or Rules()).cleaned_with_seq


def _entry(column: str, reading: Column) -> Column:
    old, new = F.col(f"{SEQ}.{column}"), F.col(column)
    discarded = reading.isNull() & new.isNull() & ~C.is_blank(old)
    entry = F.struct(F.lit(column).alias("column_name"), old.alias("old_value"), new.cast("string").alias("new_value"))
    return F.when(~reading.eqNullSafe(new) | discarded, entry)


def repair_entries(rows: DataFrame) -> DataFrame:
    """One entry per row and column that cleaning changed, from ``cleaned_with_text``.

    A value counts as changed if the text read as it stands, without outer
    spaces, is not the cleaned value, or if text that could not be read was
    discarded. ``old_value`` is the staged text exactly, ``new_value`` the
    cleaned value as text.
    """
    entries = F.array_compact(F.array(*[_entry(c, read(f"{SEQ}.{c}")) for c, read in READINGS.items()]))
    return rows.select(F.col(f"{SEQ}.{SEQ}").alias(SEQ), "transaction_id", F.inline(entries)).select(SEQ, "column_name", "transaction_id", "old_value", "new_value")
