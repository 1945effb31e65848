"""Data-quality checks that mark or list rows without removing them."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleskit.functions import columns as C
from saleskit.functions.columns import round_money
from saleskit.operators.repair import expected_total, zero_row
from saleskit.schema import SEQ


def total_mismatches(
    df: DataFrame, tolerance: Decimal = Decimal("0.05"), limit: int = 10
) -> DataFrame:
    """Up to ``limit`` rows whose total is further than ``tolerance`` from the
    rounded price x quantity, smallest transaction_id first."""
    expected = round_money(expected_total(), 22)
    gap = F.abs(F.col("total_amount") - F.col("expected_total")) > F.lit(tolerance)
    return (
        df.select(SEQ, "transaction_id", "price", "quantity", "total_amount", expected.alias("expected_total"))
        .where(F.coalesce(gap, F.lit(False)))
        .orderBy(F.col("transaction_id").asc_nulls_first(), F.col(SEQ).asc())
        .limit(limit)
    )


def anomaly_flags(
    raw: DataFrame,
    as_of: datetime.date | None = None,
    min_date: datetime.date = datetime.date(2000, 1, 1),
    tolerance: Decimal = Decimal("0.05"),
) -> DataFrame:
    """One boolean per data-quality rule for every staged row.

    Values are read with the safe casts; a flag whose test meets a NULL is
    false.
    """
    upper = F.current_date() if as_of is None else F.lit(as_of)
    typed = raw.select(
        SEQ,
        "email",
        C.safe_int("quantity").alias("quantity"),
        C.safe_decimal("price", 10, 2).alias("price"),
        C.safe_decimal("total_amount", 12, 2).alias("total_amount"),
        C.safe_date("purchase_date").alias("purchase_date"),
    )
    expected = round_money(expected_total(), 22)
    flags = {
        "invalid_email": ~F.col("email").contains("@"),
        "negative_quantity": F.col("quantity") < 0,
        "total_mismatch": F.abs(F.col("total_amount") - expected) > F.lit(tolerance),
        "zero_row": zero_row(),
        "date_out_of_range": (F.col("purchase_date") < F.lit(min_date))
        | (F.col("purchase_date") > upper),
    }
    return typed.select(SEQ, *[F.coalesce(p, F.lit(False)).alias(n) for n, p in flags.items()])
