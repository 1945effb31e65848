"""Every state in which the exports delivered a transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleskit.plans.cleaning import Cleaning
from saleskit.schema import CLEANED_COLUMNS, SEQ, TEXT_COLUMNS, Rules

KEY = "transaction_id"


def transaction_versions(staged: DataFrame, rules: Rules | None = None, loaded_at: str = "loaded_at") -> DataFrame:
    """The versions of every transaction: 13 cleaned columns, version, valid_from and valid_to.

    Each staged copy is cleaned by itself; rejected copies and zero rows take
    no part. In load order, a copy that differs from the one before it in any
    cleaned column starts the next version, so a return to earlier values is
    a new version. ``valid_to`` is NULL for the version that still holds. One
    shuffle brings the copies of a transaction together.
    """
    position = F.struct(SEQ, F.col(loaded_at).alias("loaded_at"))
    copies = Cleaning(staged.select(position.alias(SEQ), *TEXT_COLUMNS), rules or Rules(), deduplicated=True).cleaned_with_seq
    in_order = Window.partitionBy(KEY).orderBy(SEQ)
    values = F.struct(*[c for c in CLEANED_COLUMNS if c != KEY])
    # A first copy has no row before it, and no struct of values equals NULL.
    changed = copies.withColumn("_changed", ~values.eqNullSafe(F.lag(values).over(in_order))).where("_changed")
    valid_from = F.col(f"{SEQ}.loaded_at")
    return changed.select(
        *CLEANED_COLUMNS,
        F.row_number().over(in_order).alias("version"),
        valid_from.alias("valid_from"),
        F.lead(valid_from).over(in_order).alias("valid_to"),
    )
