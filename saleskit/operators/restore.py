"""Fill missing values of a row with what other rows of the same owner hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleskit.schema import SEQ

DETAILS = ("customer_name", "email", "customer_address")
#: An owner is large if it has more than one in this many of all rows; so there are fewer large owners than this.
LARGE_OWNERS = 1000


def restore_details(rows: DataFrame, columns: Sequence[str] = DETAILS, owner: str = "customer_id", order_by: str = SEQ) -> DataFrame:
    """Fill NULLs in ``columns`` with the owner's last known value, each column by itself.

    Known values stay, also where an owner's rows disagree, and a column of
    which the owner has no value stays NULL. Rows without an owner stay as
    they are. ``order_by`` tells which value is the last; it must be unique.

    ``rows`` is read three times and should be a stored table. Known values
    are aggregated per owner before they are shuffled. The few large owners
    are then broadcast, so their rows stay where they are; all others are joined
    by owner. No task gathers a large owner's rows.
    """
    last = [F.max_by(F.when(F.col(c).isNotNull(), F.col(c)), F.when(F.col(c).isNotNull(), F.col(order_by))).alias(f"_last_{c}") for c in columns]
    known = rows.where(F.col(owner).isNotNull()).groupBy(owner).agg(F.count(F.lit(1)).alias("_rows"), *last)
    is_large = F.col("_rows") * LARGE_OWNERS > rows.count()
    filled = [F.coalesce(c, f"_last_{c}").alias(c) if c in columns else F.col(c) for c in rows.columns]

    large = F.broadcast(known.where(is_large))
    of_others = rows.join(large.select(owner), owner, "left_anti").join(known.where(~is_large), owner, "left")
    return rows.join(large, owner).select(*filled).unionByName(of_others.select(*filled))
