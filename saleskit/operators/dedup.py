"""Keep one staged row per raw key: the first one loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleskit.schema import SEQ

_RANK = "_rank"


def raw_key(c: str = "transaction_id") -> Column:
    """Grouping key of a raw id: the text with trailing spaces removed.

    Leading spaces, case and leading zeros still tell ids apart, and all
    NULL ids form one group.
    """
    return F.rtrim(F.col(c))


def deduplicate(
    df: DataFrame,
    keys: Sequence[Column] | None = None,
    order_by: str = SEQ,
) -> DataFrame:
    """One row per key, the one with the lowest ``order_by``.

    A row_number window filtered to 1 lets Spark insert a partial
    WindowGroupLimit before the shuffle, so each map task forwards at most
    one row per key. A hot key (such as all the NULL ids) therefore costs
    one row per map task in the exchange, not one row per occurrence.
    The survivor depends only on ``order_by``, which must be unique.
    """
    keys = [raw_key()] if keys is None else list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc())
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
