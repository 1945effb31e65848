"""Row repairs and removals of the cleaning plan.

Each repair is one projection whose expressions all read the input columns,
so a rule that tests a column sees its value from before the repair. Each
removal negates its predicate null-safely: a row whose test is NULL stays.
Money is decimal throughout; products and quotients are computed exactly and
rounded half away from zero.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleskit.functions.columns import round_money

_QTY_AS_DECIMAL = T.DecimalType(10, 0)


def _keep_unless(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(~F.coalesce(predicate, F.lit(False)))


def expected_total(price: str = "price", quantity: str = "quantity") -> Column:
    """price x quantity, exact: decimal(21,2)."""
    return F.col(price) * F.col(quantity).cast(_QTY_AS_DECIMAL)


def total_gap_exceeds(
    tolerance: Decimal, price: str = "price", quantity: str = "quantity", total: str = "total_amount"
) -> Column:
    """True when the total is further than ``tolerance`` from price x quantity."""
    return F.abs(F.col(total) - expected_total(price, quantity)) > F.lit(tolerance)


def normalize_returns(
    df: DataFrame,
    quantity: str = "quantity",
    total: str = "total_amount",
    status: str = "delivery_status",
    returned_label: str = "Returned",
) -> DataFrame:
    """A negative quantity is a return: make quantity and total positive and
    mark a missing status as returned. The smallest int has no positive
    counterpart and becomes NULL."""
    neg = F.coalesce(F.col(quantity) < 0, F.lit(False))
    return df.withColumns(
        {
            quantity: F.when(neg, (-F.col(quantity).cast("long")).try_cast("int")).otherwise(
                F.col(quantity)
            ),
            total: F.when(neg, F.abs(F.col(total))).otherwise(F.col(total)),
            status: F.when(neg, F.coalesce(F.col(status), F.lit(returned_label))).otherwise(
                F.col(status)
            ),
        }
    )


def reconcile_total(
    df: DataFrame,
    tolerance: Decimal = Decimal("0.05"),
    price: str = "price",
    quantity: str = "quantity",
    total: str = "total_amount",
) -> DataFrame:
    """Set total to price x quantity where it is NULL or off by more than
    ``tolerance``; keep it when either factor is unknown."""
    known = F.col(price).isNotNull() & F.col(quantity).isNotNull()
    bad = known & (F.col(total).isNull() | total_gap_exceeds(tolerance, price, quantity, total))
    fixed = round_money(expected_total(price, quantity), 12)
    return df.withColumn(total, F.when(bad, fixed).otherwise(F.col(total)))


def fill_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace NULLs in the given columns by fixed values."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def impute_price(
    df: DataFrame, price: str = "price", quantity: str = "quantity", total: str = "total_amount"
) -> DataFrame:
    """Back-calculate a NULL price as total / quantity, to 2 places."""
    can = (
        F.col(price).isNull()
        & F.col(total).isNotNull()
        & F.col(quantity).isNotNull()
        & (F.col(quantity) != 0)
    )
    quotient = F.try_divide(F.col(total), F.col(quantity).cast(_QTY_AS_DECIMAL))
    return df.withColumn(price, F.when(can, round_money(quotient, 10)).otherwise(F.col(price)))


def zero_row(quantity: str = "quantity", total: str = "total_amount") -> Column:
    """True when quantity and total are both known and both zero."""
    return (F.col(quantity) == 0) & (F.col(total) == 0)


def drop_zero_rows(df: DataFrame, quantity: str = "quantity", total: str = "total_amount") -> DataFrame:
    """Remove rows whose quantity and total are both zero."""
    return _keep_unless(df, zero_row(quantity, total))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove rows with a NULL in any of ``columns``."""
    return df.dropna(subset=list(columns))


def drop_future(df: DataFrame, as_of: datetime.date | None = None, column: str = "purchase_date") -> DataFrame:
    """Remove rows dated after ``as_of`` (default: today)."""
    bound = F.current_date() if as_of is None else F.lit(as_of)
    return _keep_unless(df, F.col(column) > bound)


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove leading and trailing spaces from the given text columns."""
    return df.withColumns({c: F.btrim(F.col(c), F.lit(" ")) for c in columns})
