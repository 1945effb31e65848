"""Schemas of the staged and cleaned sales tables, and the cleaning rules.

Rows are staged as text so that no bad value can fail a load, then typed
explicitly by the cleaning plan. The rules object carries every constant the
plan depends on, so a caller can change a threshold or a synonym list
without touching the operators.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import types as T

# The 13 columns of one export record, in file order.
TEXT_COLUMNS: tuple[str, ...] = (
    "transaction_id",
    "customer_id",
    "customer_name",
    "email",
    "purchase_date",
    "product_id",
    "category",
    "price",
    "quantity",
    "total_amount",
    "payment_method",
    "delivery_status",
    "customer_address",
)

# Load position of a staged row: unique, higher means loaded later.
SEQ = "_ingest_seq"

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TEXT_COLUMNS])

CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.IntegerType(), True),
        T.StructField("customer_id", T.IntegerType(), True),
        T.StructField("customer_name", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("purchase_date", T.DateType(), True),
        T.StructField("product_id", T.IntegerType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("price", T.DecimalType(10, 2), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("total_amount", T.DecimalType(12, 2), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("delivery_status", T.StringType(), True),
        T.StructField("customer_address", T.StringType(), True),
    ]
)

CLEANED_COLUMNS: tuple[str, ...] = tuple(f.name for f in CLEANED_SCHEMA.fields)


@dataclass(frozen=True)
class Rules:
    """Parameters of the sales cleaning rules.

    The defaults are the rules of the sales export: four payment labels and
    their spellings, a 0.05 tolerance on totals, 'Unknown' for missing
    labels, the column widths of the cleaned table and the plausible date
    window used by the date check.
    """

    # Payment spellings (trimmed, lower case) and the label each maps to.
    payment_synonyms: dict[str, str] = field(
        default_factory=lambda: {
            "creditcard": "Credit Card",
            "credit card": "Credit Card",
            "cc": "Credit Card",
            "credit": "Credit Card",
            "debit card": "Debit Card",
            "debit": "Debit Card",
            "paypal": "PayPal",
            "bank transfer": "Bank Transfer",
        }
    )
    # Status texts (compared case-insensitively after trimming) meaning "missing".
    status_sentinels: tuple[str, ...] = ("", "NULL")
    # A total further than this from price x quantity is recomputed.
    total_tolerance: Decimal = Decimal("0.05")
    # Value given to a missing category, payment method or delivery status.
    unknown_label: str = "Unknown"
    # Status given to a return whose status is missing.
    returned_label: str = "Returned"
    # Columns that must be known after typing, in reporting order.
    required: tuple[str, ...] = ("transaction_id", "customer_id", "purchase_date", "product_id")
    # Widths of the cleaned table's text columns, in Unicode characters.
    widths: dict[str, int] = field(
        default_factory=lambda: {
            "customer_name": 200,
            "email": 200,
            "category": 100,
            "payment_method": 50,
            "delivery_status": 50,
            "customer_address": 500,
        }
    )
    # Day-first date format of the export.
    date_format: str = "d/M/yyyy"
    # Earliest plausible purchase date.
    min_date: datetime.date = datetime.date(2000, 1, 1)
