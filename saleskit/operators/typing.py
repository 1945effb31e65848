"""Typing of deduplicated text rows and the constraint checks of the cleaned table.

The typed frame keeps the raw text in one struct column so that rejected rows
can be set aside exactly as they were staged, while the valid rows continue
with typed values only. Column pruning drops the struct on the valid path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleskit.functions import columns as C
from saleskit.schema import SEQ, TEXT_COLUMNS, Rules

RAW = "_raw"
MISSING = "_missing"
TOO_LONG = "_too_long"


def typed_columns(rules: Rules) -> dict[str, Column]:
    """The 13 cleaned columns computed from the raw text columns."""
    return {
        "transaction_id": C.safe_int("transaction_id"),
        "customer_id": C.safe_int("customer_id"),
        "customer_name": C.blank_to_null("customer_name"),
        "email": C.valid_email("email"),
        "purchase_date": C.safe_date("purchase_date", rules.date_format),
        "product_id": C.safe_int("product_id"),
        "category": C.blank_to_null("category"),
        "price": C.safe_decimal("price", 10, 2),
        "quantity": C.safe_int("quantity"),
        "total_amount": C.safe_decimal("total_amount", 12, 2),
        "payment_method": C.canonical_payment("payment_method", rules.payment_synonyms),
        "delivery_status": C.sentinel_to_null("delivery_status", rules.status_sentinels),
        "customer_address": C.blank_to_null("customer_address"),
    }


def _names_where(tests: dict[str, Column]) -> Column:
    """Comma-joined names whose test is true, NULL when none is."""
    joined = F.concat_ws(",", *[F.when(t, F.lit(n)) for n, t in tests.items()])
    return F.nullif(joined, F.lit(""))


def type_rows(deduped: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Type the text columns and attach the constraint findings.

    Output: _ingest_seq, the 13 typed columns, ``_raw`` (the original text as
    a struct), ``_missing`` (required columns NULL after typing) and
    ``_too_long`` (columns wider than the cleaned table allows).
    """
    rules = rules or Rules()
    typed = deduped.select(
        F.col(SEQ),
        *[e.alias(n) for n, e in typed_columns(rules).items()],
        F.struct(*[F.col(c) for c in TEXT_COLUMNS]).alias(RAW),
    )
    return typed.withColumns(
        {
            MISSING: _names_where({c: F.col(c).isNull() for c in rules.required}),
            TOO_LONG: _names_where(
                {c: F.coalesce(F.length(c) > w, F.lit(False)) for c, w in rules.widths.items()}
            ),
        }
    )


def text_if_failed() -> Column:
    """The raw text of typed rows that break a constraint, NULL for the others; rejects alone show it."""
    return F.when(F.col(MISSING).isNotNull() | F.col(TOO_LONG).isNotNull(), F.col(RAW))


def constraint_breaks(rules: Rules) -> list[Column]:
    """Typed rows that break each constraint, one count per constraint and named after it."""
    missing = {f"{c} is required": F.col(c).isNull() for c in rules.required}
    too_long = {f"{c} has at most {w} characters": F.length(c) > w for c, w in rules.widths.items()}
    return [F.count_if(test).alias(name) for name, test in (missing | too_long).items()]


def valid_rows(typed: DataFrame) -> DataFrame:
    """Rows that meet every constraint: _ingest_seq and the 13 typed columns."""
    ok = F.col(MISSING).isNull() & F.col(TOO_LONG).isNull()
    return typed.where(ok).drop(RAW, MISSING, TOO_LONG)


def required_violations(typed: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Rows with a required column NULL after typing, with the NULL names."""
    rules = rules or Rules()
    return typed.where(F.col(MISSING).isNotNull()).select(
        SEQ, *rules.required, F.col(MISSING).alias("reason")
    )


def length_violations(typed: DataFrame) -> DataFrame:
    """Rows with text wider than the cleaned table allows, with those names."""
    return typed.where(F.col(TOO_LONG).isNotNull()).select(SEQ, F.col(TOO_LONG).alias("reason"))


def rejects(typed: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Rows set aside: the raw text of each failing survivor and why it failed.

    reason lists the required columns that are NULL, then the columns that
    are too long with the suffix ' too long', joined by ','.
    """
    rules = rules or Rules()
    too_long = _names_where(
        {f"{c} too long": F.coalesce(F.length(c) > w, F.lit(False)) for c, w in rules.widths.items()}
    )
    reason = F.concat_ws(",", F.col(MISSING), too_long)
    bad = F.col(MISSING).isNotNull() | F.col(TOO_LONG).isNotNull()
    return typed.where(bad).select(
        SEQ, *[F.col(f"{RAW}.{c}").alias(c) for c in TEXT_COLUMNS], reason.alias("reason")
    )
