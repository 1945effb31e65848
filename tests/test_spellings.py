"""Value forms, unified spellings, returns per product and restated revenue on hand-written rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from saleskit.operators import reports, spellings
from saleskit.plans.cleaning import Cleaning
from saleskit.schema import SEQ, TEXT_COLUMNS, Rules

from staged_rows import staged


def test_forms_keep_all_but_digits_and_letters(spark):
    rows = staged(spark, {"price": "$12.50"}, {"price": "$99.99"}, {"price": None}, {"price": ""}, {"price": " Ünï né"}, {"price": "9A"})
    found = {(r.form, r.cnt, r.example) for r in spellings.value_forms(rows).where("column_name = 'price'").collect()}
    assert found == {("$99.99", 2, "$12.50"), (None, 1, None), ("", 1, ""), (" A A", 1, " Ünï né"), ("9A", 1, "9A")}
    assert {r.n for r in spellings.value_forms(rows).groupBy("column_name").agg(F.sum("cnt").alias("n")).collect()} == {6}


def test_one_spelling_for_each_value(spark):
    categories = ["Books", "Books", "BOOKS", "Toys", "toys", "--", "- -", "un-known", None]
    payments = ["debitcard", "Gift Card", "gift card", "NULL", "cc", "c.c.", "paypal", "pay pal", "cc"]
    cleaned = Cleaning(staged(spark, *[{"transaction_id": str(i), "category": c, "payment_method": p} for i, (c, p) in enumerate(zip(categories, payments, strict=True))])).cleaned
    labels = spellings.labels_of(Rules())
    found = spellings.unified_spellings(cleaned, labels)
    changed = {(r.column_name, r.value, r.unified) for r in found.where("value <> unified").collect()}
    assert changed == {
        ("category", "BOOKS", "Books"),
        ("category", "toys", "Toys"),
        ("category", "un-known", "Unknown"),
        ("payment_method", "debitcard", "Debit Card"),
        ("payment_method", "gift card", "Gift Card"),
        ("payment_method", "pay pal", "PayPal"),
    }
    unified = spellings.with_unified(cleaned, found, [*labels])
    assert unified.schema == cleaned.schema and unified.count() == cleaned.count()
    assert spellings.unified_spellings(unified, labels).where("value <> unified").isEmpty()
    others = [c for c in cleaned.columns if c not in labels]
    assert unified.select(others).exceptAll(cleaned.select(others)).isEmpty()


def with_position(rows, **carried):
    position = F.struct(SEQ, *[c.alias(name) for name, c in carried.items()])
    return Cleaning(rows.select(position.alias(SEQ), *TEXT_COLUMNS)).cleaned_with_seq


def test_returns_are_subtracted(spark):
    rows = staged(spark, {}, {"transaction_id": "2", "quantity": "-1", "total_amount": "-10.00"}, {"transaction_id": "3", "product_id": "12", "quantity": "-3", "total_amount": None})
    found = reports.product_returns(with_position(rows, returned=F.col("quantity").startswith("-")), F.col(f"{SEQ}.returned"))
    assert {tuple(r) for r in found.collect()} == {(11, 2, 1, Decimal(20), Decimal(10), Decimal(10)), (12, 0, 3, Decimal(0), Decimal(30), Decimal(-30))}


def test_revenue_grows_with_late_loads(spark):
    rows = staged(spark, *[{"transaction_id": str(i), "price": None, "total_amount": t} for i, t in enumerate(["1.00", "2.00", None, "4.00"])])
    loaded = F.element_at(F.array(*[F.timestamp_seconds(F.unix_timestamp(F.lit(f"2024-0{m}-01 12:00:00"))) for m in (4, 4, 5, 7)]), F.col(SEQ).cast("int"))
    found = reports.revenue_restatement(with_position(rows, loaded_at=loaded), F.col(f"{SEQ}.loaded_at")).orderBy("load_month").collect()
    assert [(str(r.month_start), str(r.load_month), r.added_revenue, r.revenue_to_date) for r in found] == [
        ("2024-03-01", "2024-04-01", Decimal(3), Decimal(3)),
        ("2024-03-01", "2024-05-01", None, Decimal(3)),
        ("2024-03-01", "2024-07-01", Decimal(4), Decimal(7)),
    ]
