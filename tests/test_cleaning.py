"""The cleaning plan on small staged frames with one odd value per row."""

from decimal import Decimal

from saleskit.operators import checks, profile
from saleskit.plans.cleaning import Cleaning
from saleskit.schema import SEQ

from staged_rows import staged


def _by_seq(df, *cols):
    return {r[SEQ]: tuple(r[c] for c in cols) for r in df.select(SEQ, *cols).collect()}


def test_dedup_keeps_first_loaded_whatever_the_partitioning(spark):
    rows = [
        {SEQ: 5, "transaction_id": "7", "customer_name": "late"},
        {SEQ: 2, "transaction_id": "7 ", "customer_name": "first"},
        {SEQ: 3, "transaction_id": " 7", "customer_name": "leading space"},
        {SEQ: 4, "transaction_id": "007", "customer_name": "zeros"},
        {SEQ: 6, "transaction_id": None, "customer_name": "null a"},
        {SEQ: 1, "transaction_id": None, "customer_name": "null b"},
        {SEQ: 8, "transaction_id": "", "customer_name": "empty"},
    ]
    for parts in (1, 3, 7):
        deduped = Cleaning(staged(spark, *rows, partitions=parts)).deduped
        assert sorted(r[SEQ] for r in deduped.collect()) == [1, 2, 3, 4, 8]
        assert _by_seq(deduped, "transaction_id")[2] == ("7 ",)


def test_returns_totals_prices_and_zero_rows(spark):
    rows = [
        {SEQ: 1, "transaction_id": "1", "quantity": "-2", "total_amount": "-20.00", "delivery_status": " null "},
        {SEQ: 2, "transaction_id": "2", "quantity": "-2", "total_amount": "20.00", "delivery_status": "Shipped"},
        {SEQ: 3, "transaction_id": "3", "price": "10", "quantity": "0", "total_amount": "50"},
        {SEQ: 4, "transaction_id": "4", "price": "10", "quantity": "0", "total_amount": "0.03"},
        {SEQ: 5, "transaction_id": "5", "price": "", "quantity": "30", "total_amount": "10.00"},
        {SEQ: 6, "transaction_id": "6", "price": "10.00", "quantity": "2", "total_amount": "20.05"},
        {SEQ: 7, "transaction_id": "7", "price": "10.00", "quantity": "2", "total_amount": "20.06"},
        {SEQ: 8, "transaction_id": "8", "price": "-5.00", "quantity": "2", "total_amount": "10.00"},
        {SEQ: 9, "transaction_id": "9", "price": "abc", "quantity": "2", "total_amount": ""},
        {SEQ: 10, "transaction_id": "10", "price": "2.01", "quantity": "2", "total_amount": ""},
        {SEQ: 11, "transaction_id": "11", "quantity": "-2147483648", "total_amount": "5.00"},
        {SEQ: 12, "transaction_id": "12", "quantity": "0", "total_amount": "0.00", "price": ""},
        {SEQ: 13, "transaction_id": "13", "price": "", "quantity": "2", "total_amount": "2.01"},
    ]
    plan = Cleaning(staged(spark, *rows))
    cleaned = _by_seq(plan.cleaned_with_seq, "quantity", "total_amount", "price", "delivery_status")
    assert cleaned[1] == (2, Decimal("20.00"), Decimal("10.00"), "Returned")
    assert cleaned[2] == (2, Decimal("20.00"), Decimal("10.00"), "Shipped")
    assert 3 not in cleaned  # total 50 recomputed to 0, then dropped as a zero row
    assert cleaned[4] == (0, Decimal("0.03"), Decimal("10.00"), "Delivered")
    assert cleaned[5] == (30, Decimal("10.00"), Decimal("0.33"), "Delivered")
    assert cleaned[6][1] == Decimal("20.05")
    assert cleaned[7][1] == Decimal("20.00")
    assert cleaned[8][1] == Decimal("-10.00")
    assert cleaned[9] == (2, None, None, "Delivered")
    assert cleaned[10][1] == Decimal("4.02")
    assert cleaned[11][0] is None and cleaned[11][1] == Decimal("5.00")
    assert 12 not in cleaned
    assert cleaned[13][2] == Decimal("1.01")


def test_labels_are_filled_and_returns_marked(spark):
    rows = [
        {SEQ: 1, "transaction_id": "1", "category": "  ", "payment_method": "", "delivery_status": None},
        {SEQ: 2, "transaction_id": "2", "quantity": "-1", "total_amount": "-10.00", "delivery_status": ""},
        {SEQ: 3, "transaction_id": "3", "category": "NULL", "payment_method": "debitcard"},
    ]
    cleaned = _by_seq(Cleaning(staged(spark, *rows)).cleaned_with_seq, "category", "payment_method", "delivery_status")
    assert cleaned[1] == ("Unknown", "Unknown", "Unknown")
    assert cleaned[2][2] == "Returned"
    assert cleaned[3][:2] == ("NULL", "debitcard")


def test_rejects_carry_raw_text_and_reasons(spark):
    rows = [
        {SEQ: 1, "transaction_id": "TX9", "customer_id": ""},
        {SEQ: 2, "transaction_id": "2", "purchase_date": "30/02/2021", "payment_method": "x" * 51},
        {SEQ: 3, "transaction_id": "3", "customer_name": "n" * 200},
        {SEQ: 4, "transaction_id": "4", "customer_address": "a" * 501, "category": "c" * 101},
    ]
    plan = Cleaning(staged(spark, *rows))
    rejects = {r[SEQ]: r for r in plan.rejects.collect()}
    assert rejects[1]["reason"] == "transaction_id,customer_id"
    assert rejects[1]["transaction_id"] == "TX9"
    assert rejects[2]["reason"] == "purchase_date,payment_method too long"
    assert 3 not in rejects
    assert rejects[4]["reason"] == "category too long,customer_address too long"
    assert sorted(r[SEQ] for r in plan.cleaned_with_seq.collect()) == [3]


def test_every_staged_row_is_accounted_for(spark, data_dir):
    import os

    from saleskit.plans import jobs

    folder = os.path.join(data_dir, "sf0.001")
    row = jobs.cleaning_conservation(spark, folder).first()
    assert row.raw_rows == row.duplicate_rows + row.rejected_rows + row.zero_rows + row.cleaned_rows
    assert row.cleaned_rows > 0


def test_total_mismatches_find_nothing_after_reconcile(spark, data_dir):
    import os

    from saleskit.plans import jobs

    plan = jobs.cleaning(spark, os.path.join(data_dir, "sf0.01"))
    assert checks.total_mismatches(plan.signed).count() > 0
    assert checks.total_mismatches(plan.reconciled).count() == 0
    assert profile.remaining_negative(plan.valid, plan.signed).first().remaining_negative_qty == 0
