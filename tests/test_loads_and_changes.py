"""Strict loads, history, merge preview, repair log, restored details and the grid layout on hand-written rows.

All people and addresses are made up for the tests.
"""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saleskit.operators import restore
from saleskit.operators.profile import load_delays
from saleskit.plans import repair_log
from saleskit.plans.cleaning import Cleaning
from saleskit.plans.history import transaction_versions
from saleskit.plans.merge import merge_preview, upsert
from saleskit.plans.strict_load import ConstraintViolation, strict_load
from saleskit.schema import SEQ
from saleskit.sources import sinks

from staged_rows import staged


def test_a_violation_refuses_the_whole_batch(spark, scratch):
    strict_load(staged(spark, {}, {"transaction_id": "2"}), "strict_sales", scratch)
    before, files = spark.table("strict_sales").collect(), spark.table("strict_sales").inputFiles()
    with pytest.raises(ConstraintViolation) as refused:
        strict_load(staged(spark, {"transaction_id": "3"}, {"purchase_date": None}, {"transaction_id": "4", "category": "x" * 101}), "strict_sales", scratch)
    assert refused.value.constraints == ["purchase_date is required", "category has at most 100 characters"]
    with pytest.raises(ConstraintViolation, match="transaction_id is unique"):
        strict_load(staged(spark, {"transaction_id": "7"}, {"transaction_id": "007"}), "strict_sales", scratch)
    assert spark.table("strict_sales").inputFiles() == files
    assert spark.table("strict_sales").collect() == before


def test_an_accepted_load_replaces_the_table(spark, scratch):
    strict_load(staged(spark, {}), "replaced_sales", scratch)
    # An exact repeat of a raw id is a duplicate, not a violation.
    loaded = strict_load(staged(spark, {"transaction_id": "5"}, {"transaction_id": "5"}, {"transaction_id": "6"}), "replaced_sales", scratch)
    assert sorted(r.transaction_id for r in loaded.collect()) == [5, 6]


def with_load_times(rows):
    return rows.withColumn("loaded_at", F.timestamp_seconds(F.col(SEQ) * 3600))


def test_a_return_to_earlier_values_is_a_new_version(spark):
    copies = [{"delivery_status": s} for s in ("Shipped", "Shipped", "Delivered", " Delivered ", "Shipped")]
    others = [{"transaction_id": "7", "email": None}, {"transaction_id": "007", "email": None}, {"transaction_id": "8", "customer_id": "n/a"}]
    found = transaction_versions(with_load_times(staged(spark, *copies, *others, partitions=3))).orderBy("transaction_id", "version")
    hour = lambda r, c: r[c] and round(r[c].timestamp() / 3600)
    assert [(r.transaction_id, r.version, r.delivery_status, hour(r, "valid_from"), hour(r, "valid_to")) for r in found.collect()] == [
        (1, 1, "Shipped", 1, 3),
        (1, 2, "Delivered", 3, 5),
        (1, 3, "Shipped", 5, None),
        (7, 1, "Delivered", 6, None),
    ]


def test_the_preview_lists_what_the_merge_changes_and_nothing_after_it(spark):
    stored = Cleaning(staged(spark, {}, {"transaction_id": "2", "email": None}, {"transaction_id": "3"})).cleaned
    batch = Cleaning(staged(spark, {}, {"transaction_id": "2", "category": "books"}, {"transaction_id": "4"}, {"transaction_id": "04", "quantity": "3"})).cleaned_with_seq
    assert sorted(map(tuple, merge_preview(stored, batch).collect())) == [(2, "changed", "email,category"), (4, "added", None)]
    merged = upsert(stored, batch)
    assert sorted((r.transaction_id, r.category, r.quantity) for r in merged.collect()) == [(1, "Books", 2), (2, "books", 2), (3, "Books", 2), (4, "Books", 2)]
    assert merge_preview(merged, batch).collect() == []
    assert sorted(upsert(merged, batch).collect()) == sorted(merged.collect())


def test_the_log_lists_changed_values_only(spark):
    rows = staged(
        spark,
        {"category": " Books ", "price": "12.5", "total_amount": "25.00"},
        {"transaction_id": "2", "price": "abc", "quantity": "-2", "total_amount": "-20.00", "delivery_status": None, "payment_method": "PayPal"},
        {"transaction_id": "3", "category": None, "email": "nobody", "total_amount": "1", "payment_method": "Cash", "delivery_status": " "},
        {"transaction_id": "4", "quantity": "0", "total_amount": "0", "category": None},
        {"transaction_id": "3", "category": "a later copy"},
    )
    found = repair_log.repair_entries(repair_log.cleaned_with_text(rows)).collect()
    assert sorted(map(tuple, found)) == [
        (1, "payment_method", 1, "cc", "Credit Card"),
        (2, "delivery_status", 2, None, "Returned"),
        (2, "price", 2, "abc", "10.00"),
        (2, "quantity", 2, "-2", "2"),
        (2, "total_amount", 2, "-20.00", "20.00"),
        (3, "category", 3, None, "Unknown"),
        (3, "delivery_status", 3, " ", "Unknown"),
        (3, "email", 3, "nobody", None),
        (3, "total_amount", 3, "1", "20.00"),
    ]


@pytest.mark.parametrize("large", [1, 1000])
def test_details_come_from_the_last_known_value(spark, monkeypatch, large):
    monkeypatch.setattr(restore, "LARGE_OWNERS", large)
    rows = [
        (1, 100, "Ann", None, "Old Road"),
        (2, 100, None, "a@x", None),
        (3, 100, "Anna", None, "New Road"),
        (4, 7, None, None, None),
        (5, None, None, None, None),
        (6, None, "Bo", "b@x", "Road"),
    ]
    frame = spark.createDataFrame(rows, f"{SEQ} long, customer_id int, customer_name string, email string, customer_address string")
    found = restore.restore_details(frame.repartition(3))
    assert sorted(map(tuple, found.collect())) == [
        (1, 100, "Ann", "a@x", "Old Road"),
        (2, 100, "Anna", "a@x", "New Road"),
        (3, 100, "Anna", "a@x", "New Road"),
        *rows[3:],
    ]
    assert sorted(restore.restore_details(found).collect()) == sorted(found.collect())


def test_both_lookups_skip_most_files_of_one_table(spark, scratch):
    start = datetime.date(2020, 1, 1)
    rows = spark.range(20_000).select(
        F.col("id").alias("transaction_id"),
        F.when(F.col("id") % 10 == 0, 100).otherwise(1000 + F.col("id") * 7919 % 5000).alias("customer_id"),
        F.date_add(F.lit(start), (F.col("id") * 31 % 1461).cast("int")).alias("purchase_date"),
        *[F.lit(None).alias(c) for c in ("customer_name", "email", "product_id", "category", "price", "quantity", "total_amount", "payment_method", "delivery_status", "customer_address")],
    )
    sinks.write_grid(rows, scratch, files=64)
    table = spark.read.parquet(scratch)
    assert table.count() == 20_000
    name = F.col("_metadata.file_name")
    files = table.groupBy(name.alias("f")).agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("customer_id", "purchase_date")])
    lookup = lambda c, low, high: files.where((F.col(f"min_{c}") <= F.lit(high)) & (F.col(f"max_{c}") >= F.lit(low))).count()
    assert files.count() == 64
    assert lookup("customer_id", 2500, 2500) <= 16
    assert lookup("customer_id", 100, 100) <= 20
    assert lookup("purchase_date", datetime.date(2021, 1, 1), datetime.date(2021, 3, 31)) <= 24


def test_delays_are_counted_in_utc_days(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    loads = {"2024-03-05 23:59:59": "same day", "2024-03-04 23:00:00": "before purchase", "2024-04-04 00:00:00": "up to 30 days", "2024-04-05 00:00:00": "up to 120 days", "2025-04-10 00:00:00": "later"}
    seconds = [datetime.datetime.fromisoformat(t).replace(tzinfo=datetime.UTC).timestamp() for t in loads]
    rows = spark.createDataFrame([(int(s), "05/03/2024", "f") for s in seconds] + [(0, "no day", "f")], "s long, purchase_date string, source_file string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        found = load_delays(rows.withColumn("loaded_at", F.timestamp_seconds("s"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(r.delay for r in found) == sorted([*loads.values(), "no date"])


def test_values_too_large_for_the_cleaned_types_stop_the_write(spark, scratch):
    rows = Cleaning(staged(spark, {})).cleaned.withColumns({"transaction_id": F.lit(2**40), "price": F.lit(Decimal("1.00"))})
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        sinks.write_cleaned(rows, scratch)
