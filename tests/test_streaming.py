"""Streaming cleaning against the batch plan, including a restart."""

import os
import time
from collections import Counter

from pyspark.sql import functions as F

from saleskit.operators import reports
from saleskit.plans.cleaning import Cleaning
from saleskit.schema import SEQ, TEXT_COLUMNS
from saleskit.sources import csv_export
from saleskit.streaming import cleaning as streams

from staged_rows import staged


def _arrivals(spark, *batches):
    return [
        staged(spark, *rows)
        .withColumn("source_file", F.lit(f"export_{i}.csv"))
        .withColumn("loaded_at", F.to_timestamp(F.lit("2025-01-01 00:00:00")) + F.expr(f"INTERVAL {i} DAYS"))
        for i, rows in enumerate(batches)
    ]


BATCHES = [
    [
        {SEQ: 1, "transaction_id": "1"},
        {SEQ: 2, "transaction_id": "2", "quantity": "-1", "total_amount": "-10.00", "price": "10.00"},
        {SEQ: 3, "transaction_id": "1", "customer_name": "copy that differs"},
        {SEQ: 4, "transaction_id": None},
    ],
    [
        {SEQ: 5, "transaction_id": "3", "purchase_date": "15/01/2023"},
        {SEQ: 6, "transaction_id": "TX4"},
        {SEQ: 7, "transaction_id": None, "customer_name": "second null id"},
    ],
    [
        # A re-send of id 1 days later, and a late row for an old month.
        {SEQ: 8, "transaction_id": "1 ", "customer_name": "re-send"},
        {SEQ: 9, "transaction_id": "5", "purchase_date": "02/02/2020", "total_amount": ""},
        {SEQ: 10, "transaction_id": "2", "quantity": "0", "total_amount": "0.00"},
    ],
]


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def _land(frames, landing):
    for df in frames:
        df.coalesce(1).write.mode("append").parquet(landing)


def test_stream_equals_batch_across_a_restart(spark, scratch):
    frames = _arrivals(spark, *BATCHES)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(frames[:2], landing)
    streams.start_cleaning(streams.read_staged_stream(spark, landing), out).awaitTermination()
    _land(frames[2:], landing)
    streams.start_cleaning(streams.read_staged_stream(spark, landing), out).awaitTermination()
    # A third start finds nothing new and must not add rows.
    streams.start_cleaning(streams.read_staged_stream(spark, landing), out).awaitTermination()

    whole = frames[0].unionByName(frames[1]).unionByName(frames[2]).drop("source_file", "loaded_at")
    batch = Cleaning(whole)
    assert _multiset(streams.cleaned_rows(spark, out)) == _multiset(batch.cleaned)
    assert _multiset(streams.monthly_revenue(spark, out)) == _multiset(reports.monthly_revenue(batch.cleaned))
    assert streams.stream_rejects(spark, out).count() == batch.rejects.count() == 2


def test_files_dated_long_before_others_are_cleaned(spark, scratch):
    frames = _arrivals(spark, *BATCHES[:2])
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(frames[:1], landing)
    streams.start_cleaning(streams.read_staged_stream(spark, landing), out).awaitTermination()
    folder = landing.removeprefix("file:")
    known = set(os.listdir(folder))
    _land(frames[1:], landing)
    month_ago = time.time() - 30 * 86400
    for name in set(os.listdir(folder)) - known:
        os.utime(f"{folder}/{name}", (month_ago, month_ago))
    streams.start_cleaning(streams.read_staged_stream(spark, landing), out).awaitTermination()
    whole = frames[0].unionByName(frames[1]).drop("source_file", "loaded_at")
    assert _multiset(streams.cleaned_rows(spark, out)) == _multiset(Cleaning(whole).cleaned)


def test_csv_files_are_read_once(spark, scratch):
    landing, out = f"{scratch}/landing".removeprefix("file:"), f"{scratch}/out"
    os.makedirs(landing)
    header = "transaction_id,customer_id,customer_name,email,purchase_date,product_id,category,price,quantity,total_amount,payment_method,delivery_status,customer_address"
    # Made-up records for the test.
    first = header + "\n1,7,Ann,ann@x.com,05/03/2024,11,Books,10.00,2,20.00,cc,Delivered,\"1 Main St\nApt 2\"\n2,7,bad\n"
    second = header + "\r\n3,7,Bo,bo@x.com,06/03/2024,12,Toys,1.00,1,1.00,Cash,Shipped,2 High St\r\n"
    with open(os.path.join(landing, "export_a.csv"), "w", newline="") as fh:
        fh.write(first)
    streams.start_csv_ingest(spark, landing, out).awaitTermination()
    with open(os.path.join(landing, "export_b.csv"), "w", newline="") as fh:
        fh.write(second)
    streams.start_csv_ingest(spark, landing, out).awaitTermination()
    streams.start_csv_ingest(spark, landing, out).awaitTermination()

    batch = csv_export.read_export(spark, landing)
    assert _multiset(streams.ingested_records(spark, out)) == _multiset(batch.records)
    assert streams.ingested_records(spark, out).count() == 2
    assert [(r.file_name, r.line_no) for r in streams.ingested_malformed(spark, out).collect()] == [("export_a.csv", 4)]


def test_many_small_csv_files_share_a_micro_batch(spark, scratch):
    landing, out = f"{scratch}/landing".removeprefix("file:"), f"{scratch}/out"
    os.makedirs(landing)
    for i in range(6):
        with open(os.path.join(landing, f"export_{i}.csv"), "w", newline="") as fh:
            # Made-up records for the test.
            fh.write(",".join(TEXT_COLUMNS) + f"\n{i},7,Ann,ann@x.com,05/03/2024,11,Books,10.00,2,20.00,cc,Delivered,1 Main St\n")
    query = streams.start_csv_ingest(spark, landing, out)
    query.awaitTermination()
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1
    assert {(r.file_name, r.transaction_id) for r in streams.ingested_records(spark, out).collect()} == {(f"export_{i}.csv", str(i)) for i in range(6)}


def test_cleaning_holds_no_rows_in_memory_between_batches(spark, scratch):
    frames = _arrivals(spark, *BATCHES)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(frames, landing)
    query = streams.start_cleaning(streams.read_staged_stream(spark, landing), out)
    query.awaitTermination()
    assert [p["stateOperators"] for p in query.recentProgress] == [[]] * len(query.recentProgress)
    whole = frames[0].unionByName(frames[1]).unionByName(frames[2]).drop("source_file", "loaded_at")
    assert _multiset(streams.cleaned_rows(spark, out)) == _multiset(Cleaning(whole).cleaned)


def test_files_of_one_delivery_are_cleaned_together(spark, scratch):
    frames = _arrivals(spark, *BATCHES)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    # The files of the first delivery were not finished in load order.
    for delivery in ([frames[1], frames[0]], [frames[2]]):
        _land(delivery, landing)
        streams.start_cleaning(streams.read_staged_stream(spark, landing, files_per_batch=None), out).awaitTermination()
    whole = frames[0].unionByName(frames[1]).unionByName(frames[2]).drop("source_file", "loaded_at")
    batch = Cleaning(whole)
    assert _multiset(streams.cleaned_rows(spark, out)) == _multiset(batch.cleaned)
    assert _multiset(streams.monthly_revenue(spark, out)) == _multiset(reports.monthly_revenue(batch.cleaned))


def test_a_micro_batch_carries_raw_text_of_rejects_only(spark):
    seen = spark.createDataFrame([("=3",)], streams.SEEN_SCHEMA)
    rows = staged(spark, *BATCHES[0], *BATCHES[1])
    typed = streams.NewIds(rows, seen=seen).typed.collect()
    # ids 1 and 2 can be cleaned; the NULL id and TX4 are rejected; 3 was seen before
    assert {r[SEQ]: r["_raw"] and r["_raw"].customer_name for r in typed} == {1: None, 2: None, 4: rows.where(f"{SEQ} = 4").first().customer_name, 6: rows.where(f"{SEQ} = 6").first().customer_name}
