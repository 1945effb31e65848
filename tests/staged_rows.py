"""Builds small staged frames for the tests: _ingest_seq plus 13 text columns."""

from pyspark.sql import types as T

from saleskit.schema import SEQ, TEXT_COLUMNS

SCHEMA = T.StructType([T.StructField(SEQ, T.LongType())] + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS])

# A well-formed record; tests override single fields. The person and
# address are made up for the tests.
BASE = {
    "transaction_id": "1",
    "customer_id": "7",
    "customer_name": "Ann Lee",
    "email": "ann@example.com",
    "purchase_date": "05/03/2024",
    "product_id": "11",
    "category": "Books",
    "price": "10.00",
    "quantity": "2",
    "total_amount": "20.00",
    "payment_method": "cc",
    "delivery_status": "Delivered",
    "customer_address": "1 Main St",
}


def staged(spark, *rows, partitions=None):
    data = []
    for i, overrides in enumerate(rows):
        rec = dict(BASE)
        rec.update(overrides)
        seq = rec.pop(SEQ, i + 1)
        data.append((seq, *[rec[c] for c in TEXT_COLUMNS]))
    df = spark.createDataFrame(data, SCHEMA)
    return df.repartition(partitions) if partitions else df
