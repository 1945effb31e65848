"""Published tables and tables that micro-batches append to."""

import pytest
from pyspark.sql import functions as F

from saleskit.sources import tables


def test_publishing_replaces_the_rows_and_keeps_older_files(spark, scratch):
    tables.publish(spark.range(5), "published_numbers", scratch)
    earlier = spark.table("published_numbers").inputFiles()
    again = tables.publish(spark.range(3).withColumn("id", F.col("id") + 100), "published_numbers", scratch)
    assert again.columns == ["id"]
    assert sorted(r.id for r in spark.table("published_numbers").collect()) == [100, 101, 102]
    assert spark.read.parquet(*earlier).count() == 5


def test_a_stopped_write_changes_nothing(spark, scratch):
    tables.publish(spark.range(2), "stopped_numbers", scratch)
    with pytest.raises(Exception, match="stopped here"):
        tables.publish(spark.range(50).select(F.when(F.col("id") == 40, F.raise_error(F.lit("stopped here")).cast("long")).otherwise(F.col("id")).alias("id")), "stopped_numbers", scratch)
    assert sorted(r.id for r in spark.table("stopped_numbers").collect()) == [0, 1]


def test_unrecorded_and_doubly_recorded_batches_count_once(spark, scratch):
    tables.append_batch({"t": spark.range(2), "u": spark.range(1)}, scratch, "0")
    tables.append_batch({"t": spark.range(2, 4), "u": spark.range(1)}, scratch, "1")
    tables.append_batch({"t": spark.range(2, 4), "u": spark.range(1)}, scratch, "1")
    # Rows written without a record, as a stopped micro-batch leaves them.
    spark.range(50).write.parquet(f"{scratch}/t/part=stopped")
    assert sorted(r.id for r in tables.read_batches(spark, scratch, "t", spark.range(1).schema).collect()) == [0, 1, 2, 3]
    assert tables.read_batches(spark, scratch, "u", spark.range(1).schema).count() == 2
    assert tables.recorded(spark, scratch, "1") and not tables.recorded(spark, scratch, "2")


def test_a_table_without_batches_is_empty(spark, scratch):
    assert tables.read_batches(spark, f"{scratch}/none", "t", spark.range(1).schema).collect() == []
