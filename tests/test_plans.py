"""Physical plans: one shuffle for the cleaning, pruning for the layouts."""

import datetime
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from saleskit.plans import jobs
from saleskit.schema import CLEANED_COLUMNS
from saleskit.sources import sinks

from plan_text import plan_text


def test_cleaning_shuffles_once_and_stays_in_the_jvm(spark, data_dir):
    plan = plan_text(jobs.cleaning(spark, os.path.join(data_dir, "sf0.001")).cleaned)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "WindowGroupLimit" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_profile_scan_reads_only_the_needed_column(spark, data_dir):
    plan = plan_text(jobs.raw_payment_frequencies(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<payment_method:string>" in plan


def test_date_range_read_prunes_months(spark, data_dir, scratch):
    cleaned = jobs.cleaning(spark, os.path.join(data_dir, "sf0.001")).cleaned
    sinks.write_by_month(cleaned, scratch)
    read = sinks.read_date_range(spark, scratch, datetime.date(2024, 1, 1), datetime.date(2024, 3, 31))
    plan = plan_text(read)
    assert "PartitionFilters: [isnotnull(purchase_month" in plan
    assert "purchase_date" in plan.split("PushedFilters:")[1].split("\n")[0]
    got = sorted(r.purchase_date for r in read.collect())
    want = sorted(
        r.purchase_date
        for r in cleaned.collect()
        if datetime.date(2024, 1, 1) <= r.purchase_date <= datetime.date(2024, 3, 31)
    )
    assert got == want


def test_customer_layout_pushes_the_lookup_into_the_scan(spark, data_dir, scratch):
    cleaned = jobs.cleaning(spark, os.path.join(data_dir, "sf0.001")).cleaned
    sinks.write_clustered(cleaned, scratch)
    read = sinks.read_one(spark, scratch, 100)
    assert "EqualTo(customer_id,100)" in plan_text(read)
    assert read.count() == cleaned.where("customer_id = 100").count()


def test_grid_layout_sorts_by_stored_columns(spark, data_dir):
    cleaned = jobs.cleaning(spark, os.path.join(data_dir, "sf0.001")).cleaned
    laid_out = sinks.in_grid_order(cleaned, "customer_id", "purchase_date", "transaction_id", files=4)
    by_range = re.findall(r"rangepartitioning\((.*?), 4\)", plan_text(laid_out))
    sorts = re.findall(r"^Arguments: \[(.*?)\], false, 0$", plan_text(laid_out), re.M)
    keys = ["_cell", "customer_id", "purchase_date", "transaction_id"]
    assert [re.sub(r"#\d+| ASC NULLS FIRST", "", found).split(", ") for found in (*by_range, sorts[-1])] == [keys, keys]


def test_grid_layout_keeps_rows_without_values_and_repeated_ones(spark, scratch):
    days = [datetime.date(2024, 1, 1), None, datetime.date(2024, 2, 1)]
    rows = [(i % 4 or None, [None, 100, 7][i % 3], days[i // 3 % 3]) for i in range(36)]
    columns = ("transaction_id", "customer_id", "purchase_date")
    given = spark.createDataFrame(rows, "transaction_id int, customer_id int, purchase_date date")
    for at, df in enumerate((given, given.where("false"))):
        sinks.write_grid(df.select("*", *[F.lit(None).alias(c) for c in CLEANED_COLUMNS if c not in columns]), f"{scratch}/{at}")
    stored = spark.read.parquet(f"{scratch}/0")
    assert tuple(stored.columns) == tuple(CLEANED_COLUMNS)
    assert Counter(map(tuple, stored.select(*columns).collect())) == Counter(rows)
    assert spark.read.parquet(f"{scratch}/1").count() == 0
