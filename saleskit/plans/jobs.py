"""Runnable sales jobs over a folder of tables.

Every function here takes a SparkSession and the folder that holds the
tables (``sales_staging.parquet``, ``sales_cleaned_prior.parquet``, ...) and
returns a DataFrame. Reports are lazy plans over the whole staged table;
jobs that store a table write it under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they read back. Tables that a later
run replaces are published under a name (see ``saleskit.sources.tables``).
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleskit.functions import columns as C
from saleskit.operators import checks, profile, reports, spellings
from saleskit.operators import repair
from saleskit.operators.linking import link_customers as linked_customers
from saleskit.operators.repair import drop_future
from saleskit.operators.restore import restore_details
from saleskit.plans.cleaning import Cleaning, Survivors, stage
from saleskit.plans import history, merge, repair_log, withdrawal
from saleskit.schema import CLEANED_COLUMNS, SEQ, TEXT_COLUMNS, Rules
from saleskit.sources import csv_export, sinks, tables
from saleskit.sources.staging import read_parquet, read_staging

STAGING = "sales_staging.parquet"
PRIOR = "sales_cleaned_prior.parquet"


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return read_staging(spark, os.path.join(folder, STAGING))


def cleaning(spark: SparkSession, folder: str, rules: Rules | None = None) -> Cleaning:
    return Cleaning(staged(spark, folder), rules or Rules())


# ---------------------------------------------------------------- cleaning job


#: Names under which a cleaning run publishes its tables.
CLEANED, REJECTS, COLLISIONS = "sales_cleaned", "sales_rejects", "sales_key_collisions"


def run_cleaning(spark: SparkSession, raw: DataFrame, out_dir: str, rules: Rules | None = None, survivors: bool = False) -> None:
    """Clean ``raw`` and publish the cleaned table, the rejects and the typed-id
    collisions, each in place of what an earlier run published.

    The typed survivors feed both the rejects and the cleaned table, so they
    are persisted (memory, spilling to disk) to run the dedup shuffle once;
    a lost block is recomputed from the scan. With ``survivors`` set, ``raw``
    already holds them, persisted by the caller. Nothing is published before all
    of it is written.
    """
    plan = (Survivors if survivors else Cleaning)(raw, rules or Rules())
    paths = {name: f"{sinks.fresh(out_dir, name)}" for name in (CLEANED, REJECTS, COLLISIONS)}
    typed = plan.typed if survivors else plan.typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        plan.rejects.write.parquet(paths[REJECTS])
        sinks.write_cleaned(plan.cleaned, paths[CLEANED])
    finally:
        if not survivors:
            typed.unpersist()
    profile.primary_key_violations(read_parquet(spark, paths[CLEANED])).write.parquet(paths[COLLISIONS])
    for name, path in paths.items():
        tables.show(spark, name, path)


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the staged rows and return the published cleaned table."""
    run_cleaning(spark, staged(spark, folder), sinks.work_folder(spark, "clean_sales"))
    return spark.table(CLEANED)


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning job and return the rejects published beside the cleaned table."""
    run_cleaning(spark, staged(spark, folder), sinks.work_folder(spark, "quarantine_rejects"))
    return spark.table(REJECTS)


def transaction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every transaction that the exports delivered, with the time it was current."""
    return history.transaction_versions(read_parquet(spark, os.path.join(folder, STAGING)))


def repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the staged rows and return the log of all changed values, written beside the cleaned table."""
    out_dir = sinks.work_folder(spark, "repair_log")
    rows = repair_log.cleaned_with_text(staged(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_cleaned(rows, f"{out_dir}/cleaned")
        repair_log.repair_entries(rows).write.parquet(f"{out_dir}/repair_log")
    finally:
        rows.unpersist()
    return read_parquet(spark, f"{out_dir}/repair_log")


def restore_customer_details(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with missing names, emails and addresses taken from the customer's other purchases."""
    path = f"{sinks.work_folder(spark, 'restore_customer_details')}/cleaned"
    cleaning(spark, folder).cleaned_with_seq.select(SEQ, *CLEANED_COLUMNS).write.parquet(path)
    return restore_details(read_parquet(spark, path))


def link_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The person that every customer with a cleaned row is, so that people entered more than once count once."""
    path = f"{sinks.work_folder(spark, 'link_customers')}/cleaned"
    _cleaned(spark, folder).select("customer_id", "customer_name", "email", "customer_address").write.parquet(path)
    return linked_customers(read_parquet(spark, path))


#: Names the files that were taken out of the published tables.
WITHDRAWN = "sales_withdrawn_files"


def withdraw(spark: SparkSession, raw: DataFrame, files: Sequence[str], out_dir: str, first_copies: bool = False) -> None:
    """Publish the cleaning tables anew as if ``files`` had never been loaded.

    ``raw`` holds all staged rows with their ``source_file``. Where a withdrawn
    file held the first copy of a transaction, the first one of the others
    takes its place. Files withdrawn earlier stay out, so repeating a
    withdrawal, or naming a file that was never loaded, changes nothing.

    With ``first_copies`` set, ``raw`` holds what ``withdrawal.first_copies``
    gives for all files withdrawn so far.
    """
    named = spark.createDataFrame([(f,) for f in files], "source_file string")
    if spark.catalog.tableExists(WITHDRAWN):
        named = named.union(spark.table(WITHDRAWN)).distinct()
    path = sinks.fresh(out_dir, WITHDRAWN)
    named.write.parquet(path)
    rest = withdrawal.without_files(raw, read_parquet(spark, path))
    run_cleaning(spark, rest if first_copies else stage(rest), out_dir, survivors=first_copies)
    tables.show(spark, WITHDRAWN, path)


def withdraw_exports(spark: SparkSession, folder: str, source_files: Sequence[str] | None = None) -> DataFrame:
    """Clean all staged rows, then take faulty export files (by default the 20 largest) back out; return the published cleaned table.

    Both cleanings start from the same typed copies, so the staged rows are
    typed and shuffled once.
    """
    out_dir = sinks.work_folder(spark, "withdraw_exports")
    raw = read_parquet(spark, os.path.join(folder, STAGING))
    files = withdrawal.largest_files(raw) if source_files is None else source_files
    copies = withdrawal.first_copies(stage(raw, (*TEXT_COLUMNS, "source_file")), files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # stored, so that Spark knows how few they are when it plans the join
        later = sinks.fresh(out_dir, "later_copies")
        withdrawal.later_copies(copies).write.parquet(later)
        run_cleaning(spark, withdrawal.first_loaded(copies, read_parquet(spark, later)), out_dir, survivors=True)
        tables.publish(spark.createDataFrame([], "source_file string"), WITHDRAWN, out_dir)  # this load is whole
        withdraw(spark, copies, files, out_dir, first_copies=True)
    finally:
        copies.unpersist()
    return spark.table(CLEANED)


# ------------------------------------------------------------ CSV export jobs


@dataclass(frozen=True)
class IngestOutput:
    """Folders written by one ingest of CSV export files."""

    records: str
    malformed: str


def ingest_csv(
    spark: SparkSession, export_dir: str, out_dir: str, dialect: csv_export.Dialect = csv_export.Dialect()
) -> IngestOutput:
    """Stage every export file under ``export_dir`` as text records and set the
    malformed ones aside, each with file, line and raw text."""
    read = csv_export.read_export(spark, export_dir, dialect)
    out = IngestOutput(f"{out_dir}/records", f"{out_dir}/malformed")
    read.malformed.write.parquet(out.malformed)
    read.records.write.parquet(out.records)
    return out


@dataclass(frozen=True)
class CsvCleaningOutput:
    cleaned: str
    rejects: str
    malformed: str


def run_csv_cleaning(
    spark: SparkSession, export_dir: str, out_dir: str, rules: Rules | None = None
) -> CsvCleaningOutput:
    """End to end: export files to the cleaned table, partitioned by month.

    Records are staged with their (file_name, line_no) as load position, so
    the first-loaded copy of a repeated id is the one in the earliest file
    and line. Malformed records and rejected rows are stored beside the
    cleaned table. A rerun takes another ``out_dir``.
    """
    read = csv_export.read_export(spark, export_dir)
    out = CsvCleaningOutput(f"{out_dir}/cleaned", f"{out_dir}/rejects", f"{out_dir}/malformed")
    read.malformed.write.parquet(out.malformed)
    plan = Cleaning(csv_export.staged_from_export(read.records), rules or Rules())
    survivors = plan.typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        plan.rejects.write.parquet(out.rejects)
        sinks.write_by_month(plan.cleaned, out.cleaned)
    finally:
        survivors.unpersist()
    return out


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    """A month-partitioned cleaned table with its 13 columns."""
    return read_parquet(spark, path).select(*CLEANED_COLUMNS)


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per failed check: how often each required column was
    missing and each column too long. A row failing two checks counts once
    under each."""
    rejected = cleaning(spark, folder).rejects
    reasons = rejected.select(F.explode(F.split("reason", ",")).alias("reason"))
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("cnt"))


# ------------------------------------------------------- load and profile job


def run_profile(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Store the staged rows for the later cleaning, then profile them: the
    count and missing-value row plus the listings, each stored under
    ``out_dir``. A listing reads only the columns that it needs."""
    listings = {
        "profile": profile.load_profile,
        "duplicate_keys": profile.duplicate_keys,
        "invalid_emails": profile.invalid_emails,
        "negative_quantities": profile.negative_quantities,
        "raw_payment_frequencies": lambda r: profile.value_frequencies(r, "payment_method"),
        "raw_status_frequencies": lambda r: profile.value_frequencies(r, "delivery_status"),
        "raw_category_frequencies": lambda r: profile.value_frequencies(r, "category"),
        "preview_raw": lambda r: profile.preview(r, 20, [SEQ]),
    }
    paths = {name: f"{out_dir}/{name}" for name in ("staged", *listings)}
    raw.write.parquet(paths["staged"])
    kept = read_parquet(spark, paths["staged"])
    for name, build in listings.items():
        build(kept).write.parquet(paths[name])
    return paths


def load_and_profile(spark: SparkSession, folder: str) -> DataFrame:
    paths = run_profile(spark, staged(spark, folder), sinks.work_folder(spark, "load_and_profile"))
    return read_parquet(spark, paths["profile"])


# ------------------------------------------------------ validate and report job


def _null_measures() -> list:
    names = {
        "null_names": "customer_name",
        "null_emails": "email",
        "null_category": "category",
        "null_payment": "payment_method",
        "null_status": "delivery_status",
        "null_price": "price",
        "null_total": "total_amount",
    }
    return [
        F.sum(F.when(F.col(c).isNull(), F.lit(1)).otherwise(F.lit(0))).cast("long").alias(n)
        for n, c in names.items()
    ]


def validation_row(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Row counts before and after, and the NULLs left: one pass over each."""
    nulls = profile.remaining_nulls(cleaned)
    after = cleaned.agg(F.count(F.lit(1)).alias("cleaned_rows"), *[nulls_col for nulls_col in _null_measures()])
    return profile.side_by_side(profile.row_count(raw, "raw_rows"), after).select(
        "raw_rows", "cleaned_rows", *nulls.columns
    )


def validate_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, then check the written cleaned table and store the side reports."""
    raw = staged(spark, folder)
    out_dir = sinks.work_folder(spark, "validate_and_report")
    run_cleaning(spark, raw, out_dir)
    stored = spark.table(CLEANED)
    side = {
        "category_summary": reports.category_summary(stored),
        "payment_distribution": reports.distribution(stored, "payment_method"),
        "status_distribution": reports.distribution(stored, "delivery_status"),
        "earliest_purchases": earliest_purchases(spark, folder),
    }
    for name, df in side.items():
        df.write.parquet(f"{out_dir}/{name}")
    return validation_row(raw, stored)


# ----------------------------------------------------------------- merge job


def incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the cleaned staged batch into the stored cleaned table and publish the result in its place.

    The batch is cleaned once; its rejects are published beside the table.
    """
    out_dir = sinks.work_folder(spark, "incremental_upsert")
    plan = cleaning(spark, folder)
    survivors = plan.typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables.publish(plan.rejects, REJECTS, out_dir)
        stored = read_parquet(spark, os.path.join(folder, PRIOR))
        return tables.publish(merge.upsert(stored, plan.cleaned_with_seq), CLEANED, out_dir)
    finally:
        survivors.unpersist()


def merge_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that merging the staged batch into the stored table would add or alter."""
    return merge.merge_preview(read_parquet(spark, os.path.join(folder, PRIOR)), cleaning(spark, folder).cleaned_with_seq)


# -------------------------------------------------------------------- sinks


def write_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    path = sinks.work_folder(spark, "write_cleaned")
    sinks.write_cleaned(cleaning(spark, folder).cleaned, path)
    return read_parquet(spark, path)


def overwrite_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Write the earlier cleaned table to a new folder, then the cleaned rows over it."""
    path = sinks.work_folder(spark, "overwrite_rerun")
    sinks.write_cleaned(read_parquet(spark, os.path.join(folder, PRIOR)), path)
    # Spark removes the earlier files; this run has just made them.
    sinks.conform(cleaning(spark, folder).cleaned).write.mode("overwrite").parquet(path)
    return read_parquet(spark, path)


def layout_by_customer(spark: SparkSession, folder: str, customer: int = 100) -> DataFrame:
    path = sinks.work_folder(spark, "layout_by_customer")
    sinks.write_clustered(cleaning(spark, folder).cleaned, path)
    return sinks.read_one(spark, path, customer)


def layout_by_date(
    spark: SparkSession,
    folder: str,
    date_from: datetime.date = datetime.date(2024, 1, 1),
    date_to: datetime.date = datetime.date(2024, 3, 31),
) -> DataFrame:
    path = sinks.work_folder(spark, "layout_by_date")
    sinks.write_by_month(cleaning(spark, folder).cleaned, path)
    return sinks.read_date_range(spark, path, date_from, date_to)


def layout_by_customer_and_date(
    spark: SparkSession,
    folder: str,
    customer: int = 100,
    date_from: datetime.date = datetime.date(2024, 1, 1),
    date_to: datetime.date = datetime.date(2024, 3, 31),
) -> DataFrame:
    """Store the cleaned rows once and look up both one customer and a range of dates in them."""
    path = sinks.work_folder(spark, "layout_by_customer_and_date")
    sinks.write_grid(cleaning(spark, folder).cleaned, path)
    dated = read_parquet(spark, path).where(F.col("purchase_date").between(F.lit(date_from), F.lit(date_to)))
    lookups = {"customer": sinks.read_one(spark, path, customer), "dates": dated}
    first, second = (rows.select(F.lit(name).alias("lookup"), *CLEANED_COLUMNS) for name, rows in lookups.items())
    return first.unionByName(second)


def analytics_view(spark: SparkSession, folder: str, name: str = reports.VIEW_NAME) -> DataFrame:
    view = reports.register_view(cleaning(spark, folder).cleaned, name)
    return spark.sql(f"SELECT * FROM {view}")


# ------------------------------------------------- value rules over staged rows


def _per_row(spark: SparkSession, folder: str, **cols) -> DataFrame:
    return staged(spark, folder).select(SEQ, *[c.alias(n) for n, c in cols.items()])


def stage_raw(spark: SparkSession, folder: str) -> DataFrame:
    return staged(spark, folder)


def cast_int(spark: SparkSession, folder: str) -> DataFrame:
    return _per_row(spark, folder, **{c: C.safe_int(c) for c in ("transaction_id", "customer_id", "product_id", "quantity")})


def cast_decimal(spark: SparkSession, folder: str) -> DataFrame:
    return _per_row(
        spark, folder, price=C.safe_decimal("price", 10, 2), total_amount=C.safe_decimal("total_amount", 12, 2)
    )


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    return _per_row(spark, folder, purchase_date=C.safe_date("purchase_date"))


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return _per_row(spark, folder, **{c: C.blank_to_null(c) for c in ("customer_name", "category", "customer_address")})


def validate_email(spark: SparkSession, folder: str) -> DataFrame:
    return _per_row(spark, folder, email=C.valid_email("email"))


def strict_email(spark: SparkSession, folder: str) -> DataFrame:
    return _per_row(spark, folder, email=C.valid_email("email", strict=True))


def canonical_payment(spark: SparkSession, folder: str) -> DataFrame:
    return _per_row(spark, folder, payment_method=C.canonical_payment("payment_method"))


def sentinel_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return _per_row(spark, folder, delivery_status=C.sentinel_to_null("delivery_status"))


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    return _per_row(spark, folder, **{c: C.trim_spaces(c) for c in ("customer_name", "customer_address")})


def lowercase_email(spark: SparkSession, folder: str) -> DataFrame:
    return _per_row(spark, folder, email=C.normalize_email("email"))


def title_case_name(spark: SparkSession, folder: str) -> DataFrame:
    return _per_row(spark, folder, customer_name=C.title_case("customer_name"))


def anomaly_flags(spark: SparkSession, folder: str, as_of: datetime.date | None = None) -> DataFrame:
    return checks.anomaly_flags(staged(spark, folder), as_of)


# --------------------------------------------------------- cleaning stages


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning(spark, folder).deduped


def required_violations(spark: SparkSession, folder: str) -> DataFrame:
    from saleskit.operators.typing import required_violations as find

    return find(cleaning(spark, folder).typed)


def length_violations(spark: SparkSession, folder: str) -> DataFrame:
    from saleskit.operators.typing import length_violations as find

    return find(cleaning(spark, folder).typed)


def drop_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    typed = cleaning(spark, folder).typed
    return typed.dropna(subset=["transaction_id", "purchase_date"]).select(SEQ, "transaction_id", "purchase_date")


def normalize_returns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning(spark, folder).signed.select(SEQ, "quantity", "total_amount", "delivery_status")


def reconcile_total(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning(spark, folder).reconciled.select(SEQ, "total_amount")


def fill_category(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning(spark, folder).filled.select(SEQ, "category")


def fill_payment(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning(spark, folder).filled.select(SEQ, "payment_method")


def fill_status(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning(spark, folder).filled.select(SEQ, "delivery_status")


def impute_price(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning(spark, folder).filled.select(SEQ, "price")


def drop_zero_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning(spark, folder).cleaned_with_seq.select(SEQ, "quantity", "total_amount")


def drop_future_dates(spark: SparkSession, folder: str, as_of: datetime.date | None = None) -> DataFrame:
    return drop_future(cleaning(spark, folder).cleaned, as_of)


def total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    plan = cleaning(spark, folder)
    return checks.total_mismatches(plan.signed, plan.rules.total_tolerance)


def dates_out_of_range(spark: SparkSession, folder: str, as_of: datetime.date | None = None) -> DataFrame:
    return profile.out_of_range_dates(cleaning(spark, folder).cleaned, as_of)


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return profile.primary_key_violations(cleaning(spark, folder).cleaned)


def rows_after_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return profile.row_count(cleaning(spark, folder).valid, "rows_after_dedup")


def remaining_negative_qty(spark: SparkSession, folder: str) -> DataFrame:
    plan = cleaning(spark, folder)
    return profile.remaining_negative(plan.valid, plan.signed)


def remaining_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return profile.remaining_nulls(cleaning(spark, folder).cleaned)


def row_count_comparison(spark: SparkSession, folder: str) -> DataFrame:
    plan = cleaning(spark, folder)
    return profile.row_count_comparison(plan.raw, plan.cleaned)


def cleaning_conservation(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged row is a duplicate, a reject, a zero row or a cleaned row."""
    plan = cleaning(spark, folder)
    row = profile.side_by_side(
        profile.row_count(plan.raw, "raw_rows"),
        profile.row_count(plan.deduped, "_groups"),
        profile.row_count(plan.rejects, "rejected_rows"),
        plan.filled.agg(
            F.count(F.lit(1)).alias("_filled"),
            F.count(F.when(F.coalesce(repair.zero_row(), F.lit(False)), F.lit(1))).alias("zero_rows"),
        ),
    )
    return row.select(
        "raw_rows",
        (F.col("raw_rows") - F.col("_groups")).alias("duplicate_rows"),
        "rejected_rows",
        "zero_rows",
        (F.col("_filled") - F.col("zero_rows")).alias("cleaned_rows"),
    )


# ------------------------------------------------------------- raw profiles


def raw_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.row_count(staged(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_profile(staged(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_keys(staged(spark, folder))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profile.conflicting_duplicates(staged(spark, folder))


def raw_payment_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_frequencies(staged(spark, folder), "payment_method")


def raw_status_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_frequencies(staged(spark, folder), "delivery_status")


def raw_category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_frequencies(staged(spark, folder), "category")


def invalid_emails(spark: SparkSession, folder: str) -> DataFrame:
    return profile.invalid_emails(staged(spark, folder))


def negative_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return profile.negative_quantities(staged(spark, folder))


def preview_raw(spark: SparkSession, folder: str) -> DataFrame:
    return profile.preview(staged(spark, folder), 20, [SEQ])


def payment_mapping_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw payment spelling, its cleaned value and its row count.

    Counting first and mapping the distinct spellings after keeps the
    mapping off the per-row path.
    """
    counts = profile.value_frequencies(staged(spark, folder), "payment_method")
    cleaned = F.coalesce(C.canonical_payment("payment_method"), F.lit(Rules().unknown_label))
    return counts.select("payment_method", cleaned.alias("cleaned"), "cnt")


def before_after_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Six quality measures over the staged rows beside the cleaned rows."""
    plan = cleaning(spark, folder)
    raw, cleaned = plan.raw, plan.cleaned
    key = F.rtrim("transaction_id")
    before = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        (
            F.count(F.lit(1))
            - F.count_distinct(key)
            - F.max(F.when(key.isNull(), F.lit(1)).otherwise(F.lit(0)))
        ).alias("duplicate_rows"),
        F.count(F.when(~F.col("email").contains("@"), 1)).alias("invalid_emails"),
        F.count(F.when(C.safe_int("quantity") < 0, 1)).alias("negative_quantities"),
        F.count_distinct("payment_method").alias("payment_values"),
        F.count(F.when(C.is_blank("category"), 1)).alias("missing_categories"),
    )
    after = cleaned.agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.count(F.lit(1)) - F.count_distinct("transaction_id")).alias("duplicate_rows"),
        F.count(F.when(~F.col("email").contains("@"), 1)).alias("invalid_emails"),
        F.count(F.when(F.col("quantity") < 0, 1)).alias("negative_quantities"),
        F.count_distinct("payment_method").alias("payment_values"),
        F.count(F.when(C.is_blank("category"), 1)).alias("missing_categories"),
    )
    metrics = ["total_rows", "duplicate_rows", "invalid_emails", "negative_quantities", "payment_values", "missing_categories"]

    def long_form(df: DataFrame, side: str) -> DataFrame:
        return df.select(*[F.coalesce(F.col(m).cast("long"), F.lit(0)).alias(m) for m in metrics]).unpivot(
            [], metrics, "metric", side
        )

    return long_form(before, "before").join(long_form(after, "after"), "metric")


def audit_prior_table(spark: SparkSession, folder: str, as_of: datetime.date | None = None) -> DataFrame:
    """The final quality checks over an existing cleaned table."""
    prior = read_parquet(spark, os.path.join(folder, PRIOR))
    upper = F.current_date() if as_of is None else F.lit(as_of)
    label = Rules().unknown_label
    date = F.col("purchase_date")
    totals = prior.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(n) for n, c in {
            "null_names": "customer_name",
            "null_emails": "email",
            "null_category": "category",
            "null_payment": "payment_method",
            "null_status": "delivery_status",
            "null_price": "price",
            "null_total": "total_amount",
        }.items()],
        F.count(F.when(F.col("quantity") < 0, 1)).alias("negative_qty"),
        F.count(F.when((date < F.lit(Rules().min_date)) | (date > upper), 1)).alias("out_of_range_dates"),
        F.count(
            F.when(
                (F.col("category") == label) | (F.col("payment_method") == label) | (F.col("delivery_status") == label),
                1,
            )
        ).alias("unknown_labels"),
    )
    dups = profile.primary_key_violations(prior).agg(F.count(F.lit(1)).alias("duplicate_ids"))
    cols = ["total_rows", "null_names", "null_emails", "null_category", "null_payment", "null_status", "null_price",
            "null_total", "duplicate_ids", "negative_qty", "out_of_range_dates", "unknown_labels"]
    return profile.side_by_side(totals, dups).select(*cols)


# -------------------------------------------------------------- reports


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning(spark, folder).cleaned


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_summary(_cleaned(spark, folder))


def payment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distribution(_cleaned(spark, folder), "payment_method")


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distribution(_cleaned(spark, folder), "delivery_status")


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per category, as the analysts' SQL over the view states it."""
    view = reports.register_view(_cleaned(spark, folder))
    return reports.revenue_sql(spark, reports.REVENUE_BY_CATEGORY_SQL, view)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per purchase month, as the analysts' SQL over the view states it."""
    view = reports.register_view(_cleaned(spark, folder))
    return reports.revenue_sql(spark, reports.MONTHLY_REVENUE_SQL, view)


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_by_category(_cleaned(spark, folder))


def customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and net revenue of every customer."""
    return reports.revenue_by(_cleaned(spark, folder), "customer_id")


def _cleaned_with(spark: SparkSession, folder: str, **carried) -> DataFrame:
    """Cleaned rows with further columns of their staged row, as fields of the load position."""
    rows = read_parquet(spark, os.path.join(folder, STAGING))
    position = F.struct(SEQ, *[c.alias(name) for name, c in carried.items()])
    return Cleaning(rows.select(position.alias(SEQ), *TEXT_COLUMNS)).cleaned_with_seq


def product_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Units and money sold and returned per product."""
    negative = F.coalesce(C.safe_int("quantity") < 0, F.lit(False))
    return reports.product_returns(_cleaned_with(spark, folder, returned=negative), F.col(f"{SEQ}.returned"))


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How each purchase month's revenue grew as exports were loaded."""
    return reports.revenue_restatement(_cleaned_with(spark, folder, loaded_at=F.col("loaded_at")), F.col(f"{SEQ}.loaded_at"))


def format_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Forms in which the values of every staged column are written."""
    return spellings.value_forms(staged(spark, folder))


def unify_spellings(spark: SparkSession, folder: str, rules: Rules | None = None) -> DataFrame:
    """Store the cleaned rows with one spelling for each category, payment method and status; return what became of each value."""
    out_dir = sinks.work_folder(spark, "unify_spellings")
    sinks.write_cleaned(cleaning(spark, folder, rules).cleaned, f"{out_dir}/as_cleaned")
    cleaned = read_parquet(spark, f"{out_dir}/as_cleaned")
    labels = spellings.labels_of(rules or Rules())
    spellings.unified_spellings(cleaned, labels).write.parquet(f"{out_dir}/spellings")
    found = read_parquet(spark, f"{out_dir}/spellings")
    sinks.write_cleaned(spellings.with_unified(cleaned, found, [*labels]), f"{out_dir}/cleaned")
    return found


def late_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows per export file and time from purchase to load."""
    return profile.load_delays(read_parquet(spark, os.path.join(folder, STAGING)))


def reject_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per load day and failed check; a row failing two checks counts under both."""
    rows = read_parquet(spark, os.path.join(folder, STAGING))
    rejected = Cleaning(rows.select(F.struct(SEQ, "loaded_at").alias(SEQ), *TEXT_COLUMNS)).rejects
    reasons = rejected.select(C.utc_day(f"{SEQ}.loaded_at").alias("load_day"), F.explode(F.split("reason", ",")).alias("reason"))
    return reasons.groupBy("load_day", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))


def sorted_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Nine profiles and reports, each stored by itself in reading order, and all of them with their positions."""
    out_dir = sinks.work_folder(spark, "sorted_reports")
    path = f"{out_dir}/cleaned"
    sinks.write_cleaned(_cleaned(spark, folder), path)
    raw, cleaned = staged(spark, folder), read_parquet(spark, path)
    largest_first = {
        "duplicate_keys": profile.duplicate_keys(raw),
        "payment_distribution": reports.distribution(cleaned, "payment_method"),
        "status_distribution": reports.distribution(cleaned, "delivery_status"),
        "revenue_by_category": reports.revenue_by_category(cleaned),
        "category_summary": reports.category_summary(cleaned),
    }
    by_name = {
        "raw_payment_frequencies": profile.value_frequencies(raw, "payment_method"),
        "raw_status_frequencies": profile.value_frequencies(raw, "delivery_status"),
        "raw_category_frequencies": profile.value_frequencies(raw, "category"),
        "monthly_revenue": reports.monthly_revenue(cleaned),
    }
    delivered = []
    for name, report in (largest_first | by_name).items():
        reports.in_order(report, by_measure=name in largest_first).write.parquet(f"{out_dir}/{name}")
        delivered.append(reports.positions(read_parquet(spark, f"{out_dir}/{name}"), name))
    return reduce(DataFrame.unionByName, delivered)


def earliest_purchases(spark: SparkSession, folder: str) -> DataFrame:
    rows = cleaning(spark, folder).cleaned_with_seq
    return profile.preview(rows, 20, ["purchase_date", "transaction_id", SEQ]).select(*CLEANED_COLUMNS)


__all__ = [n for n in dir() if not n.startswith("_")] + ["TEXT_COLUMNS"]
