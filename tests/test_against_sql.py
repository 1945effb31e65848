"""The Spark jobs against the cleaning rules restated in SQL (DuckDB)."""

import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from saleskit.plans import cleaning_sql as sql
from saleskit.plans import jobs

CASES = {
    "clean_sales": (jobs.clean_sales, sql.CLEANED_ROWS),
    "quarantine_rejects": (jobs.quarantine_rejects, sql.REJECTED_ROWS),
    "load_and_profile": (jobs.load_and_profile, sql.STAGED_PROFILE),
    "validate_and_report": (jobs.validate_and_report, sql.VALIDATION_SUMMARY),
    "incremental_upsert": (jobs.incremental_upsert, sql.MERGED_TABLE),
    "overwrite_rerun": (jobs.overwrite_rerun, sql.CLEANED_ROWS),
    "layout_by_customer": (jobs.layout_by_customer, sql.ONE_CUSTOMER),
    "layout_by_date": (jobs.layout_by_date, sql.DATE_RANGE_ROWS),
    "analytics_view": (jobs.analytics_view, sql.CLEANED_ROWS),
    "stage_raw": (jobs.stage_raw, sql.STAGED_TEXT),
    "cast_int": (jobs.cast_int, sql.WHOLE_NUMBERS),
    "cast_decimal": (jobs.cast_decimal, sql.MONEY_VALUES),
    "parse_date": (jobs.parse_date, sql.PURCHASE_DATES),
    "blank_to_null": (jobs.blank_to_null, sql.BLANKS_AS_NULL),
    "validate_email": (jobs.validate_email, sql.EMAILS_WITH_AT),
    "strict_email": (jobs.strict_email, sql.STRICT_EMAILS),
    "canonical_payment": (jobs.canonical_payment, sql.PAYMENT_LABELS),
    "sentinel_to_null": (jobs.sentinel_to_null, sql.STATUS_WITHOUT_SENTINELS),
    "trim_text": (jobs.trim_text, sql.TRIMMED_TEXT),
    "lowercase_email": (jobs.lowercase_email, sql.LOWERCASE_EMAILS),
    "title_case_name": (jobs.title_case_name, sql.TITLE_CASE_NAMES),
    "anomaly_flags": (jobs.anomaly_flags, sql.QUALITY_FLAGS),
    "dedup_by_key": (jobs.dedup_by_key, sql.FIRST_LOADED_ROWS),
    "required_violations": (jobs.required_violations, sql.MISSING_REQUIRED),
    "length_violations": (jobs.length_violations, sql.TOO_LONG_TEXT),
    "drop_missing_keys": (jobs.drop_missing_keys, sql.ROWS_WITH_KEYS),
    "normalize_returns": (jobs.normalize_returns, sql.RETURNS_REPAIRED),
    "reconcile_total": (jobs.reconcile_total, sql.TOTALS_RECONCILED),
    "fill_category": (jobs.fill_category, sql.CATEGORIES_FILLED),
    "fill_payment": (jobs.fill_payment, sql.PAYMENTS_FILLED),
    "fill_status": (jobs.fill_status, sql.STATUSES_FILLED),
    "impute_price": (jobs.impute_price, sql.PRICES_IMPUTED),
    "drop_zero_rows": (jobs.drop_zero_rows, sql.NON_ZERO_ROWS),
    "drop_future_dates": (jobs.drop_future_dates, sql.ROWS_UP_TO_TODAY),
    "total_mismatches": (jobs.total_mismatches, sql.TOTAL_MISMATCHES),
    "dates_out_of_range": (jobs.dates_out_of_range, sql.DATES_OUT_OF_RANGE),
    "primary_key_violations": (jobs.primary_key_violations, sql.REPEATED_TYPED_IDS),
    "rows_after_dedup": (jobs.rows_after_dedup, sql.ROWS_AFTER_DEDUP),
    "remaining_negative_qty": (jobs.remaining_negative_qty, sql.NEGATIVE_QUANTITIES_LEFT),
    "remaining_nulls": (jobs.remaining_nulls, sql.NULLS_LEFT),
    "row_count_comparison": (jobs.row_count_comparison, sql.ROW_COUNTS),
    "cleaning_conservation": (jobs.cleaning_conservation, sql.ROW_ACCOUNTING),
    "raw_row_count": (jobs.raw_row_count, sql.STAGED_ROW_COUNT),
    "missing_profile": (jobs.missing_profile, sql.MISSING_VALUES),
    "duplicate_keys": (jobs.duplicate_keys, sql.REPEATED_RAW_IDS),
    "conflicting_duplicates": (jobs.conflicting_duplicates, sql.REPEATS_AND_VARIANTS),
    "raw_payment_frequencies": (jobs.raw_payment_frequencies, sql.PAYMENT_SPELLINGS),
    "raw_status_frequencies": (jobs.raw_status_frequencies, sql.STATUS_SPELLINGS),
    "raw_category_frequencies": (jobs.raw_category_frequencies, sql.CATEGORY_SPELLINGS),
    "invalid_emails": (jobs.invalid_emails, sql.EMAILS_WITHOUT_AT),
    "negative_quantities": (jobs.negative_quantities, sql.NEGATIVE_RAW_QUANTITIES),
    "preview_raw": (jobs.preview_raw, sql.FIRST_STAGED_ROWS),
    "payment_mapping_audit": (jobs.payment_mapping_audit, sql.PAYMENT_MAPPING),
    "before_after_summary": (jobs.before_after_summary, sql.QUALITY_BEFORE_AFTER),
    "audit_prior_table": (jobs.audit_prior_table, sql.PRIOR_TABLE_AUDIT),
    "category_summary": (jobs.category_summary, sql.CATEGORY_SUMMARY),
    "payment_distribution": (jobs.payment_distribution, sql.PAYMENT_COUNTS),
    "status_distribution": (jobs.status_distribution, sql.STATUS_COUNTS),
    "revenue_by_category": (jobs.revenue_by_category, sql.CATEGORY_REVENUE),
    "monthly_revenue": (jobs.monthly_revenue, sql.MONTHLY_REVENUE),
    "monthly_revenue_by_category": (jobs.monthly_revenue_by_category, sql.MONTHLY_CATEGORY_REVENUE),
    "earliest_purchases": (jobs.earliest_purchases, sql.EARLIEST_PURCHASES),
    "reject_reason_counts": (jobs.reject_reason_counts, sql.REJECT_REASON_COUNTS),
    "transaction_history": (jobs.transaction_history, sql.TRANSACTION_VERSIONS),
    "merge_preview": (jobs.merge_preview, sql.MERGE_CHANGES),
    "repairs": (jobs.repairs, sql.REPAIRED_VALUES),
    "restore_customer_details": (jobs.restore_customer_details, sql.DETAILS_RESTORED),
    "layout_by_customer_and_date": (jobs.layout_by_customer_and_date, sql.TWO_LOOKUPS),
    "customer_revenue": (jobs.customer_revenue, sql.CUSTOMER_REVENUE),
    "product_returns": (jobs.product_returns, sql.PRODUCT_RETURNS),
    "revenue_restatement": (jobs.revenue_restatement, sql.REVENUE_AS_LOADED),
    "format_profile": (jobs.format_profile, sql.VALUE_FORMS),
    "unify_spellings": (jobs.unify_spellings, sql.UNIFIED_SPELLINGS),
    "late_load_profile": (jobs.late_load_profile, sql.LOAD_DELAYS),
    "reject_trend": (jobs.reject_trend, sql.REJECTS_PER_DAY),
    "link_customers": (jobs.link_customers, sql.LINKED_CUSTOMERS),
    "withdraw_exports": (jobs.withdraw_exports, sql.WITHOUT_LARGEST_FILES),
    "sorted_reports": (jobs.sorted_reports, sql.REPORTS_IN_ORDER),
}

FOLDERS = ["sf0.001", "odd"]


def _rows(rows):
    return Counter(tuple(v.normalize() if isinstance(v, Decimal) else v for v in r) for r in rows)


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for name in FOLDERS:
        folder = os.path.join(data_dir, name)
        con = duckdb.connect()
        for t in ("sales_staging", "sales_cleaned_prior"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[name] = (folder, con)
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, name, folder):
    path, con = duck[folder]
    job, statement = CASES[name]
    got = _rows(job(spark, path).collect())
    want = _rows(con.execute(statement).fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
