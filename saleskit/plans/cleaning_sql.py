"""The cleaning rules restated as plain SQL, for checking the Spark jobs.

Each constant is DuckDB SQL over the tables registered as views under their
own names (``sales_staging``, ``sales_cleaned_prior``). The statements share
one chain of named stages, the same stages the Spark plan exposes:
``staged``, ``deduped``, ``typed``, ``valid``, ``signed``, ``reconciled``,
``filled`` and ``cleaned``. They restate the rules independently of the
Spark code: whole numbers and money are matched by pattern before a cast,
dates need a four-digit year, and money is rounded half away from zero on
integer cents, so no value passes through a double.
"""

from __future__ import annotations

# Payment spellings (trimmed, lower case) per standard label.
_PAYMENT = """
CASE
  WHEN lower(trim(payment_method, ' ')) IN ('creditcard', 'credit card', 'cc', 'credit') THEN 'Credit Card'
  WHEN lower(trim(payment_method, ' ')) IN ('debit card', 'debit') THEN 'Debit Card'
  WHEN lower(trim(payment_method, ' ')) IN ('paypal') THEN 'PayPal'
  WHEN lower(trim(payment_method, ' ')) IN ('bank transfer') THEN 'Bank Transfer'
  ELSE nullif(trim(payment_method, ' '), '')
END"""


def _int(c: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER)"


def _money(c: str, p: int) -> str:
    return (
        f"TRY_CAST(nullif(regexp_extract({c}, '^\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*$', 1), '') "
        f"AS DECIMAL({p},2))"
    )


_DATE = """
CASE WHEN regexp_full_match(trim(purchase_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
      AND NOT ends_with(trim(purchase_date, ' '), '/0000')
     THEN CAST(TRY_STRPTIME(trim(purchase_date, ' '), '%d/%m/%Y') AS DATE) END"""


def _cents_div(num_cents: str, den: str) -> str:
    """num_cents / den in cents, rounded half away from zero (den > 0)."""
    return f"(sign({num_cents}) * ((2 * abs({num_cents}) + ({den})) // (2 * ({den}))))"


STAGES = f"""
WITH staged AS (
  SELECT _ingest_seq, transaction_id, customer_id, customer_name, email, purchase_date, product_id,
         category, price, quantity, total_amount, payment_method, delivery_status, customer_address
  FROM sales_staging
),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rtrim(transaction_id, ' ') ORDER BY _ingest_seq) AS rn
    FROM staged) WHERE rn = 1
),
typed AS (
  SELECT _ingest_seq,
    {_int('transaction_id')} AS transaction_id,
    {_int('customer_id')} AS customer_id,
    nullif(trim(customer_name, ' '), '') AS customer_name,
    CASE WHEN contains(email, '@') THEN trim(email, ' ') END AS email,
    {_DATE} AS purchase_date,
    {_int('product_id')} AS product_id,
    nullif(trim(category, ' '), '') AS category,
    {_money('price', 10)} AS price,
    {_int('quantity')} AS quantity,
    {_money('total_amount', 12)} AS total_amount,
    {_PAYMENT} AS payment_method,
    CASE WHEN upper(trim(delivery_status, ' ')) IN ('', 'NULL') THEN NULL
         ELSE trim(delivery_status, ' ') END AS delivery_status,
    nullif(trim(customer_address, ' '), '') AS customer_address
  FROM deduped
),
checked AS (
  SELECT *,
    nullif(concat_ws(',',
      CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
      CASE WHEN customer_id IS NULL THEN 'customer_id' END,
      CASE WHEN purchase_date IS NULL THEN 'purchase_date' END,
      CASE WHEN product_id IS NULL THEN 'product_id' END), '') AS missing,
    nullif(concat_ws(',',
      CASE WHEN length(customer_name) > 200 THEN 'customer_name' END,
      CASE WHEN length(email) > 200 THEN 'email' END,
      CASE WHEN length(category) > 100 THEN 'category' END,
      CASE WHEN length(payment_method) > 50 THEN 'payment_method' END,
      CASE WHEN length(delivery_status) > 50 THEN 'delivery_status' END,
      CASE WHEN length(customer_address) > 500 THEN 'customer_address' END), '') AS too_long
  FROM typed
),
valid AS (
  SELECT * EXCLUDE (missing, too_long) FROM checked WHERE missing IS NULL AND too_long IS NULL
),
signed AS (
  SELECT * REPLACE (
    CASE WHEN quantity < 0 THEN TRY_CAST(-CAST(quantity AS BIGINT) AS INTEGER) ELSE quantity END AS quantity,
    CASE WHEN quantity < 0 THEN abs(total_amount) ELSE total_amount END AS total_amount,
    CASE WHEN quantity < 0 THEN coalesce(delivery_status, 'Returned') ELSE delivery_status END AS delivery_status)
  FROM valid
),
reconciled AS (
  SELECT * REPLACE (
    CASE WHEN price IS NOT NULL AND quantity IS NOT NULL
          AND (total_amount IS NULL
               OR abs(total_amount - price * CAST(quantity AS DECIMAL(10,0))) > 0.05)
         THEN TRY_CAST(price * CAST(quantity AS DECIMAL(10,0)) AS DECIMAL(12,2))
         ELSE total_amount END AS total_amount)
  FROM signed
),
filled AS (
  SELECT * REPLACE (
    coalesce(category, 'Unknown') AS category,
    coalesce(payment_method, 'Unknown') AS payment_method,
    coalesce(delivery_status, 'Unknown') AS delivery_status,
    CASE WHEN price IS NULL AND total_amount IS NOT NULL AND quantity IS NOT NULL AND quantity <> 0
         THEN TRY_CAST(CAST({_cents_div('CAST(total_amount * 100 AS BIGINT)', 'CAST(quantity AS BIGINT)')}
                            AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2))
         ELSE price END AS price)
  FROM reconciled
),
cleaned_seq AS (
  SELECT * REPLACE (
    trim(customer_name, ' ') AS customer_name,
    trim(customer_address, ' ') AS customer_address,
    lower(trim(email, ' ')) AS email)
  FROM filled
  WHERE NOT coalesce(quantity = 0 AND total_amount = 0, false)
),
cleaned AS (
  SELECT transaction_id, customer_id, customer_name, email, purchase_date, product_id, category,
         price, quantity, total_amount, payment_method, delivery_status, customer_address
  FROM cleaned_seq
)
"""

CLEANED_COLUMNS_SQL = (
    "transaction_id, customer_id, customer_name, email, purchase_date, product_id, category, "
    "price, quantity, total_amount, payment_method, delivery_status, customer_address"
)
RAW_COLUMNS_SQL = CLEANED_COLUMNS_SQL

# ----------------------------------------------------------------- cleaned rows

STAGED_TEXT = f"SELECT _ingest_seq, {RAW_COLUMNS_SQL} FROM sales_staging"

CLEANED_ROWS = STAGES + "SELECT * FROM cleaned"
ONE_CUSTOMER = STAGES + "SELECT * FROM cleaned WHERE customer_id = 100"
DATE_RANGE_ROWS = STAGES + "SELECT * FROM cleaned WHERE purchase_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"
ROWS_UP_TO_TODAY = STAGES + "SELECT * FROM cleaned WHERE purchase_date <= current_date"
REJECTED_ROWS = STAGES + f"""
SELECT c._ingest_seq, {', '.join('d.' + x for x in RAW_COLUMNS_SQL.split(', '))},
  concat_ws(',', c.missing,
    nullif(concat_ws(',',
      CASE WHEN length(c.customer_name) > 200 THEN 'customer_name too long' END,
      CASE WHEN length(c.email) > 200 THEN 'email too long' END,
      CASE WHEN length(c.category) > 100 THEN 'category too long' END,
      CASE WHEN length(c.payment_method) > 50 THEN 'payment_method too long' END,
      CASE WHEN length(c.delivery_status) > 50 THEN 'delivery_status too long' END,
      CASE WHEN length(c.customer_address) > 500 THEN 'customer_address too long' END), '')) AS reason
FROM checked c JOIN deduped d USING (_ingest_seq)
WHERE c.missing IS NOT NULL OR c.too_long IS NOT NULL
"""
MERGED_TABLE = STAGES + """,
batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_seq) AS rn FROM cleaned_seq)
  WHERE rn = 1
)
SELECT CAST(transaction_id AS BIGINT) AS transaction_id, customer_id, customer_name, email, purchase_date,
       product_id, category, price, quantity, total_amount, payment_method, delivery_status, customer_address
FROM batch
UNION ALL
SELECT p.* FROM sales_cleaned_prior p
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE CAST(b.transaction_id AS BIGINT) = p.transaction_id)
"""

# ------------------------------------------------------------ per-row rules

WHOLE_NUMBERS = f"""
SELECT _ingest_seq, {_int('transaction_id')} AS transaction_id, {_int('customer_id')} AS customer_id,
       {_int('product_id')} AS product_id, {_int('quantity')} AS quantity
FROM sales_staging"""
MONEY_VALUES = f"SELECT _ingest_seq, {_money('price', 10)} AS price, {_money('total_amount', 12)} AS total_amount FROM sales_staging"
PURCHASE_DATES = f"SELECT _ingest_seq, {_DATE} AS purchase_date FROM sales_staging"
BLANKS_AS_NULL = """
SELECT _ingest_seq, nullif(trim(customer_name, ' '), '') AS customer_name,
       nullif(trim(category, ' '), '') AS category, nullif(trim(customer_address, ' '), '') AS customer_address
FROM sales_staging"""
EMAILS_WITH_AT = "SELECT _ingest_seq, CASE WHEN contains(email, '@') THEN trim(email, ' ') END AS email FROM sales_staging"
STRICT_EMAILS = """
SELECT _ingest_seq,
  CASE WHEN regexp_full_match(trim(email, ' '), '[^@\\s]+@[^@\\s]+\\.[^@\\s]+') THEN trim(email, ' ') END AS email
FROM sales_staging"""
PAYMENT_LABELS = f"SELECT _ingest_seq, {_PAYMENT} AS payment_method FROM sales_staging"
STATUS_WITHOUT_SENTINELS = """
SELECT _ingest_seq, CASE WHEN upper(trim(delivery_status, ' ')) IN ('', 'NULL') THEN NULL
                         ELSE trim(delivery_status, ' ') END AS delivery_status
FROM sales_staging"""
TRIMMED_TEXT = "SELECT _ingest_seq, trim(customer_name, ' ') AS customer_name, trim(customer_address, ' ') AS customer_address FROM sales_staging"
LOWERCASE_EMAILS = "SELECT _ingest_seq, lower(trim(email, ' ')) AS email FROM sales_staging"
TITLE_CASE_NAMES = """
SELECT _ingest_seq,
  array_to_string(list_transform(string_split(trim(customer_name, ' '), ' '),
                                 lambda w: upper(w[1]) || lower(w[2:])), ' ') AS customer_name
FROM sales_staging"""
QUALITY_FLAGS = f"""
WITH v AS (
  SELECT _ingest_seq, email, {_int('quantity')} AS q, {_money('price', 10)} AS p,
         {_money('total_amount', 12)} AS t, {_DATE} AS d
  FROM sales_staging)
SELECT _ingest_seq,
  coalesce(NOT contains(email, '@'), false) AS invalid_email,
  coalesce(q < 0, false) AS negative_quantity,
  coalesce(abs(t - p * CAST(q AS DECIMAL(10,0))) > 0.05, false) AS total_mismatch,
  coalesce(q = 0 AND t = 0, false) AS zero_row,
  coalesce(d < DATE '2000-01-01' OR d > current_date, false) AS date_out_of_range
FROM v"""

# ------------------------------------------------------------ cleaning stages

FIRST_LOADED_ROWS = STAGES + "SELECT * FROM deduped"
MISSING_REQUIRED = STAGES + """
SELECT _ingest_seq, transaction_id, customer_id, purchase_date, product_id, missing AS reason
FROM checked WHERE missing IS NOT NULL"""
TOO_LONG_TEXT = STAGES + "SELECT _ingest_seq, too_long AS reason FROM checked WHERE too_long IS NOT NULL"
ROWS_WITH_KEYS = STAGES + """
SELECT _ingest_seq, transaction_id, purchase_date FROM typed
WHERE transaction_id IS NOT NULL AND purchase_date IS NOT NULL"""
RETURNS_REPAIRED = STAGES + "SELECT _ingest_seq, quantity, total_amount, delivery_status FROM signed"
TOTALS_RECONCILED = STAGES + "SELECT _ingest_seq, total_amount FROM reconciled"
CATEGORIES_FILLED = STAGES + "SELECT _ingest_seq, category FROM filled"
PAYMENTS_FILLED = STAGES + "SELECT _ingest_seq, payment_method FROM filled"
STATUSES_FILLED = STAGES + "SELECT _ingest_seq, delivery_status FROM filled"
PRICES_IMPUTED = STAGES + "SELECT _ingest_seq, price FROM filled"
NON_ZERO_ROWS = STAGES + "SELECT _ingest_seq, quantity, total_amount FROM cleaned_seq"
TOTAL_MISMATCHES = STAGES + """
SELECT _ingest_seq, transaction_id, price, quantity, total_amount,
       CAST(price * CAST(quantity AS DECIMAL(10,0)) AS DECIMAL(22,2)) AS expected_total
FROM signed
WHERE abs(total_amount - price * CAST(quantity AS DECIMAL(10,0))) > 0.05
ORDER BY transaction_id NULLS FIRST, _ingest_seq
LIMIT 10"""
DATES_OUT_OF_RANGE = STAGES + """
SELECT transaction_id, purchase_date FROM cleaned
WHERE purchase_date > current_date OR purchase_date < DATE '2000-01-01'"""
REPEATED_TYPED_IDS = STAGES + """
SELECT transaction_id, count(*) AS occurrences FROM cleaned GROUP BY transaction_id HAVING count(*) > 1"""

# ------------------------------------------------------------------- counts

ROWS_AFTER_DEDUP = STAGES + "SELECT count(*) AS rows_after_dedup FROM valid"
NEGATIVE_QUANTITIES_LEFT = STAGES + """
SELECT (SELECT count(*) FROM valid WHERE quantity < 0) AS negative_before,
       (SELECT count(*) FROM signed WHERE quantity < 0) AS remaining_negative_qty"""
NULLS_LEFT = STAGES + """
SELECT CAST(sum(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_names,
       CAST(sum(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_emails,
       CAST(sum(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_category,
       CAST(sum(CASE WHEN payment_method IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_payment,
       CAST(sum(CASE WHEN delivery_status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_status,
       CAST(sum(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_price,
       CAST(sum(CASE WHEN total_amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_total
FROM cleaned"""
ROW_COUNTS = STAGES + """
SELECT (SELECT count(*) FROM staged) AS raw_rows, (SELECT count(*) FROM cleaned) AS cleaned_rows"""
VALIDATION_SUMMARY = STAGES + """
SELECT (SELECT count(*) FROM staged) AS raw_rows, count(*) AS cleaned_rows,
       CAST(sum(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_names,
       CAST(sum(CASE WHEN email IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_emails,
       CAST(sum(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_category,
       CAST(sum(CASE WHEN payment_method IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_payment,
       CAST(sum(CASE WHEN delivery_status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_status,
       CAST(sum(CASE WHEN price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_price,
       CAST(sum(CASE WHEN total_amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_total
FROM cleaned"""
ROW_ACCOUNTING = STAGES + """
SELECT (SELECT count(*) FROM staged) AS raw_rows,
       (SELECT count(*) FROM staged) - (SELECT count(*) FROM deduped) AS duplicate_rows,
       (SELECT count(*) FROM checked WHERE missing IS NOT NULL OR too_long IS NOT NULL) AS rejected_rows,
       (SELECT count(*) FROM filled) - (SELECT count(*) FROM cleaned) AS zero_rows,
       (SELECT count(*) FROM cleaned) AS cleaned_rows"""

# ------------------------------------------------------------ raw profiles

STAGED_ROW_COUNT = "SELECT count(*) AS total_rows FROM sales_staging"


def _blank_count(c: str) -> str:
    return f"CAST(sum(CASE WHEN {c} IS NULL OR trim({c}, ' ') = '' THEN 1 ELSE 0 END) AS BIGINT) AS null_{c}"


_COLUMNS = RAW_COLUMNS_SQL.split(", ")
MISSING_VALUES = "SELECT " + ", ".join(_blank_count(c) for c in _COLUMNS) + " FROM sales_staging"
STAGED_PROFILE = (
    "SELECT count(*) AS total_rows, " + ", ".join(_blank_count(c) for c in _COLUMNS) + " FROM sales_staging"
)
REPEATED_RAW_IDS = """
SELECT rtrim(transaction_id, ' ') AS transaction_id, count(*) AS occurrences
FROM sales_staging GROUP BY 1 HAVING count(*) > 1"""
REPEATS_AND_VARIANTS = f"""
SELECT rtrim(transaction_id, ' ') AS transaction_id, count(*) AS occurrences,
       count(DISTINCT ({RAW_COLUMNS_SQL})) AS variants
FROM sales_staging GROUP BY 1 HAVING count(*) > 1"""
PAYMENT_SPELLINGS = "SELECT payment_method, count(*) AS cnt FROM sales_staging GROUP BY 1"
STATUS_SPELLINGS = "SELECT delivery_status, count(*) AS cnt FROM sales_staging GROUP BY 1"
CATEGORY_SPELLINGS = "SELECT category, count(*) AS cnt FROM sales_staging GROUP BY 1"
EMAILS_WITHOUT_AT = "SELECT _ingest_seq, transaction_id, email FROM sales_staging WHERE NOT contains(email, '@')"
NEGATIVE_RAW_QUANTITIES = f"""
SELECT _ingest_seq, transaction_id, quantity, total_amount FROM sales_staging WHERE {_int('quantity')} < 0"""
FIRST_STAGED_ROWS = f"SELECT _ingest_seq, {RAW_COLUMNS_SQL} FROM sales_staging ORDER BY _ingest_seq LIMIT 20"
PAYMENT_MAPPING = f"""
SELECT payment_method, coalesce({_PAYMENT}, 'Unknown') AS cleaned, count(*) AS cnt
FROM sales_staging GROUP BY payment_method"""
QUALITY_BEFORE_AFTER = STAGES + f""",
b AS (
  SELECT count(*) AS total_rows,
         count(*) - count(DISTINCT rtrim(transaction_id, ' '))
           - max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END) AS duplicate_rows,
         count(*) FILTER (WHERE NOT contains(email, '@')) AS invalid_emails,
         count(*) FILTER (WHERE {_int('quantity')} < 0) AS negative_quantities,
         count(DISTINCT payment_method) AS payment_values,
         count(*) FILTER (WHERE category IS NULL OR trim(category, ' ') = '') AS missing_categories
  FROM staged),
a AS (
  SELECT count(*) AS total_rows,
         count(*) - count(DISTINCT transaction_id) AS duplicate_rows,
         count(*) FILTER (WHERE NOT contains(email, '@')) AS invalid_emails,
         count(*) FILTER (WHERE quantity < 0) AS negative_quantities,
         count(DISTINCT payment_method) AS payment_values,
         count(*) FILTER (WHERE category IS NULL OR trim(category, ' ') = '') AS missing_categories
  FROM cleaned)
SELECT 'total_rows' AS metric, CAST(coalesce(b.total_rows, 0) AS BIGINT) AS before, CAST(coalesce(a.total_rows, 0) AS BIGINT) AS after FROM b, a
UNION ALL SELECT 'duplicate_rows', CAST(coalesce(b.duplicate_rows, 0) AS BIGINT), CAST(coalesce(a.duplicate_rows, 0) AS BIGINT) FROM b, a
UNION ALL SELECT 'invalid_emails', b.invalid_emails, a.invalid_emails FROM b, a
UNION ALL SELECT 'negative_quantities', b.negative_quantities, a.negative_quantities FROM b, a
UNION ALL SELECT 'payment_values', b.payment_values, a.payment_values FROM b, a
UNION ALL SELECT 'missing_categories', b.missing_categories, a.missing_categories FROM b, a"""
PRIOR_TABLE_AUDIT = """
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE customer_name IS NULL) AS null_names,
  count(*) FILTER (WHERE email IS NULL) AS null_emails,
  count(*) FILTER (WHERE category IS NULL) AS null_category,
  count(*) FILTER (WHERE payment_method IS NULL) AS null_payment,
  count(*) FILTER (WHERE delivery_status IS NULL) AS null_status,
  count(*) FILTER (WHERE price IS NULL) AS null_price,
  count(*) FILTER (WHERE total_amount IS NULL) AS null_total,
  (SELECT count(*) FROM (SELECT transaction_id FROM sales_cleaned_prior GROUP BY 1 HAVING count(*) > 1)) AS duplicate_ids,
  count(*) FILTER (WHERE quantity < 0) AS negative_qty,
  count(*) FILTER (WHERE purchase_date < DATE '2000-01-01' OR purchase_date > current_date) AS out_of_range_dates,
  count(*) FILTER (WHERE category = 'Unknown' OR payment_method = 'Unknown' OR delivery_status = 'Unknown') AS unknown_labels
FROM sales_cleaned_prior"""

# ------------------------------------------------------------------ reports

CATEGORY_SUMMARY = STAGES + f"""
SELECT category, count(*) AS cnt,
  CASE WHEN count(price) > 0 THEN
    CAST(CAST({_cents_div('CAST(sum(price) * 100 AS HUGEINT)', 'count(price)')} AS DECIMAL(38,0)) * 0.01
         AS DECIMAL(12,2)) END AS avg_price
FROM cleaned GROUP BY category"""
PAYMENT_COUNTS = STAGES + "SELECT payment_method, count(*) AS cnt FROM cleaned GROUP BY 1"
STATUS_COUNTS = STAGES + "SELECT delivery_status, count(*) AS cnt FROM cleaned GROUP BY 1"
CATEGORY_REVENUE = STAGES + """
SELECT category, CAST(sum(total_amount) AS DECIMAL(22,2)) AS net_revenue FROM cleaned GROUP BY 1"""
MONTHLY_REVENUE = STAGES + """
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month_start,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS net_revenue
FROM cleaned GROUP BY 1"""
MONTHLY_CATEGORY_REVENUE = STAGES + """
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month_start, category, count(*) AS cnt,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS net_revenue
FROM cleaned GROUP BY 1, 2"""
EARLIEST_PURCHASES = STAGES + f"""
SELECT {CLEANED_COLUMNS_SQL} FROM cleaned_seq
ORDER BY purchase_date, transaction_id, _ingest_seq LIMIT 20"""

REJECT_REASON_COUNTS = f"""
WITH rejected AS ({REJECTED_ROWS})
SELECT reason, count(*) AS cnt FROM (SELECT unnest(string_split(reason, ',')) AS reason FROM rejected)
GROUP BY reason"""


CUSTOMER_REVENUE = STAGES + """
SELECT customer_id, count(*) AS cnt, CAST(sum(total_amount) AS DECIMAL(22,2)) AS net_revenue FROM cleaned GROUP BY 1"""
LOAD_DELAYS = f"""
SELECT source_file, CASE WHEN d IS NULL THEN 'no date' WHEN d < 0 THEN 'before purchase' WHEN d = 0 THEN 'same day'
  WHEN d <= 30 THEN 'up to 30 days' WHEN d <= 120 THEN 'up to 120 days' WHEN d <= 400 THEN 'up to 400 days' ELSE 'later' END AS delay,
  count(*) AS cnt
FROM (SELECT source_file, CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - {_DATE} AS d FROM sales_staging) GROUP BY 1, 2"""
REJECTS_PER_DAY = f"""
WITH rejected AS ({REJECTED_ROWS})
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day, reason, count(*) AS rejected_rows
FROM (SELECT s.loaded_at, unnest(string_split(r.reason, ',')) AS reason FROM rejected r JOIN (SELECT DISTINCT _ingest_seq, loaded_at FROM sales_staging) s USING (_ingest_seq))
GROUP BY 1, 2"""
_SIGNED_ROWS = STAGES + ", signs AS (SELECT c.*, coalesce(t.quantity < 0, false) AS returned FROM cleaned_seq c JOIN typed t USING (_ingest_seq))"
PRODUCT_RETURNS = _SIGNED_ROWS + """
SELECT *, CAST(sold_amount - returned_amount AS DECIMAL(22,2)) AS net_amount FROM (
  SELECT product_id,
    CAST(coalesce(sum(quantity) FILTER (NOT returned), 0) AS BIGINT) AS sold_units,
    CAST(coalesce(sum(quantity) FILTER (returned), 0) AS BIGINT) AS returned_units,
    CAST(coalesce(sum(total_amount) FILTER (NOT returned), 0) AS DECIMAL(22,2)) AS sold_amount,
    CAST(coalesce(sum(total_amount) FILTER (returned), 0) AS DECIMAL(22,2)) AS returned_amount
  FROM signs GROUP BY product_id)"""
REVENUE_AS_LOADED = STAGES + """
, added AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month_start,
    CAST(date_trunc('month', s.loaded_at AT TIME ZONE 'UTC') AS DATE) AS load_month, CAST(sum(c.total_amount) AS DECIMAL(22,2)) AS added_revenue
  FROM cleaned_seq c JOIN (SELECT _ingest_seq, loaded_at FROM sales_staging) s USING (_ingest_seq) GROUP BY 1, 2)
SELECT a.month_start, a.load_month, a.added_revenue, CAST(sum(b.added_revenue) AS DECIMAL(22,2)) AS revenue_to_date
FROM added a JOIN added b ON a.month_start = b.month_start AND b.load_month <= a.load_month GROUP BY ALL"""
VALUE_FORMS = f"""
WITH texts AS (SELECT _ingest_seq, {RAW_COLUMNS_SQL} FROM sales_staging),
cells AS (SELECT _ingest_seq, unnest(['{RAW_COLUMNS_SQL.replace(", ", "', '")}']) AS column_name, unnest([{RAW_COLUMNS_SQL}]) AS value FROM texts)
SELECT column_name, regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '\\p{{L}}+', 'A', 'g') AS form, count(*) AS cnt, arg_min_null(value, _ingest_seq) AS example
FROM cells GROUP BY 1, 2"""
UNIFIED_SPELLINGS = STAGES + """
, counts AS (
  SELECT column_name, value, count(*) AS cnt
  FROM (SELECT unnest(['category', 'payment_method', 'delivery_status']) AS column_name, unnest([category, payment_method, delivery_status]) AS value FROM cleaned)
  GROUP BY 1, 2),
folded AS (SELECT *, regexp_replace(lower(value), '[\\s\\pZ[:punct:]]', '', 'g') AS k FROM counts),
ranked AS (SELECT *, first_value(value) OVER (PARTITION BY column_name, k, CASE WHEN k = '' THEN value END ORDER BY cnt DESC, value) AS most FROM folded)
SELECT column_name, value, cnt,
  CASE WHEN k = 'unknown' THEN 'Unknown'
    WHEN column_name = 'delivery_status' AND k = 'returned' THEN 'Returned'
    WHEN column_name = 'payment_method' AND k = 'creditcard' THEN 'Credit Card'
    WHEN column_name = 'payment_method' AND k = 'debitcard' THEN 'Debit Card'
    WHEN column_name = 'payment_method' AND k = 'paypal' THEN 'PayPal'
    WHEN column_name = 'payment_method' AND k = 'banktransfer' THEN 'Bank Transfer'
    ELSE most END AS unified
FROM ranked"""
TWO_LOOKUPS = STAGES + """
SELECT 'customer' AS lookup, * FROM cleaned WHERE customer_id = 100
UNION ALL SELECT 'dates', * FROM cleaned WHERE purchase_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"""
UNIQUE_CLEANED_ROWS = STAGES + """
SELECT * FROM cleaned WHERE transaction_id IN (SELECT transaction_id FROM cleaned GROUP BY 1 HAVING count(*) = 1)"""
MERGE_CHANGES = STAGES + f""",
batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY _ingest_seq) AS rn FROM cleaned_seq) WHERE rn = 1),
compared AS (
  SELECT CAST(b.transaction_id AS BIGINT) AS transaction_id, p.transaction_id IS NULL AS is_new, concat_ws(',', {
    ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in CLEANED_COLUMNS_SQL.split(", ")[1:])}) AS names
  FROM batch b LEFT JOIN sales_cleaned_prior p ON p.transaction_id = b.transaction_id)
SELECT transaction_id, CASE WHEN is_new THEN 'added' ELSE 'changed' END AS change, CASE WHEN NOT is_new THEN names END AS changed_columns
FROM compared WHERE is_new OR names <> ''"""

# The stages over every staged copy instead of one per raw id.
_COPIES = STAGES.replace(") WHERE rn = 1\n),\ntyped", ")\n),\ntyped")
TRANSACTION_VERSIONS = _COPIES + f""",
copies AS (
  SELECT c.*, loaded_at AT TIME ZONE 'UTC' AS loaded_at, row_number() OVER w AS n, lag(({", ".join("c." + c for c in CLEANED_COLUMNS_SQL.split(", ")[1:])})) OVER w AS earlier
  FROM cleaned_seq c JOIN sales_staging USING (_ingest_seq)
  WINDOW w AS (PARTITION BY c.transaction_id ORDER BY _ingest_seq)),
changes AS (
  SELECT * FROM copies WHERE n = 1 OR ({", ".join(CLEANED_COLUMNS_SQL.split(", ")[1:])}) IS DISTINCT FROM earlier)
SELECT {CLEANED_COLUMNS_SQL}, CAST(row_number() OVER v AS INTEGER) AS version, loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to
FROM changes WINDOW v AS (PARTITION BY transaction_id ORDER BY _ingest_seq)"""

_READINGS = {
    "email": "nullif(trim(s.email, ' '), '')",
    "category": "nullif(trim(s.category, ' '), '')",
    "price": _money("s.price", 10),
    "quantity": _int("s.quantity"),
    "total_amount": _money("s.total_amount", 12),
    "payment_method": "nullif(trim(s.payment_method, ' '), '')",
    "delivery_status": "nullif(trim(s.delivery_status, ' '), '')",
}
REPAIRED_VALUES = STAGES + " UNION ALL ".join(
    f"""
SELECT c._ingest_seq, '{column}' AS column_name, c.transaction_id, s.{column} AS old_value, CAST(c.{column} AS VARCHAR) AS new_value
FROM cleaned_seq c JOIN deduped s USING (_ingest_seq)
WHERE {reading} IS DISTINCT FROM c.{column} OR ({reading} IS NULL AND c.{column} IS NULL AND trim(s.{column}, ' ') <> '')"""
    for column, reading in _READINGS.items()
)


def _last_known(c: str) -> str:
    return f"coalesce({c}, arg_max({c}, _ingest_seq) FILTER (WHERE {c} IS NOT NULL) OVER (PARTITION BY customer_id)) AS {c}"


DETAILS_RESTORED = STAGES + f"""
SELECT _ingest_seq, {CLEANED_COLUMNS_SQL} FROM (
  SELECT * REPLACE ({", ".join(map(_last_known, ("customer_name", "email", "customer_address")))}) FROM cleaned_seq)"""


def _report(name: str, source: str, label: str, measure: str, by_measure: bool, where: str = "") -> str:
    order = f"{measure} DESC NULLS LAST, {label} NULLS FIRST" if by_measure else f"{label} NULLS FIRST"
    return f"""
SELECT '{name}' AS report, row_number() OVER (ORDER BY {order}) AS position, CAST({label} AS VARCHAR) AS label, CAST({measure} AS DECIMAL(22,2)) AS measure
FROM {source} GROUP BY {label} {where}"""


_MONTH = "CAST(date_trunc('month', purchase_date) AS DATE)"
REPORTS_IN_ORDER = STAGES + " UNION ALL ".join(
    [
        _report("duplicate_keys", "sales_staging", "rtrim(transaction_id, ' ')", "count(*)", True, "HAVING count(*) > 1"),
        _report("payment_distribution", "cleaned", "payment_method", "count(*)", True),
        _report("status_distribution", "cleaned", "delivery_status", "count(*)", True),
        _report("revenue_by_category", "cleaned", "category", "sum(total_amount)", True),
        _report("category_summary", "cleaned", "category", "count(*)", True),
        _report("raw_payment_frequencies", "sales_staging", "payment_method", "count(*)", False),
        _report("raw_status_frequencies", "sales_staging", "delivery_status", "count(*)", False),
        _report("raw_category_frequencies", "sales_staging", "category", "count(*)", False),
        _report("monthly_revenue", "cleaned", _MONTH, "sum(total_amount)", False),
    ]
)
_SAME_PERSON = """,
signs AS (
  SELECT customer_id, [email] AS sign FROM cleaned WHERE regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+')
  UNION SELECT customer_id, [lower(customer_name), lower(customer_address)] FROM cleaned WHERE customer_name IS NOT NULL AND customer_address IS NOT NULL
),
firsts AS (SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY sign) AS b FROM signs WHERE customer_id <> 100),
links AS (SELECT a, b FROM firsts WHERE a <> b UNION SELECT b, a FROM firsts WHERE a <> b),
reached AS (
  SELECT DISTINCT customer_id, customer_id AS other FROM cleaned
  UNION SELECT r.customer_id, l.b FROM reached r JOIN links l ON r.other = l.a
)
SELECT customer_id, min(other) AS person_id FROM reached GROUP BY 1"""
LINKED_CUSTOMERS = STAGES.replace("WITH staged", "WITH RECURSIVE staged", 1) + _SAME_PERSON
_OTHER_FILES = """FROM (
  SELECT * FROM sales_staging WHERE source_file IS NULL OR source_file NOT IN (
    SELECT source_file FROM sales_staging WHERE source_file IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, source_file LIMIT 20))"""
WITHOUT_LARGEST_FILES = CLEANED_ROWS.replace("FROM sales_staging", _OTHER_FILES)
