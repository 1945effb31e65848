"""Value rules on hand-picked odd inputs."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saleskit.functions import columns as C


def _apply(spark, rule, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", rule(F.col("v")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


def test_safe_int(spark):
    values = ["007", " 12 ", "+5", "-3", "2.5", "TX9", "#12", "P12", "n/a", "1,000", "", None,
              "2147483647", "2147483648", "-2147483648", "-2147483649", "1e2", "\t4\t"]
    want = [7, 12, 5, -3, None, None, None, None, None, None, None, None,
            2147483647, None, -2147483648, None, None, 4]
    assert _apply(spark, C.safe_int, values) == want


def test_safe_decimal_rounds_half_away_and_rejects_overflow(spark):
    values = ["1.005", "-1.005", "12.5", "12", "$12.50", "1,299.00", "abc", "N/A", "", None, "12.", ".5",
              "99999999.99", "99999999.995", "100000000", "-100000000", " 3.14159 "]
    want = [Decimal("1.01"), Decimal("-1.01"), Decimal("12.50"), Decimal("12.00"), None, None, None, None,
            None, None, None, None, Decimal("99999999.99"), None, None, None, Decimal("3.14")]
    assert _apply(spark, lambda c: C.safe_decimal(c, 10, 2), values) == want


def test_safe_date_day_first_four_digit_year(spark):
    values = ["05/03/2024", "5/3/2024", " 5/3/2024 ", "30/02/2021", "29/02/2024", "2024-03-05", "05-03-2024",
              "05/03/24", "01/01/0000", "31/12/1999", "01/01/2099", "", None, "5/13/2024", "005/03/2024"]
    want = [datetime.date(2024, 3, 5), datetime.date(2024, 3, 5), datetime.date(2024, 3, 5), None,
            datetime.date(2024, 2, 29), None, None, None, None, datetime.date(1999, 12, 31),
            datetime.date(2099, 1, 1), None, None, None, None]
    assert _apply(spark, C.safe_date, values) == want


def test_blank_to_null_trims_spaces_only(spark):
    values = ["  Ann ", "   ", "", None, "\t", " x ", "NULL"]
    want = ["Ann", None, None, None, "\t", " x ", "NULL"]
    assert _apply(spark, C.blank_to_null, values) == want


def test_valid_email_needs_an_at_sign(spark):
    values = [" Ann@X.com ", "ann@", "@", "a at b", "", None]
    assert _apply(spark, C.valid_email, values) == ["Ann@X.com", "ann@", "@", None, None, None]


def test_strict_email(spark):
    values = [" ann@x.com ", "ann@", "@x.y", "ann@host", "a b@x.y", "a@b@c.d", "a@b.c.d", "a@b.c\n"]
    want = ["ann@x.com", None, None, None, None, None, "a@b.c.d", None]
    assert _apply(spark, lambda c: C.valid_email(c, strict=True), values) == want


def test_canonical_payment(spark):
    values = [" CC ", "Credit Card", "creditcard", "credit", "DEBIT", "debit card", "PayPal ", "paypal",
              "Bank Transfer", "bank-transfer", "debitcard", "Cash", "  ", None]
    want = ["Credit Card", "Credit Card", "Credit Card", "Credit Card", "Debit Card", "Debit Card", "PayPal",
            "PayPal", "Bank Transfer", "bank-transfer", "debitcard", "Cash", None, None]
    assert _apply(spark, C.canonical_payment, values) == want


def test_sentinel_to_null(spark):
    values = [" shipped ", "Delivered", "NULL", " null ", "", "   ", None, "Nullish"]
    want = ["shipped", "Delivered", None, None, None, None, None, "Nullish"]
    assert _apply(spark, C.sentinel_to_null, values) == want


def test_normalize_email_lowercases_unicode(spark):
    values = [" ANN@X.COM ", "ÉLODIE@X.FR", "", None]
    assert _apply(spark, C.normalize_email, values) == ["ann@x.com", "élodie@x.fr", "", None]


def test_title_case(spark):
    values = [" ann LEE ", "O'NEIL-SMITH", "élodie dupont", "", None]
    want = ["Ann Lee", "O'neil-smith", "Élodie Dupont", "", None]
    assert _apply(spark, C.title_case, values) == want


@pytest.mark.parametrize(
    "value, want",
    [
        ("1 Main St\nApt 2", "1 Main St, Apt 2"),
        ("1 Main St \r\n  Apt 2", "1 Main St, Apt 2"),
        ("a\r\rb", "a, b"),
        ("a\tb", "a\tb"),
        (None, None),
    ],
)
def test_join_lines(spark, value, want):
    assert _apply(spark, C.join_lines, [value]) == [want]
