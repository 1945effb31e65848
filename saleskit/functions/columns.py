"""Column rules: each takes a Column of raw text and returns a Column.

Every rule is a built-in Spark expression, so it runs inside whole-stage
codegen and never raises on a bad value: text that does not read as the
wanted type becomes NULL. Only the space character counts as padding; tabs,
CR, LF and non-breaking spaces are data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleskit.schema import Rules

ColumnOrName = Column | str

# Optional sign and ASCII digits, white space around allowed.
_WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)\s*$"
# Optional sign, digits, optionally a point and more digits.
_PLAIN_DECIMAL = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"
# Day and month of one or two digits, a four-digit year, slashes between.
_DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{4})$"
# local@domain.tld with no white space and a single '@'.
_STRICT_EMAIL = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing space characters (U+0020) only."""
    return F.btrim(_col(c), F.lit(" "))


def blank_to_null(c: ColumnOrName) -> Column:
    """Trim spaces; a value that is then empty becomes NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def is_blank(c: ColumnOrName) -> Column:
    """True when the value is NULL, empty or made only of spaces."""
    return F.coalesce(trim_spaces(c) == F.lit(""), F.lit(True))


def safe_int(c: ColumnOrName) -> Column:
    """Text to a 32-bit integer; NULL unless it is a whole number in range."""
    return F.regexp_extract(_col(c), _WHOLE_NUMBER, 1).try_cast(T.IntegerType())


def safe_long(c: ColumnOrName) -> Column:
    """Text to a 64-bit integer; NULL unless it is a whole number in range."""
    return F.regexp_extract(_col(c), _WHOLE_NUMBER, 1).try_cast(T.LongType())


def safe_decimal(c: ColumnOrName, precision: int, scale: int) -> Column:
    """Text to an exact decimal, rounded half away from zero.

    NULL unless the text is a plain number (sign, digits, optional fraction)
    that fits the precision after rounding. No double is involved.
    """
    return F.regexp_extract(_col(c), _PLAIN_DECIMAL, 1).try_cast(T.DecimalType(precision, scale))


def safe_date(c: ColumnOrName, fmt: str = "d/M/yyyy") -> Column:
    """Day-first d/m/yyyy text to a date; NULL unless it is a real day.

    The year must have exactly four digits and must not be 0000.
    """
    v = trim_spaces(c)
    year = F.regexp_extract(v, _DAY_FIRST_DATE, 1)
    return F.when((year != F.lit("")) & (year != F.lit("0000")), F.try_to_date(v, fmt))


def valid_email(c: ColumnOrName, strict: bool = False) -> Column:
    """Keep the trimmed email if it holds an '@', else NULL.

    With ``strict`` the value must look like local@domain.tld instead.
    """
    v = trim_spaces(c)
    ok = v.rlike(_STRICT_EMAIL) if strict else _col(c).contains("@")
    return F.when(ok, v)


def canonical_payment(c: ColumnOrName, synonyms: Mapping[str, str] | None = None) -> Column:
    """Map payment spellings onto standard labels.

    The lookup uses the trimmed, lower-cased text in one map literal.
    Unmapped values are kept trimmed in their original case; blanks become
    NULL.
    """
    synonyms = Rules().payment_synonyms if synonyms is None else synonyms
    v = blank_to_null(c)
    if not synonyms:
        return v
    mapping = F.create_map(*[F.lit(x) for pair in synonyms.items() for x in pair])
    return F.coalesce(F.try_element_at(mapping, F.lower(v)), v)


def sentinel_to_null(c: ColumnOrName, sentinels: Iterable[str] = ("", "NULL")) -> Column:
    """Trim; empty text or a sentinel word in any case becomes NULL."""
    v = trim_spaces(c)
    return F.when(~F.upper(v).isin([s.upper() for s in sentinels]), v)


def normalize_email(c: ColumnOrName) -> Column:
    """Trim spaces and lower-case (Unicode rules)."""
    return F.lower(trim_spaces(c))


def title_case(c: ColumnOrName) -> Column:
    """Trim, then upper-case the first character of each space-separated word
    and lower-case the rest. Hyphens and apostrophes do not start a word."""
    return F.initcap(trim_spaces(c))


def join_lines(c: ColumnOrName, sep: str = ", ") -> Column:
    """Replace each run of CR/LF, with spaces or tabs around it, by ``sep``."""
    return F.regexp_replace(_col(c), r"[ \t]*[\r\n][\r\n \t]*", sep)


def round_money(c: ColumnOrName, precision: int, scale: int = 2) -> Column:
    """Round an exact decimal half away from zero; NULL if it does not fit."""
    return F.round(_col(c), scale).try_cast(T.DecimalType(precision, scale))


def utc_day(c: ColumnOrName) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86_400)).cast("int"))
