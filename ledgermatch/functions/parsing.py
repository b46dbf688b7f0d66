"""Turning dirty text into dates, timestamps and numbers.

Each parser first checks the shape of the text with a regular expression and only
then casts, so a value is either read exactly or becomes NULL; nothing is guessed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.functions.text import _col, clean_text

# A plain decimal or exponent number, optionally signed: 2, -1, 2.0, .5, 1., 1e3.
NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# A four-digit year, month and day joined by '-' or by '/' (the same both
# times), optionally followed by 'T' or a space and HH:MM, optional :SS and up
# to six fraction digits, and an optional UTC offset (Z, +hh, +hhmm or +hh:mm)
# that is ignored.
DATETIME_SHAPE = (
    r"^\d{4}(-\d{1,2}-\d{1,2}|/\d{1,2}/\d{1,2})"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"
)
# The offset after a time, removed before the cast so it is not applied.
_OFFSET_AFTER_TIME = r"(\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)(Z|[+-]\d{2}(:?\d{2})?)\z"

# Characters a money field keeps: digits, the dot, the minus sign and the
# backslash. A kept backslash makes the value unreadable, so it becomes NULL.
MONEY_DROP = r"[^0-9.\-\\]"

_INF = float("inf")


def finite_or_null(c: Column) -> Column:
    """NULL for infinite or NaN doubles, the value otherwise."""
    return F.when(F.abs(c) < F.lit(_INF), c)


def number_from_text(text: Column) -> Column:
    """Read already-trimmed text of the number shape as a double, else NULL.

    Infinite results (an exponent beyond the double range) still need
    finite_or_null; staging applies it in a later projection so that each
    field is read once.
    """
    return F.when(text.rlike(NUMBER_SHAPE), text).try_cast("double")


def money_text(c: Column | str) -> Column:
    """Money text reduced to digits, '.', '-' and backslash; empty becomes NULL."""
    return F.nullif(F.regexp_replace(_col(c), MONEY_DROP, ""), F.lit(""))


def timestamp_from_text(text: Column) -> Column:
    """Read already-trimmed text of DATETIME_SHAPE as a zoneless timestamp."""
    core = F.regexp_replace(F.translate(text, "/T", "- "), _OFFSET_AFTER_TIME, "$1")
    return F.when(text.rlike(DATETIME_SHAPE), core).try_cast("timestamp_ntz")


def _read_number(text: Column) -> Column:
    """Read already-cleaned text as a finite double, else NULL."""
    return finite_or_null(number_from_text(text))


def parse_number(c: Column | str) -> Column:
    """Trimmed decimal or exponent number as a double; anything else NULL."""
    return _read_number(clean_text(c))


def parse_money(c: Column | str) -> Column:
    """Dollar text as a double: drop every character but digits, '.', '-' and
    backslash, then read the rest as a number.

    '$1,000.00' is 1000, '(20.00)' is 20, '-$5' is -5, '1.234,56' is 1.23456.
    """
    return _read_number(money_text(c))


def parse_timestamp(c: Column | str) -> Column:
    """Zoneless timestamp from the shapes in DATETIME_SHAPE; a date alone is midnight."""
    return timestamp_from_text(clean_text(c))


def parse_date(c: Column | str) -> Column:
    """Calendar date from the same shapes as parse_timestamp; an impossible date
    or time gives NULL."""
    return parse_timestamp(c).cast("date")


def parse_bool_flag(c: Column | str) -> Column:
    """1 for 'true', 0 for 'false' (trimmed, any case); everything else NULL."""
    return bool_from_text(F.lower(clean_text(c)))


def bool_from_text(text: Column) -> Column:
    """1 for 'true', 0 for 'false' in already-trimmed, lower-cased text."""
    return (F.when(text == "true", F.lit(1))
            .when(text == "false", F.lit(0))
            .otherwise(F.lit(None)).cast("int"))


def round_cents(c: Column) -> Column:
    """Round a dollar amount to cents, halves away from zero, on the double value."""
    return F.round(c * F.lit(100.0)) / F.lit(100.0)
