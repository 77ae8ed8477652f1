"""Strict readers for the text values of a receipt.

Every reader is a built-in Spark expression (no Python UDF), so it stays in
whole-stage code generation. Readers never throw under ANSI mode: a value that
does not have the required shape gives null, and the gate turns that into a
``bad_value`` rejection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of the text values, as Java regular expressions.
UNSIGNED_INT = r"^[0-9]+\z"
SIGNED_INT = r"^[+-]?[0-9]+\z"
DOT_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
LOCAL_DATETIME_WITH_OFFSET = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})\z")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_standard_base64(c, decoded) -> Column:
    """True when all of a text but at most two final ``=`` is of the standard alphabet, and its length a multiple of 4.

    ``decoded`` is what a lenient decoder made of it. Such a decoder skips what
    it does not know, so its bytes are as many as the text's size asks for only
    if there was nothing to skip.
    """
    c, size = _col(c), F.octet_length(_col(c))
    padding = F.when(c.endswith("=="), 2).when(c.endswith("="), 1).otherwise(0)
    return (size % 4 == 0) & (F.octet_length(_col(decoded)) == F.shiftright(size, 2) * 3 - padding)


def is_unsigned_int(c) -> Column:
    """True when the text is one or more ASCII digits."""
    c = _col(c)
    return c.isNotNull() & c.rlike(UNSIGNED_INT)


def is_int(c, sql_type: str = "int") -> Column:
    """True when the text is an optionally signed integer that fits ``sql_type``."""
    c = _col(c)
    return c.isNotNull() & c.rlike(SIGNED_INT) & c.try_cast(sql_type).isNotNull()


def to_int(c, sql_type: str = "int") -> Column:
    c = _col(c)
    return F.when(c.rlike(SIGNED_INT), c.try_cast(sql_type))


def is_dot_decimal(c, precision: int, scale: int) -> Column:
    """True when the text is a plain dot-decimal that fits ``decimal(precision, scale)``."""
    c = _col(c)
    # A number that leaves a digit to round up into fits, so most need no cast.
    fits_anyway = c.rlike(DOT_DECIMAL.replace("+", f"{{1,{precision - scale - 1}}}", 1))
    return c.isNotNull() & (fits_anyway | (
        c.rlike(DOT_DECIMAL) & c.try_cast(f"decimal({precision},{scale})").isNotNull()))


def to_decimal(c, precision: int, scale: int) -> Column:
    """Exact decimal of a plain dot-decimal text; null for anything else.

    Commas, ``NaN``, exponents, blanks and white space all give null.
    """
    c = _col(c)
    return F.when(c.rlike(DOT_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


def padded_number(c, width: int) -> Column:
    """Integer value of a digit string, zero-padded and cut to its rightmost ``width`` digits.

    Works on the text, so numbers of any length are exact: ``'1000617'`` and
    ``'617'`` both give ``'000617'`` for width 6, and ``'2'`` gives ``'002'``
    for width 3. Null unless the text is an unsigned integer.
    """
    c = _col(c)
    value = F.regexp_replace(c, r"^0+(?=[0-9])", "")
    padded = F.concat(F.lit("0" * width), value)
    return F.when(is_unsigned_int(c), F.substring(padded, -width, width))


def is_local_datetime(c) -> Column:
    """True for a real ``YYYY-MM-DDThh:mm:ss`` date-time followed by an offset."""
    c = _col(c)
    return (c.isNotNull() & c.rlike(LOCAL_DATETIME_WITH_OFFSET)
            & F.substring(c, 1, 19).try_cast("timestamp_ntz").isNotNull())


def wall_clock(c) -> Column:
    """Local wall-clock date-time of an ISO text with offset; the offset is dropped."""
    c = _col(c)
    return F.when(is_local_datetime(c), F.substring(c, 1, 19).try_cast("timestamp_ntz"))


def local_date(c) -> Column:
    """The date written in the first 10 characters, never converted through UTC."""
    c = _col(c)
    return F.when(is_local_datetime(c), F.substring(c, 1, 10).try_cast("date"))


def local_time(c) -> Column:
    """Characters 12 to 19, the local ``hh:mm:ss``."""
    c = _col(c)
    return F.when(is_local_datetime(c), F.substring(c, 12, 8))


def instant(c) -> Column:
    """The instant an ISO date-time with offset denotes (offset applied)."""
    c = _col(c)
    return F.when(is_local_datetime(c), c.try_cast("timestamp"))


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour containing ``ts``, independent of the session time zone."""
    ts = _col(ts)
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_col(c).cast("date"), "month")
