"""Column expressions that turn landed text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none of them raises on bad input, bad input gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits; leading zeros are allowed.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# year-month-day hour:minute:second, four-digit year, one or two digits elsewhere; a final
# space and AM or PM in any case stay outside the group, which drops them without changing the hour.
DATE_TIME_TEXT = r"^([0-9]{4}(?:-[0-9]{1,2}){2} [0-9]{1,2}(?::[0-9]{1,2}){2})(?: [AaPp][Mm])?\z"
# Everything but the digits and the point is deleted from a price text.
NOT_PRICE_CHARS = r"[^0-9.]"

WORKING_PRICE = "decimal(18,6)"
STORED_PRICE = "decimal(10,2)"
STORED_SALE = "decimal(15,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(c: Column | str) -> Column:
    """Text to a signed 64-bit integer after trimming spaces, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """Text to a signed 32-bit integer after trimming spaces, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_order_date(c: Column | str) -> Column:
    """Order date text to a zoneless timestamp, null when it is not a real one.

    An AM/PM marker is dropped and the hour kept as written, so
    ``03:04:05 PM`` is 03:04:05.  The text must have the exact shape
    year-month-day hour:minute:second (four-digit year, one or two digits
    elsewhere); impossible dates such as February 30 or hour 25 give null.
    One match checks the shape and drops the marker, and a cast reads the rest,
    which takes a fraction of the time of a parse by pattern.
    """
    return F.regexp_extract(F.trim(_col(c)), DATE_TIME_TEXT, 1).try_cast("timestamp_ntz")


def price_digits(c: Column | str) -> Column:
    """Price text with everything but digits and points deleted."""
    return F.regexp_replace(_col(c), NOT_PRICE_CHARS, "")


def clean_price(c: Column | str) -> Column:
    """Working price: the remaining digits and at most one point, half up to 6 places.

    Signs, currency marks, commas and spaces vanish, so ``-5$`` is 5 and
    ``$1,299.00`` is 1299.  Null when no digit remains or there are two points.
    """
    d = price_digits(c)
    valid = d.rlike("[0-9]") & ~d.rlike(r"\..*\.")
    return F.when(valid, d.try_cast(WORKING_PRICE))


def stored_price(price: Column | str) -> Column:
    """Working price rounded half up to cents; null when 100,000,000 or more."""
    return _col(price).try_cast(STORED_PRICE)


def sale_amount(price: Column | str, quantity: Column | str) -> Column:
    """Exact price times quantity, rounded half up to cents; null when too large to store."""
    return (_col(price) * _col(quantity)).try_cast(STORED_SALE)


def wide_sale_amount(price: Column | str, quantity: Column | str) -> Column:
    """Price times quantity rounded half up to cents, without the storage bound."""
    return (_col(price) * _col(quantity)).try_cast("decimal(32,2)")


def integer_digits(amount: Column | str) -> Column:
    """Number of digits before the point of a decimal amount."""
    return F.length(F.floor(F.abs(_col(amount))).cast("string"))


def raw_record(*cols: Column | str) -> Column:
    """The non-null fields joined with commas, as the line is reported in rejects."""
    return F.concat_ws(",", *[_col(c) for c in cols])
