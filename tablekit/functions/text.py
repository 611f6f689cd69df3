"""Typing of raw export text and parsing of addresses and order times.

The exports deliver numbers and dates as text with known defects. Every parser here
returns NULL for text it cannot read instead of failing, so a bad field never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablekit.operators.columns import as_column

# Whole number: digits with an optional sign.
INT_TEXT = r"^[+-]?[0-9]+$"
# Decimal number: digits with an optional sign and an optional fractional part.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# Year text: surrounding white space allowed, a fractional part such as ".0" dropped.
YEAR_TEXT = r"^\s*([+-]?[0-9]+)(?:[.][0-9]*)?\s*$"
# Order time: month/day/year hour:minute with optional seconds; one- or two-digit
# month, day and hour, two-digit minute and seconds, two- or four-digit year.
ORDER_TIME_TEXT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$"
# Two-digit years below this pivot belong to the 2000s, the rest to the 1900s.
CENTURY_PIVOT = 69


def parse_int_text(col) -> Column:
    """Integer written as digits with an optional sign; anything else is NULL."""
    c = as_column(col)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def parse_decimal_text(col) -> Column:
    """Double from a plain decimal number such as ``12.49``, ``1649`` or ``579.0``."""
    c = as_column(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_year_text(col) -> Column:
    """Integer year from text like ``' 1999 '`` or ``'1999.0'``; other text is NULL."""
    c = as_column(col)
    return F.regexp_extract(c, YEAR_TEXT, 1).try_cast("int")


def split_item(col, sep: str, index: int) -> Column:
    """Zero-based item of ``col`` split on the regular expression ``sep``; NULL when absent."""
    return F.get(F.split(as_column(col), sep), index)


def address_parts(col) -> dict[str, Column]:
    """City, state and ZIP from ``'number street, city, ST zip'``.

    The city is the second item of the text split on ``', '``; the third item, split on a
    space, gives the state then the ZIP. Missing items are NULL and case is kept.
    """
    c = as_column(col)
    region = F.split(split_item(c, ", ", 2), " ")
    return {
        "city": split_item(c, ", ", 1),
        "state": F.get(region, 0),
        "zip": F.get(region, 1),
    }


# Accepted layouts, tried in this order; the regular expression above admits exactly
# these shapes.
SHORT_YEAR_FORMATS = ("M/d/yy H:mm", "M/d/yy H:mm:ss")
LONG_YEAR_FORMATS = ("M/d/yyyy H:mm", "M/d/yyyy H:mm:ss")


def parse_order_time(col) -> Column:
    """Order time as a TIMESTAMP holding the written wall-clock time in the session zone,
    or NULL for impossible dates or times and for other text.

    One regular-expression check admits the layout; Spark's strict datetime parser then
    reads the fields and rejects impossible values such as 30 February or second 60.
    Two-digit years are placed in 1969 to 2068. The expression stays cheap where the
    optimizer evaluates it more than once, as in a pushed-down filter on the year.
    Assumes the session's default (non-legacy) time-parser policy.
    """
    c = as_column(col)
    short = F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in SHORT_YEAR_FORMATS])
    long = F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in LONG_YEAR_FORMATS])
    pivoted = F.when(F.year(short) >= 2000 + CENTURY_PIVOT, short - F.expr("INTERVAL 100 YEARS")).otherwise(short)
    return F.when(c.rlike(ORDER_TIME_TEXT), F.coalesce(pivoted, long))


def parse_order_time_ntz(col) -> Column:
    """Wall-clock order time as TIMESTAMP_NTZ."""
    return parse_order_time(col).cast("timestamp_ntz")


def valid_double(col) -> Column:
    """The value, with NaN turned into NULL so aggregates skip it."""
    c = as_column(col)
    return F.when(~F.isnan(c), c)


def folded_text(text: str | None) -> str | None:
    """Text without regard to case (Unicode case folding) and to the amount of white space."""
    return None if text is None else " ".join(text.casefold().split())
