"""Column expressions. Everything here is a built-in Spark expression, so it compiles into
whole-stage code and never leaves the JVM."""

from tablekit.functions.bands import band_units, register_band_function
from tablekit.functions.text import (
    address_parts,
    parse_decimal_text,
    parse_int_text,
    parse_order_time,
    parse_order_time_ntz,
    parse_year_text,
    split_item,
    valid_double,
)

__all__ = [
    "address_parts",
    "band_units",
    "parse_decimal_text",
    "parse_int_text",
    "parse_order_time",
    "parse_order_time_ntz",
    "parse_year_text",
    "register_band_function",
    "split_item",
    "valid_double",
]
