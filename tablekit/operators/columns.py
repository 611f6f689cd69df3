"""Small column utilities shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact money arithmetic: prices are carried at this scale when summed, so totals do not
# depend on the order in which partitions are added up.
MONEY = "decimal(20,6)"


def as_column(col) -> Column:
    return col if isinstance(col, Column) else F.col(col)


def money(col) -> Column:
    """A double price or value as an exact decimal for summing."""
    return as_column(col).cast(MONEY)


def line_value(quantity="quantity", price="price") -> Column:
    """Exact quantity times price of an order line."""
    return as_column(quantity).cast("decimal(10,0)") * money(price)


def exact_sum(col) -> Column:
    """Sum of a decimal expression, returned as the nearest double."""
    return F.sum(col).cast("double")


def exact_mean(col, scale: str = "decimal(20,6)") -> Column:
    """Mean of non-NULL values: exact decimal sum divided by the count, as a double."""
    c = as_column(col)
    return F.sum(c.cast(scale)).cast("double") / F.count(c)
