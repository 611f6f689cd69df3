"""User Python functions applied across a table, from the DataFrame API or from SQL.

Built-in expressions are preferred everywhere in the library (banding and pair counting
have native forms); these wrappers keep the ability to run arbitrary Python per value.
They use Arrow batches between the JVM and the Python workers instead of pickling rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

def udf_scalar(fn: Callable, return_type: DataType | str) -> Callable[..., Column]:
    """Wrap a plain Python function as a column function; NULL arrives as ``None``."""
    return F.udf(fn, return_type, useArrow=True)


def udf_sql(spark: SparkSession, name: str, fn: Callable, return_type: DataType | str) -> Callable[..., Column]:
    """Register a Python function under ``name`` so SQL text can call it."""
    return spark.udf.register(name, F.udf(fn, return_type, useArrow=True))
