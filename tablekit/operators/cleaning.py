"""Missing-data repair and light cleaning of raw tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.columns import as_column


def normalize_names(df: DataFrame) -> DataFrame:
    """Delete spaces from every column name, rejecting names that would then collide."""
    names = [c.replace(" ", "") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide once spaces are removed: {df.columns}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, names: Mapping[str, str] | Iterable[str]) -> DataFrame:
    """Rename by mapping (old to new) or by position (a full list of new names)."""
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    return df.toDF(*names)


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``subset``, all columns by default."""
    return df.dropna(how="any", subset=list(subset) if subset is not None else None)


def drop_header_rows(df: DataFrame, col: str, header: str) -> DataFrame:
    """Drop header lines repeated inside the data; rows where ``col`` is NULL go too."""
    return df.where(F.col(col) != F.lit(header))


def row_null_count(columns: Iterable[str]) -> Column:
    """Number of NULLs across ``columns`` in each row (NaN is a value, not a NULL)."""
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("int")
    return total


def drop_sparse_rows(df: DataFrame, max_nulls: int = 3, columns: Iterable[str] | None = None) -> DataFrame:
    """Keep rows with at most ``max_nulls`` NULLs over ``columns`` (all by default)."""
    cols = list(columns) if columns is not None else df.columns
    return df.where(row_null_count(cols) <= max_nulls)


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULLs column by column with fixed defaults."""
    return df.fillna(dict(values))


def replace_when(df: DataFrame, col: str, condition: Column, value) -> DataFrame:
    """Replace ``col`` with ``value`` where ``condition`` holds."""
    return df.withColumn(col, F.when(condition, value).otherwise(F.col(col)))


def impute_from_aggregates(df: DataFrame, fills: Mapping[str, Column], fallback=0) -> DataFrame:
    """Fill NULLs of each column with an aggregate of the same table, or ``fallback``.

    ``fills`` maps a column to an aggregate expression over ``df``. All aggregates run as
    scalar subqueries, which the optimizer merges into a single pass over the table; the
    resulting constants are then applied row by row without any join.
    """
    stats = {name: df.select(agg.alias(name)).scalar() for name, agg in fills.items()}
    out = {}
    for name, stat in stats.items():
        kind = df.schema[name].dataType.simpleString()
        out[name] = F.coalesce(F.col(name), F.coalesce(stat, F.lit(fallback)).cast(kind))
    return df.withColumns(out)


def rounded_mean(col) -> Column:
    """Mean rounded half to even to a whole number (2.5 gives 2, 3.5 gives 4)."""
    return F.bround(F.avg(as_column(col)), 0)
