"""Banding of units sold into the labels the sales reports use."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.columns import as_column

# Band labels, lowest band first, then the label for a missing value.
LOW, MEDIUM, HIGH, UNKNOWN = "Bajo", "Medio", "Alto", "Desconocido"
BAND_LABELS = (LOW, MEDIUM, HIGH, UNKNOWN)
# Units below the first edge are low, below the second medium, the rest high.
BAND_EDGES = (4, 8)


def band_units(col, edges=BAND_EDGES, labels=(LOW, MEDIUM, HIGH), unknown=UNKNOWN) -> Column:
    """Label each value by the half-open band it falls in; NULL gets the unknown label."""
    c = as_column(col)
    low_edge, high_edge = edges
    low, medium, high = labels
    return (
        F.when(c.isNull(), F.lit(unknown))
        .when(c < low_edge, F.lit(low))
        .when(c < high_edge, F.lit(medium))
        .otherwise(F.lit(high))
    )


def band_sql_body(arg: str = "units", edges=BAND_EDGES) -> str:
    low_edge, high_edge = edges
    return (
        f"CASE WHEN {arg} IS NULL THEN '{UNKNOWN}' WHEN {arg} < {low_edge} THEN '{LOW}' "
        f"WHEN {arg} < {high_edge} THEN '{MEDIUM}' ELSE '{HIGH}' END"
    )


def register_band_function(spark: SparkSession, name: str = "units_band") -> str:
    """Register the banding as a temporary SQL function and return its name.

    It is a SQL-bodied function, so Catalyst inlines it and SQL callers get the same
    compiled expression as the DataFrame form, with no Python worker involved.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(units DOUBLE) RETURNS STRING "
        f"RETURN {band_sql_body('units')}"
    )
    return name
