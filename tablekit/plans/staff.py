"""Staff sales tallies: gap repair, banding, profiling and town totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.bands import BAND_LABELS, band_units, register_band_function
from tablekit.operators.cleaning import drop_sparse_rows, fill_constants, impute_from_aggregates, rounded_mean, row_null_count
from tablekit.operators.profiling import describe_numeric, equal_width_histogram
from tablekit.sources.files import scan_csv_typed

STAFF_COLUMNS = ("name", "units", "amount", "city", "code")
# Defaults for missing text fields.
TEXT_DEFAULTS = {"name": "Empleado", "city": "C.V.", "code": "XYZ"}
# Defaults when numbers are filled with zero instead of statistics.
ZERO_DEFAULTS = {**TEXT_DEFAULTS, "units": 0, "amount": 0}


def read_staff_export(spark: SparkSession, path: str) -> DataFrame:
    """Staff sales from a CSV with a header. Fields are read as text, so that a code such as
    ``007`` keeps its zeros, and only the two numbers are typed."""
    raw = scan_csv_typed(spark, path, ", ".join(f"{c} string" for c in STAFF_COLUMNS))
    return raw.withColumns({c: F.col(c).try_cast("int") for c in ("units", "amount")})


def clean_staff_sales(staff: DataFrame, max_nulls: int = 3, defaults=TEXT_DEFAULTS) -> DataFrame:
    """Drop rows with more than ``max_nulls`` NULLs first, then fill the survivors: units
    with their mean rounded half to even, amount with their minimum (0 when there is no
    value), text with fixed defaults."""
    survivors = drop_sparse_rows(staff.select(*STAFF_COLUMNS), max_nulls, STAFF_COLUMNS)
    imputed = impute_from_aggregates(survivors, {"units": rounded_mean("units"), "amount": F.min("amount")}, fallback=0)
    return fill_constants(imputed, defaults).select(*STAFF_COLUMNS)


def null_count_profile(staff: DataFrame) -> DataFrame:
    """(nulls, rows): rows with exactly 0 to 5 missing fields, every count present."""
    spark = staff.sparkSession
    counts = staff.groupBy(row_null_count(STAFF_COLUMNS).cast("int").alias("nulls")).agg(F.count("*").alias("rows"))
    frame = spark.range(len(STAFF_COLUMNS) + 1).select(F.col("id").cast("int").alias("nulls"))
    return frame.join(counts, "nulls", "left").select("nulls", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def classify_staff_sales(spark: SparkSession, staff: DataFrame, verify: bool = False) -> DataFrame:
    """Fill gaps with fixed defaults (numbers with 0, no row dropped) and add ``units_band``.

    The band is also registered as the SQL function ``units_band``; the result is computed
    through SQL over a view, and with ``verify`` the SQL and DataFrame labels are compared
    row for row, raising if any differs.
    """
    filled = fill_constants(staff.select(*STAFF_COLUMNS), ZERO_DEFAULTS)
    fn = register_band_function(spark)
    via_sql = spark.sql(f"SELECT name, units, amount, city, code, {fn}(units) AS units_band FROM {{staff}}", staff=filled)
    if verify:
        both = filled.select(band_units("units").alias("df_band"), F.expr(f"{fn}(units)").alias("sql_band"))
        differing = both.where(~F.col("df_band").eqNullSafe(F.col("sql_band"))).count()
        if differing:
            raise AssertionError(f"{differing} rows band differently in SQL and DataFrame form")
    return via_sql


def units_band_counts(staff: DataFrame) -> DataFrame:
    """(band, rows) over units as stored, every band present; NULL units are unknown."""
    spark = staff.sparkSession
    counts = staff.groupBy(band_units("units").alias("band")).agg(F.count("*").alias("rows"))
    bands = spark.createDataFrame([(b,) for b in BAND_LABELS], "band string")
    return bands.join(counts, "band", "left").select("band", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def zero_filled(staff: DataFrame) -> DataFrame:
    return staff.select(*STAFF_COLUMNS).fillna({"units": 0, "amount": 0})


def units_histogram(staff: DataFrame, bins: int = 8) -> DataFrame:
    """Equal-width histogram of units after zero fill: (bin, lower, upper, count)."""
    return equal_width_histogram(zero_filled(staff), "units", bins)


@dataclass
class StaffProfile:
    statistics: DataFrame
    units_histogram: DataFrame


def profile_staff_sales(staff: DataFrame, bins: int = 8) -> StaffProfile:
    """Statistics of units and amount after zero fill (so the zeros count), with the
    histogram of the filled units."""
    filled = zero_filled(staff)
    return StaffProfile(
        statistics=describe_numeric(filled, ["units", "amount"]),
        units_histogram=equal_width_histogram(filled, "units", bins),
    )


def staff_sales_by_city(clean: DataFrame) -> DataFrame:
    """(city, rows, units, amount) per town over cleaned staff sales."""
    return clean.groupBy("city").agg(
        F.count("*").alias("rows"),
        F.sum("units").cast("long").alias("units"),
        F.sum("amount").cast("long").alias("amount"),
    )


def code_conflicts(staff: DataFrame) -> DataFrame:
    """(code, names, name_list): staff codes recorded with more than one distinct name, a
    check on the export; names are de-duplicated before they are listed."""
    pairs = staff.where(F.col("code").isNotNull() & F.col("name").isNotNull()).select("code", "name").distinct()
    return (
        pairs.groupBy("code")
        .agg(F.count("*").alias("names"), F.sort_array(F.collect_list("name")).alias("name_list"))
        .where(F.col("names") > 1)
    )
