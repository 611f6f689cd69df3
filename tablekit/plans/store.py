"""The year-month Parquet store of clean order lines: publish, reopen and merge late files.

The store is split into ``year=/month=`` folders. Next to the clean columns it keeps the
name of the export file each line came from, which makes merges idempotent: re-merging a
file replaces its own lines instead of adding them again. A hidden ``_merged_files``
folder (ignored by Spark's partition discovery) records which files are in the store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.plans import orders
from tablekit.session import checkpoint_root, work_dir
from tablekit.sources.files import overwrite_partitions, pieces_for, scan_partitioned, write_partitioned

PARTITIONS = ("year", "month")
#: Order of the lines in each file, so that a report on one state skips most of a month.
CLUSTERED = ("state", "city")
SOURCE = "file_name"
STORE_SCHEMA_DDL = orders.CLEAN_SCHEMA_DDL + f", {SOURCE} string"
MANIFEST = "_merged_files"


def _manifest_path(store: str) -> str:
    return f"{store.rstrip('/')}/{MANIFEST}"


def _store_rows(clean_with_source: DataFrame) -> DataFrame:
    return clean_with_source.select(*orders.CLEAN_COLUMNS, SOURCE)


def read_store(spark: SparkSession, store: str, **keys) -> DataFrame:
    """Clean lines read back from the store root with declared types; ``keys`` such as
    ``year=2019`` become partition filters."""
    df = scan_partitioned(spark, store, STORE_SCHEMA_DDL, **keys)
    return df.select(*orders.CLEAN_COLUMNS)


def merged_files(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(f"{SOURCE} string").parquet(_manifest_path(store))


@dataclass
class Published:
    store: str
    cleaned_rows: int


def publish_order_lines(spark: SparkSession, raw: DataFrame, store: str) -> Published:
    """Clean every raw line and replace the whole store with the result.

    Stale year-month folders disappear because the write overwrites the root. Lines whose
    time did not parse go to the NULL year and month folder. Returns the cleaned row
    count, read from the stored files' metadata rather than by cleaning twice.
    """
    clean = _store_rows(orders.clean_order_lines(raw, keep=(SOURCE,)))
    write_partitioned(clean, store, PARTITIONS, mode="overwrite", sort=CLUSTERED, pieces=pieces_for(raw.count()))
    raw.select(SOURCE).distinct().write.mode("overwrite").parquet(_manifest_path(store))
    return Published(store, read_store(spark, store).count())


def partition_predicate(pairs) -> "F.Column":
    """``(year, month) in pairs`` written so Spark prunes partitions; NULL matches NULL."""
    clauses = []
    for year, month in pairs:
        y = F.col("year").isNull() if year is None else F.col("year") == year
        m = F.col("month").isNull() if month is None else F.col("month") == month
        clauses.append(y & m)
    predicate = F.lit(False)
    for clause in clauses:
        predicate = predicate | clause
    return predicate


def without_files(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Lines of no file among ``names``. The names go to the lines: there are few of them, and dealt by
    file name all lines of a large export would meet in one task."""
    return lines.join(F.broadcast(names), SOURCE, "left_anti")


def merge_late_files(spark: SparkSession, raw_new: DataFrame, store: str) -> int:
    """Merge newly arrived export files into the store, rewriting only the year-month
    partitions that receive lines; returns the number of new files merged.

    Files already listed as merged are skipped, so running again changes nothing. The
    rows of each touched partition (old rows minus any earlier copy of the same files,
    plus the new lines) are staged on shared storage and then swapped in with a dynamic
    partition overwrite, which leaves every other folder untouched.
    """
    checkpoint_root(spark)
    known = merged_files(spark, store)
    fresh = without_files(raw_new, known)
    names = fresh.select(SOURCE).distinct().checkpoint(eager=True)
    n_files = names.count()
    if n_files == 0:
        return 0
    new_lines = _store_rows(orders.clean_order_lines(fresh, keep=(SOURCE,))).checkpoint(eager=True)
    # The touched year-month pairs number at most one per month, so they become an explicit
    # partition predicate and only those folders of the store are read.
    touched = new_lines.select(*PARTITIONS).distinct().collect()
    current = scan_partitioned(spark, store, STORE_SCHEMA_DDL).where(partition_predicate(touched))
    kept = without_files(current, names)
    staging = work_dir(spark, "store-merge")
    kept.unionByName(new_lines).write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(STORE_SCHEMA_DDL).parquet(staging)
    overwrite_partitions(staged, store, PARTITIONS, sort=CLUSTERED, pieces=pieces_for(staged.count()))
    names.write.mode("append").parquet(_manifest_path(store))
    return n_files


def refresh_late_partitions(spark: SparkSession, raw: DataFrame, store: str, cutoff: str = "orders_2019_12.csv") -> DataFrame:
    """Load files up to ``cutoff`` (by name) into a fresh store, then merge the later files,
    which may hold late lines for earlier months. Returns the final store contents."""
    publish_order_lines(spark, raw.where(F.col(SOURCE) <= cutoff), store)
    merge_late_files(spark, raw.where(F.col(SOURCE) > cutoff), store)
    return read_store(spark, store)


@dataclass
class SalesReports:
    cleaned_rows: int
    monthly_revenue: DataFrame
    top_cities_by_units: DataFrame
    lines_per_hour: DataFrame
    multi_product_orders_per_hour: DataFrame
    ny_multi_product_baskets: DataFrame


def sales_reports(spark: SparkSession, raw: DataFrame, store: str, year: int = orders.REPORT_YEAR, state: str = "NY") -> SalesReports:
    """The sales job: publish the store, reopen only ``year`` from it (partition-pruned,
    keeping the year column) and derive the four reports from the stored lines."""
    published = publish_order_lines(spark, raw, store)
    lines = read_store(spark, store, year=year)
    return SalesReports(
        cleaned_rows=published.cleaned_rows,
        monthly_revenue=orders.monthly_revenue(lines),
        top_cities_by_units=orders.top_cities_by_units(lines),
        lines_per_hour=orders.lines_per_hour(lines),
        multi_product_orders_per_hour=orders.multi_product_orders_per_hour(lines),
        ny_multi_product_baskets=orders.multi_product_baskets(lines, state),
    )
