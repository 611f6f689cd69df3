"""Every report from one folder of raw exports, published as a whole.

The folder of exports holds ``order_lines`` (CSV), ``staff_sales`` (CSV), ``film_credits`` and
``film_ratings`` (tab-separated, no header) and ``people`` (JSON), each a file or a folder of files.

Each run writes its tables to a folder of its own below ``versions`` of the target. Only when all
are complete does the file ``current`` name that folder, in one atomic step. Readers therefore see
all tables of one run, never a mixture, and a run that fails leaves the earlier tables in place.
Folders of earlier runs stay until the owner of the target removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablekit.plans import films, orders, people, staff
from tablekit.session import read_text, replace_text, work_dir
from tablekit.sources.files import scan_partitioned, write_partitioned

CURRENT = "current"
ORDER_STORE = "clean_order_lines"


def film_reports(spark: SparkSession, exports: str) -> dict[str, Callable[[], DataFrame]]:
    """The film reports by name. The exports are typed once and kept as Parquet for all of them."""
    staging = work_dir(spark, "typed-films")
    films.type_credits(films.read_credit_export(spark, f"{exports}/film_credits")).write.parquet(f"{staging}/credits")
    films.type_ratings(films.read_rating_export(spark, f"{exports}/film_ratings")).write.parquet(f"{staging}/ratings")
    credits, ratings = spark.read.parquet(f"{staging}/credits"), spark.read.parquet(f"{staging}/ratings")
    joined = films.credit_rating_join(credits, ratings)
    return {
        "best_film_per_year": lambda: films.best_film_per_year(credits, ratings),
        "best_film_cast": lambda: films.best_film_cast(credits, films.best_film_per_year(credits, ratings)),
        "top_costar_pairs": lambda: films.top_costar_pairs(credits),
        "actor_avg_rating": lambda: films.actor_avg_rating(joined),
        "high_rated_credits": lambda: films.high_rated_credits(joined),
        "film_max_rating": lambda: films.film_max_rating(ratings),
    }


def people_and_staff_reports(spark: SparkSession, exports: str) -> dict[str, Callable[[], DataFrame]]:
    tallies = staff.read_staff_export(spark, f"{exports}/staff_sales")
    return {
        "enrich_people": lambda: people.enrich_people(people.read_people_export(spark, f"{exports}/people")),
        "clean_staff_sales": lambda: staff.clean_staff_sales(tallies),
        "classify_staff_sales": lambda: staff.classify_staff_sales(spark, tallies),
        "profile_staff_sales": lambda: staff.profile_staff_sales(tallies).statistics,
        "units_histogram": lambda: staff.units_histogram(tallies),
    }


def order_reports(lines: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The sales reports by name, over the clean lines of one year."""
    return {
        "monthly_revenue": lambda: orders.monthly_revenue(lines),
        "top_cities_by_units": lambda: orders.top_cities_by_units(lines),
        "lines_per_hour": lambda: orders.lines_per_hour(lines),
        "multi_product_orders_per_hour": lambda: orders.multi_product_orders_per_hour(lines),
        "ny_multi_product_baskets": lambda: orders.multi_product_baskets(lines, "NY"),
    }


def publish_all_reports(spark: SparkSession, exports: str, target: str) -> DataFrame:
    """Compute all 17 tables from the exports as they are now, publish them under ``target`` and
    return (output, rows), one row per table.

    Order lines are cleaned once, into a table split by year and month, of which the sales reports
    read only their year. Read the tables back with :func:`read_report`.
    """
    exports, target = exports.rstrip("/"), target.rstrip("/")
    version = uuid.uuid4().hex
    folder = f"{target}/versions/{version}"
    write_partitioned(orders.clean_order_lines(orders.read_order_exports(spark, f"{exports}/order_lines")), f"{folder}/{ORDER_STORE}")
    lines = _read(spark, folder, ORDER_STORE).where(f"year = {orders.REPORT_YEAR}")
    reports = film_reports(spark, exports) | people_and_staff_reports(spark, exports) | order_reports(lines)
    for name, report in reports.items():
        report().write.parquet(f"{folder}/{name}")
    rows = [(name, _read(spark, folder, name).count()) for name in (ORDER_STORE, *reports)]
    replace_text(spark, f"{target}/{CURRENT}", version)
    return spark.createDataFrame(rows, "output string, rows bigint")


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if name == ORDER_STORE:
        return scan_partitioned(spark, f"{folder}/{name}", orders.CLEAN_SCHEMA_DDL).select(*orders.CLEAN_COLUMNS)
    return spark.read.parquet(f"{folder}/{name}")


def read_report(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the last complete run."""
    target = target.rstrip("/")
    return _read(spark, f"{target}/versions/{read_text(spark, f'{target}/{CURRENT}')}", name)
