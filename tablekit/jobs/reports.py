"""Sets of reports from folders of raw exports instead of stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablekit.jobs.outputs import deliver
from tablekit.plans import current, orders, publication
from tablekit.session import work_dir


def publish_all_reports(spark, tables_dir, output_dir=None):
    """Computes every report from the folder of raw exports ``tables_dir`` and publishes them under
    ``output_dir`` (:mod:`tablekit.plans.publication`); returns the number of rows of each."""
    return publication.publish_all_reports(spark, tables_dir, output_dir or work_dir(spark, "reports"))


def refresh_sales_reports(spark, tables_dir, output_dir=None):
    """Brings the sales reports under ``output_dir`` up to date with the order-line exports in the
    folder ``tables_dir``, reading only files that are new or changed since the run before.

    Returns lines, orders and revenue of each month, with the number of files read
    (``files_read``). What the runs know of the files is kept in ``output_dir/store``."""
    folder = output_dir or work_dir(spark, "sales-reports")
    kept = current.refresh_lines(spark, tables_dir, f"{folder}/store")
    lines = kept.lines.where(F.col("year") == orders.REPORT_YEAR)
    made = {name: report() for name, report in publication.order_reports(lines).items()}
    deliver(spark, "sales-reports", made, folder=f"{folder}/reports")
    return current.monthly_summary(lines).withColumn("files_read", F.lit(kept.files_read).cast("long"))
