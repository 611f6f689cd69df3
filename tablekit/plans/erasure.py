"""Erasing customers from the year-month order store.

Only months that hold lines of an erased address are rewritten. What stays of them is first
written in full to a folder inside the store that readers skip, and noted down as pending; then it
replaces the months. A run stopped before the note has changed nothing. After one stopped later,
the next run starts by putting the noted months in place, so no line of another customer is lost.
Nothing else may write to the store meanwhile.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import folded_text
from tablekit.operators.udfs import udf_scalar
from tablekit.plans.store import CLUSTERED, PARTITIONS, STORE_SCHEMA_DDL, partition_predicate
from tablekit.session import path_exists, read_text, replace_text
from tablekit.sources.files import overwrite_partitions, pieces_for, scan_partitioned

#: So many addresses are sent to the lines; for more, the lines are dealt by address.
FEW_ADDRESSES = 2_000_000
STAGED = "_erasure/lines"
PENDING = "_erasure/pending.json"


def finish_erasure(spark: SparkSession, store: str) -> None:
    """Put the months in place that an erasure has noted down; does nothing if none is pending."""
    note = f"{store}/{PENDING}"
    months = json.loads(read_text(spark, note)) if path_exists(spark, note) else []
    if not months:
        return
    left = spark.read.schema(STORE_SCHEMA_DDL).parquet(f"{store}/{STAGED}")
    overwrite_partitions(left, store, PARTITIONS, sort=CLUSTERED, pieces=pieces_for(sum(lines for *_, lines in months)))
    # A month without any line left is not among those rows: it gets an empty file.
    for year, month, lines in months:
        if not lines:
            names = ["__HIVE_DEFAULT_PARTITION__" if value is None else value for value in (year, month)]
            left.drop(*PARTITIONS).limit(0).write.mode("overwrite").parquet(f"{store}/year={names[0]}/month={names[1]}")
    replace_text(spark, note, "[]")
    # The staged copy would outlive later erasures.
    spark.createDataFrame([], STORE_SCHEMA_DDL).write.mode("overwrite").parquet(f"{store}/{STAGED}")


def addresses_of_orders(spark: SparkSession, store: str, ending: str = "00") -> DataFrame:
    """(address) of the stored lines whose order number ends in ``ending``."""
    finish_erasure(spark, store)
    return scan_partitioned(spark, store, STORE_SCHEMA_DDL).where(F.col("order_id").endswith(ending)).select("address").distinct()


def erase_addresses(spark: SparkSession, store: str, addresses: DataFrame, few: int = FEW_ADDRESSES) -> DataFrame:
    """Remove every stored line at one of the ``addresses``, whatever its case and white space.

    Returns one row per ``year`` and ``month`` that the store held: ``lines_erased`` and
    ``lines_left``. Months without such lines keep their files. Erasing again removes nothing.
    Up to ``few`` stored spellings of the addresses go to the lines, which then stay where they are read.
    """
    store = store.rstrip("/")
    finish_erasure(spark, store)
    fold = udf_scalar(folded_text, "string")
    lines = scan_partitioned(spark, store, STORE_SCHEMA_DDL)
    asked = addresses.where("address IS NOT NULL").select("address").distinct().select(fold("address").alias("folded")).distinct()
    spellings = lines.select("address").distinct().withColumn("folded", fold("address"))
    # Written once: the request may itself be read from the store that changes below.
    gone = spellings.join(asked, "folded", "left_semi").select("address", F.lit(True).alias("gone")).checkpoint()
    if gone.count() <= few:
        gone = F.broadcast(gone)
    marked = lines.join(gone, "address", "left")
    erased = F.count("gone")
    # One row per month.
    months = marked.groupBy(*PARTITIONS).agg(erased.alias("lines_erased"), (F.count("*") - erased).alias("lines_left")).collect()
    touched = [(m.year, m.month, m.lines_left) for m in months if m.lines_erased]
    if touched:
        left = lines.where(partition_predicate([month[:2] for month in touched])).join(gone, "address", "left_anti")
        left.select(*lines.columns).write.mode("overwrite").parquet(f"{store}/{STAGED}")
        replace_text(spark, f"{store}/{PENDING}", json.dumps(touched))
        finish_erasure(spark, store)
    return spark.createDataFrame(months, "year int, month int, lines_erased bigint, lines_left bigint")
