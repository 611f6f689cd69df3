"""Clean order lines kept current with a folder of export files, at the cost of what changed.

The store remembers the size and modification time of every file whose lines it holds. A refresh
lists the files, cleans only those that are new or differ, and leaves out the lines of files that
changed or were withdrawn. What a refresh writes goes to a folder of its own, split by year and
month; a manifest, replaced in one step at the end, says which folders and files count. A refresh
that is stopped changes nothing and can simply be run again. One refresh of a store runs at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.columns import exact_sum, line_value
from tablekit.plans import orders
from tablekit.session import path_exists, read_text, replace_text
from tablekit.sources.files import pieces_for, write_partitioned

MANIFEST = "manifest.json"
SOURCE = "source"
SCHEMA = orders.CLEAN_SCHEMA_DDL + f", {SOURCE} string, run string"


@dataclass
class CurrentLines:
    lines: DataFrame
    files_read: int


def list_files(spark: SparkSession, path: str) -> dict[str, list]:
    """[size, modification time] of every file under ``path``; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    listed = files.select("_metadata.file_path", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time"))
    return {name: [size, changed] for name, size, changed in listed.collect()}


def refresh_lines(
    spark: SparkSession, exports: str, store: str, read: Callable[[SparkSession, list[str]], DataFrame] = orders.read_order_exports
) -> CurrentLines:
    """Bring ``store`` up to date with the files under ``exports`` and return its clean lines, with
    the number of files that had to be read. ``read`` turns paths into raw order lines."""
    store = store.rstrip("/")
    manifest_path = f"{store}/{MANIFEST}"
    # files: name -> [size, time, run that cleaned it]; dropped: run -> its files that no longer count.
    manifest = json.loads(read_text(spark, manifest_path)) if path_exists(spark, manifest_path) else {"files": {}, "dropped": {}}
    known, dropped = manifest["files"], manifest["dropped"]
    found = list_files(spark, exports)
    fresh = [name for name, state in found.items() if known.get(name, [])[:2] != state]
    gone = [name for name in known if name not in found or name in fresh]
    if fresh or gone:
        for name in gone:
            dropped.setdefault(known.pop(name)[2], []).append(name)
        if fresh:
            run = uuid.uuid4().hex
            raw = read(spark, [unquote(name) for name in fresh]).withColumn(SOURCE, F.col("_metadata.file_path"))
            # A line takes 20 bytes of a compressed file or more.
            pieces = pieces_for(sum(found[name][0] for name in fresh) // 20)
            write_partitioned(orders.clean_order_lines(raw, keep=(SOURCE,)), f"{store}/run={run}", pieces=pieces)
            known |= {name: [*found[name], run] for name in fresh}
        live = {run for *_, run in known.values()}
        manifest["dropped"] = {run: names for run, names in dropped.items() if run in live}
        replace_text(spark, manifest_path, json.dumps(manifest))
    return CurrentLines(_read(spark, store, manifest), len(fresh))


def _read(spark: SparkSession, store: str, manifest: dict) -> DataFrame:
    runs = sorted({run for *_, run in manifest["files"].values()})
    if not runs:
        return spark.createDataFrame([], orders.CLEAN_SCHEMA_DDL)
    lines = spark.read.schema(SCHEMA).option("basePath", store).parquet(*[f"{store}/run={run}" for run in runs])
    outdated = [(F.col("run") == run) & F.col(SOURCE).isin(names) for run, names in manifest["dropped"].items()]
    if outdated:
        lines = lines.where(~reduce(Column.__or__, outdated))
    return lines.select(*orders.CLEAN_COLUMNS)


def monthly_summary(lines: DataFrame) -> DataFrame:
    """(month, lines, orders, revenue) over clean lines."""
    return lines.groupBy("month").agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        exact_sum(line_value()).alias("revenue"),
    )
