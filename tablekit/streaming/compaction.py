"""Fewer, larger files in the year-month store that a stream fills.

Every micro-batch leaves a few small files in each month. Spark's file sink lists the files that
count in a log beside the data (``_spark_metadata``), one entry per batch, and readers follow
that log. Compaction writes a month's lines anew, puts the new files beside the old ones, where
nobody reads them yet, and then lists them in the log in place of the old.

The log has several files, so the change is written down in full before the first of them is
touched. From then on the compaction counts as done: whoever opens the store next, a reader, the
stream or another compaction, first completes what was written down. Replaced data files stay in
their folders, unlisted; when they may go is the storage owner's decision.
"""

from __future__ import annotations

import json
import uuid
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.plans.orders import CLEAN_SCHEMA_DDL
from tablekit.session import path_exists, read_text, replace_text, work_dir

SINK_LOG = "_spark_metadata"
PENDING = "_compaction/pending.json"
MONTH = ["year", "month"]


def finish_compaction(spark: SparkSession, store: str) -> None:
    """Complete a compaction that was stopped after it had been written down; else do nothing."""
    pending = f"{store}/{PENDING}"
    if not path_exists(spark, pending):
        return
    changes = json.loads(read_text(spark, pending))
    for name, text in changes.items():
        replace_text(spark, f"{store}/{SINK_LOG}/{name}", text)
    if changes:
        replace_text(spark, pending, "{}")


def _listed_logs(spark: SparkSession, store: str) -> list[str]:
    """The log files that readers follow: the last summary (``9.compact``) and the batches since."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/{SINK_LOG}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in files]
    batches = sorted((int(n.split(".")[0]), n) for n in names if n.removesuffix(".compact").isdigit())
    summaries = [number for number, name in batches if name.endswith(".compact")]
    return [name for number, name in batches if number >= max(summaries, default=0)]


def months_of_store(spark: SparkSession, store: str) -> DataFrame:
    """(year, month, lines, files, bytes) of the data files that count. Reads no column."""
    lines = spark.read.schema(CLEAN_SCHEMA_DDL).parquet(store)
    files = lines.groupBy(*MONTH, F.col("_metadata.file_path").alias("path")).agg(
        F.count("*").alias("lines"), F.first("_metadata.file_size").alias("bytes")
    )
    return files.groupBy(*MONTH).agg(F.sum("lines").alias("lines"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))


def compact_store(spark: SparkSession, store: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the files of each month that has more than its size needs; other months stay as they are.

    Returns one row per ``year`` and ``month`` held: its ``lines``, and the number of data files
    before (``files_before``) and after (``files_after``). No line changes, repeats included. The
    stream must not run meanwhile; it goes on afterwards from its own checkpoint.
    """
    store = store.rstrip("/")
    finish_compaction(spark, store)
    # One row per month.
    before = {(m.year, m.month): m for m in months_of_store(spark, store).collect()}
    needed = {month: max(1, ceil(m.bytes / target_bytes)) for month, m in before.items()}
    crowded = [(*month, needed[month]) for month, m in before.items() if m.files > needed[month]]
    if crowded:
        _swap(spark, store, *_rewrite(spark, store, crowded))
    after = {(m.year, m.month): m.files for m in months_of_store(spark, store).collect()} if crowded else {}
    rows = [(*month, m.lines, m.files, after.get(month, m.files)) for month, m in before.items()]
    return spark.createDataFrame(rows, "year int, month int, lines bigint, files_before bigint, files_after bigint")


def _rewrite(spark: SparkSession, store: str, crowded: list[tuple]) -> tuple[list[str], list[str]]:
    """Write the lines of crowded months anew, outside the store: (old files, new files)."""
    firsts = accumulate((parts for *_, parts in crowded), initial=0)
    months = spark.createDataFrame([(*month, first) for month, first in zip(crowded, firsts)], "in_year int, in_month int, parts int, first int")
    match = F.col("year").eqNullSafe(F.col("in_year")) & F.col("month").eqNullSafe(F.col("in_month"))
    # A row's place in its file deals it to a part, so that copies of a line spread as well and a
    # task run again deals the same way.
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    lines = spark.read.schema(CLEAN_SCHEMA_DDL).parquet(store).select("*", place.alias("place"), F.col("_metadata.file_name").alias("file"))
    # One row per month goes to the lines; dealt by month, all lines of one would meet in one task.
    chosen = lines.join(F.broadcast(months), match)
    old = [r.file for r in chosen.select("file").distinct().collect()]
    staging = work_dir(spark, "compaction")
    # Each part has a task of its own, which writes one file.
    part = (F.col("first") + F.pmod("place", "parts")).cast("int")
    dealt = chosen.repartitionById(sum(parts for *_, parts in crowded), part)
    dealt.drop("place", "file", "in_year", "in_month", "parts", "first").write.partitionBy(*MONTH).parquet(staging)
    return old, spark.read.schema(CLEAN_SCHEMA_DDL).parquet(staging).inputFiles()


def _swap(spark: SparkSession, store: str, old: list[str], new: list[str]) -> None:
    """Put new files beside the old ones and list them in their place."""
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path_of(store).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries, label = [], uuid.uuid4().hex[:8]
    for file in new:
        *_, year, month, name = file.split("/")
        target = path_of(f"{store}/{year}/{month}/compacted-{label}-{name}")
        if not fs.rename(path_of(file), target):
            raise RuntimeError(f"{file} could not be moved to {target}")
        status = fs.getFileStatus(target)
        entries.append(
            {
                "path": status.getPath().toUri().toString(),
                "size": status.getLen(),
                "isDir": False,
                "modificationTime": status.getModificationTime(),
                "blockReplication": status.getReplication(),
                "blockSize": status.getBlockSize(),
                "action": "add",
            }
        )
    gone, changes = set(old), {}
    logs = _listed_logs(spark, store)
    for name in logs:
        version, *listed = read_text(spark, f"{store}/{SINK_LOG}/{name}").splitlines()
        kept = [line for line in listed if json.loads(line)["path"].rsplit("/", 1)[1] not in gone]
        added = [json.dumps(e, separators=(",", ":")) for e in entries] if name == logs[-1] else []
        changes[name] = "\n".join([version, *kept, *added])
    replace_text(spark, f"{store}/{PENDING}", json.dumps(changes))
    finish_compaction(spark, store)
