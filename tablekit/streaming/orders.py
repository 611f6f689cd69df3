"""Streaming order-line jobs: export files land in a folder and are processed one micro-batch
at a time, in arrival order.

Every job keeps its progress in a checkpoint folder on shared storage; file sinks commit
through Spark's sink log and ``foreachBatch`` sinks overwrite one folder per batch id, so
a job stopped at any moment and started again neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablekit.operators.columns import line_value
from tablekit.plans import orders
from tablekit.session import path_exists
from tablekit.streaming.compaction import finish_compaction

PARTITIONS = ("year", "month")


def read_line_stream(spark: SparkSession, landing: str, fmt: str = "parquet", files_per_trigger: int = 1) -> DataFrame:
    """Raw order lines (the six export fields plus ``received_at`` and ``file_name``) from
    files arriving under ``landing`` (a folder or glob), ``files_per_trigger`` files per
    micro-batch, oldest first. The schema is declared, so no file is read to infer it. A file
    counts however old it is beside the newest one."""
    return (
        spark.readStream.format(fmt)
        .schema(orders.RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "36500d")
        .load(landing)
    )


def _finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def clean_lines_to_store(lines: DataFrame, store: str, checkpoint: str, available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Clean each arriving line and append it to a Parquet store split by year and month.

    ``tablekit.streaming.compaction`` merges the small files this leaves, between two runs."""
    finish_compaction(lines.sparkSession, store)
    writer = (
        orders.clean_order_lines(lines)
        .writeStream.format("parquet")
        .option("path", store)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*PARTITIONS)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _finish(writer.start(), wait)


def read_clean_store(spark: SparkSession, store: str) -> DataFrame:
    """Rows committed to a streamed store; files of unfinished batches are never listed."""
    finish_compaction(spark, store)
    return spark.read.schema(orders.CLEAN_SCHEMA_DDL).parquet(store).select(*orders.CLEAN_COLUMNS)


# Folder name Spark gives a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
DEDUP_STORE_SCHEMA = orders.RAW_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ") + ", batch_id bigint"


def dedup_lines_to_store(lines: DataFrame, store: str, checkpoint: str, available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Keep each distinct raw line once, however far apart its repeats arrive.

    Per micro-batch: copies inside the batch are collapsed first (an aggregate combined
    map-side, so a line repeated millions of times costs one row after the map stage),
    then lines already stored by earlier batches are removed with an anti join. Repeats
    share their export file name, so only the stored folders of the batch's file names are
    listed and read, however long the stream has run. New lines are written under their file name and batch id with a dynamic
    partition overwrite: a batch replayed after a restart replaces exactly its own output.
    Read the result with :func:`read_dedup_store`.
    """
    spark = lines.sparkSession
    fields = list(orders.RAW_SCHEMA.fieldNames())

    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        distinct = batch.distinct().withColumn("__line", F.struct(*fields))
        # The export files of this batch: a short list, bounded by the files per trigger.
        names = [r[0] for r in distinct.select("file_name").distinct().collect()]
        folders = [f"{store}/file_name={escape(n) if n is not None else NULL_PARTITION}" for n in names]
        folders = [f for f in folders if path_exists(spark, f)]
        if folders:
            seen = (
                spark.read.option("basePath", store)
                .schema(DEDUP_STORE_SCHEMA)
                .parquet(*folders)
                .where(F.col("batch_id") < batch_id)
                .select(F.struct(*fields).alias("__line"))
            )
            distinct = distinct.join(seen, "__line", "left_anti")
        (
            distinct.drop("__line")
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name", "batch_id")
            .parquet(store)
        )

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _finish(writer.start(), wait)


def read_dedup_store(spark: SparkSession, store: str) -> DataFrame:
    """The distinct raw lines kept so far, cleaned as clean order lines."""
    return orders.clean_order_lines(spark.read.schema(DEDUP_STORE_SCHEMA).parquet(store))


def late_lines_to_store(lines: DataFrame, store: str, checkpoint: str, delay_days: float = 7.0, available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Write each clean line that reached the exports more than ``delay_days`` after it was
    ordered, with its delay in days, as soon as its file is processed."""
    clean = orders.clean_order_lines(lines, keep=("received_at", "file_name"))
    delay = F.timestamp_diff("MICROSECOND", F.col("order_ts").cast("timestamp_ntz"), F.col("received_at")) / 86_400_000_000
    flagged = (
        clean.where(F.col("order_ts").isNotNull())
        .withColumn("delay_days", delay.cast("double"))
        .where(F.col("delay_days") > delay_days)
        .select("order_id", "product", "order_ts", "received_at", "file_name", "delay_days")
    )
    writer = flagged.writeStream.format("parquet").option("path", store).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _finish(writer.start(), wait)


def read_stream_output(spark: SparkSession, store: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(store)


LATE_LINES_SCHEMA = (
    "order_id string, product string, order_ts timestamp, received_at timestamp_ntz, file_name string, delay_days double"
)


def product_totals_to_store(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True, wait: bool = True) -> StreamingQuery:
    """Running (lines, units, revenue) per product over every clean line, kept in the
    streaming state store. Each batch's changed totals are written to ``out`` under
    their batch id; the current totals are the latest row of each product."""
    clean = orders.clean_order_lines(lines)
    totals = clean.groupBy("product").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(line_value()).alias("revenue"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # a replayed batch replaces only the folder it wrote itself
        batch.withColumn("revenue", F.col("revenue").cast("double")).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _finish(writer.start(), wait)


def read_product_totals(spark: SparkSession, out: str) -> DataFrame:
    """Current totals: per product, the row written by the latest batch that changed it."""
    versions = spark.read.schema("product string, lines bigint, units bigint, revenue double, batch_id bigint").parquet(out)
    latest = F.max_by(F.struct("lines", "units", "revenue"), F.col("batch_id"))
    return versions.groupBy("product").agg(latest.alias("t")).select("product", "t.lines", "t.units", "t.revenue")


BATCH_LEAF_SCHEMA = "window_start timestamp, window_end timestamp, lines bigint, revenue decimal(38,6), file_name string, latest bigint"
BATCH_OUTPUT_SCHEMA = BATCH_LEAF_SCHEMA + ", batch_id bigint"


def watermarks(latest: dict[str, int]) -> dict[str, int | None]:
    """Per export file, the latest order time among the files named before it."""
    running, before = None, {}
    for name in sorted(latest):
        before[name] = running
        running = latest[name] if running is None else max(running, latest[name])
    return before


def hourly_revenue_to_store(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    delay: str = "24 hours",
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Hourly (lines, revenue) windows by order time, with an event-time watermark.

    Files count in the order of ``file_name``, whatever number of them a trigger takes and
    however many parts an export is stored in: the watermark of a file is the latest order
    time of all files named before it minus ``delay``, and its lines ordered before that
    are never counted. Each batch writes its partial windows and the latest order time of each
    export file so far, one small row per file, under its batch id; the next batch reads only
    these rows. A batch replayed after a restart sees what it saw the first time and
    overwrites its own folder. If the previous batch's folder is gone, the job fails.
    """
    spark = lines.sparkSession
    clean = orders.clean_order_lines(lines, keep=("file_name",)).where(F.col("order_ts").isNotNull())
    clean = clean.select(F.coalesce("file_name", F.lit("")).alias("file_name"), "order_ts", "quantity", "price")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest: dict[str, int] = {}
        if batch_id > 0:
            previous = f"{out}/batch_id={batch_id - 1}"
            if not path_exists(spark, previous):
                raise RuntimeError(f"{previous} is missing, so the watermark is not known")
            marks = spark.read.schema(BATCH_LEAF_SCHEMA).parquet(previous).where(F.col("latest").isNotNull())
            latest = {r.file_name: r.latest for r in marks.select("file_name", "latest").collect()}
        batch.persist()
        for r in batch.groupBy("file_name").agg(F.max(F.unix_micros("order_ts")).alias("latest")).collect():
            latest[r.file_name] = max(r.latest, latest.get(r.file_name, r.latest))
        # One row per export file.
        limits = spark.createDataFrame(list(watermarks(latest).items()), "file_name string, before bigint")
        on_time = F.col("before").isNull() | (F.col("order_ts") >= F.timestamp_micros("before") - F.expr(f"INTERVAL {delay}"))
        windows = (
            batch.join(limits, "file_name")
            .where(on_time)
            .groupBy(F.window("order_ts", "1 hour").alias("w"))
            .agg(F.count("*").alias("lines"), F.sum(line_value()).cast("decimal(38,6)").alias("revenue"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines", "revenue")
        )
        marks = spark.createDataFrame(list(latest.items()), "file_name string, latest bigint")
        windows.unionByName(marks, allowMissingColumns=True).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        batch.unpersist()

    writer = clean.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _finish(writer.start(), wait)


def read_hourly_revenue(spark: SparkSession, out: str) -> DataFrame:
    """Final windows: per-batch partial windows added up."""
    parts = spark.read.schema(BATCH_OUTPUT_SCHEMA).parquet(out).where(F.col("window_start").isNotNull())
    return parts.groupBy("window_start", "window_end").agg(
        F.sum("lines").cast("long").alias("lines"), F.sum("revenue").cast("double").alias("revenue")
    )
