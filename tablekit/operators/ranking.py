"""Per-group ranking, top-k and dense row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablekit.session import checkpoint_root


def window_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows from 1 within each group of ``keys`` in ``order``; ties get distinct numbers."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1, name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group.

    Filtering directly on the row number lets Spark insert a partial per-group limit
    before the shuffle, so a large group is cut down map-side instead of being sent whole.
    """
    ranked = window_row_number(df, keys, order, name)
    return ranked.where(F.col(name) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a top-k, never as a full sort."""
    return df.orderBy(*order).limit(k)


def dense_row_id(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "id",
    partitions: int | None = None,
    chunk_rows: int = 1_000_000,
) -> DataFrame:
    """Number rows densely from 0 in ``order`` without funnelling them through one task.

    Every step is deterministic, so a lost executor only means recomputing tasks:

    1. exact copies of a row are collapsed into one row with its number of copies (an
       aggregate combined map-side), and very large copy counts are cut into chunks of
       ``chunk_rows``;
    2. the collapsed rows are range-partitioned and sorted on ``order``, then a hash of
       the whole row and the chunk number, so a sort key shared by many rows still
       spreads over several tasks (rows tied on ``order`` are interchangeable);
    3. the sorted partitions are written to the reliable checkpoint folder, and each
       partition's total row count gives its starting offset (one number per partition);
    4. a running sum of copy counts inside each partition (over Arrow batches) gives each
       collapsed row its first id, and the copies are expanded again.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = df.columns
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    copies = F.col("__copies")
    counted = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count("*").alias("__copies"))
    chunked = (
        counted.withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((copies - 1) / chunk_rows).cast("long"))))
        .withColumn("__size", F.least(F.lit(chunk_rows).cast("long"), copies - F.col("__chunk") * chunk_rows))
        .withColumn("__tag", F.xxhash64(*[F.col(f"`{c}`") for c in cols]))
        .drop("__copies")
    )
    keys = [*order, F.col("__tag"), F.col("__chunk")]
    fixed = chunked.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    totals = {
        r["p"]: r["n"]
        for r in fixed.groupBy(F.spark_partition_id().alias("p")).agg(F.sum("__size").alias("n")).collect()
    }
    offsets, running = [], 0
    for p in range(fixed.rdd.getNumPartitions()):
        offsets.append(running)
        running += totals.get(p, 0)
    with_pid = fixed.withColumn("__pid", F.spark_partition_id())
    schema = StructType(list(with_pid.schema.fields) + [StructField("__start", LongType(), False)])
    starts = with_pid.mapInArrow(_running_starts(offsets), schema)
    position = F.explode(F.sequence(F.lit(0).cast("long"), F.col("__size") - 1))
    expanded = starts.select("__start", position.alias("__k"), *[F.col(f"`{c}`") for c in cols])
    return expanded.select((F.col("__start") + F.col("__k")).alias(name), *[F.col(f"`{c}`") for c in cols])


def _running_starts(offsets: list[int]):
    """Per partition: each row's first id is the partition offset plus the copies of the
    rows before it in the partition."""

    def fn(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        running = None
        for batch in batches:
            if batch.num_rows == 0:
                yield batch.append_column("__start", pa.array([], pa.int64()))
                continue
            if running is None:
                running = offsets[batch.column("__pid")[0].as_py()]
            sizes = batch.column("__size")
            ends = pc.add(pc.cumulative_sum(sizes), running)
            yield batch.append_column("__start", pc.subtract(ends, sizes))
            running = ends[-1].as_py()

    return fn


def cheap_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Unique, increasing but not dense ids; numbering jumps between partitions."""
    return df.withColumn(name, F.monotonically_increasing_id())
