"""Distributed summary statistics and histograms, returned as data rather than charts."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.columns import as_column, exact_mean
from tablekit.session import work_dir

STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")
QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(df: DataFrame, cols: Sequence[str], probabilities: Sequence[float]) -> dict[str, list[float | None]]:
    """Quantiles of each column, interpolated linearly at position p(n - 1) of its sorted values.

    Values are counted first, so that copies travel as one row. The counts are then sorted across
    range partitions. The totals of the partitions tell in which of them a position lies, and only
    there is a running sum taken, so no task ever holds all the distinct values of a column. NULL
    and NaN are left out; a column without values has no quantiles (``None``).
    """
    spark = df.sparkSession
    values = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("value")) for i, c in enumerate(cols)])
    counted = df.select(F.inline(values)).where("value IS NOT NULL AND NOT isnan(value)").groupBy("column", "value").agg(F.count("*").alias("n"))
    path = work_dir(spark, "value-counts")
    ranges = counted.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "column", "value")
    ranges.withColumn("part", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)

    parts: dict[int, list] = {i: [] for i in range(len(cols))}
    for column, part, n in stored.groupBy("column", "part").agg(F.sum("n")).orderBy("column", "part").collect():
        parts[column].append((part, n))
    targets = []
    for column, sizes in parts.items():
        total = sum(n for _, n in sizes)
        places = [p * (total - 1) for p in probabilities] if total else []
        for place in sorted({f(at) for at in places for f in (floor, ceil)}):
            before = 0
            for part, n in sizes:
                if place < before + n:
                    targets.append((column, part, place, place - before))
                    break
                before += n
    running = F.sum("n").over(Window.partitionBy("column", "part").orderBy("value"))
    wanted = spark.createDataFrame(targets, "column int, part int, place long, inside long")
    ends = stored.join(wanted.select("column", "part").distinct(), ["column", "part"], "left_semi").withColumn("end", running)
    found = ends.join(wanted, ["column", "part"]).where("inside < end AND inside >= end - n").select("column", "place", "value").collect()
    at = {(column, place): value for column, place, value in found}

    def quantile(column: int, p: float) -> float | None:
        total = sum(n for _, n in parts[column])
        if not total:
            return None
        place = p * (total - 1)
        low, high = at[column, floor(place)], at[column, ceil(place)]
        return low if low == high else (ceil(place) - place) * low + (place - floor(place)) * high

    return {c: [quantile(i, p) for p in probabilities] for i, c in enumerate(cols)}


def describe_numeric(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One row per statistic (count, mean, std, min, 25%, 50%, 75%, max), one double column
    per input column.

    The mean is an exact decimal sum divided by the count, so it does not depend on how
    the rows are partitioned. The standard deviation is the sample one (NULL below two
    values). Quartiles interpolate
    linearly at position p(n - 1) of the sorted values, as pandas does. They come from
    :func:`exact_quantiles`, which runs at once, or with ``exact=False`` from
    ``percentile_approx`` in the same pass as the rest. NULL and NaN are ignored.
    """
    quartiles = exact_quantiles(df, cols, QUARTILES) if exact else {}
    aggs = []
    for c in cols:
        v = F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))
        q = F.array(*[F.lit(x).cast("double") for x in quartiles[c]]) if exact else F.percentile_approx(v, list(QUARTILES), accuracy)
        aggs.append(
            F.struct(
                F.count(v).cast("double").alias("count"),
                exact_mean(v, "decimal(38,12)").alias("mean"),
                F.stddev_samp(v).alias("std"),
                F.min(v).alias("min"),
                q.alias("q"),
                F.max(v).alias("max"),
            ).alias(c)
        )
    wide = df.agg(*aggs)
    rows = []
    for i, stat in enumerate(STATISTICS):
        fields = []
        for c in cols:
            if stat in ("25%", "50%", "75%"):
                value = F.get(F.col(f"{c}.q"), ("25%", "50%", "75%").index(stat))
            else:
                value = F.col(f"{c}.{stat}")
            fields.append(value.cast("double").alias(c))
        rows.append(F.struct(F.lit(i).alias("i"), F.lit(stat).alias("statistic"), *fields))
    return (
        wide.select(F.explode(F.array(*rows)).alias("r"))
        .select("r.statistic", *[F.col(f"r.{c}").alias(c) for c in cols])
    )


def equal_width_histogram(df: DataFrame, col: str, bins: int = 8) -> DataFrame:
    """Equal-width histogram as rows (bin, lower, upper, count), empty bins included.

    Bins are closed below and open above except the last, which holds the maximum. A
    constant column is widened by 0.5 on each side. NULL and NaN are left out, and an
    input without values gives no rows. The minimum and maximum are scalar subqueries, so
    the only shuffle is the per-bin count.
    """
    spark = df.sparkSession
    v = F.when(~F.isnan(F.col(col)), F.col(col).cast("double"))
    values = df.select(v.alias("x")).where(F.col("x").isNotNull())
    lo_raw = values.select(F.min("x")).scalar()
    hi_raw = values.select(F.max("x")).scalar()
    lo = F.when(lo_raw == hi_raw, lo_raw - 0.5).otherwise(lo_raw)
    hi = F.when(lo_raw == hi_raw, hi_raw + 0.5).otherwise(hi_raw)
    width = (hi - lo) / F.lit(bins)
    counts = (
        values.select(F.least(F.floor((F.col("x") - lo) / width), F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count("*").alias("count"))
    )
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin")).where(lo_raw.isNotNull())
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * width).alias("lower"),
            (lo + F.col("bin") * width + width).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def fixed_bin_histogram(df: DataFrame, col: str, start: float, stop: float, bins: int, count_name: str = "count") -> DataFrame:
    """Histogram over fixed edges: bin b covers [start + b*w, start + (b+1)*w) with
    w = (stop - start) / bins, the last bin also holding ``stop``. Values outside
    [start, stop], NULL and NaN belong to no bin. Empty bins are kept with count 0."""
    spark = df.sparkSession
    width = (stop - start) / bins
    x = F.when(~F.isnan(as_column(col)), as_column(col).cast("double"))
    counts = (
        df.select(x.alias("x"))
        .where((F.col("x") >= start) & (F.col("x") <= stop))
        .select(F.least(F.floor((F.col("x") - F.lit(start)) / F.lit(width)), F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy("bin")
        .agg(F.count("*").alias(count_name))
    )
    return (
        spark.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(start) + F.col("bin") * F.lit(width)).alias("lower"),
            (F.lit(start) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
            F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
        )
    )


def approx_quantiles(df: DataFrame, col, probabilities: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles as rows (p, value); rank error at most about 1/accuracy."""
    c = as_column(col)
    v = F.when(~F.isnan(c), c.cast("double"))
    probs = list(probabilities)
    return df.agg(F.percentile_approx(v, probs, accuracy).alias("v")).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.value").cast("double").alias("value"))
