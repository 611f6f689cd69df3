"""Text exports (CSV, TSV, JSON) and directory-partitioned Parquet stores."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Writers keep leading and trailing spaces, which are part of the exported values.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Quotes are doubled inside quoted fields, so backslashes and line breaks are ordinary text.
EXACT_TEXT = {"multiLine": "true", "escape": '"', "lineSep": "\n"}
# What Spark puts in place of a missing field while it reads; the default, an empty text, would
# turn every empty text into NULL. A field that holds this one character and no other is NULL too.
MISSING = "\u0000"


def scan_csv(spark: SparkSession, path: str, header: bool = True, infer: bool = True, **options) -> DataFrame:
    """CSV with a header and inferred types; an empty field is NULL. ``path`` may be a
    folder or a glob, in which case every file's own header line is skipped."""
    return spark.read.options(**options).csv(path, header=header, inferSchema=infer)


def scan_csv_typed(spark: SparkSession, path: str, schema: StructType | str, header: bool = True, **options) -> DataFrame:
    """CSV read with a declared schema applied by position; fields that do not parse
    become NULL (permissive mode) and no inference pass runs."""
    return spark.read.options(mode="PERMISSIVE", **options).schema(schema).csv(path, header=header)


def scan_tsv(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    schema: StructType | str | None = None,
    quote: str | None = None,
) -> DataFrame:
    """Headerless tab-separated export with columns named by position.

    With ``schema`` the types are declared; otherwise every column is read as text, which
    leaves typing to the caller. ``quote=""`` turns quote handling off for exports whose
    fields contain stray double quotes.
    """
    reader = spark.read.option("sep", "\t").option("header", "false").option("mode", "PERMISSIVE")
    if quote is not None:
        reader = reader.option("quote", quote if quote else "\u0000")
    if schema is None:
        schema = ", ".join(f"`{n}` string" for n in names)
    df = reader.schema(schema).csv(path)
    return df.toDF(*names)


def scan_tsv_header(spark: SparkSession, path: str, infer: bool = True, exact: bool = False) -> DataFrame:
    """Tab-separated export whose first line names the columns.

    ``exact`` reads files written by :func:`write_tsv_exact`, whose quoted fields may hold tabs,
    quotes, backslashes and line breaks. Such a file is read by one task, since a line break no
    longer tells where a row ends; a large export should come in several files.
    """
    return spark.read.options(**({**EXACT_TEXT, "nullValue": MISSING} if exact else {})).csv(path, sep="\t", header=True, inferSchema=infer)


def write_tsv_exact(df: DataFrame, path: str) -> None:
    """Tab-separated text with a header line from which every value can be read back as it was: an
    empty text is a pair of quotes and a NULL is nothing."""
    df.write.options(**KEEP_SPACES, **EXACT_TEXT).csv(path, sep="\t", header=True)


def scan_json(spark: SparkSession, path: str, multiline: bool | None = False, schema: StructType | str | None = None) -> DataFrame:
    """JSON records: one object per line (``multiline=False``), one array of objects (or
    one object) per file (``multiline=True``), or, with ``multiline=None``, each file in
    the layout its first character other than white space shows."""
    if multiline is None:
        arrays, lines = _json_layouts(spark, path)
        parts = [scan_json(spark, files, layout, schema) for files, layout in ((arrays, True), (lines, False)) if files]
        if not parts:
            return scan_json(spark, path, False, schema)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part, allowMissingColumns=True)
        return out
    reader = spark.read.option("multiLine", "true" if multiline else "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _json_layouts(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Split the files that Spark reads under ``path`` into array-layout and line-layout files.

    Tasks look at the files, however deep their folders: the first line that is not blank
    decides, and a file without one counts as lines. Only names reach the driver.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.substring(F.regexp_replace("value", "^[\\s\ufeff]+", ""), 1, 1).alias("first"),
    )
    firsts = lines.where("first != ''").groupBy("file").agg(F.min_by("first", F.struct("block", "line")).alias("first")).collect()
    return [r.file for r in firsts if r.first == "["], [r.file for r in firsts if r.first != "["]


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write text exports, keeping surrounding spaces; NULL becomes an empty field. By
    default the target must not exist yet."""
    writer = df.write.mode(mode).options(**KEEP_SPACES).option("header", "true" if header else "false").option("sep", sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def pieces_for(rows: int) -> int:
    """Into how many pieces :func:`balanced` should deal each folder of a table with so many rows. Small tables
    need one; no table needs more than 8, as a task reads no more than one split of a file."""
    return min(8, 1 + rows // 5_000_000)


def balanced(df: DataFrame, by: Sequence[str], pieces: int = 1) -> DataFrame:
    """Rows dealt by ``by``, so that each folder of a table split by these columns gets a few well-sized files.

    What one task reads for one folder stays together. Where the input is already in the order of the
    folders, that is all the task reads, and the task that writes it has to sort it in memory. With
    ``pieces`` the rows of a folder are dealt in so many pieces, which are put together again only up to the usual size.
    """
    if pieces == 1:
        return df.hint("rebalance", *by)
    hashed = [F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind]
    # Enough partitions that few pieces share one; small ones are merged.
    return df.withColumn("__piece", F.pmod(F.xxhash64(*hashed), F.lit(pieces))).hint("rebalance", 200, *by, "__piece").drop("__piece")


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str] = ("year", "month"), mode: str = "overwrite", sort: Sequence[str] = (), pieces: int = 1, **options
) -> None:
    """Parquet split into folders by ``by`` (year then month by default).

    Overwrite replaces everything under ``path``. Rows are rebalanced on the partition
    columns first so each folder gets a few well-sized files instead of one small file per
    task; NULL partition values go to Hive's default folder and read back as NULL.

    With ``sort`` the rows of each file are ordered by these columns. A filter on the first of
    them then skips the row groups and pages whose value range it misses. ``pieces`` is that of
    :func:`balanced`. ``options`` go to the Parquet writer.
    """
    rows = _ordered(balanced(df, by, pieces), by, sort)
    # A session set to dynamic overwrite would leave stale folders behind.
    rows.write.mode(mode).options(**options).option("partitionOverwriteMode", "static").partitionBy(*by).parquet(path)


def _ordered(df: DataFrame, by: Sequence[str], sort: Sequence[str]) -> DataFrame:
    return df.sortWithinPartitions(*by, *sort) if sort else df


def overwrite_partitions(
    df: DataFrame, path: str, by: Sequence[str] = ("year", "month"), sort: Sequence[str] = (), pieces: int = 1
) -> None:
    """Rewrite only the partitions present in ``df``; every other folder is left as it is. Rows
    are ordered by ``sort`` and dealt in ``pieces`` as in :func:`write_partitioned`."""
    (
        _ordered(balanced(df, by, pieces), by, sort)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def write_bucketed(df: DataFrame, table: str, path: str, by: Sequence[str], buckets: int) -> None:
    """Store a new catalog table under ``path``, dealt by a hash of ``by`` into as many files as
    ``buckets``. Tables with equal keys and numbers of buckets join without a shuffle."""
    dealt = df.repartition(buckets, *by)
    dealt.write.option("path", path).bucketBy(buckets, by[0], *by[1:]).sortBy(by[0], *by[1:]).saveAsTable(table)


def scan_partitioned(spark: SparkSession, path: str, schema: StructType | str | None = None, **keys) -> DataFrame:
    """Read a partitioned store from its root, keeping the partition columns, and keep only
    the partitions matching ``keys`` (for example ``year=2019``). The filter becomes a
    partition filter, so other folders are never listed into the scan."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    for k, v in keys.items():
        df = df.where(F.col(k) == F.lit(v))
    return df


# Value shapes used to name a column's type.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def infer_csv_types(spark: SparkSession, path: str, columns: int | None = None) -> DataFrame:
    """(position, column, type) for each column of CSV files read together with a header.

    Every field is read as text, and one aggregate pass over all values names each column.
    Header lines repeated inside the files are data rows but have no say in the types: ``int`` when every non-empty value is a whole number
    within 32 bits, ``bigint`` within 64 bits, ``double`` when every one is a decimal
    number, otherwise ``string`` (also for a column without values).
    """
    text = spark.read.csv(path, header=True, inferSchema=False)
    names = text.columns[:columns] if columns else text.columns
    repeated_header = reduce(Column.__and__, [F.col(f"`{name}`").eqNullSafe(name) for name in names])
    checks = []
    for i, name in enumerate(names):
        v = F.col(f"`{name}`")
        whole = v.rlike(WHOLE_NUMBER)
        checks += [
            F.count(v).alias(f"n{i}"),
            F.bool_and(F.when(v.isNotNull(), whole & v.try_cast("int").isNotNull())).alias(f"i{i}"),
            F.bool_and(F.when(v.isNotNull(), whole & v.try_cast("long").isNotNull())).alias(f"l{i}"),
            F.bool_and(F.when(v.isNotNull(), v.rlike(DECIMAL_NUMBER))).alias(f"d{i}"),
        ]
    flags = text.where(~repeated_header).agg(*checks)
    per_column = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name).alias("column"),
            F.when(F.col(f"n{i}") == 0, "string")
            .when(F.col(f"i{i}"), "int")
            .when(F.col(f"l{i}"), "bigint")
            .when(F.col(f"d{i}"), "double")
            .otherwise("string")
            .alias("type"),
        )
        for i, name in enumerate(names)
    ]
    return flags.select(F.explode(F.array(*per_column)).alias("c")).select("c.position", "c.column", "c.type")
