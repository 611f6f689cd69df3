"""People records from a JSON export: derived ages, dense ids and town summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.text import folded_text
from tablekit.operators.ranking import dense_row_id
from tablekit.operators.udfs import udf_scalar
from tablekit.session import path_exists
from tablekit.sources.files import overwrite_partitions, scan_json, scan_partitioned

PEOPLE_SCHEMA = "name string, age bigint, city string, over_30 boolean"
SENDS_SCHEMA = "person_id bigint, sent_at timestamp_ntz, name string, age bigint, city string, bucket int"
HISTORY_SCHEMA = "person_id bigint, name string, age bigint, city string, valid_from timestamp_ntz, valid_to timestamp_ntz, bucket int"
HISTORY_COLUMNS = ["person_id", "name", "age", "city", "valid_from", "valid_to"]


def read_people_export(spark: SparkSession, path: str, multiline: bool | None = None) -> DataFrame:
    """Person records from JSON: one object per line, or one array of objects per file; by
    default each file's layout is detected. Fields missing from a record are NULL."""
    return scan_json(spark, path, multiline=multiline, schema=PEOPLE_SCHEMA).select("name", "age", "city", "over_30")


def enrich_people(people: DataFrame, as_of: int = 2025, retire_at: int = 67) -> DataFrame:
    """(id, name, age, birth_year, years_to_retirement, city) for every record.

    Negative years to retirement are kept. ``id`` numbers rows densely from 0 by name,
    then age and city (NULL first); it does not depend on how the input is partitioned.
    """
    derived = people.select(
        "name",
        "age",
        (F.lit(as_of) - F.col("age")).cast("long").alias("birth_year"),
        (F.lit(retire_at) - F.col("age")).cast("long").alias("years_to_retirement"),
        "city",
    )
    order = [F.col("name").asc_nulls_first(), F.col("age").asc_nulls_first(), F.col("city").asc_nulls_first()]
    return dense_row_id(derived, order, "id").select("id", "name", "age", "birth_year", "years_to_retirement", "city")


def people_city_summary(people: DataFrame) -> DataFrame:
    """(city, people, names, avg_age, over_30) per home town, NULL town included."""
    return people.groupBy("city").agg(
        F.count("*").alias("people"),
        F.count_distinct("name").alias("names"),
        (F.sum("age").cast("double") / F.count("age")).alias("avg_age"),
        F.count_if(F.coalesce(F.col("over_30"), F.lit(False))).alias("over_30"),
    )


def people_flag_mismatch(people: DataFrame) -> DataFrame:
    """(name, age, over_30) for records whose flag disagrees with age above 30."""
    return people.where(
        F.col("age").isNotNull() & F.col("over_30").isNotNull() & (F.col("over_30") != (F.col("age") > 30))
    ).select("name", "age", "over_30")


def people_history(sends: DataFrame) -> DataFrame:
    """(person_id, name, age, city, valid_from, valid_to): one row per version of a person.

    Consecutive sends with the same values are one version, which holds until the next one
    starts; the latest has no end. Of sends of one person at the same time, the greatest by
    name, age and city counts. The order of the input does not matter.
    """
    values = F.struct("name", "age", "city")
    single = sends.groupBy("person_id", "sent_at").agg(F.max(values).alias("held"))
    in_time = Window.partitionBy("person_id").orderBy("sent_at")
    starts = single.withColumn("before", F.lag("held").over(in_time)).where(~F.col("held").eqNullSafe(F.col("before")))
    return starts.withColumn("valid_to", F.lead("sent_at").over(in_time)).select(
        "person_id", "held.name", "held.age", "held.city", F.col("sent_at").alias("valid_from"), "valid_to"
    )


def complete_people(people: DataFrame, sends: DataFrame, oldest: int = 119) -> DataFrame:
    """(person_id, name, age, city): people with their id, and gaps filled from what was sent.

    A record belongs to the one person whose sends bear its name, whatever the case and white
    space; where several persons or none do, the id is NULL and nothing is filled. An age below 0
    or above ``oldest`` is missing. A missing age or city becomes the latest one sent for that
    person (the greatest, if sends tie). Values that are there never change.
    """
    fold = udf_scalar(folded_text, "string")

    def valid_age(age: Column) -> Column:
        return F.when(age.between(0, oldest), age)

    names = sends.where("name IS NOT NULL").select("person_id", "name").distinct().withColumn("folded", fold("name"))
    owners = names.groupBy("folded").agg(F.min("person_id").alias("person_id"), F.max("person_id").alias("other")).where("person_id = other")

    def latest(value: Column) -> Column:
        return F.max(F.when(value.isNotNull(), F.struct("sent_at", value.alias("value"))))["value"]

    last = sends.groupBy("person_id").agg(latest(valid_age(F.col("age"))).alias("last_age"), latest(F.col("city")).alias("last_city"))
    known = owners.select("folded", "person_id").join(last, "person_id")
    return people.withColumn("folded", fold("name")).join(known, "folded", "left").select(
        "person_id", "name", F.coalesce(valid_age(F.col("age")), "last_age").alias("age"), F.coalesce("city", "last_city").alias("city")
    )


def merge_sends(spark: SparkSession, new: DataFrame, store: str, buckets: int = 16) -> None:
    """Merge newly arrived sends into the history kept in the folder ``store``.

    The store holds every distinct send (``sends``), the history made from them (``history``)
    and each person's latest version (``latest``), all split into ``buckets`` by person; keep
    that number for the life of a store. Only buckets that receive sends are rewritten. A send
    may be late, since the history of its bucket is made anew from all its sends. Merging
    a batch again adds nothing, and repairs the history if the first attempt was stopped.
    """
    arrived = new.select("person_id", "sent_at", "name", "age", "city", F.pmod(F.xxhash64("person_id"), F.lit(buckets)).cast("int").alias("bucket")).distinct()
    touched = [r[0] for r in arrived.select("bucket").distinct().collect()]
    if not touched:
        return
    if path_exists(spark, f"{store}/sends"):
        known = scan_partitioned(spark, f"{store}/sends", SENDS_SCHEMA).where(F.col("bucket").isin(touched))
        # Rows are compared by a struct of their values, in which NULLs are equal.
        row = F.struct(*arrived.columns)
        fresh = arrived.withColumn("row", row).join(known.select(row.alias("row")), "row", "left_anti").drop("row")
    else:
        fresh = arrived
    fresh.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(f"{store}/sends")
    sends = scan_partitioned(spark, f"{store}/sends", SENDS_SCHEMA).where(F.col("bucket").isin(touched))
    history = people_history(sends).withColumn("bucket", F.pmod(F.xxhash64("person_id"), F.lit(buckets)).cast("int"))
    overwrite_partitions(history, f"{store}/history", ["bucket"])
    written = scan_partitioned(spark, f"{store}/history", HISTORY_SCHEMA).where(F.col("bucket").isin(touched))
    overwrite_partitions(written.where("valid_to IS NULL"), f"{store}/latest", ["bucket"])


def read_history(spark: SparkSession, store: str, latest: bool = False) -> DataFrame:
    """The whole history of a store, or each person's latest version only. A store into which
    nothing was merged has no rows."""
    path = f"{store}/{'latest' if latest else 'history'}"
    found = scan_partitioned(spark, path, HISTORY_SCHEMA) if path_exists(spark, path) else spark.createDataFrame([], HISTORY_SCHEMA)
    return found.select(*HISTORY_COLUMNS)
