"""How the filters of a corpus interact: what each removes, by the order in which they run.

Every filter stores the ids of the documents that fail it as a table of its own. What remains
after any set of filters, and what another one then removes, follows from joins of these tables:
left-semi joins find the failing documents and left-anti joins strike those already gone. Texts
are read once, however many orders are compared.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tablekit.llm.text import slices
from tablekit.session import work_dir

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"#$%&*|"
MEASURES = ["words", "distinct_words", "capitals", "marks", "chars"]

#: Conditions under which a document fails, over its measures and ``repeated``: its text equals
#: that of a smaller id.
RULES = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 2 * chars",
    "D": "marks > 0",
    "E": "repeated",
}


def measure_text(text: str) -> tuple[int, ...]:
    """The ``MEASURES`` of a text. Words are runs of characters other than ASCII white space."""
    words = capitals = marks = 0
    distinct: set[bytes] = set()
    for part in map(str.encode, slices(text)):
        found = part.split()
        words += len(found)
        distinct.update(found)
        capitals += len(part) - len(part.translate(None, CAPITALS))
        marks += len(part) - len(part.translate(None, MARKS))
    return words, len(distinct), capitals, marks, len(text)


def _measure(batches) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        texts = [t.as_py() or "" for t in batch.column(1)]
        measures = zip(*map(measure_text, texts), strict=True) if texts else [()] * len(MEASURES)
        columns = [pa.array(m, pa.int64()) for m in measures]
        digests = pa.array([blake2b(t.encode(), digest_size=16).digest() for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns, digests], names=["id", *MEASURES, "digest"])


def failing_ids(docs: DataFrame, rules: dict[str, str] = RULES, id_col: str = "doc_id", text_col: str = "text") -> dict[str, DataFrame]:
    """A stored table of ids (column ``id``) for each rule: the documents that fail it.

    ``rules`` are SQL conditions over ``MEASURES`` and ``repeated``. A NULL text counts as empty.
    Rows without an id are left out. An id whose rows differ fails a rule if one of them does; it is
    repeated if no text has it as smallest id.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id IS NOT NULL")
    counts = [StructField(name, LongType()) for name in MEASURES]
    schema = StructType([StructField("id", texts.schema["id"].dataType), *counts, StructField("digest", BinaryType())])
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "failing-ids")
    texts.mapInArrow(_measure, schema).write.parquet(f"{folder}/measures")
    measured = spark.read.schema(schema).parquet(f"{folder}/measures")
    # One row per text, so that the join meets no id twice, however often a text repeats.
    firsts = measured.groupBy("digest").agg(F.min("id").alias("first")).select("first", F.lit(True).alias("known"))
    judged = measured.join(firsts.distinct(), measured["id"] == firsts["first"], "left").withColumn("repeated", F.col("known").isNull())
    failed = F.filter(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in rules.items()]), lambda name: name.isNotNull())
    judged.select("id", F.explode(failed).alias("rule")).write.partitionBy("rule").parquet(f"{folder}/failing")
    stored = spark.read.schema(StructType([schema["id"]]).add("rule", "string")).parquet(f"{folder}/failing")
    return {name: stored.where(F.col("rule") == name).select("id") for name in rules}


def filter_orders(names: list[str]) -> list[dict]:
    """Each step of each order of the filters; ``before`` has a bit for every filter already applied."""
    bit = {name: 1 << k for k, name in enumerate(names)}
    return [
        {"filter_order": "".join(order), "step": k + 1, "number": names.index(name), "bit": bit[name], "before": sum(bit[n] for n in order[:k])}
        for order in permutations(names)
        for k, name in enumerate(order)
    ]


def audit_filters(
    docs: DataFrame, failing: dict[str, DataFrame], marked: DataFrame, id_col: str = "doc_id", part_col: str = "source"
) -> DataFrame:
    """What each filter removes in every order of the filters, for every value of ``part_col``.

    ``failing`` holds a table of ids (column ``id``) per filter, ``marked`` the boolean columns
    ``good`` and ``toxic`` of some ids. Returns one row per ``part``, ``filter_order`` and ``step``
    (from 1), with numbers of documents: ``kept`` after the step; ``removed`` by it, among them
    ``good_lost`` and ``toxic_lost``; ``redundant``, which fail the step's filter but were removed
    earlier; ``unique_fails``, which fail no other filter; and ``shapley``, what the filter removes
    summed over all orders.

    A NULL part becomes an empty string. Rows without an id are left out; rows that share one
    count as one document, of the smallest part. An empty table gives an empty result. The
    number of rows grows with the factorial of the number of filters.
    """
    names = list(failing)
    part = F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit(""))
    ids = docs.select(F.col(f"`{id_col}`").alias("id"), part.alias("part")).where("id IS NOT NULL")
    marks = marked.groupBy("id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    known = ids.groupBy("id").agg(F.min("part").alias("part")).join(marks, "id", "left")

    # Documents that fail something: once as survivors (number -1), and once for each filter that they fail.
    suspects = known.join(reduce(DataFrame.union, failing.values()), "id", "left_semi")
    rows = reduce(
        DataFrame.union,
        [suspects.withColumn("number", F.lit(-1))]
        + [suspects.join(failing[name], "id", "left_semi").withColumn("number", F.lit(k)) for k, name in enumerate(names)],
    ).withColumn("before", F.lit(0))
    # Each filter in turn is applied to a second copy of every row that is not its own, so that in
    # the end a row is left for every set of filters which its document passes.
    for k, name in enumerate(names):
        gone = failing[name].select(F.col("id").alias("gone"))
        copies = F.when(F.col("number") == k, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
        rows = rows.withColumn("applied", F.explode(copies)).join(gone, F.col("applied") & (F.col("id") == F.col("gone")), "left_anti")
        rows = rows.withColumn("before", F.col("before") + F.col("applied").cast("int") * (1 << k)).drop("applied")

    counts = [F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")]
    totals = known.groupBy("part").agg(*counts).select("part", F.lit(-2).alias("number"), F.lit(0).alias("before"), "n", "good", "toxic")
    found = rows.groupBy("part", "number", "before").agg(*counts).union(totals)
    entry = F.struct(F.struct("number", "before"), F.struct("n", "good", "toxic"))
    by_part = found.groupBy("part").agg(F.map_from_entries(F.collect_list(entry)).alias("found"))

    def count(number: Column, before: Column, what: str = "n") -> Column:
        at = F.struct(number.cast("int").alias("number"), before.cast("int").alias("before"))
        return F.coalesce(F.try_element_at("found", at)[what], F.lit(0)).cast("long")

    orders = F.from_json(F.lit(json.dumps(filter_orders(names))), "array<struct<filter_order:string,step:int,number:int,bit:int,before:int>>")
    steps = by_part.select("part", "found", F.inline(orders))
    number, before, none = F.col("number"), F.col("before"), F.lit(0)
    clean = count(F.lit(-2), none) - count(F.lit(-1), none)
    return steps.select(
        "part",
        "filter_order",
        "step",
        (clean + count(F.lit(-1), before + F.col("bit"))).alias("kept"),
        count(number, before).alias("removed"),
        (count(number, none) - count(number, before)).alias("redundant"),
        count(number, F.lit((1 << len(names)) - 1) - F.col("bit")).alias("unique_fails"),
        count(number, before, "good").alias("good_lost"),
        count(number, before, "toxic").alias("toxic_lost"),
        "number",
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "number"))).drop("number")
