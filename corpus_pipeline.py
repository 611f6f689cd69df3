"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns them in the columns
of ``documents``; the last returns the packed sequences. Stages are written as Parquet in
between, so that a lost executor never costs more than the stage at work.

Rows are told apart by their content, not by ``doc_id`` alone: a row without an id, or one that
shares its id with another text, is judged like any other. Empty tables pass through as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.mixing import mix_sources
from tablekit.llm.packing import pack_documents
from tablekit.llm.pii import find_spans, redacted, span_model
from tablekit.llm.quality import apply_quality_rules, remove_boilerplate
from tablekit.llm.queries import MAX_BITS, SHINGLE_WORDS, tokenizer_path
from tablekit.llm.simhash import near_duplicates
from tablekit.session import work_dir


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``__key``, equal for rows with the same id, text and source, from two independent hashes."""
    content = ["doc_id", "text", "source"]
    return docs.withColumn("__key", F.concat_ws(":", F.xxhash64(*content).cast("string"), F.hash(*content).cast("string")))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their boilerplate lines. A NULL text fails;
    repeated rows are all kept or all left out."""
    keyed = _keyed(docs)
    kept = apply_quality_rules(keyed, id_col="__key").where("kept").select("__key", F.col("boilerplate").alias("__lines")).dropDuplicates(["__key"])
    return _measured(remove_boilerplate(keyed.join(kept, "__key"), hashes_col="__lines")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id, one without an id
    only where the whole group has none. NULL and empty texts are near-duplicates of each other."""
    marked = docs.withColumn("__whole", F.xxhash64("text"))
    found = near_duplicates(marked, "__whole", shingle=SHINGLE_WORDS, max_bits=MAX_BITS).select("__whole", "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", F.lit(0)).alias("id"), "__whole")
    firsts = marked.groupBy("__whole").agg(F.min(order).alias("__first"))
    first = firsts.join(found, "__whole").groupBy("component_id").agg(F.min("__first").alias("__first")).select("__first")
    kept = marked.withColumn("__first", order).join(first, "__first", "left_semi").select(*docs.columns, "__whole")
    repeated = marked.groupBy("doc_id", "__whole").count().where("count > 1").limit(1).count()
    return (kept.dropDuplicates(["doc_id", "__whole"]) if repeated else kept).select(docs.columns)


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = find_spans(docs, span_model(spark), name="__spans")
    return _measured(found.withColumn("text", redacted(F.col("text"), F.col("__spans")))).select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; repeated rows equally often. Texts
    without words add nothing to a mix and go."""
    keyed = _keyed(docs)
    taken = mix_sources(keyed, id_col="__key").where("taken > 0").groupBy("__key").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("__copies"))
    repeated = keyed.join(taken, "__key").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    return repeated.select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each piece of a document, with its place in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("personal data", redacted_documents),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
