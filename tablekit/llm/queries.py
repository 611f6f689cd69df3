"""The corpus operators applied to stored tables, as functions of (spark, tables folder).

Each reads ``documents``, ``embeddings`` or ``labels`` as Parquet tables of the folder, runs one
operator over the whole table and returns one row per result, with digests in place of
texts and token ids.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.bpe import token_ids, token_text
from tablekit.llm.chat import format_conversations, read_turns, reply_chains, unescape
from tablekit.llm.filters import audit_filters, failing_ids
from tablekit.llm.licences import scan_licences
from tablekit.llm.mixing import mix_sources
from tablekit.llm.packing import pack_documents
from tablekit.llm.pii import BASE_PATTERNS, find_spans, span_model
from tablekit.llm.quality import apply_quality_rules
from tablekit.llm.sharding import shard_documents
from tablekit.llm.simhash import near_duplicates
from tablekit.llm.topk import top_inner_products
from tablekit.llm.toxicity import score_toxicity
from tablekit.llm.whitening import fit_whitening, identity_error, whiten

SHINGLE_WORDS, MAX_BITS = 3, 3
TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document linked to it."""
    return near_duplicates(_documents(spark, tables), shingle=SHINGLE_WORDS, max_bits=MAX_BITS)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    packed = pack_documents(_documents(spark, tables), tokenizer_path(), length=2048, end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's place in 40 shards of near-equal bytes that keep equal texts together."""
    placed = shard_documents(_documents(spark, tables), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document; every fifth, by checksum of its id, is kept from the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    scored = score_toxicity(_documents(spark, tables), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return apply_quality_rules(_documents(spark, tables)).drop("boilerplate")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector, over components in 64ths."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * 64).cast("double")))
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", scaled.alias("embedding"))
    best = top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    return best.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mix_sources(_documents(spark, tables), weights=(5, 2, 1), max_repeats=3)


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licence text that each document is, and the licence notices among its lines."""
    return scan_licences(_documents(spark, tables))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: verified spans by kind, and all spans."""
    docs = _documents(spark, tables)
    found = find_spans(docs.select("doc_id", "text"), span_model(spark), name="spans")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_PATTERNS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_PATTERNS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    encoded = _documents(spark, tables).select("doc_id", token_ids(F.col("text"), tokenizer_path()).alias("ids"))
    decoded = encoded.withColumn("decoded", token_text(F.col("ids"), tokenizer_path()))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five quality filters remove from each source, in every order in which they can run."""
    docs, labels = _documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet")
    marked = labels.select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return audit_filters(docs, failing_ids(docs), marked)


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector on the 32 strongest components of all vectors, each with variance one.

    Components are taken in 64ths, above a constant that leaves no number negative. Vectors with
    numbers of 1e17 or more are left out like those with numbers that are not finite.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.when(F.abs(c) < 1e17, F.floor(c * 64) + 1_000_000))
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", whole.alias("vector"))
    fit = fit_whitening(vectors, 32)
    white = whiten(vectors, fit)
    if fit is None:
        return white.withColumns({"n": F.lit(0).cast("long"), "explained": F.lit(0.0), "identity_error": F.lit(0.0)})
    explained = F.get(F.lit(fit.explained.tolist()).cast("array<double>"), F.col("component") - 1)
    error = F.lit(identity_error(vectors, fit))
    return white.withColumns({"n": F.lit(fit.rows).cast("long"), "explained": explained, "identity_error": error})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and digest what is read back from the result.

    Turns are ordered by ``turn``; rows that share one, by role and text.
    """
    chains = reply_chains(turns, F.col("conv_id"), [F.col("turn"), F.col("role"), F.col("text")])
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(chains).select("tree", "formatted", "loss").mapInArrow(_read_back, schema)


def _read_back(batches):
    import pyarrow as pa

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    for batch in batches:
        rows = []
        for tree, formatted, loss in zip(*batch.columns, strict=True):
            text = formatted.as_py()
            turns = read_turns(text)
            said = "".join(unescape(text[span["start"] : span["end"]]) for span in loss.as_py())
            whole = "".join(f"{role}\n{words}\n" for role, words in turns)
            digests = [hashlib.sha256(t.encode()).hexdigest() for t in (whole, said)]
            rows.append((tree.as_py(), len(turns), digests[0], len(said), digests[1], len(text)))
        yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema=pa.schema(
            [(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names]))
