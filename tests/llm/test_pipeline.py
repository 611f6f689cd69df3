"""Each stage of the corpus pipeline on small rows with NULLs, repeated rows and ids, and extra columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, boilerplate string, first int, size int"


def page(rng, n=80):
    return " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(n))


@pytest.fixture(scope="module")
def pages(spark):
    rng = np.random.default_rng(1)
    texts = [page(rng) for _ in range(12)]
    # Made up: two texts share id 1, two rows have no id, one row comes twice, one text has two ids.
    ids = [1, 1, None, None, *range(4, 12)]
    rows = [(i, t) for i, t in zip(ids, texts, strict=True)] + [(4, texts[4]), (20, texts[5]), (None, texts[6])]
    rows += [(30, None), (31, ""), (None, None), (32, "too short")]
    data = [(i, t, "en", None if k % 3 == 0 else "web", len(t or ""), "b", 1, 2) for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA), texts


def pairs(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_every_good_page_is_kept(spark, pages):
    df, _ = pages
    kept = corpus_pipeline.good_documents(spark, df, "")
    assert kept.columns == df.columns
    assert pairs(kept) == pairs(df.where(F.length("text") > 100))


def test_one_page_of_each_group_is_kept(spark, pages):
    df, texts = pages
    kept = corpus_pipeline.distinct_documents(spark, df, "")
    assert kept.columns == df.columns
    found = pairs(kept.where(F.length("text") > 100))
    ids = [1, 1, None, None, *range(4, 12)]
    assert found == sorted(zip(ids, texts, strict=True), key=str)
    assert pairs(kept.where(F.coalesce(F.length("text"), F.lit(0)) < 100)) == [(30, None), (32, "too short")]


def test_personal_data_is_replaced_in_every_row(spark, pages):
    df, _ = pages
    told = df.withColumn("text", F.concat("text", F.lit(" mail a.b@example.org")))  # made up
    clean = corpus_pipeline.redacted_documents(spark, told, "")
    assert clean.columns == df.columns
    assert pairs(clean) == pairs(df.withColumn("text", F.concat("text", F.lit(" mail [EMAIL]"))))


def test_mix_repeats_whole_pages(spark, pages):
    df, _ = pages
    mixed = corpus_pipeline.mixed_documents(spark, df, "")
    assert mixed.columns == df.columns
    assert set(pairs(mixed)) <= set(pairs(df)) and mixed.count() > 8


def test_whole_run(spark, pages, scratch):
    df, _ = pages
    for name, docs in (("some", df), ("none", df.where("false"))):
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        packed = corpus_pipeline.run(spark, f"{scratch}/{name}")
        assert (packed.count() > 0) == (name == "some")
