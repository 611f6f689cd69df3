"""The byte-pair codec against the tokenizer library, and as an exact round trip."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekit.llm import bpe


def texts():
    """Invented texts, most of them random characters with many spaces and special tokens."""
    rng = random.Random(1)
    letters = [*map(chr, range(0x250)), *"Σς́　 🎉각ᄀ", *" " * 200, *"\n" * 40, *"etaoinshrdlu" * 20, *["<|endoftext|>"] * 5]
    fixed = [None, "", " \n\t ", "It's HE'S 12,345.67!", "x" * 20000, "word " * 30000, "ΣΑΣ İstanbul é", "<|startoftext|><|endoftext|>", "a\x1c!\t\n b "]
    return fixed + fixed[3:5] + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(400)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_texts_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    encoded = docs.select("doc_id", bpe.token_ids(F.col("text"), path).alias("tokens"))
    got = {r.doc_id: r for r in encoded.withColumn("decoded", bpe.token_text(F.col("tokens"), path)).collect()}
    library = Tokenizer.from_file(path)
    assert len(got) == len(rows)
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].tokens, "<u4").tolist() == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
        if name.startswith("byte"):
            assert got[i].decoded == (text or "")
    assert encoded.where("doc_id < 0").withColumn("t", bpe.token_text(F.col("tokens"), path)).collect() == []


def test_merges_follow_rank_then_place():
    ranks, merged = bpe.rank_lookups([(0, 1), (0, 0), (2, 2)], 5), [2, 3, 4]
    assert bpe.merge_symbols([0, 0, 0], ranks, merged) == [3, 0]
    assert bpe.merge_symbols([0, 1, 0, 1, 0], ranks, merged) == [4, 0]
    assert bpe.merge_symbols([1], ranks, merged) == [1] and bpe.merge_symbols([], ranks, merged) == []
