"""Quality rules for web text, with line frequencies counted across the documents of a host.

Menus, notices and other boilerplate stand in many documents of a host. Each line is
normalised and hashed, the distinct documents that hold it are counted per host, and lines
over the limit are removed. A document that loses most of its words is rejected, as is one
that is very short or repeats itself.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.simhash import near_duplicates
from tablekit.session import checkpoint_root

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
BLANKS = " \t\n\v\f\r"
#: Lines under so many words may stand in many documents by chance.
SHORT_WORDS = 4
#: Words from which a line can show that a document is no copy, and marks kept of each line. One
#: changed word touches three windows, so that the line still shares a mark with the original.
OWN_WORDS = 8
MARKS = 4

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def line_key(line: str) -> str:
    """A line without regard to case, digits and white space."""
    return re.sub(r"\d+", "0", " ".join(line.lower().split()))


def line_hash(line: str) -> int:
    """Signed 64-bit hash of a line's key."""
    import xxhash

    return xxhash.xxh64_intdigest(line_key(line).encode()) - (1 << 63)


def line_marks(line: str) -> list[int]:
    """The least hashes of the 3-word windows of a line's key."""
    import xxhash

    words = line_key(line).encode().split(b" ")
    windows = set(zip(words, words[1:], words[2:], strict=False)) or {tuple(words)}
    return sorted(xxhash.xxh32_intdigest(b" ".join(w)) - (1 << 31) for w in windows)[:MARKS]


def measure(text: str) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated 3-word windows).

    Words are parted by ASCII white space. A line counts as repeated when it has a word and
    equals an earlier line.
    """
    words = text.encode().split()
    chars = len(b"".join(words).decode())
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        covered = 0  # words before this position are counted
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def apply_quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_documents: int = 20,
    min_short_documents: int = 100,
    min_left: float = 0.2,
) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``kept`` and ``boilerplate``.

    ``base_failed`` marks texts under ``MIN_WORDS`` words or with over ``MAX_REPEATED`` of
    their words in repeated 3-word windows. ``boilerplate`` lists the hashes of the
    document's lines that stand in at least ``min_documents`` documents of its host, or in
    ``min_short_documents`` for lines under ``SHORT_WORDS`` words. Neither limit depends on the
    size of the host. ``kept`` is false for failed texts and for those with under ``min_left``
    of their words outside such lines.

    Copies of a text, exact or near, count once, so that they don't make its own lines
    boilerplate (see ``near_copies``). NULL texts count as empty and fail. NULL is
    a host of its own. Each row is judged by its own text and host, whatever its id, so rows
    may share an id or have none. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{host_col}`").cast("string"), F.lit("\0")).alias("host"), F.col(f"`{text_col}`").alias("text")
    ).withColumn("whole", F.xxhash64("text"))
    id_type = source.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, host string, {MEASURES}, whole long, lines array<struct<hash: long, words: long, short: boolean, marks: array<int>>>"
    measured = source.mapInArrow(_measurer, schema).checkpoint()
    # A text counts once per host, however often it is repeated there.
    lines = measured.select("host", "whole", F.inline("lines")).select("host", "hash", "whole", "words", "short").distinct()
    limit = F.when(F.col("short"), min_short_documents).otherwise(min_documents)
    # Copies only lower a count, so they matter for lines that stand in enough texts.
    often = lines.groupBy("host", "hash", "short").count().where(F.col("count") >= limit).select("host", "hash")
    copies = near_copies(source, measured).checkpoint()
    frequent = (
        lines.join(often, ["host", "hash"])
        .join(copies, "whole", "left")
        .select("host", "hash", "short", F.coalesce("original", "whole"))
        .distinct()
        .groupBy("host", "hash", "short")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") >= limit)
        .select("host", "hash")
    )
    lost = lines.join(frequent, ["host", "hash"]).groupBy("host", "whole").agg(F.sum("words").alias("lost"), F.collect_set("hash").alias("boilerplate"))
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * n)
    left = n - F.coalesce("lost", F.lit(0))
    names = [part.split()[0] for part in MEASURES.split(", ")]
    return measured.drop("lines").join(lost, ["host", "whole"], "left").select(
        F.col("id").alias(id_col),
        *names,
        failed.alias("base_failed"),
        (~failed & (left >= min_left * n)).alias("kept"),
        F.coalesce("boilerplate", F.array().cast("array<bigint>")).alias("boilerplate"),
    )


def near_copies(source: DataFrame, measured: DataFrame) -> DataFrame:
    """(``whole``, ``original``) of each text that is a near copy of another, by hash of the text.

    Near-duplicates are compared with the one of least hash in their group. Pages that are mostly
    one menu are alike too, so a text with a line of at least ``OWN_WORDS`` words that has no
    mark in common with that other text is no copy.
    """
    found = near_duplicates(source.select("whole", "text"), "whole")
    alike = found.where("component_id <> whole").select("whole", F.col("component_id").alias("original")).distinct()
    # One row stands for all repeats of a text, found by its place, so that lines are read once.
    rows = measured.select("whole", "lines", F.monotonically_increasing_id().alias("row"))
    firsts = rows.groupBy("whole").agg(F.min("row").alias("row"))

    def lines_of(texts: DataFrame) -> DataFrame:
        return rows.select("row", "lines").join(firsts.join(texts, "whole"), "row")

    originals = alike.select(F.col("original").alias("whole")).distinct()
    known = lines_of(originals).select(F.col("whole").alias("original"), F.flatten("lines.marks").alias("known"))
    own = F.exists("lines", lambda line: (line["words"] >= OWN_WORDS) & ~F.arrays_overlap(line["marks"], F.col("known")))
    return lines_of(alike).join(known, "original").where(~own).select("whole", "original")


def _measurer(batches):
    import pyarrow as pa

    line = pa.struct([("hash", pa.int64()), ("words", pa.int64()), ("short", pa.bool_()), ("marks", pa.list_(pa.int32()))])
    for batch in batches:
        measures, lines = [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            measures.append(measure(text))
            held, lone = Counter(), {}
            for part in text.split("\n"):
                if words := len(part.encode().split()):
                    key = line_hash(part)
                    held[key] += words
                    if key not in lone:
                        lone[key] = {"short": len(part.split()) < SHORT_WORDS, "marks": line_marks(part)}
            lines.append([{"hash": h, "words": n, **lone[h]} for h, n in held.items()])
        columns = [pa.array(c, pa.int64()) for c in zip(*measures, strict=True)] or [pa.array([], pa.int64())] * 5
        names = ["id", "host", *(part.split()[0] for part in MEASURES.split(", ")), "whole", "lines"]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("host"), *columns, batch.column("whole"), pa.array(lines, pa.list_(line))], names=names
        )


def without_boilerplate(text: str | None, hashes: set[int]) -> str | None:
    """The text without the lines whose hash is among ``hashes``."""
    if not text or not hashes:
        return text
    return "\n".join(line for line in text.split("\n") if not line.strip(BLANKS) or line_hash(line) not in hashes)


def remove_boilerplate(docs: DataFrame, text_col: str = "text", hashes_col: str = "boilerplate") -> DataFrame:
    """Replace each text by itself without the lines whose hashes the row lists."""
    def clean(texts: pd.Series, hashes: pd.Series) -> pd.Series:
        return pd.Series([without_boilerplate(t, set(h) if h is not None else set()) for t, h in zip(texts, hashes, strict=True)], dtype=object)

    return docs.withColumn(text_col, F.pandas_udf(clean, "string")(F.col(f"`{text_col}`"), F.col(f"`{hashes_col}`")))
