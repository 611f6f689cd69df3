"""Sharding of a corpus into files of near-equal size that never part equal texts.

Texts are dealt by hash into a fixed number of cells, the atomic groups. Their sizes, in
cell order, are all the driver sees. It finds the smallest shard capacity by binary search,
checking each guess greedily, and cuts the row of cells into contiguous shards under it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.ranking import dense_row_id
from tablekit.session import checkpoint_root

OVERHEAD_BYTES = 16


def contiguous_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """First group of each shard but the first, so that the largest shard is as small as it can be.

    Of the cuts that keep every shard within that smallest capacity, those nearest to an
    even split are taken.
    """
    ends = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    total, last = int(ends[-1]), len(sizes)

    def reach(start: int, capacity: int) -> int:
        """The last boundary that a shard from ``start`` can reach."""
        return int(np.searchsorted(ends, ends[start] + capacity, side="right")) - 1

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at == last

    low, high = max(int(max(sizes, default=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    earliest, at = [], last
    for _ in range(shards - 1):
        at = int(np.searchsorted(ends, ends[at] - low, side="left"))
        earliest.append(at)
    cuts, at = [], 0
    for k, least in enumerate(reversed(earliest), 1):
        even = total * k / shards
        near = int(np.searchsorted(ends, even))
        if near and even - ends[near - 1] < ends[min(near, last)] - even:
            near -= 1
        at = min(max(near, least, at), reach(at, low))
        cuts.append(at)
    return np.array(cuts, dtype=np.int64)


def shard_documents(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text", cells: int = 1 << 16) -> DataFrame:
    """(id column, ``size``, ``text_crc32``, ``shard``, ``slot``) for every document.

    ``size`` is the text's UTF-8 length plus ``OVERHEAD_BYTES``, and shards are near equal in
    the sum of sizes. Equal texts share a shard, so a text with very many copies can fill a
    shard beyond the others. ``slot`` numbers the rows of a shard from 0 without gaps.

    The driver gets one row per cell, ``cells`` at most. Rows are numbered by a range sort on
    the id within the cell, so a large group of equal texts spreads over tasks. A NULL text
    counts as an empty one. NULL ids and repeated rows are numbered
    like others; other columns are not read. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        (F.octet_length(text) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(cells)).cast("int").alias("cell"),
    ).checkpoint()
    held = rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).orderBy("cell").collect()
    number, sizes, counts = (np.array([r[i] for r in held], dtype=np.int64) for i in range(3))
    cuts = contiguous_cuts(sizes, shards)
    # A shard begins at a cell; shards behind the last cell begin at the number of cells.
    first_cells = np.r_[number, cells][cuts]
    first_rows = np.r_[0, np.r_[0, np.cumsum(counts)][cuts]]
    shard = F.aggregate(F.lit(first_cells.tolist()), F.lit(0), lambda n, first: n + (first <= F.col("cell")).cast("int"))
    placed = dense_row_id(rows, [F.col("cell"), F.col("id")], name="place").withColumn("shard", shard)
    slot = F.col("place") - F.get(F.lit(first_rows.tolist()), F.col("shard"))
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", slot.cast("long").alias("slot"))
