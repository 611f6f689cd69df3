"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

1. Each text gets a 64-bit fingerprint from the hashes of its word shingles; equal
   fingerprints are collapsed to one node.
2. Fingerprints that differ in at most ``max_bits`` bits agree on at least one of
   ``max_bits + 1`` blocks of bits, so each is sent to the group of each of its blocks, and
   linked ones meet in a task. A group over ``group_limit`` is dealt over cells so that any
   two of its members still meet in one of them.
3. Inside a task, each group is sorted by Gray rank, which puts alike bit patterns side by
   side, and a tree is laid over it. An upper node holds the bits that all fingerprints
   below it share; a child holds only what it adds. A search sums the differences on its way
   down and leaves a whole branch once they exceed ``max_bits``.
4. Each task reports a spanning forest of its links, not all pairs, and star contraction
   joins the forests to components.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablekit.llm.components import linked_components
from tablekit.llm.text import slices
from tablekit.session import checkpoint_root

SEED = 42
FAN = 16
#: Fingerprints indexed at a time in a task, and search states held at a time.
BLOCK_ROWS = 500_000
FRONTIER = 2_000_000
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's shingles of ``shingle`` words, as an unsigned 64-bit number.

    A-Z are lower-cased and words are parted by ASCII white space. A text with fewer words
    is one shingle; a text without words (or NULL) has fingerprint 0.
    """
    import xxhash

    counts, total, tail = np.zeros(64, dtype=np.int64), 0, []
    for part in slices(text or ""):
        words = tail + part.encode().lower().split()
        tail = words[-(shingle - 1) :] if shingle > 1 else []
        grams = zip(*(words[i:] for i in range(shingle)), strict=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(SEED)), dtype=">u8")
        for i in range(0, len(hashes), HASHES_AT_ONCE):
            bits = np.unpackbits(hashes[i : i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1)
            counts += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED) if tail else 0
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id column, ``code``): one fingerprint per row, as a signed 64-bit number."""
    source = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").alias("__text"))
    schema = StructType([source.schema[0], StructField("code", LongType())])

    def fn(batches):
        import pyarrow as pa

        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], names=schema.names)

    return source.mapInArrow(fn, schema)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3, group_limit: int = 500_000
) -> DataFrame:
    """(id column, ``fingerprint``, ``component_id``) for every document.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links, the document's own included.
    ``fingerprint`` is written as 16 hexadecimal digits. Ids are integers; rows with a NULL
    id keep their fingerprint and take the component of the others that share it, if any.
    NULL and empty texts have fingerprint zero and link like any other. Repeated rows are
    returned as often as they come; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle).select(F.col(f"`{id_col}`").alias("id"), "code").checkpoint()
    nodes = marked.groupBy("code").agg(F.min("id").alias("node"))
    links = fingerprint_links(nodes.where("node IS NOT NULL"), max_bits, group_limit)
    joined = nodes.join(linked_components(links), "node", "left")
    labels = joined.select("code", F.coalesce("component", "node").alias("component"))
    return marked.join(labels, "code").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def fingerprint_links(nodes: DataFrame, max_bits: int = 3, group_limit: int = 500_000) -> DataFrame:
    """(a, b): links that join all ``nodes`` (node, code) within ``max_bits`` bits of each other
    into the same components, at most one per node and group."""
    blocks = max_bits + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [F.shiftrightunsigned("code", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(edges, edges[1:], strict=False)]
    routed = nodes.select("node", "code", F.posexplode(F.array(*parts)).alias("block", "value"))
    cells = F.ceil(F.count("*") / F.lit(group_limit)).cast("int").alias("cells")
    large = routed.groupBy("block", "value").agg(cells).where("cells > 1")
    part = F.pmod(F.xxhash64("code"), F.col("cells")).cast("int")
    dealt = (
        routed.join(large, ["block", "value"], "left")
        .fillna({"cells": 1})
        .withColumn("own", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        .select("node", "code", F.xxhash64("block", "value", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
    )
    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_linker(max_bits), schema)


def _linker(max_bits: int):
    def fn(batches):
        import pyarrow as pa

        def found(held: list[np.ndarray]):
            node, code, bucket = (np.concatenate(x) for x in zip(*held, strict=True))
            a, b = spanning_links(node, code.view(np.uint64), bucket, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        held, rows = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows += batch.num_rows
            if rows >= BLOCK_ROWS:
                last = held[-1][2]
                whole = int(np.argmax(last == last[-1]))
                if whole:  # the last bucket may go on in the next batch
                    yield found([*held[:-1], [c[:whole] for c in held[-1]]])
                    held = [[c[whole:] for c in held[-1]]]
                    rows = len(held[0][0])
        if held:
            yield found(held)

    return fn


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Trees over fingerprints sorted by bucket and Gray rank, one for each bucket.

    ``levels`` run from the roots down to the fingerprints. Each holds, per node, the bits
    that all below it share beyond what the parent shares (``mask``), their values, and the
    ranges of its children and of its fingerprints.
    """

    def __init__(self, codes: np.ndarray, buckets: np.ndarray):
        n = len(codes)
        opens = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
        sizes = np.diff(np.r_[opens, n])
        place = np.arange(n) - np.repeat(opens, sizes)
        first, ones, zeros = np.arange(n), codes, ~codes
        up = [(first, ones, zeros, None)]
        width = 1
        while len(first) > len(opens):
            width *= FAN
            starts = np.flatnonzero(place[first] % width == 0)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            up.append((first[starts], ones, zeros, np.r_[starts, len(first)]))
            first = first[starts]
        self.root = np.repeat(np.arange(len(opens)), sizes)
        self.levels = []
        above = np.zeros(len(opens), dtype=np.uint64)
        for first, ones, zeros, children in reversed(up):
            shared = ones | zeros
            self.levels.append((shared & ~above, ones, first, np.r_[first[1:], n], children))
            above = np.repeat(shared, np.diff(children)) if children is not None else None

    def search(self, codes: np.ndarray, queries: np.ndarray, group: np.ndarray, max_bits: int):
        """Pairs (query, later fingerprint) within ``max_bits``, leaving out branches that already
        belong to the query's group as a whole."""
        node, query = self.root[queries], queries
        differ = np.zeros(len(queries), dtype=np.uint8)
        for mask, value, first, end, children in self.levels:
            differ = differ + np.bitwise_count((codes[query] ^ value[node]) & mask[node])
            low, high = np.minimum.reduceat(group, first), np.maximum.reduceat(group, first)
            mine = group[query]
            keep = (differ <= max_bits) & (end[node] > query + 1) & ~((low[node] == mine) & (high[node] == mine))
            node, query, differ = node[keep], query[keep], differ[keep]
            if children is None:
                return query, node
            below = children[node + 1] - children[node]
            offsets = np.arange(below.sum()) - np.repeat(np.cumsum(below) - below, below)
            node = np.repeat(children[node], below) + offsets
            query, differ = np.repeat(query, below), np.repeat(differ, below)
        raise AssertionError("a tree ends in its fingerprints")


def spanning_links(node: np.ndarray, code: np.ndarray, bucket: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from nodes to the least node of their component within this set of buckets."""
    order = np.lexsort((gray_rank(code), bucket))
    node, code, bucket = node[order], code[order], bucket[order]
    tree, n = GrayTree(code, bucket), len(code)
    group = np.arange(n)
    start, step = 0, 4096
    while start < n:
        query, other = tree.search(code, np.arange(start, min(n, start + step)), group, max_bits)
        start += step
        # The next share of queries is as large as what was found leaves room for.
        step = int(min(max(step * min(4.0, FRONTIER / FAN / (len(query) + 1)), 64), 1 << 17))
        _unite(group, query, other)
    least = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(least, group, node)
    least = least[group]
    linked = least != node
    return node[linked], least[linked]


def _unite(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair, in place; a group is named by its first member."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := group[group], group):
            group[:] = up
