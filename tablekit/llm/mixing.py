"""Mixing of corpus sources to target weights by subset-sum budget fitting.

Each source's target is met by whole copies of the source and a choice of single documents
for the rest. The choice is made on the source's length histogram: most of the budget is
shared over the lengths in proportion, and a bounded knapsack fits what remains to the
word. The documents of each length are then picked in a seeded random order.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.text import word_count
from tablekit.operators.ranking import dense_row_id
from tablekit.session import checkpoint_root

#: The knapsack fits the last so many words of a budget.
KNAPSACK_WORDS = 1 << 16


def share_targets(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> dict[str | None, float]:
    """Split the sum of all sizes over the sources by weight.

    Sources take the weights in turn, in code-point order with NULL last. No target exceeds
    ``max_repeats`` times its source; what is cut off is shared by the others' weights.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(names, cycle(weights), strict=False))
    targets, open_names, left = {}, set(names), float(sum(sizes.values()))
    while open_names:
        per_weight = left / sum(weight[s] for s in open_names)
        full = {s for s in open_names if weight[s] * per_weight > max_repeats * sizes[s]}
        if not full:
            return targets | {s: weight[s] * per_weight for s in open_names}
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_names -= full
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget``."""
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts], dtype=np.int64)
    left = budget - int((taken * lengths).sum())
    for i in np.argsort(-lengths):
        if left <= KNAPSACK_WORDS:
            break
        more = min(int(counts[i] - taken[i]), (left - KNAPSACK_WORDS) // int(lengths[i])) if lengths[i] else 0
        taken[i] += more
        left -= more * int(lengths[i])
    # Bit k of ``sums`` is set when some choice has k words; each step adds a number of
    # documents of one length, in powers of two up to those left.
    room = (1 << (2 * left + 1)) - 1
    sums, steps = 1, []
    for i in np.argsort(lengths):
        free, lot, size = int(counts[i] - taken[i]), 1, int(lengths[i])
        while free > 0 and 0 < size * lot <= 2 * left and not sums >> left & 1:
            lot = min(lot, free)
            steps.append((i, lot, sums))
            sums = (sums | sums << size * lot) & room
            free, lot = free - lot, lot * 2
    below = (sums & ((1 << (left + 1)) - 1)).bit_length() - 1
    above = sums >> left
    above = left + (above & -above).bit_length() - 1 if above else below
    words = above if above - left < left - below else below
    for i, lot, before in reversed(steps):
        if not before >> words & 1:
            taken[i] += lot
            words -= lot * int(lengths[i])
    return taken


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """(id column, ``size``, ``source_size``, ``target``, ``taken``) for every document.

    ``size`` is the text's number of words and ``taken`` the words the mix takes from it, a
    multiple of ``size`` up to ``max_repeats``. The words taken from a source come as near
    to its target as whole documents allow.

    The driver gets one row per source. A task gets the length histogram of a source, never
    its documents, and a length that very many documents share is ranked over several tasks.
    Reruns choose the same documents, whatever the partitioning; the seed and the id decide.
    NULL texts have no words; NULL is a source of its own. NULL ids take part, and a row that
    repeats in full is a document each time. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    source = F.col(f"`{source_col}`").cast("string")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), source.alias("source"), word_count(F.col(f"`{text_col}`")).alias("size")).checkpoint()
    lengths = rows.groupBy("source", "size").agg(F.count("*").alias("docs"))
    sizes = {r[0]: r[1] for r in lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("docs"))).collect()}
    targets = share_targets(sizes, weights, max_repeats)
    plan = spark.createDataFrame([(s, sizes[s], float(t)) for s, t in targets.items()], "source string, source_size long, target double")

    def choose(histogram: pd.DataFrame) -> pd.DataFrame:
        total, target = int(histogram["source_size"].iloc[0]), float(histogram["target"].iloc[0])
        whole = min(int(target // total), max_repeats) if total else 0
        rest = round(target) - whole * total if whole < max_repeats else 0
        histogram = histogram.sort_values("size", ignore_index=True)
        more = fit_budget(histogram["size"].to_numpy(), histogram["docs"].to_numpy(), max(rest, 0))
        return histogram.assign(copies=whole, more=more).drop(columns="docs")

    fitted = lengths.withColumnRenamed("source", "s").join(plan, F.col("s").eqNullSafe(F.col("source"))).select("source", "size", "docs", "source_size", "target")
    quotas = fitted.groupBy("source").applyInPandas(choose, "source string, size long, source_size long, target double, copies long, more long")
    order = [F.col("source"), F.col("size"), F.xxhash64(F.lit(seed), F.col("id")), F.col("id")]
    placed = dense_row_id(rows, order, name="place").checkpoint()
    firsts = placed.groupBy("source", "size").agg(F.min("place").alias("first"))
    key = F.struct(F.coalesce("source", F.lit("")).alias("source"), F.col("source").isNull().alias("none"), "size")
    quotas = quotas.withColumn("key", key).drop("source", "size").join(firsts.select(key.alias("key"), "first"), "key")
    copies = F.col("copies") + (F.col("place") - F.col("first") < F.col("more")).cast("long")
    return (
        placed.withColumn("key", key)
        .join(quotas, "key")
        .select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * copies).alias("taken"))
    )
