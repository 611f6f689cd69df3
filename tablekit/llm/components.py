"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import checkpoint_root


def linked_components(links: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 100) -> DataFrame:
    """(node, component): each linked node with the smallest node reachable from it.

    Each round hangs the larger neighbours of a node, then the smaller ones, on the least of
    them, until every component is a star around its smallest node. The number of links
    never grows, the minima combine before the shuffle, and a node with very many links is
    joined by an equality that adaptive execution splits. Links with a NULL end and links
    of a node to itself say nothing; without links the result is empty.
    """
    checkpoint_root(links.sparkSession)
    x, y = F.col(f"`{a}`"), F.col(f"`{b}`")
    stars = links.where(x != y).select(F.greatest(x, y).alias("high"), F.least(x, y).alias("low")).distinct().checkpoint()
    state = _state(stars)
    for _ in range(max_rounds):
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            stars.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = small.unionByName(least.withColumnRenamed("least", "low")).distinct().checkpoint()
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
    raise RuntimeError(f"components still changing after {max_rounds} rounds")


def _state(stars: DataFrame) -> tuple:
    """Equal for equal sets of links: their number and two sums over them."""
    mark = F.xxhash64("high", "low")
    return tuple(stars.agg(F.count("*"), F.sum(F.shiftright(mark, 20)), F.sum(mark.bitwiseAND(F.lit((1 << 20) - 1)))).first())
