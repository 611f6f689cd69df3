"""Pairs of items that occur together in a group: co-stars in a film, products in an order.

A group of n distinct items holds n(n-1)/2 pairs, so a few very large groups can dominate
the work. Pairs are generated by a self-join of distinct (group, item) rows instead of
building each group's pair list inside one row, and groups larger than
``max_group_items`` are salted: their items are hashed into buckets, and every pair of
buckets is joined by a different task, each pair of items meeting in exactly one of them.

The few most frequent pairs don't need all pairs: two items share no more groups than the
rarer of them has, which rules out most items before any pair is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.ranking import top_k

GROUP = "__group"


def group_members(df: DataFrame, group_cols: Sequence[str], item_col: str) -> DataFrame:
    """Distinct (group, item) rows with a non-NULL item; the group is a struct of
    ``group_cols`` in which NULL is an ordinary value."""
    return (
        df.where(F.col(item_col).isNotNull())
        .select(F.struct(*group_cols).alias(GROUP), F.col(item_col).alias("item"))
        .distinct()
    )


def group_pairs(
    members: DataFrame,
    left: str = "item_a",
    right: str = "item_b",
    max_group_items: int = 2048,
) -> DataFrame:
    """Every unordered pair of different items within each group, as (group, left, right)
    with left < right in code-point order.

    ``members`` comes from :func:`group_members`. Small groups pair up through an ordinary
    equi-join on the group; a group with more than ``max_group_items`` items is split into
    ``ceil(n / max_group_items)`` salt buckets per side, so no task handles more than about
    ``max_group_items`` squared candidate pairs.
    """
    sizes = members.groupBy(GROUP).agg(F.count("*").alias("n"))
    fan = sizes.where(F.col("n") > max_group_items).select(
        GROUP, F.ceil(F.col("n") / F.lit(max_group_items)).cast("int").alias("fan")
    )
    salted = (
        members.join(fan, GROUP, "left")
        .withColumn("fan", F.coalesce(F.col("fan"), F.lit(1)))
        .withColumn("salt", F.pmod(F.xxhash64("item"), F.col("fan")).cast("int"))
    )
    partner = F.explode(F.sequence(F.lit(0), F.col("fan") - 1))
    lhs = salted.select(GROUP, F.col("item").alias(left), F.col("salt").alias("ls"), partner.alias("rs"))
    rhs = salted.select(GROUP, F.col("item").alias(right), F.col("salt").alias("rs"), partner.alias("ls"))
    return lhs.join(rhs, [GROUP, "ls", "rs"]).where(F.col(left) < F.col(right)).select(GROUP, left, right)


def pair_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    left: str = "item_a",
    right: str = "item_b",
    count_name: str = "groups",
    max_group_items: int = 2048,
) -> DataFrame:
    """For every pair of items, the number of groups holding both (one row per pair)."""
    pairs = group_pairs(group_members(df, group_cols, item_col), left, right, max_group_items)
    return pairs.groupBy(left, right).agg(F.count("*").alias(count_name))


def likely_members(members: DataFrame, k: int, leaders: int = 100, max_group_items: int = 2048) -> DataFrame:
    """The rows of ``members`` whose items can belong to one of the ``k`` most frequent pairs.

    The pairs among the ``leaders`` items with most groups are counted first. The ``k``-th best
    of these counts is a lower bound for the whole table, and an item in fewer groups than
    that cannot be part of a better or equal pair. Without ``k`` such pairs all items stay.
    """
    groups = members.groupBy("item").agg(F.count("*").alias("n"))
    leading = top_k(groups, [F.col("n").desc(), F.col("item")], leaders).select("item")
    first = group_pairs(members.join(leading, "item", "left_semi"), max_group_items=max_group_items)
    best = top_k(first.groupBy("item_a", "item_b").agg(F.count("*").alias("shared")), [F.col("shared").desc()], k)
    bound = best.agg(F.when(F.count("*") == k, F.min("shared")).otherwise(1).alias("bound")).scalar()
    return members.join(groups.where(F.col("n") >= bound).select("item"), "item", "left_semi")


def top_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    k: int,
    left: str = "item_a",
    right: str = "item_b",
    count_name: str = "groups",
    max_group_items: int = 2048,
) -> DataFrame:
    """The ``k`` pairs of items that share most groups; ties by ``left`` then ``right``. The same
    rows as the best of :func:`pair_counts`, from far fewer pairs where some items are frequent."""
    members = likely_members(group_members(df, group_cols, item_col), k, max_group_items=max_group_items)
    counts = group_pairs(members, left, right, max_group_items).groupBy(left, right).agg(F.count("*").alias(count_name))
    return top_k(counts, [F.col(count_name).desc(), F.col(left).asc(), F.col(right).asc()], k)
