"""Iterative graph algorithms over membership data (items that share a group are linked).

Co-stars are actors sharing a film. Connectivity and hop distances do not need the
co-star edge list: they run on the bipartite graph of items and groups, whose size is the
number of memberships rather than the sum of squared group sizes, and so does PageRank with
weighted edges. With edges of equal weight it also needs the pairs that share several films,
which are counted once with the salted pair generator.

Each round is a few joins and aggregations. The state carried between rounds is written
to the reliable checkpoint folder, so lineage stays short and a lost executor only costs
the current round.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.pairs import GROUP, group_members, group_pairs
from tablekit.session import checkpoint_root


def _members(df: DataFrame, group_cols: Sequence[str], item_col: str) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return group_members(df, group_cols, item_col).checkpoint(eager=True)


def connected_components(df: DataFrame, group_cols: Sequence[str], item_col: str, max_rounds: int = 1000) -> DataFrame:
    """(item, component): the smallest item in code-point order reachable through shared
    groups; an item in no shared group names its own component.

    Minimum labels alternate between items and groups: a group takes the smallest label
    of its items, an item the smallest label of its groups and then its label's label.
    The loop ends when no label changes. Both steps are aggregations that
    combine map-side, so a very large group is never gathered into one task.
    """
    members = _members(df, group_cols, item_col)
    labels = members.select("item").distinct().select("item", F.col("item").alias("label")).checkpoint(eager=True)
    for _ in range(max_rounds):
        group_label = members.join(labels, "item").groupBy(GROUP).agg(F.min("label").alias("glabel"))
        propagated = members.join(group_label, GROUP).groupBy("item").agg(F.min("glabel").alias("label"))
        # Pointer jumping: an item also takes its label's label, which stays inside the
        # component and halves the remaining distance, so long chains need about
        # log(diameter) rounds instead of one round per hop.
        hop = propagated.select(F.col("item").alias("label"), F.col("label").alias("label2"))
        updated = (
            propagated.join(hop, "label", "left")
            .select("item", F.least(F.col("label"), F.coalesce(F.col("label2"), F.col("label"))).alias("label"))
            .checkpoint(eager=True)
        )
        changed = updated.join(labels.withColumnRenamed("label", "old"), "item").where(F.col("label") < F.col("old")).limit(1).count()
        labels = updated
        if changed == 0:
            break
    else:
        raise RuntimeError(f"labels still changing after {max_rounds} rounds")
    return labels.select(F.col("item"), F.col("label").alias("component"))


def hop_distances(df: DataFrame, group_cols: Sequence[str], item_col: str, source: str, max_rounds: int = 10000) -> DataFrame:
    """(item, hops): breadth-first co-star distance from ``source`` to every reachable item.

    Each round expands the frontier to its groups not yet visited, then to their items
    not yet reached. Both are written to the checkpoint folder; the reached items and the
    visited groups are unions of those written pieces, so their lineage never grows
    deeper than one round. Unreachable items get no row; the source has hops 0.
    """
    spark = df.sparkSession
    members = _members(df, group_cols, item_col)
    start = members.where(F.col("item") == source).select("item").distinct().checkpoint(eager=True)
    reached = start.withColumn("hops", F.lit(0))
    frontier = start
    seen_groups = spark.createDataFrame([], members.select(GROUP).schema)
    for hop in range(1, max_rounds + 1):
        groups = (
            members.join(frontier, "item", "left_semi")
            .select(GROUP)
            .distinct()
            .join(seen_groups, GROUP, "left_anti")
            .checkpoint(eager=True)
        )
        nxt = (
            members.join(groups, GROUP, "left_semi")
            .select("item")
            .distinct()
            .join(reached.select("item"), "item", "left_anti")
            .checkpoint(eager=True)
        )
        if nxt.limit(1).count() == 0:
            break
        if hop == max_rounds:
            raise RuntimeError(f"frontier not exhausted after {max_rounds} rounds")
        reached = reached.unionByName(nxt.withColumn("hops", F.lit(hop)))
        seen_groups = seen_groups.unionByName(groups)
        frontier = nxt
    return reached.select("item", F.col("hops").cast("int").alias("hops"))


def pagerank(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_rounds: int = 200,
    max_group_items: int = 2048,
    max_degree_per_task: int = 100_000,
    weighted: bool = False,
) -> DataFrame:
    """(item, rank) on the undirected graph whose edges join items sharing a group.

    Solves r(v) = (1 - d)/N + d * (sum of r(u)*w(u,v)/W(u) over neighbours u + D/N) by power
    iteration until no rank changes by more than ``tolerance`` of its value, which bounds the error
    of each by ``d / (1 - d)`` times as much, however many items there are. D is the rank held
    by items without neighbours and W(u) the sum of u's edge weights. An edge weighs 1 or,
    if ``weighted``, as much as there are groups that its two items share.
    """
    members = _members(df, group_cols, item_col)
    # Numbers stand for the names until the end, so that a round moves and compares little.
    items = members.select("item").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint(eager=True)
    vertices, incoming, held = _shares(members, items, weighted, max_group_items, max_degree_per_task)
    try:
        return _iterate(items, vertices, incoming, damping, tolerance, max_rounds)
    finally:
        for links in held:
            links.unpersist()


def _shares(
    members: DataFrame, items: DataFrame, weighted: bool, max_group_items: int, max_degree_per_task: int
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame], list[DataFrame]]:
    """What each item receives in a round, without a list of all edges: what each of its groups sends
    in total, less its own part. Two items that share several groups would count once for each. That is their
    weight; for edges of weight 1 the surplus is taken off again, from a list of only those pairs.

    The memberships are kept once by item and once by group, so a round only shuffles ranks and
    partial sums. An item with more than ``max_degree_per_task`` links has them split over several
    partitions; its share is sent to each of them."""
    sizes = members.groupBy(GROUP).agg((F.count("*") - 1).alias("others")).where("others > 0")
    groups = sizes.withColumn("group", F.monotonically_increasing_id()).checkpoint(eager=True)
    linked = members.join(groups, GROUP).join(items, "item").select("id", "group", "others").checkpoint(eager=True)
    totals = linked.groupBy("id").agg(F.sum("others").alias("total"), F.count("*").alias("groups"))
    vertices = items.select("id").join(totals, "id", "left").fillna(0)
    links = F.col("groups")
    if not weighted:
        pairs = group_pairs(linked.select(F.col("group").alias(GROUP), F.col("id").alias("item")), "id", "other", max_group_items)
        again = pairs.groupBy("id", "other").agg((F.count("*") - 1).alias("surplus")).where("surplus > 0").checkpoint(eager=True)
        again = again.union(again.select("other", "id", "surplus"))
        surplus = again.groupBy("id").agg(F.sum("surplus").alias("surplus"), F.count("*").alias("partners"))
        vertices = vertices.join(surplus, "id", "left").fillna(0).withColumn("total", F.col("total") - F.col("surplus"))
        links = F.greatest("groups", "partners")
    fan = F.greatest(F.ceil(links / F.lit(max_degree_per_task)), F.lit(1)).cast("int")
    vertices = vertices.select("id", "total", "groups", fan.alias("fan")).checkpoint(eager=True)
    # At most one item for every max_degree_per_task links.
    wide = F.broadcast(vertices.where("fan > 1").select("id", "fan"))
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def by_source(edges: DataFrame, target: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(target), F.coalesce(F.col("fan"), F.lit(1))).cast("int")
        dealt = edges.join(wide, "id", "left").withColumn("salt", salt).drop("fan").repartition(parts, "id", "salt")
        return dealt.sortWithinPartitions("id", "salt").persist()

    by_item = by_source(linked.select("id", "group"), "group")
    by_group = linked.select("id", "group").repartition(parts, "group").sortWithinPartitions("group").persist()
    held = [by_item, by_group] if weighted else [by_item, by_group, by_source(again, "other")]

    def incoming(ranks: DataFrame) -> DataFrame:
        share = (F.col("rank") / F.col("total")).alias("share")
        copies = ranks.select("id", share, F.explode(F.sequence(F.lit(0), F.col("fan") - 1)).alias("salt"))
        sent = by_item.join(copies, ["id", "salt"]).groupBy("group").agg(F.sum("share").alias("sent"))
        received = by_group.join(sent, "group").select("id", "sent").union(ranks.select("id", -F.col("groups") * share))
        for repeated in held[2:]:
            received = received.union(repeated.join(copies, ["id", "salt"]).select("other", -F.col("surplus") * F.col("share")))
        return received.groupBy("id").agg(F.sum("sent").alias("incoming"))

    return vertices, incoming, held


def _iterate(
    items: DataFrame,
    vertices: DataFrame,
    incoming: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
    max_rounds: int,
) -> DataFrame:
    """Power iteration over the items, with their ``total`` edge weight. ``incoming`` gives what each item receives from the ranks
    of items with neighbours (``total`` above 0)."""
    n = vertices.count()
    if not n:
        return items.select("item", F.lit(0.0).alias("rank"))
    # Written in every round: a round names the ranks several times, so a plan over a few of them would soon be huge.
    ranks = vertices.withColumn("rank", F.lit(1.0 / n)).checkpoint(eager=True)
    dangling = ranks.where("total = 0").count() / n
    for _ in range(max_rounds):
        received = F.coalesce(F.col("incoming"), F.lit(0.0)) + F.lit(dangling / n)
        updated = (
            ranks.withColumnRenamed("rank", "old")
            .join(incoming(ranks.where("total > 0")), "id", "left")
            .select(*vertices.columns, "old", (F.lit((1.0 - damping) / n) + F.lit(damping) * received).alias("rank"))
            .checkpoint(eager=True)
        )
        # The largest relative change and the rank held by items without neighbours, which the
        # next round spreads evenly.
        change, dangling = updated.agg(
            F.max(F.abs(F.col("rank") / F.col("old") - 1)), F.coalesce(F.sum(F.when(F.col("total") == 0, F.col("rank"))), F.lit(0.0))
        ).first()
        ranks = updated.drop("old")
        if change < tolerance:
            return ranks.join(items, "id").select("item", "rank").checkpoint(eager=True)
    raise RuntimeError(f"ranks still changing by {change} of their value after {max_rounds} rounds")
