"""Exact top-k search by inner product with a dual cover tree.

Candidates and queries are dealt into blocks, and each pair of blocks is searched in one
task. There, both sides are indexed by a cover tree: a node is a centre with a radius that
covers its points, and its children cover the same points with smaller radii. The search
goes down both trees together. A pair of nodes is left out when even the best inner product
that their radii allow is below the worst k-th score found for the group of queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.ranking import top_per_group

SHRINK = 0.5
FAN = 16
LEAF = 64
#: Candidates compared at a time, best bounds first.
CHUNK = 512


@dataclass
class Node:
    points: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, leaf: int = LEAF) -> Node:
    """A tree of covering balls; nodes of at most ``leaf`` points are not parted further."""

    def build(points: np.ndarray) -> Node:
        own = vectors[points]
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        node = Node(points, centre, float(away.max(initial=0.0)) * (1 + 1e-9))
        if len(points) <= leaf or not away.any():
            return node
        # Centres are taken farthest first, which keeps them apart, until each point lies within
        # the smaller radius of one or there are ``FAN`` of them.
        pivot, nearest, groups = int(away.argmax()), np.full(len(points), np.inf), np.zeros(len(points), dtype=np.int64)
        for number in range(FAN):
            to_pivot = np.sqrt(((own - own[pivot]) ** 2).sum(axis=1))
            groups[to_pivot < nearest], nearest = number, np.minimum(nearest, to_pivot)
            pivot = int(nearest.argmax())
            if nearest[pivot] <= SHRINK * node.radius:
                break
        if np.bincount(groups).max() > 0.9 * len(points):
            # Hardly anything would be parted: halve the ball by distance, so that depth stays small.
            groups = np.argsort(np.argsort(away, kind="stable")) * 2 // len(points)
        node.children = [build(points[groups == g]) for g in np.unique(groups)]
        return node

    return build(np.arange(len(vectors)))


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of each query's ``k`` highest inner products among vectors of other ids.

    Ties go to the smaller id. Places without a candidate have score minus infinity.
    """
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bounds(node: Node, others: list[Node]) -> np.ndarray:
        centres = np.array([o.centre for o in others])
        radii = np.array([o.radius for o in others])
        longest = np.linalg.norm(node.centre) + node.radius
        best = centres @ node.centre + node.radius * np.linalg.norm(centres, axis=1) + radii * longest
        return best + 1e-7 * (1 + np.abs(best))

    def compare(group: np.ndarray, points: np.ndarray) -> None:
        new = queries[group] @ vectors[points].T
        new[query_ids[group][:, None] == ids[points][None, :]] = -np.inf
        able = np.flatnonzero((new >= scores[group, -1:]).any(axis=0) & (new > -np.inf).any(axis=0))
        if len(able):
            new, names = new[:, able], np.broadcast_to(ids[points[able]], (len(group), len(able)))
            new, names = np.hstack([scores[group], new]), np.hstack([found[group], names])
            order = np.lexsort((names, -new), axis=1)[:, :k]
            scores[group], found[group] = np.take_along_axis(new, order, 1), np.take_along_axis(names, order, 1)

    def descend(node: Node, others: list[Node]) -> None:
        while others:
            best = bounds(node, others)
            open_ = best >= scores[node.points, -1].min()
            others = [o for o, able in zip(others, open_, strict=True) if able]
            best = best[open_]
            wide = [bool(o.children) and (not node.children or o.radius >= node.radius) for o in others]
            if not any(wide):
                break
            others = [c for o, w in zip(others, wide, strict=True) for c in (o.children if w else [o])]
        if node.children:
            for child in node.children:
                descend(child, others)
            return
        held, rows, bound = [], 0, np.inf
        for i in np.argsort(-best) if others else ():
            if best[i] < scores[node.points, -1].min():
                break
            held.append(others[i].points)
            rows += len(held[-1])
            if rows >= CHUNK:
                compare(node.points, np.concatenate(held))
                held, rows = [], 0
        if held:
            compare(node.points, np.concatenate(held))

    if len(queries) and len(vectors):
        descend(cover_tree(queries), [cover_tree(vectors)])
    return found, scores


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", block_rows: int = 4096
) -> DataFrame:
    """(``query_id``, ``rank``, id column, ``score``): each query's ``k`` highest inner products.

    A candidate with the query's own id is left out. Ties go to the smaller id, and a query
    with fewer candidates lists them all. Scores are exact for vectors of whole numbers, while
    they stay below 2**53. Vectors are compared with those of their own length; rows with a
    NULL id, a NULL vector or one that holds a NULL or a number that is not finite take no part.
    A row that repeats in full counts once. An empty side gives an empty result.

    Every task compares up to about ``block_rows`` candidates with as many queries. The
    search compares a stated set of queries with all rows, so its work grows with both.
    """
    flawed = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sides = []
    for df in (vectors, queries):
        rows = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
        sides.append(rows.where("id IS NOT NULL AND vector IS NOT NULL").where(~flawed).distinct().withColumn("dims", F.size("vector")))
    blocks = [max(1, -(-side.count() // block_rows)) for side in sides]
    own = [F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in blocks]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in blocks]
    left = sides[0].withColumn("part", own[0]).withColumn("query_part", every[1])
    right = sides[1].withColumn("query_part", own[1]).withColumn("part", every[0])
    keys = ["dims", "part", "query_part"]

    def compare(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        asked_ids = asked["id"].to_numpy()
        ids, scores = search(np.stack(asked["vector"]), asked_ids, np.stack(candidates["vector"]), candidates["id"].to_numpy(), k)
        out = pd.DataFrame({"query_id": np.repeat(asked_ids, k), "id": ids.ravel(), "score": scores.ravel()})
        return out[np.isfinite(out["score"])]

    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query_id long, id long, score double")
    best = top_per_group(pairs, ["query_id"], [F.col("score").desc(), F.col("id")], k)
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
