"""Chat formatting of reply trees.

Messages form trees: each replies to its parent. The paths from a root to its leaves are
the conversations that a tree holds. They are ranked by the sum of their messages' scores,
and each chosen path becomes one training text, with a mask over what the assistant said.

Ancestors are found by self-joins that double their reach each round, so a path of n
messages takes about log2(n) joins, and only chosen paths are spelled out.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.ranking import dense_row_id, top_per_group
from tablekit.session import checkpoint_root

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    """The text with one backslash more inside each ``<|``, so that no marker can stand in it."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line: line feeds are written as ``\\n`` and backslashes doubled."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the spans, in code points, of what the assistant said."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape_role(role or '')}\n", escape(text or "")
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted text; NULLs come back as empty."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.partition("\n")
        turns.append((unescape_role(role), unescape(text[: -len(END) - 1])))
    return turns


def best_paths(nodes: DataFrame, paths: int = 1) -> DataFrame:
    """(tree, leaf, path_rank, node, place): the messages of each tree's best paths.

    ``nodes`` holds tree, node, parent and score; a root's parent is NULL. Node ids are unique.
    A path's score is the sum over its messages; ties go to the smaller leaf.
    """
    checkpoint_root(nodes.sparkSession)
    # jump: the ancestor ``reach`` steps up, and the score of the steps in between.
    jump = nodes.select("node", F.col("parent").alias("up"), F.col("score").alias("sum"), F.lit(1).cast("long").alias("steps")).checkpoint()
    jumps = [jump]
    while jump.where("up IS NOT NULL").limit(1).count():
        above = jump.select(F.col("node").alias("up"), F.col("up").alias("up2"), F.col("sum").alias("sum2"), F.col("steps").alias("steps2"))
        further = jump.where("up IS NOT NULL").join(above, "up", "left").select(
            "node",
            F.col("up2").alias("up"),
            (F.col("sum") + F.coalesce("sum2", F.lit(0.0))).alias("sum"),
            (F.col("steps") + F.coalesce("steps2", F.lit(0))).alias("steps"),
        )
        jump = further.unionByName(jump.where("up IS NULL")).checkpoint()
        jumps.append(jump)
        if len(jumps) > 62:
            raise ValueError("the replies form a ring")
    leaves = nodes.select("tree", "node").join(nodes.select(F.col("parent").alias("node")), "node", "left_anti").join(jump, "node")
    ranked = top_per_group(leaves, ["tree"], [F.col("sum").desc(), F.col("node")], paths, name="path_rank")
    path = ranked.select("tree", F.col("node").alias("leaf"), "path_rank", "node", F.col("steps").alias("place"))
    # From the longest jump to the shortest, each message found so far adds the one that far above.
    for k in range(len(jumps) - 2, -1, -1):
        reach = 1 << k
        higher = path.join(jumps[k].where("up IS NOT NULL").select("node", "up"), "node")
        path = path.unionByName(higher.select("tree", "leaf", "path_rank", F.col("up").alias("node"), (F.col("place") - reach).alias("place"))).checkpoint()
    return path


def format_conversations(nodes: DataFrame, paths: int = 1) -> DataFrame:
    """(tree, leaf, path_rank, formatted, loss): one training text for each chosen path.

    ``nodes`` needs the columns tree, node, parent, score, role and text; see ``best_paths``.
    ``loss`` lists the spans [start, end) of the assistant's texts, in code points. NULL roles
    and texts count as empty, NULL scores as zero. A conversation is one text, so its path is
    gathered in one task. An empty table gives an empty result.
    """
    nodes = nodes.select("tree", "node", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"), "role", "text")
    said = best_paths(nodes, paths).join(nodes.select("node", "role", "text"), "node")
    turns = F.array_sort(F.collect_list(F.struct("place", "node", "role", "text")))
    gathered = said.groupBy("tree", "leaf", "path_rank").agg(turns.alias("turns"))
    schema = "tree long, leaf long, path_rank int, formatted string, loss array<struct<start: long, end: long>>"
    return gathered.select("tree", "leaf", "path_rank", "turns.role", "turns.text").mapInArrow(_formatter, schema)


def _formatter(batches):
    import pyarrow as pa

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        texts, spans = [], []
        for roles, said in zip(batch.column(3), batch.column(4), strict=True):
            text, loss = format_turns(list(zip(roles.as_py(), said.as_py(), strict=True)))
            texts.append(text)
            spans.append([{"start": a, "end": b} for a, b in loss])
        columns = [batch.column(0), batch.column(1), batch.column(2), pa.array(texts, pa.string()), pa.array(spans, span)]
        yield pa.RecordBatch.from_arrays(columns, names=["tree", "leaf", "path_rank", "formatted", "loss"])


def reply_chains(turns: DataFrame, tree: Column, order: list[Column]) -> DataFrame:
    """Linear conversations as reply trees: each row of a conversation replies to the one before.

    Returns tree, node, parent, score, role and text. Rows are numbered over all conversations
    at once, so a very long conversation spreads over tasks until it is formatted.
    """
    rows = turns.select(tree.alias("tree"), *[c.alias(f"order{i}") for i, c in enumerate(order)], "role", "text")
    keys = [F.col("tree"), *[F.col(f"order{i}") for i in range(len(order))]]
    placed = dense_row_id(rows, keys, name="node").checkpoint()
    firsts = placed.groupBy("tree").agg(F.min("node").alias("first"))
    parent = F.when(F.col("node") > F.col("first"), F.col("node") - 1)
    key = F.coalesce(F.col("tree"), F.lit(0)), F.col("tree").isNull()
    firsts = firsts.select(key[0].alias("t"), key[1].alias("none"), "first")
    return (
        placed.withColumn("t", key[0]).withColumn("none", key[1]).join(firsts, ["t", "none"])
        .select("tree", "node", parent.alias("parent"), F.lit(1.0).alias("score"), "role", "text")
    )
