"""Select conversations from reply trees.

Paths are found and ranked using only ids. Texts are joined afterwards, for the selected paths only.
Everything here is built from DataFrame functions, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantfeed.llm.chat_template import format_turns
from plantfeed.llm.joins import aggregate_preceding_rows, broadcast_if_small
from plantfeed.operators.lookup import lookup
from plantfeed.sources.folders import ScratchFolder, stage

_NODE_EXPR = "struct(tree_id, message_id AS id) AS node"
_PARENT_EXPR = "if(parent_id IS NULL, NULL, struct(tree_id, parent_id AS id)) AS parent"
_CONTENT_EXPRS = ("string(role) AS role", "string(text) AS text")
# One content row of a node, as a struct that sorts with nulls last.
_PART_EXPR = "struct(role IS NULL AS no_role, role, text IS NULL AS no_text, text)"


@dataclass(frozen=True)
class ReplyTrees:
    """Reply trees, with their structure and message content in separate tables.

    Attributes:
        links: a materialized table with one row per ``node``, its ``parent`` and its ``score``.
        contents: ``node``, ``role`` and ``text``. Each row of a node becomes a separate turn.
    """

    links: DataFrame
    contents: DataFrame


def as_reply_trees(messages: DataFrame) -> ReplyTrees:
    """Build trees from ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text``, ``score``.

    A null or NaN score is treated as 0. Rows with the same id in a tree are deduplicated, keeping
    the minimum by parent, score, role and text. A null tree or message id is treated as a valid id.
    """
    score_expr = "nanvl(coalesce(double(score), 0), 0) AS score"
    nodes = messages.selectExpr(
        _NODE_EXPR, _PARENT_EXPR, score_expr, *_CONTENT_EXPRS
    ).groupBy("node")

    def deduplicate_nodes(*columns: str) -> DataFrame:
        return nodes.agg(F.min(F.struct(*columns)).alias("least")).select(
            "node", "least.*"
        )

    contents = deduplicate_nodes("parent", "score", "role", "text").drop(
        "parent", "score"
    )
    return ReplyTrees(stage(deduplicate_nodes("parent", "score")), contents)


def as_reply_chains(conversations: DataFrame) -> ReplyTrees:
    """Convert transcripts (``conv_id``, ``turn``, ``role``, ``text``) to single-branch trees.

    Each turn's parent is the previous turn, and a null turn sorts last. Rows with the same turn,
    including duplicates, share a node.
    """
    messages = conversations.selectExpr(
        "conv_id AS tree_id", "turn AS message_id", *_CONTENT_EXPRS
    )
    turns = messages.select("tree_id", "message_id").distinct()
    turns = turns.withColumn("is_last", F.col("message_id").isNull())
    linked_turns = aggregate_preceding_rows(
        turns, ["tree_id"], ["is_last", "message_id"], F.max, "message_id", "parent_id"
    )
    links = stage(linked_turns.selectExpr(_NODE_EXPR, _PARENT_EXPR, "0D AS score"))
    return ReplyTrees(links, messages.selectExpr(_NODE_EXPR, "role", "text"))


def format_best_branches(
    trees: ReplyTrees, branches_per_tree: int | None = 1
) -> DataFrame:
    """Format each tree's top root-to-leaf paths as conversations; pass ``None`` to keep all paths.

    The result has one row per path: ``tree_id``, ``leaf_id``, ``path_score`` (its nodes' mean
    score), ``n_turns``, and the ``text`` and ``loss_spans`` produced by :func:`format_turns`.

    Ties are broken by longest path, then by lowest leaf id. A node whose parent is null or missing
    is a root. Nodes in a cycle and their descendants are excluded. The rows of a node are ordered
    by role, then text, with nulls last. A null role or text is rendered as an empty string.

    Trees can be any size, since only a selected path is ever aggregated into a single output row.
    """
    paths = best_paths(trees.links, branches_per_tree)
    if branches_per_tree is None:
        turns = lookup(paths, _parts_by_node(trees.contents), ["node"])
        turns = turns.withColumn("tree_id", F.col("node.tree_id"))
    else:
        excluded_nodes = stage(
            trees.links.select("node").join(paths, "node", "left_anti")
        )
        selected_contents = trees.contents.join(
            broadcast_if_small(excluded_nodes), "node", "left_anti"
        )
        turns = _parts_by_tree(paths, selected_contents)
    path_cols = ["tree_id", "leaf_id", "path_score"]
    turns = turns.selectExpr(
        *path_cols, "position", "posexplode(sort_array(parts)) AS (part_no, part)"
    )
    turns = turns.selectExpr(
        *path_cols, "(position, part_no) AS place", "part.role", "part.text"
    )
    return format_turns(turns, path_cols, "place")


def best_paths(links: DataFrame, branches_per_tree: int | None) -> DataFrame:
    """Return the top paths' nodes: ``leaf_id``, ``path_score``, 0-based ``position`` and ``node``.

    ``links`` has ``node``, ``parent`` and ``score``. Paths are scored and then expanded into nodes
    by pointer jumping (binary lifting), so a depth of 1,000 takes ten self-joins per pass and no
    row ever holds a whole path.
    """
    scratch = ScratchFolder(links.sparkSession)
    links = scratch.stage(links)
    levels = _build_ancestor_levels(links, scratch)
    rooted_nodes = _union(level.filter("above IS NULL") for level in levels)
    parents = links.selectExpr("parent AS node").distinct()
    leaves = rooted_nodes.join(parents, "node", "left_anti").selectExpr(
        "node.id AS leaf_id",
        "total / length AS path_score",
        "length - 1 AS position",
        "node",
    )
    if branches_per_tree is not None:
        # Spark also applies this limit per task before the shuffle, reducing skew from wide trees.
        rank_window = Window.partitionBy("node.tree_id").orderBy(
            F.desc("path_score"), F.desc("position"), "leaf_id"
        )
        ranked = leaves.withColumn("rank", F.row_number().over(rank_window))
        leaves = ranked.filter(F.col("rank") <= branches_per_tree).drop("rank")

    paths = leaves
    for level_index, level in reversed(list(enumerate(levels[:-1]))):
        jumps = level.filter("above IS NOT NULL").select("node", "above")
        ancestor = f"struct(position - {1 << level_index} AS position, above AS node)"
        paths = (
            lookup(paths, jumps, ["node"], "left")
            .selectExpr(
                "leaf_id", "path_score", f"inline(array((position, node), {ancestor}))"
            )
            .filter("node IS NOT NULL")
        )
    return scratch.stage(paths)


def _parts_by_node(contents: DataFrame) -> DataFrame:
    return contents.groupBy("node").agg(
        F.collect_list(F.expr(_PART_EXPR)).alias("parts")
    )


def _parts_by_tree(paths: DataFrame, contents: DataFrame) -> DataFrame:
    """Join ``paths`` to their nodes' ``parts``, partitioned by tree.

    With few paths per tree, this lets the join and the formatting share one shuffle of the texts.
    """
    positions = paths.selectExpr("node.*", "(leaf_id, path_score, position) AS place")
    parts = contents.selectExpr("node.*", f"{_PART_EXPR} AS part")
    return (
        positions.unionByName(parts, allowMissingColumns=True)
        .repartition("tree_id")
        .groupBy("tree_id", "id")
        .agg(
            F.collect_list("place").alias("places"),
            F.collect_list("part").alias("parts"),
        )
        .selectExpr("tree_id", "parts", "inline(places)")
    )


def _build_ancestor_levels(links: DataFrame, scratch: ScratchFolder) -> list[DataFrame]:
    """Build the binary lifting tables; level k covers up to 2**k nodes from ``node`` upwards.

    ``length`` is the node count and ``total`` the sum of their scores. ``above`` is the next
    ancestor, or null once the root is reached; such resolved nodes are omitted from later levels.
    If a level resolves no nodes, the remaining ones are in a cycle or descend from one.
    """
    existing_nodes = links.selectExpr("node AS parent", "node AS above")
    base_level = links.filter("parent IS NULL").unionByName(
        lookup(links.filter("parent IS NOT NULL"), existing_nodes, ["parent"], "left"),
        allowMissingColumns=True,
    )
    levels = [
        scratch.stage(
            base_level.selectExpr("node", "above", "1L AS length", "score AS total")
        )
    ]
    n_previous = None
    while True:
        unresolved = levels[-1].filter("above IS NOT NULL")
        n_unresolved = unresolved.count()
        if n_unresolved in (0, n_previous):
            return levels
        ancestors = _union(
            [unresolved, *(level.filter("above IS NULL") for level in levels)]
        )
        joined = lookup(
            unresolved, ancestors.toDF("above", "next", "more", "gained"), ["above"]
        )
        next_level = joined.selectExpr(
            "node",
            "next AS above",
            "length + more AS length",
            "total + gained AS total",
        )
        levels.append(scratch.stage(next_level))
        n_previous = n_unresolved


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
