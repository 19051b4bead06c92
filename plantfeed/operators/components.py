"""Connected components: group nodes that are transitively connected through shared links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantfeed.operators.lookup import lookup
from plantfeed.sources.folders import ScratchFolder

EDGES_PER_CHUNK = 1_000_000


def connected_groups(
    members: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    ``members`` has string columns ``node`` and ``link``; nodes that share a link are connected.
    Isolated nodes may be omitted.

    Nodes are connected to one hub per link rather than pairwise, so the edge count grows linearly
    even if one link covers a third of all nodes.
    """
    hubs = members.groupBy("link").agg(F.expr("min(node) AS other"))
    edges = lookup(members, hubs, ["link"]).select("node", "other")
    return connected_components(edges, edges_per_chunk)


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each node in a (``node``, ``other``) edge list with its ``component`` representative.

    The graph is contracted until no edges remain. In each pass, tasks process sorted chunks of at
    most ``edges_per_chunk`` edges, and each node is mapped to the lowest-ranked connected node
    found. Ranks are hashes reseeded on every pass, so even a long path shrinks by a constant factor
    per pass on average. The final pass runs once the edges fit in a single chunk.
    """
    scratch = ScratchFolder(edges.sparkSession)
    edges = scratch.stage(edges.filter("node != other"))
    mappings = []
    while edges.count() > edges_per_chunk:
        sorted_edges = edges.repartitionByRange("node", "other").sortWithinPartitions(
            "node"
        )
        roots = _resolve_chunks(sorted_edges, len(mappings), edges_per_chunk)
        mapping = scratch.stage(
            roots.groupBy("node").agg(F.expr("min_by(root, rank) AS component"))
        )
        mappings.append(mapping)
        edges = scratch.stage(
            edges.join(mapping.toDF("node", "a"), "node")
            .join(mapping.toDF("other", "b"), "other")
            .filter("a != b")
            .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
            .distinct()
        )

    roots = _resolve_chunks(edges.coalesce(1), len(mappings), edges_per_chunk)
    components = scratch.stage(roots.selectExpr("node", "root AS component"))
    for mapping in reversed(mappings):
        components = lookup(
            mapping, components.toDF("component", "later"), ["component"], "left"
        )
        components = components.selectExpr(
            "node", "coalesce(later, component) AS component"
        )
    return components


def _resolve_chunks(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Return the local ``root`` and its ``rank`` for every ``node`` in each chunk of ``edges``."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, edges_per_chunk):
            yield from _find_local_roots(chunk).to_batches()

    node_type = edges.schema["node"].dataType.simpleString()
    rank_exprs = (
        f"xxhash64({seed}, node) AS rank",
        f"xxhash64({seed}, other) AS other_rank",
    )
    return edges.selectExpr("*", *rank_exprs).mapInArrow(
        resolve_partition, f"node {node_type}, root {node_type}, rank bigint"
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while len(table) >= chunk_size:
            yield table.slice(0, chunk_size)
            table = table.slice(chunk_size)
        buffer = table.to_batches() if len(table) else []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_roots(edges: pa.Table) -> pa.Table:
    """Map each node in ``edges`` to the lowest-ranked node reachable through those edges."""
    endpoints = pa.concat_arrays(
        edges["node"].chunks + edges["other"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[codes] = np.concatenate(
        [edges["rank"].to_numpy(), edges["other_rank"].to_numpy()]
    )
    rank_order = np.argsort(rank)
    left, right = np.split(np.argsort(rank_order)[codes], 2)

    root = np.arange(len(rank))
    while (root[left] != root[right]).any():
        lower, higher = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, higher, lower)
        while (root != root[root]).any():
            root = root[root]

    nodes = endpoints.dictionary.take(rank_order)
    return pa.table(
        {"node": nodes, "root": nodes.take(root), "rank": rank[rank_order][root]}
    )
