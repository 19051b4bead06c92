"""Near-duplicate detection with SimHash, using a grid index over per-segment bit counts.

A fingerprint is split into 32 two-bit segments, whose counts of set bits (0, 1 or 2) are its
coordinates. Flipping a bit changes one coordinate by one, so the Manhattan distance between points
is a lower bound on the fingerprints' Hamming distance, and a range join has no false negatives.

A point is packed into one integer with each coordinate in unary: 00, 01 or 11. A step along an
axis then flips one bit, and Manhattan distance is a count of differing bits. The unused code 10
marks the axes that a grid excludes, so a single integer identifies both a grid and a cell.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from plantfeed.llm.corpus import (
    document_key,
    join_decisions,
    deduplicate_documents,
    stage_text_results,
    text_bytes,
    exclude_documents,
)
from plantfeed.llm.joins import broadcast_if_small, salted_join
from plantfeed.operators.components import connected_components
from plantfeed.operators.row_work import with_python_columns
from plantfeed.session import overriding
from plantfeed.sources.folders import stage

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_FINGERPRINTS_PER_SALT = 256
_FINGERPRINTS_PER_TASK = 100_000
_AXES = 32
_LOW_BITS = 0x5555_5555_5555_5555


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    blocks_per_half: int = 3,
) -> DataFrame:
    """Assign each row of ``docs`` to a connected component of near-duplicates.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. The result
    has ``doc_id``, ``doc_key``, ``fingerprint``, ``component_id`` (the component's minimum id),
    ``component_size`` (its row count) and ``representative`` (its representative document's key).

    Null texts and texts without words have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved. A null id represents a component only if it has no other id, and texts with
    the same id are ordered by digest. Fingerprints are deduplicated before the search, so exact
    copies add nothing to its cost. ``blocks_per_half`` affects only the cost of the search (see
    :func:`find_near_duplicate_pairs`); increase it for billions of documents.
    """
    fingerprints = stage_text_results(compute_fingerprints(docs, shingle_words))
    # Spark would auto-broadcast edges, roots and components based on their compressed size. They
    # grow with the corpus and are many times larger in memory, so broadcast only bounded tables.
    with overriding(docs.sparkSession, "spark.sql.autoBroadcastJoinThreshold", -1):
        return stage(_group_fingerprints(fingerprints, max_distance, blocks_per_half))


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, blocks_per_half: int
) -> DataFrame:
    distinct_fingerprints = stage(fingerprints.select("fingerprint").distinct())
    edges = find_near_duplicate_pairs(
        distinct_fingerprints, max_distance, blocks_per_half
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = stage(
        salted_join(fingerprints, roots, "fingerprint", spread_by="doc_key").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    components = with_roots.groupBy("root").agg(
        F.expr(
            "min(struct(doc_key.doc_id IS NULL, doc_key)).doc_key AS representative"
        ),
        F.count("*").alias("component_size"),
    )
    return salted_join(with_roots, components, "root", spread_by="doc_key").selectExpr(
        "doc_key.doc_id",
        "doc_key",
        "fingerprint",
        "representative.doc_id AS component_id",
        "component_size",
        "representative",
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep exactly one unmodified row per component of :func:`group_near_duplicates`."""
    components = group_near_duplicates(docs, **options)
    duplicates = stage(
        components.filter("component_size > 1")
        .groupBy("doc_key", F.expr("doc_key = representative AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    unique_docs = exclude_documents(docs, duplicates)
    duplicated_representatives = duplicates.filter("stays").select("doc_key")
    if duplicated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        deduplicate_documents(
            join_decisions(docs, duplicated_representatives, "inner")
        ).select("document.*")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_key`` and the 64-bit SimHash ``fingerprint`` for each row of ``docs``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle is
    treated as one shingle. A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """

    def compute_simhash(text: bytes) -> tuple[int]:
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        digests = map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
            bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            n_shingles += len(bits)
        return (
            int.from_bytes(
                np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
            ),
        )

    return with_python_columns(
        docs.select(document_key(), text_bytes()),
        lambda texts: map(compute_simhash, texts),
        ["text"],
        "fingerprint bigint",
        drop=["text"],
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, blocks_per_half: int = 3
) -> DataFrame:
    """Return each pair (``node``, ``other``) within Hamming distance ``max_distance`` exactly once.

    ``fingerprints`` must already be deduplicated.

    In 32 dimensions a cell has too many neighbours to probe, so several coarser grids are used.
    Each half of the axes is divided into ``blocks_per_half`` blocks, and a grid excludes two blocks
    from one half. Two of any three steps fall in the same half, so in some grid the points are at
    most one step apart. Each point is indexed by its cell and probes the adjacent cells.

    With three blocks a point probes about 100 cells, and two unrelated points collide with a
    probability of about one in a billion. Two blocks give 26 probes and one in six million; four
    give 230 probes and one in seventeen billion.
    """
    if not 0 <= max_distance <= 4 or blocks_per_half < 2:
        raise ValueError(
            "max_distance must lie from 0 to 4, and blocks_per_half be 2 or more"
        )
    radius = max_distance // 2
    grid_masks = _excluded_axis_masks(blocks_per_half)
    probe_masks = [
        _bitmask(*positions)
        for distance in range(radius + 1)
        for positions in combinations(range(64), distance)
    ]

    # Spark would size partitions by stored bytes, but each fingerprint explodes to about 100 rows.
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, fingerprints.count() // _FINGERPRINTS_PER_TASK)
    repartitioned = fingerprints.repartition(n_partitions, "fingerprint")
    cell_index = repartitioned.select(
        "fingerprint", F.explode(F.lit(grid_masks).cast("array<bigint>")).alias("grid")
    ).withColumn("cell", _cell(_to_point(F.col("fingerprint")), F.col("grid")))
    probed_cell = F.col("cell").bitwiseXOR(F.col("step"))
    probes = (
        cell_index.withColumn(
            "step", F.explode(F.lit(probe_masks).cast("array<bigint>"))
        )
        .filter(
            (probed_cell >= F.col("cell"))
            & (_extract_grid_mask(probed_cell) == F.col("grid"))
        )
        .select(probed_cell.alias("cell"), F.col("fingerprint").alias("node"))
    )

    node = F.col("node")
    other = F.col("other")
    cell = F.col("cell")
    point_diff = _to_point(node).bitwiseXOR(_to_point(other))
    first_grid_mask = F.coalesce(
        *(
            F.when(
                F.bit_count(_project_onto_axes(point_diff, F.lit(mask))) <= radius, mask
            )
            for mask in grid_masks
        )
    )
    is_first_match = (_extract_grid_mask(cell) == first_grid_mask) & (
        (_cell(_to_point(node), _extract_grid_mask(cell)) != cell) | (node < other)
    )
    return (
        join_on_cells(
            probes, cell_index.select("cell", F.col("fingerprint").alias("other"))
        )
        .filter(F.bit_count(point_diff) <= max_distance)
        .filter(F.bit_count(node.bitwiseXOR(other)) <= max_distance)
        .filter(is_first_match)
        .select("node", "other")
    )


def join_on_cells(probes: DataFrame, cell_index: DataFrame) -> DataFrame:
    """Join ``probes`` to the fingerprints (``other``) in ``cell_index`` on ``cell``.

    A large cluster of near-duplicates creates a few hot cells. Their rows are too small for Spark
    to detect the skew, but the number of comparisons grows quadratically. Hot cells are therefore
    salted into buckets (``lane``) of about ``_FINGERPRINTS_PER_SALT`` fingerprints that are spread
    across tasks, and each probe is replicated to every bucket of its cell.

    Neither side may be broadcast. Spark estimates their size from the fingerprints before the
    explode, and would collect a hundred times that on one machine.
    """
    required_salts = (
        F.ceil(F.count("*") / _FINGERPRINTS_PER_SALT).cast("int").alias("lanes")
    )
    hot_cells = broadcast_if_small(
        stage(cell_index.groupBy("cell").agg(required_salts).filter("lanes > 1"))
    )
    n_salts = F.coalesce("lanes", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_cells, "cell", "left").withColumn("lane", salt).drop("lanes")

    probes = add_salt(probes, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    cell_index = add_salt(cell_index, F.pmod(F.hash("other"), n_salts))
    return probes.join(cell_index.hint("merge"), ["cell", "lane"]).drop("lane")


def _to_point(fingerprint: Column) -> Column:
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _project_onto_axes(point: Column, grid_mask: Column) -> Column:
    grid_mask = grid_mask.cast("bigint")
    return point.bitwiseAND(
        F.bitwise_not(grid_mask.bitwiseOR(F.shiftrightunsigned(grid_mask, 1)))
    )


def _cell(point: Column, grid_mask: Column) -> Column:
    return _project_onto_axes(point, grid_mask).bitwiseOR(grid_mask)


def _extract_grid_mask(cell: Column) -> Column:
    return cell.bitwiseAND(F.bitwise_not(F.shiftleft(cell, 1))).bitwiseAND(~_LOW_BITS)


def _excluded_axis_masks(blocks_per_half: int) -> list[int]:
    return [
        _bitmask(*(2 * axis + 1 for axis in np.concatenate(pair).tolist()))
        for half in np.split(np.arange(_AXES), 2)
        for pair in combinations(np.array_split(half, blocks_per_half), 2)
    ]


def _bitmask(*positions: int) -> int:
    """Return the signed 64-bit integer with the bits at ``positions`` set."""
    return sum(
        -(1 << position) if position == 63 else 1 << position for position in positions
    )
