"""Test SimHash fingerprints, the grid join and grouping against a brute-force reference."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from plantfeed.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
    join_on_cells,
)
from plantfeed.sources.folders import stage
from tests.llm.brute_force import (
    apart,
    fingerprint,
    find_connected_components,
    to_signed_int64,
)
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.usage import measuring


def _make_near_duplicate_chain():
    """Yield texts with one more word changed each time, so the first and last match only transitively."""
    words = generate_text("drift", 1500).split()
    for step in range(60):
        words[step * 25] = f"edit{step}"
        yield " ".join(words)


@pytest.mark.parametrize(
    ("distance", "blocks"), [(3, 3), (3, 2), (1, 3), (2, 4), (4, 2)]
)
def test_grid_join_finds_each_near_duplicate_pair_once(spark, distance, blocks):
    rng = Random(distance)
    centres = [
        0,
        2**64 - 1,
        2**63,
        0x5555_5555_5555_5555,
        *(rng.getrandbits(64) for _ in "ab"),
    ]
    fingerprints = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        )
        for centre in centres
        for bits in (range(64), range(58, 64), rng.sample(range(64), 9))
        for _ in range(40)
    }
    actual = find_near_duplicate_pairs(
        table(spark, zip(fingerprints), "fingerprint bigint"), distance, blocks
    ).collect()
    expected = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if apart(*pair) <= distance
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_finds_all_pairs_in_skewed_cell(spark):
    # Every segment has one bit set, so these fingerprints all map to the same grid point.
    fingerprints = [
        0x5555_5555_5555_5555
        ^ sum(3 << 2 * axis for axis in range(10) if mask >> axis & 1)
        for mask in range(1024)
    ]
    fingerprints += [value ^ 1 << 40 for value in fingerprints[:300]]
    actual = find_near_duplicate_pairs(
        table(spark, zip(fingerprints), "fingerprint bigint"), 3
    ).collect()
    expected = [
        pair for pair in combinations(sorted(fingerprints), 2) if apart(*pair) <= 3
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_skewed_cell_is_split_across_tasks(finely_split):
    index_df = finely_split.range(20_000).selectExpr(
        "if(id < 19000, 0, id) AS cell", "id AS other"
    )
    probes_df = finely_split.range(5).selectExpr("id * 0 AS cell", "id AS node")
    joined_df = join_on_cells(probes_df, index_df).select(
        F.spark_partition_id().alias("task")
    )
    rows_per_task = [count for _, count in joined_df.groupBy("task").count().collect()]
    assert (
        sum(rows_per_task) == 5 * 19_000 and max(rows_per_task) < sum(rows_per_task) / 4
    )


def test_groups_match_connected_components(spark):
    texts = [
        *_make_near_duplicate_chain(),
        "One",
        "oNE",
        "É",
        "é",
        "a b",
        "A\tB\n",
        *[generate_text("hot")] * 300,
    ]
    rows = [
        (doc_id, text, "a") for doc_id, text in enumerate(texts)
    ] + make_edge_case_documents()
    rows += [(None, "one", "a"), (8000, generate_text("no id"), "a")]
    fingerprints = {text: fingerprint(text) for text in {text for _, text, _ in rows}}
    groups = find_connected_components(fingerprints.values())

    def get_component_id(text):
        group = groups[fingerprints[text]]
        return min(
            doc_id
            for doc_id, other, _ in rows
            if doc_id is not None and fingerprints[other] in group
        )

    docs = with_conflicting_columns(table(spark, rows))
    actual = group_near_duplicates(docs).select("doc_id", "fingerprint", "component_id")
    assert_same_rows(
        actual,
        [
            (doc_id, fingerprints[text], get_component_id(text))
            for doc_id, text, _ in rows
        ],
    )
    assert any(
        apart(*pair) > 3 for group in groups.values() for pair in combinations(group, 2)
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = {
        (doc_id, text) for doc_id, text, _ in rows if doc_id == get_component_id(text)
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_probes_are_not_broadcast_despite_small_size_estimate(spark, capsys):
    source_df = spark.range(500)
    index_df = source_df.selectExpr("id AS cell", "id AS other")
    probes_df = source_df.selectExpr("explode(sequence(0L, 99L)) AS cell", "id AS node")
    joined_df = join_on_cells(probes_df, index_df)
    assert len(joined_df.collect()) == 50_000
    joined_df.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if ", Inner" in line]
    assert joins and all("SortMergeJoin" in join for join in joins)


def test_pair_search_does_not_broadcast_staged_fingerprints(spark, capsys):
    fingerprints = spark.range(400).selectExpr(
        "xxhash64(id DIV 2) ^ (id % 2) AS fingerprint"
    )
    pairs = find_near_duplicate_pairs(stage(fingerprints), 3)
    assert len(pairs.collect()) == 200
    pairs.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if ", Inner" in line]
    assert joins and not any("Broadcast" in join for join in joins)


def test_grouping_does_not_collect_corpus_sized_data_to_driver(spark):
    docs = stage(
        spark.range(20_000).selectExpr("id AS doc_id", "concat('word', id) AS text")
    )
    original_conf = spark.conf.getAll
    with measuring(spark) as usage:
        groups = stage(group_near_duplicates(docs))
    assert (
        groups.filter("component_id = doc_id AND component_size = 1").count() == 20_000
    )
    assert usage.most_bytes_returned < 50_000
    assert spark.conf.getAll == original_conf
