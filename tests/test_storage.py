"""Tests for partitioned tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from plantfeed.sources.folders import ScratchFolder, freeing_scratch, stage
from plantfeed.sources.partitioned_table import PartitionedTable
from tests.support.compare import to_sorted_rows
from tests.support.tables import read_files_recursively


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(
        spark, str(tmp_path / "table"), "n bigint, part string", "part"
    )
    assert partitioned_table.read().isEmpty()
    partitioned_table.replace(spark.sql("VALUES (1, 'a'), (2, 'b') AS rows(n, part)"))
    return partitioned_table


def _add_ten(table):
    return lambda: table.read(["a"]).selectExpr("n + 10 AS n", "part")


def test_replace_does_not_rewrite_other_partitions(spark, table, tmp_path):
    files_before = read_files_recursively(tmp_path / "table" / "part=b")
    table.replace(spark.sql("SELECT 3 AS n, 'a' AS part"))
    assert to_sorted_rows(table.read()) == [(2, "b"), (3, "a")]
    assert read_files_recursively(tmp_path / "table" / "part=b") == files_before


def test_read_lists_only_requested_partitions(table):
    assert all("part=a" in file for file in table.read(["a", "absent"]).inputFiles())


def test_update_is_idempotent(table):
    table.update(_add_ten(table), "first")
    table.update(_add_ten(table), "first")
    assert to_sorted_rows(table.read()) == [(11, "a"), (2, "b")]


def test_next_update_recovers_interrupted_partition_swap(table, tmp_path, monkeypatch):
    def corrupt_and_fail(*_args, **_kwargs):
        for file in (tmp_path / "table" / "part=a").glob("*.parquet"):
            file.write_bytes(b"")
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(table, "replace", corrupt_and_fail)
        table.update(_add_ten(table), "first")
    table.update(_add_ten(table), "second")
    table.update(_add_ten(table), "first")
    assert to_sorted_rows(table.read()) == [(2, "b"), (21, "a")]


def test_scratch_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "other").write_text("not ours")
    with ScratchFolder(spark, str(tmp_path)) as scratch:
        assert scratch.stage(spark.range(3)).count() == 3
        assert Path(scratch.path).parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_scratch_uses_configured_checkpoint_dir(spark, tmp_path):
    stub_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    with ScratchFolder(stub_session) as scratch:
        assert Path(scratch.path).parent == tmp_path


def test_scratch_does_not_set_context_checkpoint_dir(spark):
    with ScratchFolder(spark):
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        assert configured_dir or not spark.sparkContext.getCheckpointDir()


def test_freeing_scratch_removes_only_directories_created_in_scope(spark):
    outer_df = stage(spark.range(3))
    with freeing_scratch():
        inner_scratch = ScratchFolder(spark)
        assert inner_scratch.stage(outer_df).count() == 3
    assert not inner_scratch.exists() and outer_df.count() == 3


def test_scratch_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchFolder(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_read_leaves_session_conf_unchanged(spark, table):
    original_conf = dict(spark.conf.getAll)
    table.read()
    assert dict(spark.conf.getAll) == original_conf
