"""Tests for the command-line interface."""

from datetime import timedelta
from pathlib import Path

import pytest

from plantfeed import cli
from plantfeed.kinds import AIR
from tests.support.expected import JOBS
from tests.support.tables import plant, make_raw_row, write_tables


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_every_job_is_documented():
    lines = (
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8").splitlines()
    )
    assert {line[4:] for line in lines if line.startswith("### ")} == set(JOBS)


def test_options_are_parsed_to_declared_types():
    options = cli.build_parser().parse_args(
        "curate_incremental in --kind air --every 5m".split()
    )
    assert (options.kind, options.every) == (AIR, timedelta(minutes=5))
    assert not hasattr(options, "out_dir")


def test_job_saves_result_and_rejects_overwrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rows = [make_raw_row("A", hour, value="007") for hour in range(3)]
    data_dir = write_tables(tmp_path / "in", plants=[plant("A", 1)], raw_pwr=rows)
    command = [
        "curate_pwr",
        data_dir,
        "--out-dir",
        str(tmp_path),
        "--hours",
        "2025-03-08_01",
    ]
    cli.main([*command, "--no-typed", "--save", str(tmp_path / "result")])
    assert [
        row.value for row in spark.read.parquet(str(tmp_path / "result")).collect()
    ] == ["007"]
    with pytest.raises(SystemExit, match="already curated"):
        cli.main(command)
