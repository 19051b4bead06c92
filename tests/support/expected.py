"""Validate exact job results against a SQL definition or a brute-force implementation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plantfeed.definitions import sql_definitions
from plantfeed.jobs import all_jobs
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows

JOBS = all_jobs()
SQL_DEFINITIONS = sql_definitions()
EXACT_JOBS = [
    name for name in JOBS if name in SQL_DEFINITIONS or hasattr(brute_force, name)
]

# Free-text columns are excluded from the comparison and tested separately.
_FREE_TEXT_COLUMNS = {"fetch_payloads": ["error"], "ingest_audit": ["message"]}


def assert_expected(job_name: str, result_df: DataFrame, data_dir: str) -> None:
    """Assert that ``result_df`` is the job's expected output for the tables in ``data_dir``."""
    if job_name in SQL_DEFINITIONS:
        assert_matches_sql(result_df, SQL_DEFINITIONS[job_name], data_dir)
    else:
        expected = getattr(brute_force, job_name)(data_dir)
        assert_same_rows(
            result_df.drop(*_FREE_TEXT_COLUMNS.get(job_name, [])), expected
        )
