"""Check every job with an exact result against its SQL or pure-Python reference implementation."""

import pytest

from tests.support.expected import EXACT_JOBS, JOBS, assert_expected

_MAIN_JOBS = [
    "crawl_all_feeds",
    "curate_all_kinds",
    "curate_pwr",
    "plant_hour_overview",
]


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_on_edge_case_data(spark, awkward_dir, name):
    assert_expected(name, JOBS[name](spark, awkward_dir), awkward_dir)


@pytest.mark.parametrize("name", _MAIN_JOBS)
def test_job_matches_reference_on_realistic_data(spark, fleet_dir, name):
    assert_expected(name, JOBS[name](spark, fleet_dir), fleet_dir)
