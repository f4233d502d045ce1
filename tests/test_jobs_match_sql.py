"""Tests that each job with a reference SQL query returns the same rows as that query."""

import pytest

from buycast.jobs import JOBS
from tests.expected import EXPECTED_SQL
from tests.support import assert_same_rows, run_sql


def assert_job_matches_sql(spark, job_name, data_dir):
    assert_same_rows(
        JOBS[job_name](spark, data_dir), run_sql(data_dir, EXPECTED_SQL[job_name])
    )


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_edge_cases(spark, name, odd_dir):
    assert_job_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_one_month_of_events(spark, name, small_dir):
    assert_job_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_empty_tables(spark, name, empty_dir):
    assert_job_matches_sql(spark, name, empty_dir)
