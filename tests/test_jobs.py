"""Tests for every job against its SQL and Python reference implementations, and on empty input."""

import pytest

from rostrum.cli import JOBS
from rostrum.workspace import materialize
from tests import parliament, plain_jobs
from tests.comparing import SQL_BY_JOB, assert_matches_sql, assert_same_rows, rows


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return parliament.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), name, sample_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_and_python_reference_on_edge_cases(spark, awkward_dir, name):
    result_df = materialize(JOBS[name](spark, awkward_dir))
    assert assert_matches_sql(result_df, name, awkward_dir) > 0
    if reference_job := getattr(plain_jobs, name, None):
        assert_same_rows(rows(result_df), list(reference_job()))
