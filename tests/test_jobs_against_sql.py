"""Check every job that has a reference SQL query against DuckDB's result on the same tables."""

import pytest

from tabsift.catalog import render_duckdb_sql, jobs, list_sql_files
from tests.support import assert_matches_sql

JOBS_WITH_SQL = sorted(jobs().keys() & list_sql_files().keys())


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(jobs()[name](spark, data_dir), data_dir, render_duckdb_sql(name))
