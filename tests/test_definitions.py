"""Test that each job with a SQL definition returns the same columns and rows as that query."""

import pytest

from blockgauge.definitions import get_sql_definition
from blockgauge.registry import discover_jobs
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_sql_definition(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_definition(spark, data_dir, name):
    job = JOBS_WITH_SQL[name]
    result_df = job(spark, data_dir)
    expected = run_sql(data_dir, get_sql_definition(job))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
