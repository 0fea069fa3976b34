"""Every job with a SQL statement returns the same rows as DuckDB, on the
regular tables and on the small copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from cadenza.plans import jobs
from cadenza.plans.sql_statements import SQL_BY_JOB
from tests.compare import assert_same_rows

NAMES = sorted(SQL_BY_JOB)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_statements(spark, sf_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_dir), sf_dir, SQL_BY_JOB[name])


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_statements_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), odd_dir, SQL_BY_JOB[name])
