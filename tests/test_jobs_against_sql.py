"""Every job with a SQL statement of its result returns exactly that result."""

from __future__ import annotations

import pytest

from market_pulse.plans import expected_sql, jobs
from tests.compare import duckdb_over, same_rows, spark_rows, sql_rows


@pytest.fixture(scope="module")
def con(sf01):
    return duckdb_over(sf01)


@pytest.mark.parametrize("name", sorted(expected_sql.BY_JOB))
def test_job_matches_sql(spark, sf01, con, name):
    # Run for yesterday by default; the statement is about a day of the tables.
    day = {"day": jobs.DEFAULT_DAY} if name == "daily_run" else {}
    actual = spark_rows(getattr(jobs, name)(spark, sf01, **day))
    expected = sql_rows(con, expected_sql.BY_JOB[name])
    ok, why = same_rows(actual, expected)
    assert ok, f"{name}: {why}"
