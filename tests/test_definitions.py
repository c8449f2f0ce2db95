"""Tests that every job with an SQL definition returns exactly the same rows as that query."""

import pytest

from sleetmart.catalogue import jobs
from sleetmart.definitions import list_query_names
from tests.support import assert_same_rows, expected_rows

JOBS = jobs()
SQL_DEFINED_JOBS = [name for name in JOBS if name in list_query_names()]


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition_on_raw_tables(spark, raw, name):
    assert_same_rows(JOBS[name](spark, raw), expected_rows(name, raw))
