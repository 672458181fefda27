"""Test that each job with a reference SQL statement returns the same rows as that statement."""

import pytest

from broadsheet.cli import TABLE_JOBS
from broadsheet.sql_statements import load_statements
from tests.comparison import assert_same_rows, run_sql

STATEMENTS = load_statements()


@pytest.mark.parametrize("folder", ["odd", "sample"])
@pytest.mark.parametrize("job", [name for name in TABLE_JOBS if name in STATEMENTS])
def test_job_matches_reference_sql(result, folders, job, folder):
    assert_same_rows(result, run_sql(STATEMENTS[job], folders[folder]))
