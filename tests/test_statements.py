"""Check every job with an exact result against its reference SQL statement."""

import pytest

from ledgerloom.catalog import jobs
from ledgerloom.statements import has_statement, load_statement
from tests.compare import run_sql, assert_matches_statement

EXACT_JOBS = [name for name in jobs() if has_statement(name)]


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_realistic_data(spark, small_bank, name):
    assert_matches_statement(jobs()[name](spark, small_bank), name, small_bank)


@pytest.mark.usefixtures("as_if_large", "far_from_utc")
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_edge_cases_across_batches(spark, in_batches, name):
    assert len(
        run_sql(in_batches, load_statement(name))
    ), "the tables give this job nothing to find"
    assert_matches_statement(jobs()[name](spark, in_batches), name, in_batches)


@pytest.mark.parametrize("name", jobs())
def test_job_handles_empty_tables(spark, empty_bank, name):
    result_df = jobs()[name](spark, empty_bank)
    if name in EXACT_JOBS:
        assert_matches_statement(result_df, name, empty_bank)
    else:
        assert result_df.count() == 0
