"""Test that every job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from ledgerloom.catalog import get_all_jobs, load_sql_statements
from tests.support import assert_matches_sql

JOBS = get_all_jobs()
STATEMENTS = load_sql_statements()


@pytest.fixture(params=[name for name in JOBS if name in STATEMENTS])
def check(spark, request):
    return lambda data_dir: assert_matches_sql(
        JOBS[request.param](spark, data_dir), STATEMENTS[request.param], data_dir
    )


def test_matches_sql_on_sample_data(check, sample_dir):
    check(sample_dir)


def test_matches_sql_on_edge_cases_in_non_utc_session(check, awkward_dir, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Chatham"})
    check(awkward_dir)


def test_matches_sql_on_empty_tables(check, empty_dir):
    check(empty_dir)
