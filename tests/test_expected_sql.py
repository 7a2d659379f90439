"""Every query that has a SQL statement of its result returns exactly that result."""

import os

import pytest

from accountpulse import jobs
from accountpulse.plans import expected_sql

from ._compare import duckdb_over, rows_of, sql_rows

NAMES = sorted(expected_sql.all_queries())


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_its_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    got = rows_of(df)
    expected = sql_rows(con, expected_sql.statement(name), df.columns)
    assert len(got) > 0
    assert got == expected


def test_statements_compose():
    for name, sql in expected_sql.all_queries().items():
        assert sql.lstrip().upper().startswith(("SELECT", "WITH")), name
