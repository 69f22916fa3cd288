"""Every query with a SQL statement of its result matches DuckDB on the small and odd tables."""

import os

import pytest

import oracle
from wrenchline import jobs
from wrenchline.plans import reference_sql, reference_sql_names

NAMES = reference_sql_names()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, folder, name):
    got = oracle.rows_of_spark(getattr(jobs, name)(spark, folder))
    want = oracle.rows_of_duck(oracle.duck(folder), reference_sql(name))
    assert got == want, oracle.diff(got, want)
