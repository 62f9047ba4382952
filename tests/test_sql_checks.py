"""Each query equals its independent DuckDB statement on the smallest tables and, when
present, on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from compare import compare
from ridetime.plans import queries as q
from ridetime.plans.sql_checks import BY_QUERY


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_sql(spark, small_dir, name):
    ok, msg = compare(getattr(q, name)(spark, small_dir), BY_QUERY[name], small_dir)
    assert ok, msg
