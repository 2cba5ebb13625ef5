"""Every job that has reference SQL returns exactly what that SQL returns."""

from __future__ import annotations

import pytest

from stepwise import jobs
from stepwise.sql import all_queries
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

ORACLES = all_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(sf01), ORACLES[name], df.columns)
    assert_same(got, want)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    df = getattr(jobs, name)(spark, odd)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(odd), ORACLES[name], df.columns)
    assert_same(got, want)
