"""Every job with a reference SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from claimlens import jobs
from claimlens.reference_sql import statements
from tests.compare import assert_same

STATEMENTS = statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    n = assert_same(df, sf001, STATEMENTS[name])
    assert n >= 0


def test_every_statement_has_a_job():
    assert all(hasattr(jobs, n) for n in STATEMENTS)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, odd, STATEMENTS[name])
