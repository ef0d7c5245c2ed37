"""Every batch job with reference SQL returns exactly the reference rows."""

from __future__ import annotations

import pytest

from ledgerlab.plans import reference_sql
from tests.jobs import BATCH_JOBS
from tests.reference import compare_rows, run_reference

SQL = reference_sql()
NAMES = sorted(n for n in SQL if n in BATCH_JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_at_sf001(spark, sf001, name):
    df = BATCH_JOBS[name](spark, sf001)
    names, expected = run_reference(SQL[name], sf001)
    assert df.columns == names
    problems = compare_rows(df.collect(), expected)
    assert not problems, problems


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_tables(spark, odd, name):
    df = BATCH_JOBS[name](spark, odd)
    names, expected = run_reference(SQL[name], odd)
    problems = compare_rows(df.collect(), expected)
    assert not problems, problems
