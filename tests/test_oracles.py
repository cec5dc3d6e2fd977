"""Every job that has reference SQL must return exactly what the SQL returns at sf0.01."""

import pytest

from agentlake.jobs import JOBS
from agentlake.plans import sql as reference_sql
from tests.oracle import assert_matches

NAMES = reference_sql.names()


def test_every_reference_sql_has_a_job():
    missing = [n for n in NAMES if n not in JOBS]
    assert not missing


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    assert_matches(df, reference_sql.load(name), sf001)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    assert_matches(JOBS[name](spark, odd), reference_sql.load(name), odd)
