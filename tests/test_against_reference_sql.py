"""Every job with reference SQL matches it on the mid-size and the odd tables."""

import os

import pytest

from rangekit.plans import jobs
from rangekit.plans.oracle import oracle_sql

from .oracle_compare import compare

NAMES = sorted(oracle_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(jobs, name)(spark, base)
    problem = compare(df, base, oracle_sql()[name])
    assert problem is None, problem
