"""Check that each job with a SQL equivalent returns the same rows as its reference query in DuckDB."""

import pytest

from noonarc.plans import sql
from noonarc.plans.catalog import JOBS
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(spark, data_dir, for_each_name):
    return for_each_name(
        lambda name: (JOBS[name](spark, data_dir).toArrow(), run_sql(name, data_dir))
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name in sql.names()])
def test_job_matches_reference_sql(results, name):
    assert_same_rows(*results[name].result())
