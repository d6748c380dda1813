import re

import pytest

from stopwise.plans.catalog import all_jobs, get_job_sql
from tests.compare import assert_same_rows, get_physical_plan, run_sql

JOBS = {name: job for name, job in all_jobs().items() if get_job_sql(job)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_reference(spark, data_dir, name):
    job = JOBS[name]
    actual = job(spark, data_dir)
    expected = run_sql(get_job_sql(job), data_dir)
    assert actual.columns == expected.column_names
    assert len(expected) > 0
    assert_same_rows(actual, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(actual)
    )
