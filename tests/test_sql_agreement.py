"""Check that every job with a reference SQL query returns the same result as that query."""

import re
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugeworks.jobs.catalogue import all_jobs
from tests.comparison import assert_matches_sql, physical_plan

STATEMENTS = {
    name: statement
    for name, job in all_jobs().items()
    if (statement := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Return a completed comparison future per selected job. Jobs run concurrently, as one leaves most cores idle."""

    def check_job(name: str) -> None:
        result_df = all_jobs()[name](spark, tables)
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython", physical_plan(result_df)
        )
        assert_matches_sql(result_df, tables, STATEMENTS[name])

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
