"""Check that each job with a reference `.sql` file returns the same rows as that query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetledger.catalog import read_reference_sql, jobs
from tests.support.tables import assert_matches_sql

JOBS_WITH_SQL = {name: job for name, job in jobs().items() if read_reference_sql(job)}


@pytest.fixture(scope="module")
def comparisons(spark, request, typical, messy):
    """Run the selected comparisons concurrently, since query planning dominates runtime on small tables."""

    def run_comparison(name, dataset):
        folder = {"typical": typical, "messy": messy}[dataset]
        result = JOBS_WITH_SQL[name](spark, folder)
        assert_matches_sql(result, read_reference_sql(JOBS_WITH_SQL[name]), folder)
        return result

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["typical", "messy"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, capsys, name, dataset):
    result = comparisons[name, dataset].result()
    result.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )
