"""Check that each job with a reference SQL query returns the same rows and column types as that query.

The edge-case dataset runs with a cluster-like configuration; the sample and empty datasets use the defaults.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from studyfacts import restated
from studyfacts.jobs import get_all_jobs
from tests.support import CLUSTER_LIKE_CONF, assert_matches_reference

JOBS = get_all_jobs()
DATA_DIR_FIXTURES = ["awkward_dir", "sample_dir", "empty_dir"]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected test case. One small job leaves most cores idle, so four run concurrently."""
    sessions = {tables: spark.newSession() for tables in DATA_DIR_FIXTURES}
    for conf_key, value in CLUSTER_LIKE_CONF.items():
        sessions["awkward_dir"].conf.set(conf_key, value)

    def run_job(name, tables, data_dir):
        return JOBS[name](sessions[tables], data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, **case, data_dir=request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", [name for name in JOBS if name in restated.names()])
def test_job_matches_reference_sql(results, request, name, tables):
    assert_matches_reference(
        results[name, tables].result(), name, request.getfixturevalue(tables)
    )
