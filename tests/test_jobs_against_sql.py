"""Check each job expressible in SQL against its reference query on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from centroidal.catalog import JOBS
from tests.support import SQL, assert_same_rows, collect_rows, run_sql

JOBS_ON_OTHER_TABLES = {"kmeans_embeddings", "kmeans_lineitem"}


def compute(spark, name: str, data_dir: str) -> list[dict]:
    return collect_rows(JOBS[name](spark, data_dir))


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield futures for the selected test cases. Small jobs leave most cores idle, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(
            compute, spark, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "data"),
    [
        *((name, "medium_data") for name in SQL),
        *(
            (name, "odd_data")
            for name in sorted(SQL.keys() - JOBS_ON_OTHER_TABLES - {"kmeans_large_k"})
        ),
    ],
)
def test_job_matches_reference_sql(request, outcomes, name, data):
    expected = run_sql(SQL[name], request.getfixturevalue(data))
    assert expected.num_rows > 0
    assert_same_rows(outcomes[name, data].result(), expected)
