"""Compare each job with its reference SQL, where one exists, on sample, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ledgerloom.catalog import JOBS
from ledgerloom.cross_check import list_statement_names
from tests.comparing import assert_matches_sql

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in list_statement_names()]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, hostile_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since one job on such small inputs leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "hostile": hostile_dir, "empty": empty_dir}

    def compare(job: str, data: str) -> None:
        assert_matches_sql(JOBS[job](spark, data_dirs[data]), job, data_dirs[data])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    original_conf = spark.conf.getAll
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["job"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)
    assert (
        spark.conf.getAll == original_conf
    ), "a job has changed the settings of its caller's session"


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("data", ["sample", "hostile", "empty"])
def test_job_matches_reference_sql(comparisons, job, data):
    comparisons[job, data].result()
