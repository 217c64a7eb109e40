"""Expected output for jobs with exact results, computed by a SQL statement or a brute-force reference model."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from loadcrest import plans
from loadcrest.cli import discover_jobs
from tests.models import databases, scripts, semicolon, structures
from tests.support import assert_rows, sql_result

JOBS = discover_jobs()
SQL_STATEMENTS = {
    path.stem: path.stem
    for path in sorted(Path(plans.__file__).with_name("sql").glob("*.sql"))
}
SQL_STATEMENTS["stream_source_report"] = "envelope_source_report"
MODELS = {
    name: model
    for module in (databases, semicolon, scripts, structures)
    for name, model in vars(module).items()
    if name in JOBS
}


def check_result(result, dataset: str, job: str) -> int:
    """Assert that a job's result matches the expected rows and return the row count."""
    if job in SQL_STATEMENTS:
        columns, expected = sql_result(dataset, SQL_STATEMENTS[job])
        assert result.columns == columns
    else:
        expected = list(MODELS[job](dataset))
    assert_rows(result, expected, blurred=("mean_demand",))
    return len(expected)


@contextmanager
def running_checks(
    spark, cases: Iterable[tuple[str, str]]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run and check (dataset, job) pairs concurrently, since a single job leaves most cores idle."""

    def run_check(dataset: str, job: str) -> int:
        return check_result(JOBS[job](spark, dataset), dataset, job)

    pool = ThreadPoolExecutor(5)
    try:
        yield {case: pool.submit(run_check, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
