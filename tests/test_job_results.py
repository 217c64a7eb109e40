"""Tests for every job with an exact expected result, on both sample and edge-case data."""

import pytest
from tests.expectations import MODELS, SQL_STATEMENTS, running_checks


@pytest.fixture(scope="module")
def checks(request, spark):
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    cases = [
        (request.getfixturevalue(params["dataset"]), params["job"])
        for params in selected_params
    ]
    with running_checks(spark, cases) as futures:
        yield futures


@pytest.mark.parametrize("job", [*SQL_STATEMENTS, *MODELS])
def test_job_returns_expected_rows(checks, dataset, job):
    assert checks[dataset, job].result() > 0
