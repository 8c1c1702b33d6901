"""Test that every job matches its reference SQL, where one exists, and handles empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    assert_tables_equal,
    override_block_size,
    append_input_file,
    expected,
    setting,
    get_reference_sql,
)
from tickloom.catalog import JOBS
from tickloom.models.learners import NotEnoughData
from tickloom.plans import serving
from tickloom.sources.tables import SCHEMAS


def run_selected_jobs(request, run_job):
    """Call ``run_job`` for each job in the selected tests. Jobs run concurrently because query planning dominates."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            job: pool.submit(run_job, job)
            for job in dict.fromkeys(
                item.callspec.params["job"] for item in selected_tests
            )
        }


@pytest.fixture(
    scope="module", params=["sample tables", "every series cut", "awkward tables"]
)
def results(request, spark, data_root, tmp_path_factory):
    """Map each job to a future holding its Spark result and its reference SQL result."""
    data_dir, block_rows, ansi_enabled = {
        "sample tables": (data_root / "sf0.01", None, "false"),
        "every series cut": (data_root / "sf0.01", 70, "true"),
        "awkward tables": (tmp_path_factory.mktemp("awkward"), None, "true"),
    }[request.param]
    if request.param == "awkward tables":
        write_edge_case_tables(data_root / "sf0.001", data_dir)
    with override_block_size(spark, block_rows), setting(
        spark, "spark.sql.ansi.enabled", ansi_enabled
    ):
        return run_selected_jobs(
            request,
            lambda job: (
                JOBS[job](spark, str(data_dir)).toArrow(),
                expected(job, data_dir),
            ),
        )


@pytest.mark.parametrize("job", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(results, job):
    assert_tables_equal(*results[job].result())


@pytest.fixture(scope="module")
def results_without_input(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        append_input_file(data_dir, table_name, [])
    return run_selected_jobs(
        request, lambda job: JOBS[job](spark, str(data_dir)).collect()
    )


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables(results_without_input, job):
    future = results_without_input[job]
    if JOBS[job].__module__ == serving.__name__:
        assert isinstance(
            future.exception(), NotEnoughData
        ), "Serving must not start without a model."
    else:
        assert future.result() == []
