"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from quillwort import jobs
from quillwort.cli import discover_jobs
from tests.large_tables import large_table_routes
from tests.support import (
    assert_same_rows,
    get_data_dir,
    query_duckdb,
    get_physical_plan,
)

JOBS = discover_jobs()
SQL_STATEMENTS = {
    name.lower(): statement
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    if module_info.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module_info.name)).items()
    if name.lower() in JOBS
}


def check(spark, name, folder):
    job = JOBS[name]
    job_kwargs = (
        {"database": name} if "database" in inspect.signature(job).parameters else {}
    )
    result_df = job(spark, folder, **job_kwargs)
    assert_same_rows(result_df, query_duckdb(folder, SQL_STATEMENTS[name]))
    plan = get_physical_plan(result_df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, spark, awkward, empty):
    """Submit the selected checks for one dataset and yield their futures by job name.

    The checks run concurrently because each spends most of its time waiting.
    """
    folder = {"awkward": awkward, "empty": empty}.get(request.param) or get_data_dir(
        "sf0.01"
    )
    selected_tests = (
        test for test in request.session.items if "checks" in test.fixturenames
    )
    job_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    routing_context = large_table_routes(spark) if folder == awkward else nullcontext()
    with routing_context, ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(check, spark, name, folder) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(checks, name):
    checks[name].result()
