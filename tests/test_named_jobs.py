"""Tests for named jobs: reference SQL parity on sample and edge-case tables, and empty input."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postweir.catalog import get_all_jobs, get_reference_sql
from postweir.operators.skew import GROUP_ROWS_CONF_KEY
from tests.support.compare import as_dicts, assert_same_rows, run_duckdb_query
from tests.support.records import captured, post, write_tables

JOBS = get_all_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
EMPTY_INPUT_ROW_COUNTS = {"lake_column_profile": 40, "language_place_cube": 1}
FULL_PROFILE_JOBS = {
    "append_capture_log",
    "export_three_datasets",
    "flatten_users",
    "replay_legacy_datasets",
    "restart_failed_run",
}


@pytest.fixture(scope="module")
def unreadable_dir(tmp_path_factory):
    """Write captures where both profiles' ``time_zone`` has the wrong type, so reading it fails."""
    data_dir = write_tables(tmp_path_factory.mktemp("unreadable"))
    original, repost = (
        post(n, user={"id_str": n, "time_zone": 0.5}) for n in ("1", "2")
    )
    captures = pa.Table.from_pylist(captured([repost | {"retweeted_status": original}]))
    pq.write_table(captures, f"{data_dir}/captures.parquet")
    return data_dir


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected (job, folder). Small jobs mostly wait, so run them concurrently."""
    tests = (item for item in request.session.items if item.module is request.module)
    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"]) for test in tests
    ]
    if "TEST_DATA_DIR" not in os.environ:
        cases = [(name, folder) for name, folder in cases if folder != "sample_dir"]
    data_dirs = {folder: request.getfixturevalue(folder) for _, folder in cases}

    def run_job(name: str, folder: str) -> list[dict]:
        session = spark.newSession()
        if folder == "odd_dir":
            session.conf.set(GROUP_ROWS_CONF_KEY, "3")
        return as_dicts(JOBS[name](session, data_dirs[folder]))

    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(request, results, name, folder):
    expected = run_duckdb_query(
        get_reference_sql(JOBS[name]), request.getfixturevalue(folder)
    )
    assert expected, "the tables give this job nothing to find"
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(results, name, folder):
    assert len(results[name, folder].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("folder", ["unreadable_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_prunes_profile_fields_unless_it_copies_full_profiles(
    results, name, folder
):
    error = results[name, folder].exception()
    assert (
        "FAILED_READ_FILE" in str(error) if name in FULL_PROFILE_JOBS else error is None
    )
