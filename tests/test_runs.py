"""Tests for the daily run, watchlist capture and retries of failed runs."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from postweir.operators.search import match_watchlist
from postweir.plans.ingest import capture, daily, staged
from postweir.sources.capture_logs import read_logged_records
from postweir.sources.run_log import RunLog, RunStopped, read_run_events, with_retries
from postweir.sources.tables import read_table
from tests.support.compare import as_tuples, assert_same_rows
from tests.support.records import RUN_TIME, START, captured, post, table


@pytest.fixture
def index(spark):
    rows = [
        {"id": n, "created_at": START + timedelta(n), "text": "BRASIL!"}
        for n in range(1, 5)
    ]
    return table(
        spark, "search_index", [*rows, rows[2], {"id": 5, "text": "brasil"}, {"id": 6}]
    )


@pytest.fixture
def statuses(spark):
    return table(
        spark, "statuses", [{"id": n} | post(str(n), "7") for n in (1, 2, 4, 5)]
    )


def test_daily_run_records_missing_ids_and_stores_fetched_posts(
    spark, index, statuses, out
):
    stored_tables = daily.run_daily(index, statuses, out, RUN_TIME, limit=3)
    assert as_tuples(stored_tables["posts"], "id") == [("2",), ("4",)]
    assert (stored_tables["users"].count(), stored_tables["retweets"].count()) == (4, 2)
    assert as_tuples(spark.read.parquet(f"{out}/missing"), "id") == [(3,)]
    assert as_tuples(read_run_events(spark, out), "event_no", "event", "outcome") == [
        (1, "started", None),
        (2, "captured", "error"),
        (3, "completed", "error"),
    ]


def test_daily_run_retry_skips_completed_capture(
    spark, index, statuses, out, monkeypatch
):
    def raise_storage_error(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily, "stage_and_store", raise_storage_error)
        daily.run_daily(index, statuses, out, RUN_TIME, limit=1)
    stored_tables = daily.run_daily(index, statuses, out, RUN_TIME, limit=1)

    assert as_tuples(stored_tables["posts"], "id") == [("4",)]
    run_log = RunLog(spark, out, RUN_TIME)
    assert run_log.events() == ["started", "captured", "failed", "started", "completed"]
    assert run_log.outcome_of("completed") == "success"


def test_stopped_run_resumes_without_rewriting_tables(spark, out):
    captures_df = table(spark, "captures", captured([post("1", "7"), post("1", "7")]))
    with pytest.raises(RunStopped):
        daily.store_captures(captures_df, out, RUN_TIME, stop_before="retweets")
    partial_paths = set(Path(out).rglob("*.parquet"))
    assert {path.parts[-3] for path in partial_paths} == {"posts", "users"}
    assert "completed" not in RunLog(spark, out, RUN_TIME).events()

    stored_tables = daily.store_captures(captures_df, out, RUN_TIME)
    final_paths = set(Path(out).rglob("*"))
    assert partial_paths < final_paths
    assert [df.count() for df in stored_tables.values()] == [2, 4, 2]

    daily.store_captures(captures_df, out, RUN_TIME)
    assert set(Path(out).rglob("*")) == final_paths


def test_with_retries_raises_after_two_retries():
    attempts = []

    def always_fail(attempt):
        attempts.append(attempt)
        raise RunStopped

    with pytest.raises(RunStopped):
        with_retries(always_fail)
    assert attempts == [0, 1, 2]


def test_watchlist_capture_writes_log_and_status_per_term_and_day(
    spark, index, statuses, out
):
    terms_df = table(
        spark, "search_terms", [{"term_id": 8, "term": "sil"}, {"term_id": 9}]
    )
    capture.capture_watchlist(index, statuses, terms_df, out, limit=1)
    logged_df = read_logged_records(spark, f"{out}/logs")
    assert as_tuples(logged_df, "folder", "capture_date", "id_str") == [
        ("term_8", START.date() + timedelta(n), str(n)) for n in (1, 2, 4)
    ]
    assert as_tuples(spark.read.parquet(f"{out}/missing"), "term_id", "id") == [(8, 3)]
    report = as_tuples(spark.read.parquet(f"{out}/report"), "day", "status")
    assert [status for _, status in report] == [
        "success",
        "success",
        "error",
        "success",
    ]


def test_watchlist_matches_are_independent_of_inline_term_limit(spark, odd_dir):
    posts_df, terms_df = (
        read_table(spark, odd_dir, name) for name in ("search_index", "search_terms")
    )
    assert_same_rows(
        match_watchlist(posts_df, terms_df, inline_terms=2),
        match_watchlist(posts_df, terms_df),
    )


def test_jobs_sharing_output_folder_preserve_daily_run_files(spark, odd_dir, out):
    def list_daily_paths():
        folders = ("logs", "missing", "staging", "store")
        return {path for folder in folders for path in Path(out, folder).rglob("*")}

    daily.daily_collect_and_store(spark, odd_dir, out=out)
    original_paths = list_daily_paths()
    for job in (
        staged.store_staged_datasets,
        staged.store_staged_users,
        capture.capture_watchlist_days,
        capture.append_capture_log,
        daily.restart_failed_run,
    ):
        assert not job(spark, odd_dir, out=out).isEmpty()
    assert list_daily_paths() == original_paths
