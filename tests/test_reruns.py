"""Tests that rerunning a job on the same or additional input neither duplicates nor loses rows."""

from __future__ import annotations

import json
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postweir.catalog import get_all_jobs, get_reference_sql
from postweir.operators.search import fetch_records
from postweir.plans.estimates.audiences import approx_rolling_accounts
from postweir.plans.ingest.daily import run_daily
from postweir.plans.ingest.load import load_logs
from postweir.plans.ingest.schedule import DailySchedule
from postweir.session import run_concurrently
from postweir.sources.capture_logs import read_log_lines
from postweir.sources.tables import read_table
from postweir.sources.versioned import MAX_FOLDERS, VersionedTable
from postweir.streaming import ingest
from postweir.streaming.replay import StreamReplay
from tests.support.compare import (
    as_dicts,
    as_tuples,
    assert_same_rows,
    run_duckdb_query,
)
from tests.support.records import RUN_TIME, START, captured, post, table, write_tables

DAY = date(2022, 7, 8)


def write_log(log_dir: Path, day: date, *lines: str) -> None:
    (log_dir / "collector").mkdir(parents=True, exist_ok=True)
    (log_dir / "collector" / f"output_json_tweets_{day}.txt").write_text(
        "\n".join(lines)
    )


def test_same_day_runs_with_output_uri_store_each_record_once(spark, tmp_path):
    index_df = table(
        spark, "search_index", [{"id": 1, "text": "one"}, {"id": 2, "text": "two"}]
    )
    statuses_df = table(spark, "statuses", [{"id": n} | post(str(n)) for n in (1, 2)])
    for hour, term in enumerate(["one", "two", "nothing"]):
        stored_tables = run_daily(
            index_df, statuses_df, tmp_path.as_uri(), RUN_TIME.replace(hour=hour), term
        )
    assert stored_tables["posts"].isEmpty()
    assert as_tuples(spark.read.parquet(f"{tmp_path}/store/posts"), "id") == [
        ("1",),
        ("2",),
    ]


def test_daily_load_reads_only_logs_for_its_date(spark, tmp_path, out):
    log_dir = tmp_path / "logs"
    for offset in map(timedelta, range(3)):
        write_log(log_dir, DAY + offset, json.dumps(post(str(offset.days))))
        load_logs(spark, str(log_dir), out, RUN_TIME + offset, ["posts"], DAY + offset)
    assert as_tuples(spark.read.parquet(f"{out}/store/posts"), "id") == [
        ("0",),
        ("1",),
        ("2",),
    ]
    (input_file,) = read_log_lines(spark, str(log_dir), DAY).inputFiles()
    assert input_file.endswith(f"{DAY}.txt")


def test_empty_rerun_clears_rows_from_previous_attempt(spark, tmp_path, out):
    schedule = DailySchedule(spark, out)
    log_dir = tmp_path / "logs"
    # The second line is deliberately malformed.
    for lines, expected_count in [([json.dumps(post("1")), "{torn"], 1), ([" "], 0)]:
        write_log(log_dir, DAY, *lines)
        schedule.stage(str(log_dir), DAY)
        DailySchedule(spark, out).store(DAY)
        assert schedule.read("posts").count() == expected_count
        assert spark.read.parquet(f"{out}/quarantine").count() == expected_count


def test_late_arriving_capture_is_merged_into_daily_sketch(spark, tmp_path, out):
    *initial_captures, late_capture = captured(
        post("1", str(account)) for account in range(51)
    )
    for captures in (initial_captures, [late_capture], [late_capture]):
        daily_df = approx_rolling_accounts(
            spark, write_tables(tmp_path, captures=captures), out=out
        )
    assert as_tuples(daily_df, "captures", "day_accounts") == [(51, 51)]


def test_streaming_jobs_process_new_files_incrementally(spark, odd_dir, tmp_path, out):
    streaming_jobs = [
        job for name, job in get_all_jobs().items() if name.startswith("stream_")
    ]

    def run_job(job):
        return as_dicts(job(spark.newSession(), str(tmp_path), out=out))

    pq.write_table(
        pq.read_table(f"{odd_dir}/statuses.parquet"), tmp_path / "statuses.parquet"
    )
    for batch in (0, 1):
        for name in ("captures", "log_lines", "search_index"):
            source = pq.read_table(f"{odd_dir}/{name}.parquet")
            table_dir = tmp_path / f"{name}.parquet"
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                source.take([*range(batch, len(source), 2)]),
                table_dir / f"{batch}.parquet",
            )
        results = run_concurrently(
            spark, *(partial(run_job, job) for job in streaming_jobs)
        )

    assert len(streaming_jobs) == 8
    for job, rows in zip(streaming_jobs, results):
        if job is ingest.stream_new_posts:
            expected = run_duckdb_query(
                "SELECT DISTINCT id_str AS post_id FROM captures", odd_dir
            )
            assert_same_rows([{"post_id": row["post_id"]} for row in rows], expected)
        else:
            assert_same_rows(rows, run_duckdb_query(get_reference_sql(job), odd_dir))

    hits = results[streaming_jobs.index(ingest.stream_search_fetch)]
    loaded_df = load_logs(
        spark, f"{out}/search_feed/logs", out, RUN_TIME, ["retweets"]
    )["retweets"]
    assert loaded_df.count() == sum(hit["outcome"] == "fetched" for hit in hits) > 0


def test_text_logs_are_ingested_incrementally(spark, tmp_path, out):
    log_dir = tmp_path / "logs"
    for day_offset in range(2):
        write_log(
            log_dir, DAY + timedelta(day_offset), "", json.dumps(post(str(day_offset)))
        )
        posts_df = ingest.stream_ingest_logs(
            spark, str(tmp_path), out=out, logs=str(log_dir)
        )
    assert as_tuples(posts_df, "id", "line_no") == [("0", 1), ("1", 1)]


def test_replay_rejects_modified_single_file_source(spark, tmp_path, out):
    StreamReplay(spark, write_tables(tmp_path), out).stream("search_index")
    modified_dir = write_tables(tmp_path, search_index=[{"id": 1, "created_at": START}])
    with pytest.raises(ValueError, match="has changed"):
        StreamReplay(spark, modified_dir, out).stream("search_index")


def test_small_upserts_do_not_rewrite_large_base_table(spark, out):
    versioned_table = VersionedTable(spark, out, keys=["id"])
    versioned_table.replace(
        spark.range(100_000).selectExpr("id", "xxhash64(id) AS value")
    )
    (base_folder,) = versioned_table.version().folders
    for batch in range(40):
        versioned_table.upsert(
            spark.sql(f"SELECT {batch}L id, 0L value, {batch % 2} = 1 is_deleted")
        )
    folders = versioned_table.version().folders
    assert folders[0] == base_folder and len(folders) <= MAX_FOLDERS
    assert as_tuples(versioned_table.read().filter("id < 40")) == [
        (n, 0) for n in range(0, 40, 2)
    ]


def test_late_arriving_id_does_not_widen_statuses_scan_range(
    spark, tmp_path, configure
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    statuses_df = read_table(spark, write_tables(tmp_path), "statuses")
    hits_df = spark.range(10**9, 10**9 + 3).union(spark.range(7, 8))
    plan = (
        fetch_records(hits_df, statuses_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "LessThanOrEqual(id,7)" in plan and "GreaterThanOrEqual(id,1000000000)" in plan
    )
