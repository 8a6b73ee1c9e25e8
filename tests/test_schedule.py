"""Tests for the scheduled load: which dates are processed and which logs each run reads."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from postweir.plans.ingest import schedule
from postweir.plans.ingest.schedule import DailySchedule, run_daily_schedule
from tests.support.compare import as_tuples
from tests.support.records import post
from tests.support.traffic import measured_traffic

LAYOUTS = {
    "collector": "{folder}/{name}",
    "spark": "folder={folder}/file_name={name}/part=all/part-0.txt",
}


@pytest.fixture
def logs(tmp_path) -> str:
    return str(tmp_path / "daily logs")


@pytest.fixture(params=LAYOUTS)
def write_log(request, logs):
    def write(name: str, *lines: str, folder: str = "a+b 100%") -> None:
        path = Path(
            logs,
            LAYOUTS[request.param].format(folder=folder, name=f"output_json_{name}"),
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines))

    return write


def test_backfill_lists_and_reads_logs_once(
    spark, write_log, logs, out, tmp_path, monkeypatch
):
    write_log("tweets_2022-07-08.txt", json.dumps(post("1")), *[""] * 1000)
    write_log("tweets_2022-07-09.txt", json.dumps(post("2")))
    reader_spy = Mock(wraps=schedule.read_log_lines)
    monkeypatch.setattr(schedule, "read_log_lines", reader_spy)
    with measured_traffic(spark, tmp_path) as metrics:
        stored_df = run_daily_schedule(spark, "", out=out, logs=logs)

    assert as_tuples(stored_df.filter("dataset = 'posts'"), "id") == [("1",), ("2",)]
    assert 1000 < metrics.rows_read < 1100
    assert [call.args[2:] for call in reader_spy.call_args_list] == [
        (),
        (date(2022, 7, 9),),
    ]


def test_schedule_runs_only_for_dates_with_log_lines(spark, write_log, logs, out):
    # The malformed lines and unusual file names are synthetic test data.
    duplicate_line = json.dumps(post("1", full_text=""))
    write_log("tweets_2022-07-08.txt", json.dumps(post("hidden")))
    write_log(
        "error_2022-07-08.txt",
        duplicate_line,
        duplicate_line,
        json.dumps(post(None)),
        "{torn",
    )
    write_log("tweets_2022-07-09.txt")
    write_log("tweets_2022-07-09.txt", "", folder="blank")
    write_log("tweets_2022-07-10.txt")
    write_log("tweets_2022-07-11.txt.bak", duplicate_line)
    write_log("tweets_2022-02-30.txt", duplicate_line)
    stored_df = run_daily_schedule(spark, "", out=out, logs=logs)

    staging_dirs = Path(out, "scheduled/staging/posts").iterdir()
    assert sorted(folder.name for folder in staging_dirs) == [
        "2022-07-08",
        "2022-07-09",
    ]
    assert as_tuples(stored_df.groupBy("dataset", "id", "label").count()) == [
        ("posts", "1", None, 2),
        ("retweets", "1", None, 2),
        ("users", None, None, 4),
    ]
    quarantine_df = spark.read.parquet(f"{out}/scheduled/quarantine")
    assert as_tuples(quarantine_df, "reason") == [("missing_id",), ("not_json",)]


def test_rerun_of_latest_date_loads_late_arriving_logs(
    spark, write_log, logs, out, monkeypatch
):
    original_store = DailySchedule.store

    def store_then_write_late_log(self, day):
        original_store(self, day)
        write_log("tweets_2022-07-08.txt", json.dumps(post("2")), folder="late")

    write_log("tweets_2022-07-08.txt", json.dumps(post("1")))
    monkeypatch.setattr(DailySchedule, "store", store_then_write_late_log)
    stored_df = run_daily_schedule(spark, "", out=out, logs=logs)
    assert as_tuples(stored_df.filter("dataset = 'posts'"), "id") == [("1",), ("2",)]
