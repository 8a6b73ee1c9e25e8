"""Tests for streaming queries with restarts, replayed batches and late-arriving data."""

from __future__ import annotations

import json
import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from postweir.sources.capture_logs import stream_log_lines
from postweir.sources.tables import TABLE_SCHEMAS, read_table
from postweir.sources.versioned import VersionedTable
from postweir.streaming import ingest, live_tables, sessions
from postweir.streaming.state import upsert_batches
from tests.support.compare import as_tuples
from tests.support.records import START, captured, post, table, time_text


class StreamInput:
    """A Parquet streaming source for an input table that tests can append rows to."""

    def __init__(self, spark, root, name):
        self.spark = spark
        self.name = name
        self.path = root / name
        self.path.mkdir()
        self.stream = spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
            str(self.path)
        )

    def add(self, rows):
        table(self.spark, self.name, rows).coalesce(1).write.mode("append").parquet(
            str(self.path)
        )


@pytest.fixture
def captures(spark, tmp_path):
    return StreamInput(spark, tmp_path, "captures")


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


def run_batch_twice(writer, output_dir):
    """Run a batch, then replay it by simulating a crash before the checkpoint commit."""
    run_available_now(writer)
    checkpoint = Path(output_dir, "checkpoint")
    last_batch_id = max(int(path.name) for path in checkpoint.glob("commits/[0-9]*"))
    last_commit_files = [str(last_batch_id), f".{last_batch_id}.crc"]
    crashed_checkpoint = shutil.copytree(
        checkpoint,
        Path(output_dir, "crashed"),
        ignore=lambda parent, _: (
            last_commit_files if parent.endswith("commits") else []
        ),
    )
    run_available_now(writer.option("checkpointLocation", str(crashed_checkpoint)))
    assert (crashed_checkpoint / "commits" / str(last_batch_id)).exists()


def minutes_after_start(minutes):
    return START + timedelta(minutes=minutes)


def make_posts_at(*minutes):
    return captured(
        post(str(minute), "7", created_at=time_text(minutes_after_start(minute)))
        for minute in minutes
    )


def test_late_posts_extend_and_merge_sessions(spark, captures, out):
    sessions_table = sessions.get_or_create_sessions_table(spark, out)
    writer = sessions.track_sessions(captures.stream, sessions_table)
    captures.add(make_posts_at(0, 60, 200))
    run_available_now(writer)
    assert sessions_table.read().count() == 3

    captures.add(make_posts_at(30, 30, 60, 170, 231))
    run_batch_twice(writer, out)
    captures.add(make_posts_at(30, 45))
    run_available_now(writer)
    assert as_tuples(sessions_table.read().drop("user_id")) == [
        (minutes_after_start(0), minutes_after_start(60), 4),
        (minutes_after_start(170), minutes_after_start(200), 2),
        (minutes_after_start(231), minutes_after_start(231), 1),
    ]


def test_late_capture_does_not_overwrite_newer_profile(spark, captures, out):
    profiles_table = VersionedTable(spark, out, keys=["user_id"])
    writer = upsert_batches(
        live_tables.get_latest_profiles(captures.stream), profiles_table
    )
    old, new = captured(
        post("1", user={"id_str": "7", "name": name}) for name in ("Old", None)
    )
    captures.add([new])
    run_available_now(writer)
    captures.add([old])
    run_batch_twice(writer, out)
    assert as_tuples(profiles_table.read(), "name", "sightings") == [(None, 2)]


def test_uncaptured_post_is_deleted_when_its_capture_arrives(
    spark, captures, tmp_path, out
):
    search_index = StreamInput(spark, tmp_path, "search_index")
    uncaptured_table = VersionedTable(spark, out, keys=["id"])
    changes_df = live_tables.track_uncaptured_matches(
        search_index.stream, captures.stream, "a"
    )
    writer = upsert_batches(changes_df, uncaptured_table)
    search_index.add(
        {"id": post_id, "created_at": START, "text": "A"} for post_id in range(1, 6)
    )
    run_available_now(writer)
    assert uncaptured_table.read().count() == 5

    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    lags = {
        "1": 0 * day,
        "2": day,
        "3": day + microsecond,
        "4": -microsecond,
        "05": microsecond,
    }
    captures.add(
        captured(
            post(post_id, captured_at=START + lag) for post_id, lag in lags.items()
        )
    )
    run_available_now(writer)
    assert as_tuples(uncaptured_table.read(), "id") == [(3,), (4,), (5,)]


def test_collector_files_are_ingested_exactly_once(spark, tmp_path, out):
    collector_dir = tmp_path / "logs" / "collector"
    collector_dir.mkdir(parents=True)
    writer = ingest.ingest_logs(stream_log_lines(spark, str(collector_dir.parent)), out)

    def write_log_file(day):
        # The first line is intentionally malformed.
        log = f"{{torn\n\n{json.dumps(post(day))}\n"
        (collector_dir / f"output_json_tweets_2022-07-{day}.txt").write_text(log)

    write_log_file("08")
    run_available_now(writer)
    write_log_file("09")
    run_batch_twice(writer, out)
    run_available_now(writer)

    posts_df = spark.read.parquet(f"{out}/posts")
    assert as_tuples(posts_df, "id", "line_no") == [("08", 2), ("09", 2)]
    for name, expected_count in {"users": 4, "retweets": 2, "quarantine": 2}.items():
        assert spark.read.parquet(f"{out}/{name}").count() == expected_count


def test_stream_new_posts_deduplicates_captures_by_post_id(spark, odd_dir):
    emitted_rows = as_tuples(ingest.stream_new_posts(spark, odd_dir))
    columns = (
        "id_str",
        "capture_id",
        "user.id_str",
        "retweeted_status.id_str",
        "retweet_count",
    )
    source_rows = set(as_tuples(read_table(spark, odd_dir, "captures"), *columns))
    assert set(emitted_rows) <= source_rows
    assert [row[0] for row in emitted_rows] == sorted({row[0] for row in source_rows})


def test_restarting_replay_is_idempotent(spark, odd_dir, out):
    first_run = as_tuples(live_tables.stream_latest_profiles(spark, odd_dir, out=out))
    assert (
        as_tuples(live_tables.stream_latest_profiles(spark, odd_dir, out=out))
        == first_run
    )
