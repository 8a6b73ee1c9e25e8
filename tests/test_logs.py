"""Tests for reading, numbering, validating and loading the collectors' text logs."""

from __future__ import annotations

import json
from datetime import timedelta

from postweir.operators import log_lines
from postweir.plans.ingest.load import load_logs
from postweir.plans.ingest.raw_logs import split_by_validity
from postweir.session import cached
from postweir.sources import capture_logs
from tests.support.compare import as_tuples
from tests.support.records import RUN_TIME, make_dataframe, post
from tests.support.traffic import measured_traffic

SUCCESS_LOG = "output_json_tweets_2022-07-08.txt"
ERROR_LOG = "output_json_error_2022-07-08.txt"

# The malformed lines are synthetic test data.
REJECTION_REASONS = {
    '{"id_str": "1"}': None,
    ' \t{"id_str": "1", "extra": [{"text": {}}], "user": null}\r': None,
    '{"id_str": "1", "contributors": {"any": ["thing"]}}': None,
    '{"id_str": "1", "full_text": "}{ \\" ],\\"sealed\\":true}"}': None,
    '{"id_str": "1", "geo": {"coordinates": [1, 2.5, null]}}': None,
    '{"id_str": "1"}{"id_str": "2"}': "not_json",
    '{"id_str": "1"},{"id_str": "2"}': "not_json",
    '{"id_str": "1"}, "more": 1': "not_json",
    '{"id_str": "1"}, "more": {}': "not_json",
    '{"id_str": "1"},"sealed":true}': "not_json",
    '{"id_str": "1"}]': "not_json",
    '{"id_str": "1"}}': "not_json",
    '{"id_str": "1"} x': "not_json",
    '{"id_str": "1",}': "not_json",
    '{"id_str": "1", "retweet_count": "many", "full_text": "torn': "not_json",
    '{"id_str": "1", "extra": NaN}': "not_json",
    "{'id_str': '1'}": "not_json",
    '[{"id_str": "1"}]': "not_json",
    "null": "not_json",
    '""': "not_json",
    '{"id_str": "1", "retweet_count": "100+"}': "wrong_type",
    '{"id_str": "1", "retweet_count": 1.5}': "wrong_type",
    '{"id_str": "1", "retweet_count": 99999999999999999999}': "wrong_type",
    '{"id_str": "1", "user": ""}': "wrong_type",
    '{"id_str": "1", "user": {"name": ["a"]}}': "wrong_type",
    '{"id_str": "1", "retweeted_status": {"entities": {"urls": ["a"]}}}': "wrong_type",
    '{"favorited": "yes"}': "wrong_type",
    '{"retweeted_status": {"id_str": "1"}}': "missing_id",
    "{}": "missing_id",
}


def write_log(root, folder, file_name, lines):
    (root / folder).mkdir(parents=True, exist_ok=True)
    (root / folder / file_name).write_text("".join(f"{line}\n" for line in lines))


def test_validation_assigns_first_matching_rejection_reason(spark):
    lines_df = make_dataframe(
        spark, "line string", [(line,) for line in [*REJECTION_REASONS, "", " \t"]]
    )
    assert (
        dict(log_lines.validate_lines(lines_df).select("line", "reason").collect())
        == REJECTION_REASONS
    )


def test_contributors_are_serialized_as_compact_json(spark):
    values = [[1, 2], {"a": "b c"}, "text", 5, True, "123", "true", "null", "[1]"]
    lines = [
        (json.dumps(post(str(n), contributors=value)),)
        for n, value in enumerate(values)
    ]
    records_df = log_lines.valid_records(
        log_lines.validate_lines(make_dataframe(spark, "line string", lines))
    )
    expected = [json.dumps(value, separators=(",", ":")) for value in values]
    assert [
        text for _, text in as_tuples(records_df, "id_str", "contributors")
    ] == expected


def test_split_takes_error_branch_only_for_invalid_lines(spark, out):
    valid_row = ('{"id_str": "1"}',)
    invalid_row = ("{",)
    assert (
        split_by_validity(make_dataframe(spark, "line string", [valid_row]), out).branch
        == "success"
    )
    split = split_by_validity(
        make_dataframe(
            spark, "line string", [valid_row, invalid_row, ("",), valid_row]
        ),
        out,
    )
    assert (split.valid.count(), split.invalid.count(), split.branch) == (2, 1, "error")


def test_line_numbers_are_contiguous_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.files.openCostInBytes", 0)
    lines = [f"line {line_no}" if line_no % 3 else "" for line_no in range(400)]
    for folder in ("a b+c", "d"):
        write_log(tmp_path, folder, SUCCESS_LOG, lines)
    with cached(capture_logs.read_log_lines(spark, str(tmp_path))) as lines_df:
        assert lines_df.select("block").distinct().count() > 6
        assert as_tuples(
            capture_logs.with_line_numbers(lines_df), "folder", "line_no", "line"
        ) == [
            (folder, line_no, line)
            for folder in ("a b+c", "d")
            for line_no, line in enumerate(lines)
        ]


def test_load_prefers_error_logs_preserves_earlier_runs_and_overwrites_on_retry(
    spark, tmp_path, out
):
    log_dir = tmp_path / "logs"
    write_log(log_dir, "a", SUCCESS_LOG, [json.dumps(post("hidden"))])
    write_log(log_dir, "a", ERROR_LOG, [json.dumps(post("1")), "", "{torn"])
    write_log(log_dir, "b", SUCCESS_LOG, [json.dumps(post("2"))] * 2)
    write_log(log_dir, "b", "notes.txt", [json.dumps(post("stray"))])
    next_day = RUN_TIME + timedelta(days=1)
    for run_time in (RUN_TIME, next_day, next_day):
        stored_tables = load_logs(spark, str(log_dir), out, run_time)

    assert as_tuples(stored_tables["posts"], "id") == [("1",), ("2",), ("2",)]
    for path, row_count in {
        "store/posts": 3,
        "store/users": 6,
        "quarantine": 1,
    }.items():
        run_counts_df = (
            spark.read.parquet(f"{out}/{path}").groupBy("ingested_at").count()
        )
        assert as_tuples(run_counts_df) == [
            ("2022_07_15-03_00_00", row_count),
            ("2022_07_16-03_00_00", row_count),
        ]


def test_load_parses_once_and_scans_cache_only_for_writes(spark, tmp_path, out):
    log_dir = tmp_path / "logs"
    records = [post("1", full_text=""), post("1", full_text=""), post("2"), post(None)]
    # The truncated line is synthetic test data.
    write_log(
        log_dir, "a", SUCCESS_LOG, [*map(json.dumps, records), "{torn", *[""] * 1000]
    )
    with measured_traffic(spark, tmp_path) as metrics:
        posts_df = load_logs(spark, str(log_dir), out, RUN_TIME, ["posts"])["posts"]

    assert as_tuples(posts_df, "id", "text") == [("1", ""), ("1", ""), ("2", None)]
    quarantine_df = spark.read.parquet(f"{out}/quarantine")
    assert as_tuples(quarantine_df, "reason") == [("missing_id",), ("not_json",)]
    assert 1000 < metrics.rows_read < 1100
    assert metrics.operators["InMemoryTableScan"] == 2
