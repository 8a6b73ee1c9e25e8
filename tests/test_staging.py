"""Tests for CSV staging and ingestion, using Python's CSV reader as the reference."""

from __future__ import annotations

import re
from ast import literal_eval
from datetime import date, datetime, timedelta, timezone
from itertools import product
from random import Random

import pytest

from postweir.operators.skew import GROUP_ROWS_CONF_KEY
from postweir.operators.staged_files import validate_staged_files, build_file_report
from postweir.plans.ingest import staged
from postweir.plans.ingest.datasets import flatten_posts
from postweir.plans.ingest.load import load_logs_posts
from postweir.plans.lake.history import all_posts_history
from postweir.plans.reports.collection import staged_run_audit
from postweir.schema import (
    COUNT_COLUMNS,
    DATASETS,
    FLAG_COLUMNS,
    POST_COLUMNS,
    STAGED_COLUMNS,
)
from postweir.sources.scratch import materialize
from postweir.sources.staging import read_staged_csv, read_staging_files, stage_csv
from tests.support.brute_force import parse_csv_records
from tests.support.compare import as_tuples, assert_same_rows, run_duckdb_query
from tests.support.records import RUN_TIME, make_dataframe

WRITE_TIMESTAMP = "2022_07_15-03_00_00"
DATASET_FILES_SQL = r"""
    SELECT path, content, regexp_extract(path, 'dataset_(posts|users|retweets)_', 1) AS dataset
    FROM staging_files
    WHERE try_cast(regexp_extract(path, '_(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE) IS NOT NULL
"""


def read_reference_results(data_dir):
    report, rows = [], {name: [] for name in DATASETS}
    for path, content, dataset in map(
        dict.values, run_duckdb_query(DATASET_FILES_SQL, data_dir)
    ):
        header = STAGED_COLUMNS[dataset]
        status, records, rejected = "bad_header" if content else "empty", [], 0
        if content.split("\n")[0] == ",".join(header):
            status, (records, rejected) = "stored", parse_csv_records(content)
        rows[dataset] += (
            {n: v or None for n, v in zip(header, record)} for record in records
        )
        counts = {"stored_rows": len(records), "rejected_rows": rejected}
        report.append({"path": path, "dataset": dataset, "status": status} | counts)
    return report, rows


def cast_value(column, text):
    if column in COUNT_COLUMNS:
        return int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None
    if column in FLAG_COLUMNS:
        return {"True": True, "False": False}.get(text)
    if column in ("geo", "coordinates"):
        return text and literal_eval(text)
    if column != "created_at":
        return text
    try:
        timestamp = datetime.strptime(text or "", "%a %b %d %H:%M:%S %z %Y")
    except ValueError:
        return None
    return timestamp.astimezone(timezone.utc).replace(tzinfo=None)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_file_report_and_row_counts_match_reference(spark, data_dir, out):
    report, rows = read_reference_results(data_dir)
    assert_same_rows(staged.store_staged_datasets(spark, data_dir, out=out), report)
    for name in DATASETS:
        counts_df = (
            spark.read.parquet(f"{out}/text_store/{name}").groupBy("created_at").count()
        )
        assert as_tuples(counts_df) == [(WRITE_TIMESTAMP, len(rows[name]))]
    quarantined = sum(
        file["rejected_rows"] + (file["status"] != "stored") for file in report
    )
    assert (
        spark.read.parquet(f"{out}/staged_posts_users_retweets/quarantine").count()
        == quarantined
    )


def test_posts_are_stored_as_text(spark, data_dir):
    expected = [
        row | {"created_at": WRITE_TIMESTAMP}
        for row in read_reference_results(data_dir)[1]["posts"]
    ]
    assert_same_rows(staged.store_staged_posts(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("name", "job"),
    [("users", staged.store_staged_users), ("retweets", staged.store_staged_retweets)],
)
def test_users_and_retweets_are_stored_with_typed_columns(spark, data_dir, name, job):
    expected = [
        {column: cast_value(column, text) for column, text in row.items()}
        | {"ingested_at": WRITE_TIMESTAMP}
        for row in read_reference_results(data_dir)[1][name]
    ]
    assert_same_rows(job(spark, data_dir), expected)


def test_staged_run_audit_matches_reference(spark, data_dir):
    runs = {}
    for file in read_reference_results(data_dir)[0]:
        key = (file["path"].split("/")[0], date.fromisoformat(file["path"][-14:-4]))
        run = runs.setdefault(key, dict.fromkeys(DATASETS) | {"rejected_rows": 0})
        run[file["dataset"]] = (
            file["stored_rows"] if file["status"] == "stored" else None
        )
        run["rejected_rows"] += file["rejected_rows"]
    expected = [
        (
            *key,
            posts,
            users,
            retweets,
            rejected,
            (users, retweets, rejected) == whole(posts),
        )
        for key, (posts, users, retweets, rejected) in zip(
            runs, map(dict.values, runs.values())
        )
    ]
    assert as_tuples(staged_run_audit(spark, data_dir)) == sorted(expected)


def whole(post_count):
    return None if post_count is None else (2 * post_count, post_count, 0)


def test_history_includes_posts_from_every_stage(spark, sample_dir):
    history_df = all_posts_history(spark, sample_dir)

    def get_stage_posts(stage):
        return history_df.filter(history_df.stage == stage).select(*POST_COLUMNS)

    stored = run_duckdb_query(
        "FROM lake_posts WHERE request_datetime IS NOT NULL", sample_dir
    )
    for stage, rows in {
        "stored": stored,
        "staged": read_reference_results(sample_dir)[1]["posts"],
    }.items():
        valid_rows = (row for row in rows if len(row["request_datetime"] or "") == 19)
        expected = [
            {name: cast_value(name, row[name]) for name in POST_COLUMNS}
            for row in valid_rows
        ]
        assert_same_rows(get_stage_posts(stage), expected)
    assert_same_rows(
        get_stage_posts("loaded"),
        flatten_posts(spark, sample_dir).select(*POST_COLUMNS),
    )
    assert_same_rows(
        get_stage_posts("logged"),
        load_logs_posts(spark, sample_dir).select(*POST_COLUMNS),
    )


@pytest.mark.parametrize(
    ("layout", "folder", "runs_kept"),
    [(staged.as_text, "text_store", 1), (staged.as_typed, "typed_store", 2)],
)
def test_ingest_from_disk_preserves_long_text_fields(
    spark, tmp_path, out, layout, folder, runs_kept
):
    long_text = 'a ""quoted"" line\r\n' * 20_000
    (tmp_path / "dataset_posts_2022-06-09.csv").write_bytes(
        f'{",".join(STAGED_COLUMNS["posts"])}\n1,2,,"{long_text}",5" nail,,,,,,,,\n'.encode()
    )
    files_df = read_staging_files(spark, str(tmp_path))
    for run_time in (RUN_TIME, RUN_TIME + timedelta(days=1)):
        staged.ingest_staged_files(files_df, out, run_time, layout, ["posts"])
    stored = as_tuples(spark.read.parquet(f"{out}/{folder}/posts"), "text", "place")
    assert stored == [(long_text.replace('""', '"'), '5" nail')] * runs_kept


def test_split_reads_match_whole_file_reads(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    configure(GROUP_ROWS_CONF_KEY, 50)
    rng = Random(3)
    header = ",".join(STAGED_COLUMNS["posts"])
    # Generate synthetic records from random characters.
    noise = "".join(rng.choices(['"', '""', ",", "\n", "a", "," * 12 + "\n"], k=1500))
    contents = [
        "",
        "\n",
        "wrong\nheader",
        header,
        f"{header}\n{noise}a",
        f'{header}\n1,"open\na',
    ]
    files = [
        (f"dataset_posts_2022-06-1{n}.csv", text) for n, text in enumerate(contents)
    ]
    (collector_dir := tmp_path / "a collector").mkdir()
    for name, text in files:
        (collector_dir / name).write_text(text)
    lines_df = read_staging_files(spark, str(tmp_path))
    lines_df = lines_df.selectExpr(
        "substring_index(path, '/', -1) AS path", "line_no", "line"
    )
    whole_files_df = make_dataframe(spark, "path string, content string", files)
    actual, expected = (
        materialize(validate_staged_files(df)) for df in (lines_df, whole_files_df)
    )
    assert_same_rows(build_file_report(actual), build_file_report(expected))
    assert_same_rows(*(df.filter("status = 'stored'") for df in (actual, expected)))
    assert as_tuples(actual.filter("status = 'empty'"), "path") == [(files[0][0],)]


def test_csv_round_trip_preserves_special_characters(spark, out):
    fragments = ["", " ", '"', "\\", ",", "\n", "\r", "#", "\x00", "\ufeff", "a", "🔥"]
    texts = [None, *{"".join(parts) for parts in product(fragments, repeat=3)}]
    df = make_dataframe(
        spark,
        "first string, nested struct<text: string>, flag boolean, last string",
        [(text, {"text": text}, bool(text), text) for text in texts],
    )
    stage_csv(df, out)
    assert_same_rows(read_staged_csv(spark, out, df.schema), df)
