"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import datetime, timezone

from postweir import cli
from postweir.stamps import format_write_timestamp


def test_options_match_job_parameters():
    arguments = [
        "daily_collect_and_store",
        "in",
        "--limit",
        "5",
        "--run-time",
        "2022-01-02T03:04",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert (options.limit, options.term) == (5, "Brasil")
    assert options.run_time == datetime(2022, 1, 2, 3, 4)


def test_job_writes_result(spark, odd_dir, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "search_captured_posts",
            odd_dir,
            "--term",
            "viva",
            "--limit",
            "3",
            "--result",
            out,
        ]
    )
    assert [row.text for row in spark.read.parquet(out).collect()] == [
        "Viva o BRASIL"
    ] * 3


def test_loads_log_files_with_current_ingestion_timestamp(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "output_json_tweets_2022-07-08.txt").write_text('{"id_str": "1"}\n\n')
    started_at = format_write_timestamp(datetime.now(timezone.utc))
    options = [
        "--logs",
        str(log_dir),
        "--day",
        "2022-07-08",
        "--endpoint",
        "https://lake.example",
    ]
    cli.main(["load_logs_datasets", str(tmp_path), "--out", out, *options])
    assert (
        spark._jsc.hadoopConfiguration().get("fs.s3a.endpoint")
        == "https://lake.example"
    )
    (post,) = spark.read.parquet(f"{out}/store/posts").collect()
    assert post.id == "1" and post.ingested_at >= started_at
