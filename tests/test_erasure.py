"""Tests that erasure fully removes an account, preserves other data and resumes after failure."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postweir.plans.lake import erasure
from tests.support.compare import as_tuples
from tests.support.records import START, post, write_tables

REQUESTS = [
    {"user_id": "77", "requested_at": START},
    {"user_id": "77"},
    {"user_id": "5"},
    {},
]


def test_rerun_completes_interrupted_erasure(spark, tmp_path, out, monkeypatch):
    stored = [
        ("77", "both"),
        ("8", "both"),
        (None, "both"),
        ("77", "only: 77%"),
        ("8", "other"),
    ]
    users = [{"id": account, "created_at": partition} for account, partition in stored]
    data_dir = write_tables(tmp_path, lake_users=users, erasure_requests=REQUESTS)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(erasure, "unquote", lambda folder: 1 / 0)
        erasure.erase_accounts(spark, data_dir, out=out)
    unaffected_files = set(Path(out).rglob("created_at=other/*"))

    remaining_df = erasure.erase_accounts(spark, data_dir, out=out).select(
        "user_id", "created_at"
    )
    assert sorted(map(str, map(tuple, remaining_df.collect()))) == sorted(
        str(row) for row in stored if row[0] != "77"
    )
    assert set(Path(out).rglob("created_at=other/*")) == unaffected_files
    written = (
        pq.ParquetFile(path).read().to_pylist() for path in Path(out).rglob("*.parquet")
    )
    assert not any(row.get("id") == "77" for rows in written for row in rows)
    receipts, report = (
        spark.read.parquet(f"{out}/erasable/{n}") for n in ("receipts", "report")
    )
    assert as_tuples(receipts) == [("5", None, 0, 0, 0), ("77", START, 0, 2, 0)]
    assert dict(report.collect()) == {
        "lake_posts": 0,
        "lake_users": 1,
        "lake_retweets": 0,
    }


def test_log_erasure_preserves_unaffected_lines_and_positions(spark, tmp_path, out):
    # The last two lines are deliberately truncated.
    is_erased = {
        json.dumps(post("1", "77", retweet_count="many")): True,
        json.dumps(post("2", "8", retweeted_status=post("1", "77"))): True,
        json.dumps(post("77", "8", full_text="77")): False,
        '{"user": {"id_str": "77': True,
        '{"user": {"id_str": "177': False,
    }
    texts = list(is_erased) * 20
    file_key = {"folder": "a", "file_name": "stray.txt"}
    lines = [
        file_key | {"line_no": line_no, "line": text}
        for line_no, text in enumerate(texts)
    ]
    data_dir = write_tables(
        tmp_path, log_lines=reversed(lines), erasure_requests=REQUESTS
    )
    erasure.erase_from_logs(spark, data_dir, out=out)
    parts = sorted(Path(out, "cleaned_logs").rglob("part-*.txt"))
    cleaned_lines = "".join(part.read_text() for part in parts).splitlines()
    assert cleaned_lines == ["" if is_erased[text] else text for text in texts]
    assert as_tuples(spark.read.parquet(f"{out}/cleaned_logs_report")) == [
        ("a", "stray.txt", 60)
    ]
