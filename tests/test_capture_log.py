"""Tests for appending captures to daily logs, starting with the morning batch."""

from __future__ import annotations

import json
from datetime import timedelta
from pathlib import Path

from postweir.plans.ingest.capture import append_capture_log
from tests.support.compare import as_tuples
from tests.support.records import START, captured, post, write_tables
from tests.support.traffic import measured_traffic


def test_each_batch_appends_one_file_per_log_without_sorting(spark, tmp_path, out):
    times = [START + timedelta(hours=hours) for hours in (0, 24, 3, 27, 1, 25)]
    data_dir = write_tables(
        tmp_path, captures=captured(post("1", captured_at=ts) for ts in times)
    )
    original_conf = spark.conf.getAll
    with measured_traffic(spark, tmp_path) as metrics:
        append_capture_log(spark, data_dir, out=out)

    parts = (path.read_text().splitlines() for path in Path(out).rglob("part-*"))
    ids_per_file = sorted(
        [json.loads(line)["capture_id"] for line in lines] for lines in parts
    )
    assert ids_per_file == [[1, 5], [2, 6], [3], [4]]
    assert metrics.operators["WriteFiles"] == 2 and metrics.operators["Sort"] == 0
    assert spark.conf.getAll == original_conf


def test_edge_case_captures_round_trip_when_days_exceed_max_open_writers(
    spark, tmp_path, out
):
    texts = [None, "", 'two\n"lines" \N{GRINNING FACE}']
    captures = captured(
        post(
            text and "1",
            full_text=text,
            captured_at=START + timedelta(days=days, hours=hours),
        )
        for text in texts
        for days in range(20)
        for hours in (0, 3)
    )
    log_df = append_capture_log(
        spark, write_tables(tmp_path, captures=captures), out=out
    )
    columns = ("capture_id", "capture_date", "id_str", "full_text")
    expected = [tuple(capture[name] for name in columns) for capture in captures]
    assert sorted(as_tuples(log_df, *columns)) == expected
