"""Tests for the on-disk output and idempotency of versioned tables, merges and rewrites."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from postweir.operators.views import collect_distinct_dates
from postweir.plans.lake import cleanup, incremental, merges
from postweir.sources import versioned
from postweir.sources.tables import read_table
from postweir.sources.versioned import VersionedTable
from tests.support.compare import as_tuples, assert_same_rows
from tests.support.records import make_dataframe

CHANGE_SCHEMA = "key int, value string, is_deleted boolean"


def test_upserts_insert_replace_and_delete_across_compactions(spark, out, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 2)
    table = VersionedTable(spark, out, keys=["key"])
    expected = {}
    for changes in (
        {1: "a", 2: "b"},
        {1: None, 3: "c"},
        {2: "d", 9: None},
        {1: "e", 3: None},
    ):
        table.upsert(
            make_dataframe(
                spark, CHANGE_SCHEMA, [(k, v, v is None) for k, v in changes.items()]
            )
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert dict(table.read().collect()) == expected
        assert len(table.version().folders) <= 2
    assert len(table.superseded_folders()) == 3


def test_failed_write_preserves_previous_version(spark, out):
    table = VersionedTable(spark, out)
    table.replace(spark.range(3), step="first")
    failing_df = spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
    with pytest.raises(PySparkException):
        table.replace(failing_df, step="second")
    assert as_tuples(table.read()) == [(0,), (1,), (2,)]
    assert table.version().notes == {"step": "first"}


def test_post_merge_handles_overlapping_and_out_of_order_batches(spark, odd_dir, out):
    captures = read_table(spark, odd_dir, "captures")
    days = collect_distinct_dates(captures, "capture_date")
    posts = VersionedTable(spark, out, keys=["id"])
    for batch_days in (days[4:], days[::2], days[4:], days):
        merges.merge_daily_posts(posts, captures, batch_days)
    assert_same_rows(
        posts.read().drop("capture_id"), merges.upsert_posts(spark, odd_dir)
    )


def test_upsert_users_is_idempotent(spark, odd_dir, out):
    first_df, second_df = (
        merges.upsert_users(spark, odd_dir, out=out) for _ in range(2)
    )
    assert_same_rows(first_df.drop("action"), second_df.drop("action"))
    assert not spark.read.parquet(f"{out}/torn_users").isEmpty()


def test_append_rerun_leaves_files_unchanged(spark, odd_dir, out):
    incremental.append_new_days(spark, odd_dir, out=out)
    files = set(Path(out).rglob("*.parquet"))
    incremental.append_new_days(spark, odd_dir, out=out)
    assert set(Path(out).rglob("*.parquet")) == files


def test_refresh_updates_counts_and_removes_deleted_posts(spark, odd_dir, out):
    report = merges.refresh_stored_posts(spark, odd_dir, out=out)
    remaining_df = (
        VersionedTable(spark, f"{out}/posts")
        .read()
        .groupBy("id", "retweet_count")
        .count()
    )
    refreshed_df = report.filter("action = 'refreshed'")
    assert as_tuples(remaining_df) == as_tuples(
        refreshed_df.selectExpr("id", "string(retweet_count)", "stored_rows")
    )
    deleted_ids = as_tuples(spark.read.parquet(f"{out}/deleted_ids"))
    assert deleted_ids and deleted_ids == as_tuples(
        report.filter("action = 'deleted'"), "id"
    )


def test_migrated_and_malformed_counts_sum_to_input_count(spark, odd_dir, out):
    migrated_count = cleanup.migrate_lake_posts(spark, odd_dir, out=out).count()
    malformed_count = spark.read.parquet(f"{out}/torn_posts").count()
    assert (
        malformed_count
        and migrated_count + malformed_count
        == read_table(spark, odd_dir, "lake_posts").count()
    )


def test_in_place_compaction_preserves_rows(spark, odd_dir, out):
    compacted_df = cleanup.compact_table(
        read_table(spark, odd_dir, "lake_retweets"), out
    )
    assert_same_rows(cleanup.compact_table(compacted_df, out), compacted_df)
