"""Tests for physical plans: column pruning, minimal shuffles and size-checked broadcasts."""

from __future__ import annotations

import re

import pytest

from postweir.plans.ingest import capture, datasets
from postweir.plans.lake import audit
from postweir.plans.reports import activity, hashtags
from postweir.sources import files, scratch
from tests.support.compare import get_physical_plan


@pytest.mark.parametrize(
    "job", [datasets.flatten_posts, datasets.flatten_users, datasets.flatten_retweets]
)
def test_flattening_uses_single_scan_without_shuffle_or_python_udf(spark, odd_dir, job):
    plan = get_physical_plan(job(spark, odd_dir))
    assert plan.count("ReadSchema") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_report_prunes_unused_nested_fields(spark, odd_dir):
    read_schema = re.search(
        "ReadSchema: (.*)", get_physical_plan(activity.daily_activity(spark, odd_dir))
    )[1]
    assert "user:struct<id_str:string>" in read_schema
    assert "full_text" not in read_schema and "description" not in read_schema


def test_url_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "Not(StringContains(urls,None))" in get_physical_plan(
        audit.posts_with_urls(spark, odd_dir)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        capture.search_captured_posts(spark, odd_dir)
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        hashtags.trending_hashtags(spark, odd_dir)
    )


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(spark, configure, max_rows, is_broadcast):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = spark.range(99).join(
        scratch.broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 10


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_dir = spark.conf.get(
        scratch.SHARED_FOLDER_SETTING, None
    ) or scratch.shared_folder(spark)
    paths = scratch.materialize(spark.range(3)).inputFiles()
    assert paths and all(shared_dir.removeprefix("file:") in path for path in paths)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        paths = scratch.materialize(outer_df).inputFiles()
    assert outer_df.count() == 3 and not any(
        files.exists(spark, path) for path in paths
    )
