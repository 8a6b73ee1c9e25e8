"""Tests for flattening into posts, users and retweets, and the legacy forward fill of originals."""

from __future__ import annotations

from datetime import timedelta

from postweir.operators import flatten
from postweir.plans.ingest.datasets import forward_fill_originals, export_datasets
from postweir.schema import STAGED_COLUMNS
from postweir.sources.tables import read_table
from tests.support.compare import as_tuples, assert_same_rows
from tests.support.records import RUN_TIME, START, captured, post, table


def links(*urls):
    return {"urls": [{"url": url} for url in urls]}


def test_original_does_not_inherit_repost_fields(spark):
    fields = {
        "full_text": "RT",
        "place": {"full_name": "Here"},
        "entities": links("a", None, "b"),
    }
    records = [
        post("1", "7", **fields),
        post("2", "7", **fields, retweeted_status=post("9")),
    ]
    posts = flatten.flat_posts(table(spark, "captures", captured(records)))
    assert as_tuples(posts, "id", "user_id", "text", "place", "urls") == [
        ("1", "7", "RT", "Here", "a, b"),
        ("9", None, None, "None", "None"),
    ]


def test_author_and_poster_keep_their_own_profile_colours(spark):
    original = post("9", user={"id_str": "author", "profile_link_color": "red"})
    repost = post("1", user={"id_str": "fan", "profile_link_color": "blue"})
    records = table(
        spark, "captures", captured([repost | {"retweeted_status": original}])
    )
    assert as_tuples(flatten.flatten_authors(records), "id", "profile_color") == [
        ("author", "red")
    ]
    assert as_tuples(flatten.flatten_posters(records), "id", "profile_color") == [
        ("fan", "blue")
    ]


def test_users_are_union_of_authors_and_posters_including_duplicates(spark, odd_dir):
    records = read_table(spark, odd_dir, "captures")
    expected_df = flatten.flatten_authors(records).union(
        flatten.flatten_posters(records)
    )
    assert_same_rows(flatten.flat_users(records), expected_df)


def test_all_exported_datasets_round_trip(spark, odd_dir, out):
    records = read_table(spark, odd_dir, "captures")
    exported = export_datasets(records, out, RUN_TIME)
    for name, df in flatten.build_flat_datasets(
        records, RUN_TIME, whole_place=True
    ).items():
        assert tuple(exported[name].columns) == STAGED_COLUMNS[name]
        assert_same_rows(exported[name], df)


def test_forward_fills_post_and_urls_independently_within_each_day(spark):
    records = [
        post("1"),
        post("2", retweeted_status=post("A", entities=links("a"))),
        post("3"),
        post("4", retweeted_status=post("B")),
        post("5", captured_at=START + timedelta(days=1)),
    ]
    filled_df = forward_fill_originals(table(spark, "captures", captured(records)))
    assert as_tuples(filled_df, "capture_id", "post_id", "urls", "is_stale") == [
        (1, None, None, False),
        (2, "A", "a", False),
        (3, "A", "a", True),
        (4, "B", "a", False),
        (5, None, None, False),
    ]
