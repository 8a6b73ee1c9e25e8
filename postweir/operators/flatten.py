"""Flatten nested records into the posts, users and retweets datasets.

All transformations are projections: they neither shuffle nor deduplicate. ``extra_columns`` lists
input columns to pass through after the dataset's own columns.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, stack

from postweir.functions.records import effective, format_url_list, place_or_placeholder
from postweir.schema import (
    DATASETS,
    NONE_MARKER,
    POST_COLUMNS,
    RETWEET_COLUMNS,
    USER_COLUMNS,
)
from postweir.stamps import with_request_timestamp


def flat_posts(
    records: DataFrame, extra_columns: Sequence[str] = (), *, whole_place: bool = False
) -> DataFrame:
    """Flatten each record's effective post. ``whole_place`` keeps ``place`` as a struct."""
    columns = {name: effective(field) for name, field in POST_COLUMNS.items()}
    columns["place"] = (
        effective("place") if whole_place else place_or_placeholder(columns["place"])
    )
    columns["urls"] = format_url_list(columns["urls"])
    return records.select(
        *(column.alias(name) for name, column in columns.items()), *extra_columns
    )


def _profile_columns(
    get_field: Callable[[str], Column], columns: Collection[str]
) -> list[Column]:
    return [get_field(f"user.{USER_COLUMNS[name]}").alias(name) for name in columns]


def flatten_authors(records: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return one users row per record for the author of its effective post."""
    return records.select(*_profile_columns(effective, USER_COLUMNS), *extra_columns)


def flatten_posters(records: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return one users row per record for the account that posted or reposted it."""
    return records.select(*_profile_columns(col, USER_COLUMNS), *extra_columns)


def flat_users(
    records: DataFrame,
    extra_columns: Sequence[str] = (),
    columns: Collection[str] = USER_COLUMNS,
) -> DataFrame:
    """Return an author row and a poster row per record, reading ``columns`` in a single scan.

    ``extra_columns`` may also include ``role``, which is 0 for the author and 1 for the poster.
    """
    user_fields = [f"user.{USER_COLUMNS[name]}" for name in columns]
    author_columns = {
        f"author_{name}": effective(field) for name, field in zip(columns, user_fields)
    }
    stacked = stack(lit(2), lit(0), *author_columns, lit(1), *user_fields).alias(
        "role", *columns
    )
    passthrough = [name for name in extra_columns if name != "role"]
    return (
        records.withColumns(author_columns)
        .select(stacked, *passthrough)
        .select(*columns, *extra_columns)
    )


def flat_retweets(records: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per record, repost or not, using its own fields, never the original post's."""
    columns = (f"{field} AS {name}" for name, field in RETWEET_COLUMNS.items())
    return records.selectExpr(*columns, *extra_columns)


def build_flat_datasets(
    records: DataFrame,
    run_time: datetime,
    extra_columns: Sequence[str] = (),
    *,
    names: Sequence[str] = DATASETS,
    whole_place: bool = False,
) -> dict[str, DataFrame]:
    """Build one load's flat datasets, keyed by name, all with the same ``request_datetime``."""
    builders = {
        "posts": lambda: flat_posts(records, extra_columns, whole_place=whole_place),
        "users": lambda: flat_users(records, extra_columns),
        "retweets": lambda: flat_retweets(records, extra_columns),
    }
    return {name: with_request_timestamp(builders[name](), run_time) for name in names}


def source_fields(names: Sequence[str]) -> list[str]:
    """Return the record fields required to build the named datasets."""
    fields_by_dataset = {
        "posts": [field.removesuffix(".url") for field in POST_COLUMNS.values()],
        "users": ["user"],
    }
    post_fields = [field for name in names for field in fields_by_dataset.get(name, [])]
    retweet_fields = RETWEET_COLUMNS.values() if "retweets" in names else []
    return [
        *retweet_fields,
        *post_fields,
        *(f"retweeted_status.{field}" for field in post_fields),
    ]


def flat_hashtags(records: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Explode each record's own hashtags into rows, with ``tag_no`` as the 1-based position."""
    tag_arrays = records.selectExpr(
        "id_str AS post_id",
        "user.id_str AS user_id",
        "entities.hashtags.text AS tags",
        *extra_columns,
    )
    tags = tag_arrays.selectExpr("*", "posexplode(tags) AS (place, tag)")
    return tags.filter("tag IS NOT NULL").selectExpr(
        "place + 1 AS tag_no",
        "post_id",
        "user_id",
        "tag",
        "lower(tag) AS tag_lower",
        *extra_columns,
    )


def filter_posts_with_urls(posts: DataFrame) -> DataFrame:
    """Keep flat posts whose ``urls`` does not contain ``NONE_MARKER``, even within a real URL."""
    return posts.filter(~col("urls").contains(NONE_MARKER))
