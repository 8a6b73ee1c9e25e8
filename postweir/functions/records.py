"""Fields of the nested record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    coalesce,
    expr,
    lit,
    lower,
    struct,
    transform,
    when,
)

from postweir.schema import NONE_MARKER, URL_SEPARATOR


def is_repost() -> Column:
    """Whether the record holds an original. The ``retweeted`` flag says something else."""
    # Testing only the struct would make a Parquet scan read all of it; this reads one leaf.
    return expr(
        "retweeted_status IS NOT NULL OR coalesce(retweeted_status.retweeted, false)"
    )


def effective(field: str) -> Column:
    """A field of the record's effective post: the original of a repost, else the record itself.

    A field that an original lacks is null and never borrowed from the repost around it. The
    choice is made per field, not per struct, so that a Parquet scan reads just these two leaves.
    """
    return expr(f"if(retweeted_status IS NOT NULL, retweeted_status.{field}, {field})")


def select_struct_fields(value: Column, paths: Sequence[str]) -> Column:
    """A struct cut down to some paths, such as ``user.id_str``. Null structs stay null."""
    kept = []
    for name in dict.fromkeys(path.partition(".")[0] for path in paths):
        inner = [
            path.partition(".")[2] for path in paths if path.startswith(f"{name}.")
        ]
        kept.append(
            (
                value[name]
                if name in paths
                else select_struct_fields(value[name], inner)
            ).alias(name)
        )
    return when(value.isNotNull(), struct(*kept))


def format_url_list(urls: Column | str) -> Column:
    """A list of links as the flat posts hold it: joined in order, or the marker without any."""
    has_link = array_max(urls).isNotNull()
    return when(has_link, array_join(urls, URL_SEPARATOR)).otherwise(NONE_MARKER)


def place_or_placeholder(place_name: Column | str) -> Column:
    """A place's name as the flat posts hold it."""
    return coalesce(place_name, lit(NONE_MARKER))


def language_or_unknown(lang: Column | str) -> Column:
    """A post's language code, or the code for an undetermined language."""
    return coalesce(lang, lit("und"))


def distinct_non_empty_strings(texts: Column | str) -> Column:
    """The different texts in a list, without null and empty ones."""
    return array_except(texts, expr("array('', NULL)"))


def distinct_hashtags(tags: Column | str) -> Column:
    """The different lower-cased hashtags in a list, without null and empty ones."""
    return distinct_non_empty_strings(transform(tags, lower))
