"""Matching and tokenization of post text. Whitespace always means ASCII whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    transform,
    trim,
)


def has_content(line: Column | str) -> Column:
    """Check whether a line contains a non-whitespace character."""
    return rlike(line, lit(r"\S"))


def contains_term(text: Column | str, term: str) -> Column:
    """Check for a case-insensitive substring match. An empty term yields null and never matches."""
    return lower(text).contains(lower(lit(term or None).cast("string")))


def words(text: Column | str) -> Column:
    """Lowercase the text and split it on whitespace, preserving punctuation and accents."""
    return regexp_extract_all(lower(text), lit(r"\S+"), 0)


def content_words(text: Column | str) -> Column:
    """Extract distinct lowercase words and hashtags, ignoring URLs, mentions and HTML entities."""
    cleaned = regexp_replace(lower(text), r"https?://\S+|@\w+|&\w+;", " ")
    return array_distinct(
        regexp_extract_all(cleaned, lit(r"#?\p{L}[\p{L}\p{M}\d_]+"), 0)
    )


def plain_message(text: Column | str) -> Column:
    """Normalize text for duplicate detection: lowercase, collapse whitespace and remove URLs."""
    tokens = regexp_extract_all(lower(text), lit(r"(?<!\S)(?!https?://)\S+"), 0)
    return array_join(tokens, " ")


def mentioned_handles(text: Column | str) -> Column:
    """Extract distinct lowercase handles from @mentions, ignoring email addresses."""
    handles = regexp_extract_all(text, lit(r"@(?<!\w@)(\w+)"), 1)
    return array_distinct(transform(handles, lower))


def app_name(source: Column | str) -> Column:
    """Extract the app name from a post's ``source``, usually the anchor text of an HTML link."""
    anchor_text = regexp_replace(source, r"(?s)^[^>]*+>([^<]*+)<.*", "$1")
    name = trim(replace(anchor_text, lit("&amp;"), lit("&")))
    return regexp_replace(coalesce(name, lit("")), r"^\z", "unknown")
