"""Parse typed values from all-string tables. Malformed input yields null instead of an error."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    expr,
    isnotnull,
    lit,
    regexp_extract,
    rlike,
    split,
    when,
)

from postweir.schema import COUNT_COLUMNS, FLAG_COLUMNS, NONE_MARKER, URL_SEPARATOR

_NUMBER_PATTERN = r"\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*"
_COORDINATE_PAIR_PATTERN = rf"^[^\[]*\[{_NUMBER_PATTERN},{_NUMBER_PATTERN}\]"


def is_digits(text: Column | str) -> Column:
    """Check whether the text is non-empty and contains only ASCII digits."""
    return rlike(text, lit(r"^[0-9]+\z"))


def is_complete_row(id_column: str) -> Column:
    """Check whether a stored row is complete. The result is never null.

    When a row is split at an embedded newline, the first fragment lacks the last column and the
    remaining fragments have free text in the ID column.
    """
    return is_digits(id_column) & isnotnull(id_column) & isnotnull("request_datetime")


def to_count(column: str) -> Column:
    """Parse a string of 1 to 18 digits as a bigint."""
    return expr(
        rf"if({column} RLIKE r'^[0-9]{{1,18}}\z', try_cast({column} AS bigint), NULL)"
    )


def to_flag(column: str) -> Column:
    """Parse ``True`` or ``False`` (case-sensitive) as a boolean."""
    return expr(f"CASE {column} WHEN 'True' THEN true WHEN 'False' THEN false END")


def cast_counts_and_flags(columns: Iterable[str]) -> dict[str, Column]:
    """Return cast expressions, keyed by name, for the count and flag columns in ``columns``."""
    parsers = dict.fromkeys(COUNT_COLUMNS, to_count) | dict.fromkeys(
        FLAG_COLUMNS, to_flag
    )
    return {name: parsers[name](name) for name in columns if name in parsers}


def parse_url_list(urls: Column) -> Column:
    """Split delimited URLs into an array. Null and ``NONE_MARKER`` yield an empty array."""
    empty_array = array().cast("array<string>")
    return when(urls != NONE_MARKER, split(urls, URL_SEPARATOR)).otherwise(empty_array)


def parse_coordinates(point: Column | str) -> tuple[Column, Column]:
    """Parse a point's bracketed coordinates. Both are null unless there are exactly two numbers."""
    first, second = (
        regexp_extract(point, _COORDINATE_PAIR_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    return first, second
