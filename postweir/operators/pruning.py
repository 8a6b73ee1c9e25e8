"""Range filters that let a large table scan skip data irrelevant to a small batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

MAX_RANGES = 64


def covering_ranges(
    df: DataFrame, column: str, min_value: int | None, max_value: int | None
) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` tight ranges covering all values of an integer column.

    ``min_value`` and ``max_value`` are the column's bounds. An outlier, such as the value of a
    late-arriving row, gets its own range instead of widening another.
    """
    if min_value is None:
        return []
    bucket_width = (max_value - min_value) // (MAX_RANGES - 1) + 1
    buckets = df.groupBy(expr(f"{column} DIV {bucket_width}")).agg(
        F.min(column), F.max(column)
    )
    return sorted((low, high) for _, low, high in buckets.dropna().collect())
