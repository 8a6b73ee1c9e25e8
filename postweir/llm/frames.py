"""DataFrame helpers shared by the operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    shiftright,
    transform,
    xxhash64,
)

from postweir.operators.skew import SLICES_PER_TASK, join_lookup, get_shuffle_partitions
from postweir.schema import unique_column_name


def text_hash() -> Column:
    """Return a 64-bit hash to shuffle in place of the text. Null and empty text hash the same."""
    return xxhash64(coalesce("text", lit("")))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a nested lambda references it."""
    return transform(array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any of the same name."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_lookup_columns(
    df: DataFrame, join_key: Column, lookup: DataFrame
) -> DataFrame:
    """Left join ``lookup`` on its ``key`` column and add its other columns, null if unmatched."""
    value_cols = [name for name in lookup.columns if name != "key"]
    key_col = unique_column_name(df, "key")
    df = df.drop(*value_cols)
    return join_lookup(
        df.withColumn(key_col, join_key),
        lookup.withColumnRenamed("key", key_col),
        [key_col],
        "left",
    ).drop(key_col)


def hash_range_bucket(df: DataFrame, hash_value: Column) -> Column:
    """Map a 64-bit hash to ordered, equal-width range buckets, a few per shuffle partition."""
    return shiftright(
        hash_value, 64 - (SLICES_PER_TASK * get_shuffle_partitions(df)).bit_length()
    )


def with_offsets(
    df: DataFrame,
    size: Column,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``offset``, the cumulative sum of ``size`` over the preceding rows in each group.

    ``bucket`` must be non-decreasing in ``order_by`` order. Each bucket is sorted by one task and
    only bucket totals are combined in a single partition, so groups can be arbitrarily large.
    """
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    bucketed = df.withColumn("span", bucket)
    bucket_starts = (
        bucketed.groupBy(*keys, "span")
        .agg(F.sum(size).alias("start"))
        .withColumn(
            "start", F.sum("start").over(preceding.partitionBy(*keys).orderBy("span"))
        )
    )
    offset_in_bucket = F.sum(size).over(
        preceding.partitionBy(*keys, "span").orderBy(*order_by)
    )
    offset = coalesce("start", lit(0)) + coalesce(offset_in_bucket, lit(0))
    return (
        bucketed.join(bucket_starts, [*keys, "span"])
        .withColumn("offset", offset)
        .drop("span", "start")
    )
