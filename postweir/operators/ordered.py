"""Window functions over groups that may be too large for one task.

A standard window sorts each group in a single task. Here, skewed groups are range-partitioned into
buckets, each aggregated to one summary row. The summaries give each bucket its carry-over from the
other buckets, and the window then runs within each bucket. The result is exact for any boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf
from typing import Any

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from postweir.operators.skew import (
    SLICES_PER_TASK,
    find_skewed_keys,
    get_shuffle_partitions,
)
from postweir.sources.scratch import materialize

_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class DistributedWindowFunction:
    """A window function evaluated across range buckets in three phases."""

    # Aggregates a bucket to a summary, given the rows' sort key.
    summarize: Callable[[Column], Column]
    # Computes a bucket's carry-over, given the summaries and a window over the buckets.
    hand_over: Callable[[Column, WindowSpec], Column]
    # Computes a row's value, given its bucket's nullable carry-over and a window within the bucket.
    finish: Callable[[Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column | str) -> DistributedWindowFunction:
    """Sum ``value`` up to and including the current row."""
    return DistributedWindowFunction(
        lambda order: F.sum(value),
        lambda sums, summary_window: F.sum(sums).over(_preceding_frame(summary_window)),
        lambda carry, row_window: coalesce(carry, lit(0))
        + F.sum(value).over(_cumulative_frame(row_window)),
    )


def group_sum(value: Column | str) -> DistributedWindowFunction:
    """Sum ``value`` over the current row's entire group."""
    return DistributedWindowFunction(
        lambda order: F.sum(value),
        lambda sums, summary_window: F.sum(sums).over(_unbounded_frame(summary_window)),
        lambda total, row_window: coalesce(
            total, F.sum(value).over(_unbounded_frame(row_window))
        ),
    )


def forward_fill(column: Column | str) -> DistributedWindowFunction:
    """Get the last non-null value of ``column`` at or before the current row."""
    return DistributedWindowFunction(
        lambda order: max_by(column, when(isnotnull(column), order)),
        lambda last_values, summary_window: last(last_values, ignorenulls=True).over(
            _preceding_frame(summary_window)
        ),
        lambda carry, row_window: coalesce(
            last(column, ignorenulls=True).over(_cumulative_frame(row_window)), carry
        ),
    )


def lag_value(column: Column | str) -> DistributedWindowFunction:
    """Get the previous row's value. ``column`` must be non-null; if nullable, use a struct."""
    return DistributedWindowFunction(
        lambda order: max_by(column, order),
        lambda last_values, summary_window: lag(last_values).over(summary_window),
        lambda carry, row_window: coalesce(lag(column).over(row_window), carry),
    )


def lead_value(column: str) -> DistributedWindowFunction:
    """Get the next row's value. ``column`` must be non-null; if nullable, use a struct."""
    return DistributedWindowFunction(
        lambda order: min_by(column, order),
        lambda first_values, summary_window: lead(first_values).over(summary_window),
        lambda carry, row_window: coalesce(lead(column).over(row_window), carry),
    )


@dataclass(frozen=True)
class RangePartitioner:
    """Splits the skewed groups of ``key`` (``crowded``) at ``position`` boundaries (``cuts``).

    ``position`` must be numeric, non-null and non-decreasing in the window's sort order.
    """

    key: str
    position: str
    crowded: Sequence[Any] = ()
    cuts: Sequence[float] = ()

    @classmethod
    def measure(cls, df: DataFrame, key: str, position: str) -> RangePartitioner:
        """Find skewed keys and choose balanced boundaries for any distribution of ``position``.

        As in Spark's range partitioning, the boundaries come from a sample whose size depends on
        the number of tasks. They affect only load balancing, never the result.
        """
        skewed_keys = find_skewed_keys(df, key)
        if not skewed_keys:
            return cls(key, position)
        sample_size = _SAMPLES_PER_RANGE * SLICES_PER_TASK * get_shuffle_partitions(df)
        positions = df.filter(col(key).isin(*skewed_keys)).select(
            col(position).cast("double")
        )
        sample = positions.sample(
            min(1.0, sample_size / sum(skewed_keys.values())), seed=0
        ).collect()
        boundaries = {boundary for (boundary,) in sorted(sample)[::_SAMPLES_PER_RANGE]}
        return cls(key, position, list(skewed_keys), sorted(boundaries))

    def window(
        self,
        df: DataFrame,
        order: Sequence[str],
        **functions: DistributedWindowFunction,
    ) -> DataFrame:
        """Add one column per function, partitioning by ``key`` and sorting by ``order``."""
        if not self.crowded:
            group_window = Window.partitionBy(self.key).orderBy(*order)
            return df.withColumns(
                {
                    name: function.finish(lit(None), group_window)
                    for name, function in functions.items()
                }
            )

        is_skewed = col(self.key).isin(list(self.crowded))
        bucketizer = Bucketizer(
            splits=[-inf, *self.cuts, inf], inputCol=self.position, outputCol="span"
        )
        bucketed_df = bucketizer.transform(df).withColumn(
            "span", when(is_skewed, col("span"))
        )
        carry_functions = {
            f"handed_{name}": function for name, function in functions.items()
        }
        summary_window = Window.partitionBy(self.key).orderBy("span")
        carry_df = materialize(
            bucketizer.transform(df.filter(is_skewed))
            .groupBy(self.key, "span")
            .agg(
                *(
                    function.summarize(struct(*order)).alias(name)
                    for name, function in carry_functions.items()
                )
            )
            .withColumns(
                {
                    name: function.hand_over(col(name), summary_window)
                    for name, function in carry_functions.items()
                }
            )
        )
        row_window = Window.partitionBy(self.key, "span").orderBy(*order)
        output_columns = {
            name: function.finish(col(f"handed_{name}"), row_window)
            for name, function in functions.items()
        }
        joined_df = bucketed_df.join(carry_df, [self.key, "span"], "left")
        return joined_df.withColumns(output_columns).select(*df.columns, *functions)


def cumulative_counts(counts: DataFrame, key: str, value: str) -> DataFrame:
    """Accumulate the ``occurrences`` of each numeric ``value`` per group, for ``percentile``.

    ``up_to`` is the count up to and including that value, and ``total`` is the group total.
    ``counts`` is read several times, so it should be materialized.
    """
    return RangePartitioner.measure(counts, key, value).window(
        counts,
        [value],
        up_to=running_sum("occurrences"),
        total=group_sum("occurrences"),
    )


def percentile(value: str, percent: int) -> Column:
    """Aggregate ``cumulative_counts`` to the smallest value covering ``percent`` of the rows."""
    return expr(f"min({value}) FILTER (WHERE up_to * 100 >= total * {percent})")
