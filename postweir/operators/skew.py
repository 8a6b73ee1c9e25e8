"""Grouping, ranking and joins for skewed data, where one key may have a third of all rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from math import inf
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from postweir.schema import unique_column_name
from postweir.sources.scratch import BROADCAST_ROWS

# Salt a skewed group into more buckets than there are tasks, so hashing distributes them evenly.
SLICES_PER_TASK = 4

# Groups with at most the configured number of rows are never split across tasks.
GROUP_ROWS_CONF_KEY = "spark.postweir.groupRowsPerTask"
_DEFAULT_GROUP_ROWS = "50000"


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive work if it has too few input files.

    A table with many or large files is already read in parallel and is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    is_small = (
        rows.rdd.getNumPartitions() <= parallelism
        and len(rows.inputFiles()) < parallelism
    )
    return rows.repartition(parallelism) if is_small else rows


def find_skewed_keys(rows: DataFrame, key: str) -> dict[Any, int]:
    """Return the values of ``key`` with too many rows for one task, mapped to their row counts.

    Each exceeds half the average partition size, so there are at most two per shuffle partition.
    """
    max_keys = 2 * get_shuffle_partitions(rows)
    max_group_rows = int(
        rows.sparkSession.conf.get(GROUP_ROWS_CONF_KEY, _DEFAULT_GROUP_ROWS)
    )
    observation = Observation()
    key_counts = rows.filter(isnotnull(key)).groupBy(key).count()
    observed_counts = key_counts.observe(observation, F.sum("count").alias("total"))
    largest = (
        observed_counts.filter(col("count") > max_group_rows)
        .orderBy(desc("count"))
        .take(max_keys)
    )
    return {
        value: size
        for value, size in largest
        if size * max_keys > observation.get["total"]
    }


def last_per_key(rows: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Return the last row per key when sorted ascending by ``order``, with nulls first.

    Uses an aggregate instead of a window, so each task shuffles only one row per key.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    last_row = expr(
        f"max(struct({', '.join(dict.fromkeys([*order, *value_columns]))})) AS last"
    )
    return (
        rows.groupBy(*keys)
        .agg(last_row)
        .selectExpr(*keys, *(f"last.{name}" for name in value_columns))
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1 in ``rank_column``.

    Spark applies a small limit in each task before the shuffle. A larger limit is first applied
    within salted buckets of each group.
    """
    pushdown_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    stages = [list(keys)]
    if limit >= pushdown_threshold:
        stages.insert(
            0, [*keys, pmod(xxhash64(*rows.columns), lit(get_shuffle_partitions(rows)))]
        )
    for partition_keys in stages:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        rows = rows.withColumn(rank_column, row_number).filter(
            col(rank_column) <= limit
        )
    return rows


def avoid_large_broadcast(table: DataFrame, rows: float = inf) -> DataFrame:
    """Hint a sort-merge join unless the row count ``rows`` is known to be small enough to broadcast.

    By default, Spark estimates size from compressed files and collects any join side that appears
    small on the driver.
    """
    return table if rows <= BROADCAST_ROWS else table.hint("merge")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: float = inf,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one or a few rows per key.

    A narrow lookup is broadcast if ``lookup_rows`` is known to be small. Otherwise a shuffle join
    is used. Adaptive query execution splits skewed partitions only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. Adding the key's hash
    as a join key forces dedicated shuffles, so both conditions always hold.
    """
    if lookup_rows <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    hash_column = unique_column_name(rows, "key_hash")
    key_hash = xxhash64(*keys)
    hashed_rows, hashed_lookup = (
        side.withColumn(hash_column, key_hash) for side in (rows, lookup)
    )
    return hashed_rows.join(hashed_lookup, [*keys, hash_column], how).drop(hash_column)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    skewed_values: Collection[Any],
    how: str = "inner",
) -> DataFrame:
    """Join like ``join_lookup``, salting the known ``skewed_values`` of the first join key.

    Skewed rows are distributed across all tasks, and only their lookup rows are replicated. With
    no skewed values, an inner join is left unsalted so it can reuse existing partitioning.
    """
    if not skewed_values and how == "inner":
        return rows.join(lookup, list(keys))
    # Salt null keys too: an outer join keeps them, and they would all land in one partition.
    is_skewed = col(keys[0]).isin(list(skewed_values)) | isnull(keys[0])
    num_salts = when(
        is_skewed, SLICES_PER_TASK * get_shuffle_partitions(rows)
    ).otherwise(1)
    salted_rows = rows.withColumn(
        "salt", pmod(xxhash64(*rows.columns), num_salts).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column, groups: float = inf
) -> DataFrame:
    """Add group aggregates to each row without moving a whole group into one partition.

    Keys must not be null. ``groups`` is an upper bound on the number of groups, if known.
    """
    return join_lookup(
        rows, rows.groupBy(*keys).agg(*aggregates), keys, lookup_rows=groups
    )
