"""Tests for ranking, windows, joins and pair generation on skewed keys."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lag,
    last,
    lead,
    spark_partition_id,
)

from postweir.operators import ordered, pairs, skew
from postweir.sources.scratch import materialize
from tests.support.compare import as_tuples, assert_same_rows, get_physical_plan
from tests.support.records import make_dataframe


@pytest.fixture
def lopsided(spark):
    return spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key",
        "id * id div 1000 AS position",
        "id",
        "if(id % 211 = 0, id, NULL) AS rare",
    )


def test_range_partitioned_windows_match_native_windows(lopsided, configure):
    configure(skew.GROUP_ROWS_CONF_KEY, 100)
    partitioner = ordered.RangePartitioner.measure(lopsided, "key", "position")
    assert partitioner.crowded == [0] and len(partitioner.cuts) > 20

    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("id")
    expected_columns = {
        "so_far": F.sum("id").over(ordered_window),
        "total": F.sum("id").over(group_window),
        "known": last("rare", ignorenulls=True).over(ordered_window),
        "before": lag("id").over(ordered_window),
        "after": lead("id").over(ordered_window),
    }
    actual_df = partitioner.window(
        lopsided,
        ["id"],
        so_far=ordered.running_sum("id"),
        total=ordered.group_sum("id"),
        known=ordered.forward_fill("rare"),
        before=ordered.lag_value("id"),
        after=ordered.lead_value("id"),
    )
    assert_same_rows(actual_df, lopsided.withColumns(expected_columns))


@pytest.mark.parametrize("small_limit", [1000, 1])
def test_top_rows_per_group(lopsided, configure, small_limit):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", small_limit)
    top_df = skew.top_per_group(lopsided, ["key"], [desc("id")], 2, "rank")
    assert as_tuples(top_df.filter("key = 0"), "rank", "id") == [(1, 2997), (2, 2994)]
    assert top_df.count() == 100


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, lopsided, configure, how
):
    configure(skew.GROUP_ROWS_CONF_KEY, 100)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = lopsided.replace(7, None, "key")
    lookup_df = spark.range(40).selectExpr("id AS key", "-id")
    joined_df = skew.join_salted(
        skewed_df, lookup_df, ["key"], skew.find_skewed_keys(skewed_df, "key"), how
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert (
        joined_df.filter("key = 0").select(spark_partition_id()).distinct().count() >= 6
    )


def test_group_totals_join_splits_skewed_partition(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", 64)
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id % 999) AS key", "hash(id) AS h"
    )
    joined_df = skew.with_group_totals(skewed_df, ["key"], F.count("*").alias("size"))
    summary_df = joined_df.agg(F.max("size"), count_if(col("h") != 0))
    assert summary_df.collect()[0] == (30_000, 90_000)
    assert "skew=true" in get_physical_plan(summary_df)


@pytest.mark.parametrize(("crowd", "min_baskets"), [(64, 2), (3, 2), (3, 3), (3, 1)])
def test_frequent_pairs_match_brute_force(spark, crowd, min_baskets):
    rng = Random(1)
    baskets = [
        rng.sample(range(40), rng.choice([0, 1, 2, 3, 4, 9, 14])) for _ in range(30)
    ]
    baskets += [[50, 51, 52, 53]] * 3
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    support = Counter(item for basket in baskets for item in basket)
    baskets_df = make_dataframe(
        spark, "items array<int>", [(basket,) for basket in [*baskets, None]]
    )
    assert as_tuples(
        pairs.find_frequent_pairs(baskets_df, min_baskets, crowd)
    ) == sorted(
        (a, b, count, support[a], support[b], sum(map(bool, baskets)))
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )


@pytest.mark.parametrize("crowd", [64, 4, 1])
def test_cooccurring_pairs_match_brute_force(spark, crowd):
    rng = Random(2)
    events = [
        (member, group, rng.randrange(-15, 15))
        for group in range(12)
        for member in sorted(rng.sample(range(30), rng.choice([2, 6, 25])))
    ]
    gaps_by_pair = defaultdict(list)
    group_counts = Counter(member for member, _, _ in events)
    for (a, group_a, time_a), (b, group_b, time_b) in combinations(events, 2):
        if group_a == group_b and abs(time_a - time_b) <= 10:
            gaps_by_pair[a, b].append(abs(time_a - time_b))
    events_df = make_dataframe(spark, "member int, group int, time long", events)
    assert as_tuples(pairs.find_cooccurring_pairs(events_df, 10, 3, crowd)) == sorted(
        (a, b, len(gaps), group_counts[a], group_counts[b], sum(gaps) / len(gaps))
        for (a, b), gaps in gaps_by_pair.items()
        if len(gaps) >= 3
    )


def test_large_bursts_do_not_cause_pair_explosion(spark):
    """60,000 members share two bursts (3.6 billion potential pairs); each also has a group of two."""
    events_df = spark.range(60_000).selectExpr(
        "id AS member", "explode(array(-1, -2, id div 2)) AS group", "0L AS time"
    )
    assert pairs.find_cooccurring_pairs(events_df, 10, 3).count() == 30_000


def test_candidate_pairs_are_pruned_for_accounts_with_too_few_bursts(
    spark, monkeypatch
):
    materialized_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(pairs, "materialize", materialize_and_count)
    # 1,000 accounts share a timestamp in group 3 but are spread out in 1 and 2; 1,100 do the reverse.
    events_df = spark.range(2100).selectExpr(
        "id AS member", "explode(array(1, 2, 3)) AS group"
    )
    events_df = events_df.selectExpr(
        "*", "if((member < 1000) = (group = 3), 0, 100 * member + 100) time"
    )
    boundary_events = [
        (member, group, -999 + member)
        for member in (-1, -11, -22)
        for group in (1, 2, 3)
    ]
    events_df = events_df.union(
        make_dataframe(spark, "member long, group int, time long", boundary_events)
    )
    assert as_tuples(pairs.find_cooccurring_pairs(events_df, 10, 3)) == [
        (-11, -1, 3, 3, 3, 10.0)
    ]
    assert max(materialized_counts) <= events_df.count()
