"""Find pairs that co-occur in several groups without enumerating all pairs of a dense group.

A pair needs ``n`` co-occurrences to qualify, so each member can defer its ``n - 1`` densest groups
during candidate generation: neither member defers the pair's least dense co-occurrence, so the
pair is still found. Co-occurrences in deferred groups are looked up afterwards, so the counts are
exact. This is the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006).

For timestamped data, a visit's density is the size of its group around that time. A burst only
generates candidate pairs from members that are each in ``n`` bursts of about that size or larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from postweir.operators.skew import join_lookup, get_shuffle_partitions, top_per_group
from postweir.sources.scratch import materialize, materialize_with_metric

# A group is dense if it has more than this many members at about the same time.
LARGE_GROUP_THRESHOLD = 64


def find_frequent_pairs(
    baskets: DataFrame, min_support: int, density_threshold: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return the pairs of ``items`` that co-occur in at least ``min_support`` rows.

    ``together`` counts the rows containing both items, ``with_a`` and ``with_b`` those containing
    ``item_a`` and ``item_b``, and ``baskets`` all non-empty rows. Items must be unique within a row.
    """
    itemsets, (basket_count, max_basket_size) = materialize_with_metric(
        baskets.filter("array_size(items) > 0")
        .groupBy(sort_array("items").alias("items"))
        .agg(count("*").alias("weight")),
        struct(F.sum("weight"), F.max(array_size("items"))),
    )
    frequent_items = materialize(
        itemsets.select(explode("items").alias("member"), "weight")
        .groupBy("member")
        .agg(F.sum("weight").alias("groups"))
        .filter(col("groups") >= min_support)
    )
    cooccurrences = (
        itemsets.filter(array_size("items") <= density_threshold)
        .selectExpr("*", "posexplode(items) AS (place, a)")
        .selectExpr(
            "a",
            f"explode(slice(items, place + 2, {density_threshold})) AS b",
            "weight",
            "0L AS gap",
        )
    )
    if basket_count and max_basket_size > density_threshold:
        members = itemsets.filter(array_size("items") > density_threshold).selectExpr(
            "sha2(to_json(items), 256) AS group",
            "array_size(items) AS crowd",
            "weight",
            "items",
        )
        members = members.selectExpr(
            "*", "0L AS time", "explode(items) AS member"
        ).drop("items")
        members = members.withColumns(
            dict.fromkeys(["least_crowd", "most_crowd"], col("crowd"))
        )
        members = join_lookup(members, frequent_items, ["member"], "left_semi")
        cooccurrences = _add_dense_cooccurrences(
            cooccurrences, members, min_support, 0, density_threshold
        )
    return _count_pairs(cooccurrences, frequent_items, min_support).selectExpr(
        "a AS item_a",
        "b AS item_b",
        "weight AS together",
        "groups_a AS with_a",
        "groups_b AS with_b",
        f"{basket_count or 0}L AS baskets",
    )


def find_cooccurring_pairs(
    visits: DataFrame,
    max_gap: int,
    min_groups: int,
    density_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return the member pairs at most ``max_gap`` apart in at least ``min_groups`` groups.

    ``visits`` has one integer ``time`` per ``member`` and ``group``. Each pair ``a``, ``b`` has its
    co-occurrence count (``meetings``), its ``mean_gap``, and each member's group count.
    """
    visits = materialize(visits)
    active_members = materialize(
        visits.groupBy("member")
        .agg(count("*").alias("groups"))
        .filter(f"groups >= {min_groups}")
    )
    members = join_lookup(visits, active_members, ["member"], "left_semi").selectExpr(
        "*", "1L AS weight"
    )
    dense_groups, dense_group_count = materialize_with_metric(
        members.groupBy("group", floor(col("time") / (max_gap + 1)))
        .count()
        .filter(col("count") > density_threshold)
        .groupBy("group")
        .agg(F.max("count").alias("crowd")),
        count("*"),
    )
    if dense_group_count:
        members = materialize(join_lookup(members, dense_groups, ["group"], "left"))
        cooccurrences = _find_cooccurrences(
            members.filter("crowd IS NULL").selectExpr("*", "1 AS blocks"), max_gap
        )
        dense_visits = _with_density_bounds(
            members.filter("crowd IS NOT NULL"), max_gap
        )
        cooccurrences = _add_dense_cooccurrences(
            cooccurrences, dense_visits, min_groups, max_gap, density_threshold
        )
    else:
        cooccurrences = _find_cooccurrences(
            members.selectExpr("*", "1 AS blocks"), max_gap
        )
    return _count_pairs(cooccurrences, active_members, min_groups).selectExpr(
        "a",
        "b",
        "weight AS meetings",
        "groups_a",
        "groups_b",
        "gap / weight AS mean_gap",
    )


def _with_density_bounds(members: DataFrame, max_gap: int) -> DataFrame:
    """Add ``least_crowd`` and ``most_crowd``, the density bounds of a visit's co-occurrences.

    The density of a co-occurrence is the number of visits in the later visit's time bucket and the
    previous bucket. It is the same for both members, and covers each one's own bucket plus one of
    the two adjacent buckets.
    """
    bucketed = members.withColumn("slot", floor(col("time") / (max_gap + 1)))
    densities = [F.sum(when(col("side") != offset, col("count"))) for offset in (-1, 1)]
    bounds = (
        bucketed.groupBy("group", "slot")
        .count()
        .withColumn("side", explode(lit([-1, 0, 1])))
        .groupBy("group", (col("slot") + col("side")).alias("slot"))
        .agg(
            least(*densities).alias("least_crowd"),
            greatest(*densities).alias("most_crowd"),
        )
    )
    return materialize(join_lookup(bucketed, bounds, ["group", "slot"]).drop("slot"))


def _find_cooccurrences(members: DataFrame, max_gap: int) -> DataFrame:
    """Return one row per group and pair of its members at most ``max_gap`` apart.

    Visits are bucketed by time, and each is compared with its own bucket and the next. Each bucket
    is hashed into ``blocks`` to distribute large buckets across tasks.
    """
    bucketed = members.withColumn("slot", floor(col("time") / (max_gap + 1)))
    earlier = bucketed.selectExpr(
        "group",
        "weight",
        "struct(time, member) AS first",
        f"explode(sequence(slot, slot + {min(max_gap, 1)})) AS slot",
        "blocks",
    ).withColumn("block", expr("explode(sequence(0, blocks - 1))"))
    later = bucketed.selectExpr(
        "group",
        "struct(time, member) AS second",
        "slot",
        "pmod(hash(member), blocks) AS block",
    )
    return (
        earlier.join(later.hint("merge"), ["group", "slot", "block"])
        .filter(f"first < second AND second.time - first.time <= {max_gap}")
        .selectExpr(
            "least(first.member, second.member) AS a",
            "greatest(first.member, second.member) AS b",
            "weight",
            "second.time - first.time AS gap",
        )
    )


def _add_dense_cooccurrences(
    cooccurrences: DataFrame,
    members: DataFrame,
    min_weight: int,
    max_gap: int,
    density_threshold: int,
) -> DataFrame:
    """Add the co-occurrences in dense groups for all pairs that can reach ``min_weight``."""
    # A deduplicated group with weight > 1 could qualify a pair on its own, so it is never deferred.
    deferred_keys = _find_deferred_visits(members.filter("weight = 1"), min_weight)
    members = materialize(members.join(deferred_keys, ["member", "group"], "left"))

    num_blocks = least(
        ceil(col("crowd") / density_threshold), lit(get_shuffle_partitions(members))
    ).cast("int")
    prefix_pairs = _find_cooccurrences(
        members.filter("held IS NULL").withColumn("blocks", num_blocks), max_gap
    )
    candidates = materialize(_sum_by_pair(cooccurrences.unionByName(prefix_pairs)))

    deferred_visits = members.filter("held IS NOT NULL")
    probes_a, probes_b = (
        join_lookup(
            candidates, deferred_visits.selectExpr(f"member AS {side}", "group"), [side]
        )
        for side in "ab"
    )
    probes = probes_a.unionByName(probes_b).select("a", "b", "group").distinct()
    for side in "ab":
        visit_times = members.selectExpr(
            f"member AS {side}", "group", f"time AS time_{side}"
        )
        probes = join_lookup(probes, visit_times, [side, "group"])
    deferred_pairs = probes.selectExpr(
        "a", "b", "1L AS weight", "abs(time_a - time_b) AS gap"
    )
    return candidates.unionByName(deferred_pairs.filter(col("gap") <= max_gap))


def _find_deferred_visits(members: DataFrame, min_weight: int) -> DataFrame:
    """Return visits that cannot be the least dense of a member's ``min_weight`` co-occurrences."""
    order = [desc("most_crowd"), desc("group")]
    ranked = top_per_group(members, ["member"], order, min_weight, "held")
    lower_bound, upper_bound = (
        struct(col(column).alias("crowd"), "group")
        for column in ("least_crowd", "most_crowd")
    )
    cutoff = F.max(when(col("held") == min_weight, upper_bound)).over(
        Window.partitionBy("member")
    )
    deferred = ranked.withColumn("bar", cutoff).filter(
        isnull("bar") | (lower_bound > col("bar"))
    )
    return deferred.select("member", "group", "held")


def _sum_by_pair(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in ("weight", "gap"))
    )


def _count_pairs(
    cooccurrences: DataFrame, members: DataFrame, min_weight: int
) -> DataFrame:
    pairs = _sum_by_pair(cooccurrences).filter(col("weight") >= min_weight)
    for side in "ab":
        group_counts = members.selectExpr(
            f"member AS {side}", f"groups AS groups_{side}"
        )
        pairs = join_lookup(pairs, group_counts, [side])
    return pairs
