"""Tests for source mixing targets and consistency between blocks, excerpts and usage counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import mean, pvariance

import pytest
from pyspark.sql.functions import col, count_if, lit

from postweir.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    permute_index,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    runs_python,
    with_conflicting_columns,
    split_words,
)

RECIPE = MixSettings(block_words=8, shard_blocks=32)
# Sorted by code point, these sources get weights 1, 2, 3, 1 and 2. They total 9,000 words.
SIZES = {
    "B": [100] * 50,
    "a": [30, 20],
    "b": [61] * 20,
    "é": [7] * 90,
    None: [2000, 100, 0],
}
TARGETS = {"B": 1297.5, "a": 150.0, "b": 3660.0, "é": 1297.5, None: 2595.0}
ROWS = [
    (doc_id, "\n".join(f"{doc_id}:{i}" for i in range(size)), "en", source)
    for doc_id, (source, size) in enumerate(
        (s, size) for s in SIZES for size in SIZES[s]
    )
]


@pytest.fixture(scope="module")
def mixture(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    return mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3)), RECIPE)


@pytest.fixture(scope="module")
def usage(mixture):
    return sorted(mixture.usage().collect())


def test_source_usage_is_within_one_block_of_capped_target(usage):
    assert {row.source: row.target for row in usage} == pytest.approx(TARGETS)
    for source, target in TARGETS.items():
        assert abs(sum(row.taken for row in usage if row.source == source) - target) < 8
    assert len(usage) == len(ROWS) and all(row.taken <= 3 * row.size for row in usage)


def test_blocks_and_excerpts_match_usage_counts(mixture, usage):
    blocks = mixture.blocks().collect()
    excerpts = mixture.excerpts().collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert word_counts == Counter(
        word for excerpt in excerpts for word in split_words(excerpt.text)
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter({row.doc_id: row.taken for row in usage})
    assert all(
        row.text in ROWS[row.doc_id][1] and row.pool == "mine" for row in excerpts
    )

    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert len({(block.source, block.epoch, block.block) for block in blocks}) == len(
        blocks
    )
    partial_blocks = [block for block in blocks if len(block.tokens) != 8]
    assert all(block.block == sum(SIZES[block.source]) // 8 for block in partial_blocks)
    assert not any(
        map(runs_python, (mixture.blocks(), mixture.excerpts(), mixture.usage()))
    )


def test_mixture_is_independent_of_row_order_and_partitioning(spark, usage, configure):
    configure("spark.sql.shuffle.partitions", 3)
    docs = documents(spark, reversed(ROWS)).repartition(5)
    repartitioned_mixture = mix_sources(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), RECIPE
    )
    assert sorted(repartitioned_mixture.usage().collect()) == usage


def test_source_counts_per_shard_follow_multinomial_distribution(spark):
    docs = documents(
        spark, [(n, "x " * 20_000, None, source) for n, source in enumerate("abc")]
    )
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 3.0)], "source string, weight double"
    )
    slots = mix_sources(
        docs, weights, MixSettings(block_words=1, shard_blocks=100)
    ).slots
    counts_df = (
        slots.filter("shard < 550").groupBy("shard").agg(count_if(col("pool") == "+a"))
    )
    shard_counts = [count for _, count in counts_df.collect()]
    assert mean(shard_counts) == pytest.approx(25, rel=0.03)
    assert pvariance(shard_counts) == pytest.approx(100 * 0.25 * 0.75, rel=0.2)


def test_permute_index_returns_permutation_for_each_size(spark):
    sizes_df = spark.createDataFrame([(1,), (2,), (7,), (64,), (1000,)], "size long")
    indices_df = sizes_df.selectExpr("size", "explode(sequence(0, size - 1)) AS index")
    permutations = defaultdict(list)
    permuted_df = indices_df.select(
        "size", permute_index(indices_df.index, indices_df.size, lit(5))
    )
    for size, permuted_index in permuted_df.collect():
        permutations[size].append(permuted_index)
    assert all(
        sorted(indices) == list(range(size)) for size, indices in permutations.items()
    )
    assert mean(permutations[1000][:200]) == pytest.approx(500, abs=60)


def test_usage_includes_every_edge_case_row(spark):
    docs = documents(spark, make_edge_case_rows())
    mixture = mix_sources(docs, assign_cyclic_weights(docs, (1,)))
    usage = mixture.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in make_edge_case_rows()
    )
    n_words = sum(len(split_words(row.text)) for row in mixture.excerpts().collect())
    assert n_words == sum(row.taken for row in usage)
