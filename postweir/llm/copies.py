"""Group exact and near duplicates so that a model counts their content only once.

Similarity is estimated from a MinHash signature of each full text. ``near_duplicates`` computes the
exact similarity required for dropping documents, but has to shuffle every shingle to do so.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    explode,
    lit,
    shiftright,
    zip_with,
)

from postweir.llm.batches import list_array, map_slices, sizes_to_offsets, sanitize_text
from postweir.llm.frames import text_hash
from postweir.llm.words import TokenizedTexts, splitmix64
from postweir.operators.graph.components import connected_components
from postweir.operators.skew import join_lookup
from postweir.sources.scratch import (
    files_sized_for,
    materialize_with_metric,
    materialize_result,
)

_SHINGLE_WORDS = 5
# Each LSH band packs four 16-bit MinHash samples into one 64-bit integer.
_BANDS, _SAMPLES_PER_BAND = 16, 4
# Texts with a Jaccard similarity of 0.8 reach this many matching samples 98% of the time.
_MIN_MATCHING_SAMPLES = 45
_HASH_MULTIPLIERS = (
    splitmix64(np.arange(1, _BANDS * _SAMPLES_PER_BAND + 1, dtype=np.uint64)) | 1
)


def find_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, text hash (``key``) and duplicate group key (``group``).

    Each text is compared only with the lowest-keyed text in each of its LSH buckets, so the cost
    is linear regardless of group size. Groups are the connected components of the similar pairs.
    """
    spark = docs.sparkSession
    signature = map_slices(sanitize_text(), _minhash_signatures, "array<long>")
    signatures, row_count = materialize_with_metric(
        docs.select("doc_id", text_hash().alias("key"), signature.alias("sketch")),
        count("*"),
    )

    def assign_groups() -> DataFrame:
        edges = _find_similar_pairs(signatures.select("key", "sketch").distinct())
        groups = connected_components(edges).selectExpr("id AS key", "group_id")
        joined = join_lookup(signatures.drop("sketch"), groups, ["key"], "left")
        return joined.select(
            "doc_id", "key", coalesce("group_id", "key").alias("group")
        )

    with files_sized_for(spark, row_count * _BANDS * 8):
        return materialize_result(spark, assign_groups)


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(pc.utf8_lower(texts))
    row_indices, hashes = words.shingles(words.hashes(), _SHINGLE_WORDS)
    hashes, starts = (
        hashes.astype(np.uint32),
        sizes_to_offsets(np.bincount(row_indices))[:-1],
    )
    min_hashes = [
        np.minimum.reduceat(hashes * m, starts)
        for m in _HASH_MULTIPLIERS.astype(np.uint32)
    ]
    bands = np.stack(min_hashes, axis=1).astype(np.uint16).view(np.int64)
    return list_array(bands.ravel(), np.full(len(texts), _BANDS))


def _find_similar_pairs(texts: DataFrame) -> DataFrame:
    bands = texts.select("key", explode("sketch").alias("band"))
    representatives = (
        bands.groupBy("band")
        .agg(F.min("key").alias("dst"), count("*").alias("texts"))
        .filter("texts > 1")
    )
    pairs = join_lookup(bands, representatives, ["band"]).selectExpr(
        "key AS src", "dst"
    )
    pairs = pairs.filter("src != dst").distinct()
    for side in ("src", "dst"):
        signatures = texts.selectExpr(f"key AS {side}", f"sketch AS {side}_sketch")
        pairs = join_lookup(pairs, signatures, [side])
    matches_per_band = zip_with("src_sketch", "dst_sketch", _count_matching_samples)
    match_count = aggregate(matches_per_band, lit(0), lambda acc, x: acc + x)
    return pairs.filter(match_count >= _MIN_MATCHING_SAMPLES).select("src", "dst")


def _count_matching_samples(one: Column, other: Column) -> Column:
    sample_diffs = (
        shiftright(one.bitwiseXOR(other), 16 * n) for n in range(_SAMPLES_PER_BAND)
    )
    return sum((diff.bitwiseAND(0xFFFF) == 0).cast("int") for diff in sample_diffs)
