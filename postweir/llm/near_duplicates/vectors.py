"""Build TF-IDF vectors for texts that may have a near duplicate.

Most shingles are unique to one text. This allows two optimizations, neither of which loses a match:

- Unique shingles all have the same IDF and never contribute to an intersection, so collapsing them
  into one entry with their total count leaves every similarity unchanged.
- They have the highest weight per occurrence, so a text in which their share exceeds
  ``1 - threshold`` cannot match any other text and can be pruned.

The collapsed entry uses the text's own key as its shingle hash.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postweir.llm.batches import (
    binary_array,
    flatten_to_bytes,
    flat_map_slices,
    list_array,
    map_groups,
    sizes_to_offsets,
    release_memory,
    struct_array,
)
from postweir.llm.near_duplicates.settings import DedupSettings
from postweir.llm.words import TokenizedTexts
from postweir.operators.skew import get_shuffle_partitions, with_group_totals
from postweir.sources.scratch import materialize

# Postings are packed into arrays for both large shuffles; one row each would triple their size.
_POSTING_DTYPES = {"shingle": np.int64, "key": np.int64, "count": np.int32}
_FLAGGED_POSTING_DTYPES = _POSTING_DTYPES | {"hot": np.bool_}
_COUNTED_POSTING_DTYPES = _POSTING_DTYPES | {"holders": np.int64}
_VECTOR_SCHEMA = "key long, entries array<struct<shingle: long, weight: double>>"
# A shingle is a hot key if its document frequency within one batch exceeds this threshold.
_HOT_DOC_FREQ_THRESHOLD = 8
_PRUNING_STEPS = 8


def build_weighted_vectors(
    texts: DataFrame, text_count: int, text_bytes: int, settings: DedupSettings
) -> DataFrame:
    """Return one row per candidate ``key``, with ``entries`` of ``shingle`` and ``weight``.

    ``texts`` has a ``key`` and ``text`` per document. ``text_count`` is the distinct text count.
    """
    # Sorting makes duplicates adjacent and ensures that a retried task produces the same batches.
    texts, num_partitions = texts.sortWithinPartitions("key"), get_shuffle_partitions(
        texts
    )
    buckets = max(num_partitions, text_bytes // settings.bucket_bytes)
    pack_batch = partial(_pack_postings, width=settings.shingle_words, buckets=buckets)
    postings = flat_map_slices(
        texts, pack_batch, _packed_schema(_FLAGGED_POSTING_DTYPES)
    ).repartitionById(num_partitions, "bucket")
    count_frequencies = partial(_count_doc_frequencies, buckets=buckets)
    counted = materialize(
        map_groups(
            postings.groupBy("bucket"),
            count_frequencies,
            f"{_packed_schema(_COUNTED_POSTING_DTYPES)}, hot boolean",
        )
    )
    hot_shingles = counted.where("hot").groupBy("bucket")
    hot_shingles = map_groups(
        hot_shingles, _count_hot_shingles, "home int, hot_shingle long, texts long"
    )
    hot_shingles = with_group_totals(
        hot_shingles, ["hot_shingle"], F.sum("texts").alias("total")
    )

    def vectorize(packed: pa.Table, hot_totals: pa.Table) -> pa.Table:
        vectors = _build_candidate_vectors(
            _with_doc_frequencies(packed, hot_totals), text_count, settings
        )
        release_memory()
        return vectors

    return (
        counted.groupBy("bucket")
        .cogroup(hot_shingles.groupBy("home"))
        .applyInArrow(vectorize, _VECTOR_SCHEMA)
    )


def _pack_postings(batch: pa.RecordBatch, width: int, buckets: int) -> pa.RecordBatch:
    """Build the postings for a batch of texts and partition them into buckets by shingle.

    For a hot shingle, only the first posting is routed to the shingle's bucket, to flag it as hot.
    The rest are salted across buckets so that very common shingles do not cause skew. Each text
    also emits a posting under its own key that holds its total shingle count.
    """
    keys, first_indices = np.unique(batch["key"].to_numpy(), return_index=True)
    words = TokenizedTexts.of(pc.utf8_lower(batch["text"].take(first_indices)))
    rows, hashes = words.shingles(words.hashes(), width)
    totals = np.bincount(rows)
    codes, unique_shingles = pd.factorize(hashes.view(np.int64))
    encoded_pairs, counts = np.unique(codes << 32 | rows, return_counts=True)
    codes = encoded_pairs >> 32
    rows = encoded_pairs & 0xFFFFFFFF

    is_hot = np.bincount(codes)[codes] > _HOT_DOC_FREQ_THRESHOLD
    salted_indices = np.flatnonzero(is_hot & (np.diff(codes, prepend=-1) == 0))
    rows = np.concatenate([rows, np.arange(len(keys))])
    postings = {
        "shingle": np.concatenate([unique_shingles[codes], keys]),
        "key": keys[rows],
        "count": np.concatenate([counts, totals]),
        "hot": np.concatenate([is_hot, np.zeros(len(keys), bool)]),
    }
    bucket_ids = postings["shingle"] % buckets
    bucket_ids[salted_indices] = (keys[rows[salted_indices]] + keys[0]) % buckets
    # Sort by key within each bucket, since runs of the same key compress well.
    order = np.argsort(bucket_ids * len(keys) + rows)
    used_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    packed = _pack(
        pd.DataFrame(postings, copy=False).take(order), sizes, _FLAGGED_POSTING_DTYPES
    )
    return pa.record_batch({"bucket": used_buckets.astype(np.int32), **packed})


def _count_doc_frequencies(bucket: pa.Table, buckets: int) -> pa.Table:
    """Count document frequencies, drop shingles unique to one text, and rebucket by text key.

    Postings of hot shingles span all buckets, so they are packed separately and counted later.
    """
    # Sorting finds repeated shingles with far less memory than a hash table of all shingles.
    sorted_shingles = np.sort(_unpack(bucket, {"shingle": np.int64})["shingle"])
    repeated = pd.Index(
        sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    ).unique()

    def prune_chunk(start: int) -> pd.DataFrame:
        chunk = _unpack(bucket.slice(start, chunk_size), _FLAGGED_POSTING_DTYPES)
        chunk["stays"] = chunk["hot"] | (chunk["shingle"] == chunk["key"])
        return chunk[chunk["stays"] | (repeated.get_indexer(chunk["shingle"]) >= 0)]

    chunk_size = len(bucket) // _PRUNING_STEPS + 1
    postings = pd.concat(
        map(prune_chunk, range(0, len(bucket), chunk_size)), ignore_index=True
    )
    postings = postings.assign(
        hot=postings["shingle"].isin(postings["shingle"][postings["hot"]])
    )
    postings = postings.drop_duplicates(["shingle", "key"])
    codes, _ = pd.factorize(postings["shingle"])
    postings = postings.assign(
        holders=np.bincount(codes)[codes], home=postings["key"] % buckets
    )
    postings = postings[postings["stays"] | postings["hot"] | (postings["holders"] > 1)]

    postings = postings.sort_values(["home", "hot", "key"])
    groups = postings.groupby(["home", "hot"], as_index=False).size()
    packed = _pack(postings, groups["size"].to_numpy(), _COUNTED_POSTING_DTYPES)
    return pa.table(
        {"bucket": groups["home"].to_numpy(np.int32), **packed, "hot": groups["hot"]}
    )


def _distinct_hot_postings(packed: pa.Table) -> pd.DataFrame:
    """Return the postings of hot shingles, deduplicated by shingle and text key."""
    return _unpack(packed.filter(pc.field("hot")), _POSTING_DTYPES).drop_duplicates(
        ["shingle", "key"]
    )


def _count_hot_shingles(packed: pa.Table) -> pa.Table:
    """Count the document frequency of each hot shingle within one bucket of texts."""
    shingles, doc_freqs = np.unique(
        _distinct_hot_postings(packed)["shingle"], return_counts=True
    )
    bucket_ids = pa.repeat(packed["bucket"][0], len(shingles))
    return pa.table({"home": bucket_ids, "hot_shingle": shingles, "texts": doc_freqs})


def _with_doc_frequencies(packed: pa.Table, hot_totals: pa.Table) -> pd.DataFrame:
    """Unpack a bucket's postings, adding corpus-wide document frequencies for hot shingles."""
    doc_freqs = hot_totals.to_pandas().set_index("hot_shingle")["total"]
    hot_postings = _distinct_hot_postings(packed)
    hot_postings = hot_postings.assign(holders=hot_postings["shingle"].map(doc_freqs))
    return pd.concat(
        [
            _unpack(packed.filter(~pc.field("hot")), _COUNTED_POSTING_DTYPES),
            hot_postings,
        ]
    )


def _build_candidate_vectors(
    postings: pd.DataFrame, text_count: int, settings: DedupSettings
) -> pa.Table:
    """Build TF-IDF vectors for texts with enough shared shingles to reach the threshold."""
    shingles, keys, counts, doc_freqs = (
        postings[name].to_numpy() for name in _COUNTED_POSTING_DTYPES
    )
    rows, unique_keys = pd.factorize(keys)
    is_total = shingles == keys
    totals, shared_counts = (
        np.bincount(rows, counts * mask) for mask in (is_total, ~is_total)
    )
    counts = np.where(is_total, (totals - shared_counts)[rows], counts)
    pseudocount = 1 + settings.smoothing * text_count
    weights = counts * (
        1 + np.log((text_count + pseudocount) / (doc_freqs + pseudocount))
    )

    is_candidate = shared_counts / totals >= settings.threshold
    entry_indices = np.flatnonzero(is_candidate[rows] & (counts > 0))
    entry_indices = entry_indices[np.argsort(rows[entry_indices])]
    entries = struct_array(
        shingle=shingles[entry_indices], weight=weights[entry_indices]
    )
    lengths = np.bincount(rows[entry_indices], minlength=len(unique_keys))[is_candidate]
    return pa.table(
        {"key": unique_keys[is_candidate], "entries": list_array(entries, lengths)}
    )


def _packed_schema(dtypes: Mapping[str, type]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])


def _pack(
    postings: pd.DataFrame, sizes: np.ndarray, dtypes: Mapping[str, type]
) -> dict[str, pa.Array]:
    offsets = sizes_to_offsets(sizes)
    return {
        name: binary_array(np.ascontiguousarray(postings[name], dtype), offsets)
        for name, dtype in dtypes.items()
    }


def _unpack(packed: pa.Table, dtypes: Mapping[str, type]) -> pd.DataFrame:
    columns = {
        name: flatten_to_bytes(packed[name].combine_chunks())[0] for name in dtypes
    }
    return pd.DataFrame(
        {name: columns[name].view(dtypes[name]) for name in dtypes}, copy=False
    )
