"""Weighted MinHash by improved consistent weighted sampling (Ioffe, 2010), and LSH banding."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from postweir.llm.batches import list_array, map_slices, sizes_to_offsets
from postweir.llm.near_duplicates.settings import DedupSettings
from postweir.llm.words import splitmix64

# Shingles sampled per step, chosen so that their random numbers fit in the CPU cache.
_SHINGLES_PER_STEP = 128
_ENTRIES_PER_SLICE = 1 << 18


def lsh_band_keys(entries: Column, settings: DedupSettings) -> Column:
    """Compute one 64-bit key per LSH band from an array of ``shingle`` and positive ``weight``."""
    num_samples = settings.bands * settings.samples_per_band

    def compute_band_keys(vectors: pa.ListArray) -> pa.Array:
        shingles, weights = (field.to_numpy() for field in vectors.flatten().flatten())
        bounds = pairwise(sizes_to_offsets(vectors.value_lengths().to_numpy()))
        signatures = [
            weighted_minhash(shingles[a:b], weights[a:b], num_samples)
            for a, b in bounds
        ]
        positional_hashes = splitmix64(
            np.array(signatures) + np.arange(num_samples, dtype=np.uint64)
        )
        keys = positional_hashes.reshape(-1, settings.samples_per_band).sum(axis=1)
        return list_array(keys.view(np.int64), np.full(len(vectors), settings.bands))

    return map_slices(entries, compute_band_keys, "array<long>", _ENTRIES_PER_SLICE)


def weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a weighted MinHash signature of ``num_samples`` hashes.

    Two vectors agree on each hash with probability equal to their weighted Jaccard similarity.
    Each hash encodes a shingle and its log weight, quantized on a random grid.
    """
    shingles = shingles.view(np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    min_ranks = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    sample_ids = np.arange(num_samples)
    for start in range(0, len(shingles), _SHINGLES_PER_STEP):
        chunk = slice(start, start + _SHINGLES_PER_STEP)
        u1, u2, u3, u4, shift = _deterministic_uniforms(shingles[chunk], num_samples)
        # The negative log of the product of two uniform variates is distributed as Gamma(2, 1).
        width, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        steps = np.floor(log_weights[chunk, None] / width + shift)
        ranks = np.log(scale) - width * (steps - shift + 1)
        min_rows = ranks.argmin(axis=0)
        step_hashes = splitmix64(
            steps[min_rows, sample_ids].astype(np.int64).view(np.uint64)
        )
        signature = np.where(
            ranks[min_rows, sample_ids] < min_ranks,
            shingles[chunk][min_rows] + step_hashes,
            signature,
        )
        min_ranks = np.minimum(min_ranks, ranks[min_rows, sample_ids])
    return signature


def _deterministic_uniforms(shingles: np.ndarray, num_samples: int) -> np.ndarray:
    """Generate five deterministic uniforms in the open interval (0, 1) per shingle and sample."""
    counters = np.arange(1, (5 * num_samples + 3) // 4 + 1, dtype=np.uint64)
    bits = splitmix64(
        shingles[:, None] + counters * np.uint64(0x9E3779B97F4A7C15)
    ).view(np.uint16)
    random_ints = (
        bits[:, : 5 * num_samples]
        .reshape(len(shingles), 5, num_samples)
        .transpose(1, 0, 2)
    )
    uniforms = random_ints.astype(np.float32, order="C")
    uniforms += 0.5
    uniforms *= 2.0**-16
    return uniforms
