"""Similarity and task-sizing settings for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DedupSettings:
    """Settings for matching texts whose weighted Jaccard similarity is at least ``threshold``.

    A shingle's weight is its count times ``1 + ln((N + m) / (doc_freq + m))``, where ``N`` is the
    number of distinct texts and ``m = 1 + smoothing * N``. Without smoothing, shared content would
    lose weight as the number of variants grows, and the largest clusters would fragment.

    A pair with similarity 0.8 shares no LSH band with probability ``(1 - 0.8 ** 5) ** 24``, a
    false negative rate of about 7 in 100,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    smoothing: float = 0.01
    bands: int = 24
    samples_per_band: int = 5
    # These two settings limit memory use per task. They do not affect the result.
    bucket_bytes: int = 16 << 20
    block_shingles: int = 500_000
