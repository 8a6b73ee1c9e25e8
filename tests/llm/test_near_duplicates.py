"""Test near-duplicate clusters against an all-pairs reference across bucket and block sizes."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
import pytest

from postweir.llm.near_duplicates.classes import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from postweir.llm.near_duplicates.settings import DedupSettings
from postweir.llm.near_duplicates.signatures import weighted_minhash
from postweir.llm.near_duplicates.vectors import _pack_postings
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def make_text_variants() -> list[str]:
    """Return variants above and below the similarity threshold, an edit chain, and duplicates."""
    rng = random.Random(0)

    def replace_words(text: str, n_edits: int) -> str:
        words = text.split()
        for i in rng.sample(range(len(words)), n_edits):
            words[i] = f"edit{rng.random()}"
        return " ".join(words)

    texts = [
        replace_words(generate_prose(0, 120), rng.randint(1, 5)) for _ in range(70)
    ]
    texts += [replace_words(generate_prose(1 + n // 3, 100), n % 3) for n in range(45)]
    texts.append(generate_prose(50, 100))
    for _ in range(15):
        texts.append(replace_words(texts[-1], 1))
    texts += [
        f"{generate_prose(60 + n, 30)} {generate_prose(59, 60)}" for n in range(20)
    ]
    texts += ["ha " * 100, "ha " * 90, "ha " * 50, texts[3].upper(), *texts[:8]]
    rng.shuffle(texts)
    return texts


def reference_clusters(texts: list[str], settings: DedupSettings) -> list[int]:
    counts = {}
    for text in texts:
        words = split_words(text.lower())
        counts[text] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    pseudocount = 1 + settings.smoothing * len(counts)
    idf = {
        key: 1 + log((len(counts) + pseudocount) / (n + pseudocount))
        for key, n in doc_freq.items()
    }
    vectors = [
        Counter({key: n * idf[key] for key, n in counts[text].items()})
        for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (a, vector_a), (b, vector_b) in combinations(enumerate(vectors), 2):
        if (vector_a & vector_b).total() >= settings.threshold * (
            vector_a | vector_b
        ).total():
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return cluster_ids


@pytest.mark.parametrize(
    "settings",
    [
        DedupSettings(),
        DedupSettings(smoothing=1.0, bucket_bytes=999, block_shingles=4000),
    ],
    ids=["whole", "in small blocks"],
)
def test_clusters_match_brute_force(spark, settings):
    texts = make_text_variants()
    expected = reference_clusters(texts, settings)
    assert 20 < len(set(expected)) < len(texts) - 30
    actual = sorted(
        cluster_near_duplicates(documents(spark, enumerate(texts)), settings).collect()
    )
    assert actual == [
        (doc_id, label, expected.count(label), doc_id == label)
        for doc_id, label in enumerate(expected)
    ]


def test_minhash_collision_rate_matches_weighted_jaccard():
    rng = np.random.default_rng(0)
    shingles = rng.integers(-(2**63), 2**63, size=400)
    weights_a, weights_b = rng.gamma(2, size=(2, 400))
    weights_a[:40] = weights_b[-40:] = 0
    signatures = [
        weighted_minhash(shingles[w > 0], w[w > 0], 8001)
        for w in (weights_a, weights_b)
    ]
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.02
    )


def test_common_shingle_does_not_skew_buckets():
    texts = [f"one two three four five own{n}" for n in range(4000)]
    packed = _pack_postings(
        pa.record_batch([range(4000), texts], ["key", "text"]), 5, 20
    )
    bucket_sizes = [len(shingles) for shingles in packed["shingle"].to_pylist()]
    assert max(bucket_sizes) < 1.2 * np.mean(bucket_sizes)


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    rows = [
        *make_edge_case_rows(),
        (None, generate_prose(7)),
        (7, generate_prose(7)),
        (8, "ONE"),
        (9, "one two"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    duplicates = {
        (9001, ""),
        rows[2][:2],
        (None, None),
        (9003, "one"),
        (None, generate_prose(7)),
    }
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        {r[:2] for r in rows} - duplicates
    )
