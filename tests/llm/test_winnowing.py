"""Test winnowing against a rolling-hash reference and verify its match guarantee."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from postweir.llm.winnowing import Winnowing, jaccard_similarity
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    runs_python,
    with_conflicting_columns,
)

MASK = 2**64 - 1


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> 64 - bits) & MASK


def reference_fingerprint(
    word_hashes: list[int], gram: int, window: int
) -> list[tuple[int, int]]:
    hashes, rolling_hash = [], 0
    for position, word_hash in enumerate(word_hashes):
        rolling_hash = rotate_left(rolling_hash, 1) ^ word_hash
        if position >= gram:
            rolling_hash ^= rotate_left(word_hashes[position - gram], gram)
        if position + 1 >= min(gram, len(word_hashes)):
            hashes.append(
                int.from_bytes(rolling_hash.to_bytes(8, "big"), "big", signed=True)
            )
    positions = range(len(hashes))
    starts = positions[: max(len(positions) - window + 1, 1)]
    windows = (positions[start : start + window] for start in starts)
    min_positions = {
        min(reversed(indices), key=hashes.__getitem__) for indices in windows
    }
    return [(position, hashes[position]) for position in sorted(min_positions)]


@pytest.mark.parametrize(("gram", "window"), [(5, 8), (3, 7), (1, 1), (2, 4)])
def test_fingerprints_match_reference(spark, gram, window):
    rng = random.Random(gram)
    texts = [generate_prose(size, size) for size in [*range(16), 20_000]]
    texts += ["x " * 30, *(" ".join(rng.choices("ab", k=60)) for _ in range(20))]
    word_hashes = expr(
        r"transform(regexp_extract_all(text, '\\S+', 0), word -> xxhash64(word))"
    )
    fingerprint = Winnowing(gram, window).fingerprint("text")
    for hashes, actual in (
        documents(spark, enumerate(texts)).select(word_hashes, fingerprint).collect()
    ):
        expected = reference_fingerprint(
            [word_hash & MASK for word_hash in hashes], gram, window
        )
        assert actual == expected


def test_detects_shared_passage_at_correct_position(spark):
    winnowing = Winnowing()
    passage = generate_prose(999, winnowing.guarantee)
    rows = [
        (n, f"{generate_prose(n, n)} {passage.upper()}\n{generate_prose(n + 100, 9)}")
        for n in range(1, 60)
    ]
    index_df = winnowing.index(documents(spark, [(0, passage), *rows]))
    entries = index_df.collect()
    ((_, position, passage_hash),) = (entry for entry in entries if entry.doc_id == 0)
    assert {entry[:2] for entry in entries if entry.hash == passage_hash} == {
        (n, n + position) for n in range(60)
    }
    assert not runs_python(index_df)


def test_edge_case_texts_match_themselves_but_not_unrelated_text(spark):
    fingerprint, unrelated = (
        Winnowing().fingerprint(text) for text in ("text", lit(generate_prose(5)))
    )
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows())).withColumn(
        "own", fingerprint
    )
    result_df = docs.select(
        jaccard_similarity(docs.own, docs.own),
        jaccard_similarity(docs.own, unrelated),
        F.size("own"),
    )
    rows = result_df.collect()
    assert {row[:2] for row in rows} == {(1.0, 0.0)}
    assert [size for *_, size in rows[:4]] == [0, 0, 0, 1]
