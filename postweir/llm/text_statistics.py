"""Per-document quality signals: counts of symbols, duplicate lines and repeated phrases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from postweir.llm.batches import (
    map_slices,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
    sanitize_text,
)
from postweir.llm.frames import with_struct_fields
from postweir.llm.words import TokenizedTexts, splitmix64

SYMBOL_PATTERN = "[#*$%&|<>]"
PHRASE_WORDS = 5
_STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add five count columns computed over each full text, without a shuffle.

    - ``n_words`` and ``word_chars``: words and their total length in code points;
    - ``n_symbols``: characters matching ``SYMBOL_PATTERN``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in any five-word phrase that occurs more than once in the text.

    All counts are 0 for null or empty text. Rows are processed independently, even duplicates.
    """

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        return struct_array(**compute_text_statistics(texts, TokenizedTexts.of(texts)))

    return with_struct_fields(
        docs, map_slices(sanitize_text(), compute_batch_statistics, _STATISTICS_SCHEMA)
    )


def compute_text_statistics(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute the ``with_text_statistics`` counts for a batch of texts and their words."""
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.distinct, SYMBOL_PATTERN)
        ),
        "n_dup_lines": [
            _count_duplicate_lines(text) for text in texts.cast(pa.binary()).to_pylist()
        ],
        "n_repeat_words": _count_words_in_repeated_phrases(words),
    }
    return {name: np.asarray(values, dtype=np.int64) for name, values in counts.items()}


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_words_in_repeated_phrases(words: TokenizedTexts) -> np.ndarray:
    word_hashes = splitmix64(np.arange(1, len(words.distinct) + 1, dtype=np.uint64))
    rows, phrase_hashes = words.shingles(word_hashes, PHRASE_WORDS)
    is_repeated = pd.Index(phrase_hashes + rows.astype(np.uint64)).duplicated(
        keep=False
    )
    starts = concat_ranges(sizes_to_offsets(words.counts)[:-1], np.bincount(rows))[
        is_repeated
    ]
    in_repeated_phrase = np.zeros(len(words.ids), bool)
    for offset in range(PHRASE_WORDS):
        in_repeated_phrase[starts + offset] = True
    return np.bincount(words.rows[in_repeated_phrase], minlength=len(words.counts))
