"""Word tokenization helpers: Spark expressions and integer arrays for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count
from xxhash import xxh3_64_intdigest

from postweir.llm.batches import sizes_to_offsets, concat_ranges


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch's words in order, dictionary-encoded so each distinct word is processed once."""

    distinct: pa.Array
    # For each word, its index in ``distinct`` and the row index of its text.
    ids: np.ndarray
    rows: np.ndarray
    # Word count per text.
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace. Texts must not be null."""
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(is_nonempty).dictionary_encode()
        rows = pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy()
        counts = np.bincount(rows, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), rows, counts)

    def total(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one value per distinct word."""
        weights = np.asarray(values, dtype=np.float64)[self.ids]
        return np.bincount(self.rows, weights, len(self.counts)).astype(np.float64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word that is stable across processes."""
        encoded = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))

    def shingles(
        self, word_hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each ``width``-word shingle's row index and hash, given a hash per distinct word.

        A shorter text, even an empty one, yields a single shingle containing all its words.
        """
        padded_sizes = np.maximum(self.counts, width)
        offsets = sizes_to_offsets(padded_sizes)
        padded_hashes = np.zeros(offsets[-1] + width, np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], self.counts)] = word_hashes[self.ids]
        hashes = np.zeros(offsets[-1], np.uint64)
        for step in range(width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += padded_hashes[step : step + len(hashes)]
        shingle_counts = padded_sizes - width + 1
        rows = np.repeat(np.arange(len(padded_sizes)), shingle_counts)
        return rows, splitmix64(hashes[concat_ranges(offsets[:-1], shingle_counts)])
