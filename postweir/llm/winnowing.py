"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003) in pure Spark SQL."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from postweir.llm.frames import bind_once

# Matches a word, or one Chinese or Japanese character, as those scripts have no word delimiters.
_TOKEN_PATTERN = r"[^\s\x{2E80}-\x{9FFF}]+|\S"


@dataclass(frozen=True)
class Winnowing:
    """Hashes each n-gram of ``gram`` lowercased words and keeps the minimum per ``window``.

    Texts that share ``guarantee`` consecutive words share a selected hash within that passage.
    A shared passage of fewer than ``gram`` words never produces a match between longer texts.
    """

    gram: int = 5
    window: int = 8

    def __post_init__(self) -> None:
        if min(self.gram, self.window) < 1:
            raise ValueError("gram and window must be at least 1")

    @property
    def guarantee(self) -> int:
        """The minimum length in words at which a shared passage is always detected."""
        return self.gram + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """Return the word ``position`` and ``hash`` of each selected n-gram, in text order.

        Ties within a window go to the rightmost hash. Text shorter than an n-gram or a window
        yields one entry, and null or blank text yields none. The cost is linear in text length.
        """
        words = regexp_extract_all(
            lower(coalesce(text, lit(""))), lit(_TOKEN_PATTERN), 0
        )
        ngram_hashes = bind_once(
            transform(words, lambda word: xxhash64(word)), self._rolling_hashes
        )
        return bind_once(ngram_hashes, self._window_minima)

    def index(self, docs: DataFrame) -> DataFrame:
        """Explode each input row to ``doc_id``, ``position`` and ``hash`` per selected n-gram."""
        entries_df = docs.select("doc_id", inline_outer(self.fingerprint("text")))
        return entries_df.filter(isnotnull("position"))

    def _rolling_hashes(self, word_hashes: Column) -> Column:
        """Compute cyclic-polynomial rolling hashes: rotate by one bit, then XOR in the next word.

        SQL arrays have no running state, so all positions advance together, one word per step.
        """

        def update_hash(acc: Column, word_hash: Column) -> Column:
            rotated = shiftleft(acc, 1).bitwiseOR(shiftrightunsigned(acc, 63))
            return coalesce(rotated.bitwiseXOR(word_hash), acc)

        hashes = word_hashes
        for offset in range(1, self.gram):
            hashes = zip_with(hashes, _drop_first(word_hashes, offset), update_hash)
        return _drop_partial_windows(hashes, F.size(word_hashes), self.gram)

    def _window_minima(self, hashes: Column) -> Column:
        """Find sliding-window minima by repeatedly merging adjacent windows to double the width."""

        def argmin(left: Column, right: Column) -> Column:
            return when(hashes[right] <= hashes[left], right).otherwise(left)

        def merge_windows(min_positions: Column, offset: int) -> Column:
            return zip_with(min_positions, _drop_first(min_positions, offset), argmin)

        def build_entry(position: Column) -> Column:
            return struct(position.alias("position"), hashes[position].alias("hash"))

        min_positions, width = transform(hashes, lambda _, position: position), 1
        while width < self.window:
            step = min(width, self.window - width)
            min_positions, width = (
                bind_once(min_positions, partial(merge_windows, offset=step)),
                width + step,
            )
        return transform(
            array_distinct(
                _drop_partial_windows(min_positions, F.size(hashes), self.window)
            ),
            build_entry,
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    union_size = F.size(array_union(left["hash"], right["hash"]))
    intersection_size = F.size(array_intersect(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:HASH`` entries with hexadecimal hashes."""
    entries = transform(
        fingerprint,
        lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return array_join(entries, " ")


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, F.size(values))


def _drop_partial_windows(windows: Column, size: Column, width: int) -> Column:
    """Drop windows that extend past the end of the input, always keeping the first."""
    return F.slice(windows, 1, greatest(size - width + 1, lit(1)))
