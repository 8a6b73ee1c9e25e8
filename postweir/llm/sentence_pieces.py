"""SentencePiece BPE encoding by dynamic programming over prefixes, and decoding.

A piece sequence is the encoding of its text if and only if every adjacent pair is the encoding of
that pair's text. The encoding of each word prefix therefore ends in the unique piece that matches
there and is compatible with the last piece of the preceding prefix. A left-to-right pass fills a
table of these last pieces, and backtracking through it yields the token ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce

from postweir.llm.batches import (
    binary_array,
    flatten_to_bytes,
    list_array,
    map_slices,
    sizes_to_offsets,
    struct_array,
    sanitize_text,
)
from postweir.llm.frames import with_struct_fields
from postweir.llm.vocabulary import NO_PIECE, SPACE_MARKER, Vocabulary

_PAIR_CACHE_SIZE = 1 << 18
# Below this many words, a plain Python loop is faster than a vectorized NumPy step.
_SMALL_BATCH_WORDS = 48
_INVALID_BYTE_PATTERN = re.compile(f"[{chr(0xDC80)}-{chr(0xDCFF)}]")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Add ``ids``, the SentencePiece token ids of each full text followed by the EOS id.

    With ``round_trip``, the ids are also decoded into ``decoded``. Null or empty text yields only
    the EOS id. Ties between merge scores go to the leftmost merge. Rows are encoded independently,
    in time linear in their length and without a shuffle.
    """
    codec = docs.sparkSession.sparkContext.broadcast(PieceCodec(vocabulary))

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return struct_array(
            ids=ids, **({"decoded": codec.value.decode(ids)} if round_trip else {})
        )

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_struct_fields(docs, map_slices(sanitize_text(), encode_batch, schema))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column.

    Null lists, null ids and control ids produce no text. Out-of-vocabulary ids are treated as the
    unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    codec = df.sparkSession.sparkContext.broadcast(PieceCodec(vocabulary))
    ids = coalesce(array_compact("ids"), array())
    return df.withColumn(
        "decoded", map_slices(ids, lambda x: codec.value.decode(x), "string")
    )


class PieceCodec:
    """Encodes and decodes batches of texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if not vocabulary.scores_are_ranks:
            raise ValueError("only merge models can be encoded by a table of prefixes")
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, ending with EOS. Each distinct word is encoded once."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARKER, " "), 0, 0, " "
        )
        data, offsets = flatten_to_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = binary_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._encode_words(*flatten_to_bytes(words.dictionary)).take(
            words.indices
        )
        id_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ]
        ids = np.insert(
            ids_per_word.flatten().to_numpy(), id_offsets[1:], self._vocabulary.end_id
        )
        return list_array(ids, np.diff(id_offsets) + 1)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        vocabulary = self._vocabulary
        ids = id_lists.flatten().to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(vocabulary.pieces)), ids, vocabulary.unknown_id
        )
        sizes = pc.list_value_length(id_lists).to_numpy()
        joined = pc.binary_join(
            list_array(pa.array(vocabulary.pieces).take(ids), sizes), b""
        )
        texts = []
        for raw, (start, end) in zip(
            joined.to_pylist(), pairwise(sizes_to_offsets(sizes))
        ):
            first_id = next(
                (
                    piece_id
                    for piece_id in ids[start:end]
                    if vocabulary.lengths[piece_id]
                ),
                None,
            )
            # Strip the leading space added during encoding, unless it comes from a byte piece.
            is_text = first_id is not None and vocabulary.is_text[first_id]
            texts.append(_decode_utf8(raw.removeprefix(b" ") if is_text else raw))
        return pa.array(texts, pa.string())

    def _encode_words(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Encode each word by backtracking through the prefix table from its last byte."""
        last_ids = self._last_pieces(data, offsets)
        lengths = self._vocabulary.lengths
        is_end = np.zeros(len(data), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            is_end[positions] = True
            positions = positions - lengths[last_ids[positions]]
            is_active = positions >= starts
            starts = starts[is_active]
            positions = positions[is_active]
        return list_array(
            last_ids[is_end].astype(np.int32),
            np.diff(sizes_to_offsets(is_end)[offsets]),
        )

    def _last_pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map each character's final byte to the last piece of the word prefix ending there.

        Each entry starts as the longest match and falls back to shorter ones until one is
        compatible. Steps are vectorized while many words remain; the longest few finish in a loop.
        """
        last_ids = np.full(len(data), NO_PIECE)
        for ends, piece_ids in self._vocabulary.matches(data, offsets):
            last_ids[ends] = piece_ids
        starts = offsets[:-1]
        ends = offsets[1:]
        byte_index = 0
        while len(starts) > _SMALL_BATCH_WORDS:
            self._settle_column(last_ids, starts + byte_index, byte_index)
            byte_index += 1
            is_active = ends - starts > byte_index
            starts, ends = starts[is_active], ends[is_active]
        for start, end in zip(starts, ends):
            last_ids[start:end] = self._settle_word(
                last_ids[start:end].tolist(), byte_index
            )
        return last_ids

    def _settle_column(
        self, last_ids: np.ndarray, positions: np.ndarray, byte_index: int
    ) -> None:
        positions = positions[last_ids[positions] != NO_PIECE]
        while len(positions):
            piece_ids = last_ids[positions]
            lengths = self._vocabulary.lengths[piece_ids]
            prev_ids = np.where(
                lengths <= byte_index, last_ids[positions - lengths], NO_PIECE
            )
            codes, pairs = pd.factorize(prev_ids << 32 | piece_ids)
            is_compatible = np.fromiter(
                map(self._fits, pairs.tolist()), bool, len(pairs)
            )
            positions = positions[~is_compatible[codes]]
            last_ids[positions] = self._shorter[last_ids[positions]]

    def _settle_word(self, last_ids: list[int], start: int) -> list[int]:
        for position in range(start, len(last_ids)):
            while (piece_id := last_ids[position]) != NO_PIECE:
                length = len(self._vocabulary.pieces[piece_id])
                prev_id = (
                    last_ids[position - length] if length <= position else NO_PIECE
                )
                if self._fits(prev_id << 32 | piece_id):
                    break
                last_ids[position] = int(self._shorter[piece_id])
        return last_ids

    @cached_property
    def _shorter(self) -> np.ndarray:
        """For each piece, the id of its longest proper suffix that is also a piece."""
        ids = self._vocabulary.ids
        suffix_ids = np.full(len(self._vocabulary.pieces), NO_PIECE)
        for piece, piece_id in ids.items():
            suffixes = (piece[start:] for start in range(1, len(piece)))
            suffix_ids[piece_id] = next(
                (ids[suffix] for suffix in suffixes if suffix in ids), NO_PIECE
            )
        return suffix_ids

    @cached_property
    def _fits(self) -> Callable[[int], bool]:
        """An LRU-cached ``_compatible`` that takes two ids packed into one integer."""
        return lru_cache(_PAIR_CACHE_SIZE)(
            lambda pair: self._compatible(*divmod(pair, 1 << 32))
        )

    def _compatible(self, left_id: int, right_id: int) -> bool:
        """Check whether running BPE on the characters of two pieces reproduces those pieces.

        Byte pieces and the start of a word never take part in a merge.
        """
        vocabulary = self._vocabulary
        ids, scores = vocabulary.ids, vocabulary.scores
        pieces = [
            vocabulary.pieces[piece_id]
            for piece_id in (left_id, right_id)
            if piece_id != NO_PIECE and vocabulary.is_text[piece_id]
        ]
        symbols = [character.encode() for character in b"".join(pieces).decode()]
        while merges := [
            (-scores[ids[first + second]], position)
            for position, (first, second) in enumerate(pairwise(symbols))
            if first + second in ids
        ]:
            _, position = min(merges)
            symbols[position : position + 2] = [
                symbols[position] + symbols[position + 1]
            ]
        return symbols == pieces


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", raw.decode(errors="surrogateescape")
        )
