"""A SentencePiece vocabulary with a trie for vectorized matching of pieces in words."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece represents a space with this character. Vocabulary stores literal spaces instead.
SPACE_MARKER = "▁"
NO_PIECE = -1


def default_model_path() -> str:
    """Return the default model's path, using the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


class Vocabulary:
    """The pieces and scores of a SentencePiece model. Only the driver reads the model file.

    The model must use byte fallback and apply no normalization other than adding a leading space.
    No piece may span a word boundary.
    """

    def __init__(self, path: str | None = None) -> None:
        model = SentencePieceProcessor(model_file=path or default_model_path())
        ids = list(range(model.get_piece_size()))
        self.scores = np.array(model.get_score(ids))
        self.end_id: int = model.eos_id()
        self.unknown_id: int = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        # Whether each piece represents literal text and can therefore be matched in a word.
        self.is_text = ~np.any(
            [is_special(ids) for is_special in special_checks], axis=0
        )
        # The bytes that each piece decodes to.
        self.pieces = [
            (
                piece.replace(SPACE_MARKER, " ")
                if is_text
                else model.decode([piece_id])
            ).encode()
            for piece_id, piece, is_text in zip(
                ids, model.id_to_piece(ids), self.is_text
            )
        ]
        for byte, piece_id in enumerate(self.byte_ids):
            self.pieces[piece_id] = bytes([byte])
        self.lengths = np.array([len(piece) for piece in self.pieces])

        preserves_text = model.normalize("Ａ\t  ﬁ ") == " Ａ\t  ﬁ ".replace(
            " ", SPACE_MARKER
        )
        spans_words = any(b" " in piece.lstrip(b" ") for piece in self.ids)
        if self.unknown_id in self.byte_ids or spans_words or not preserves_text:
            raise ValueError(
                "the model must fall back to bytes, split at spaces and not normalise"
            )

    @cached_property
    def ids(self) -> dict[bytes, int]:
        """A mapping from each text piece to its id."""
        return {
            self.pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(self.is_text).tolist()
        }

    @property
    def scores_are_ranks(self) -> bool:
        """Whether the scores are BPE merge ranks rather than unigram log probabilities."""
        return bool(np.all(self.scores == np.round(self.scores)))

    def matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Find all piece matches in the words of ``data``, which are delimited by ``offsets``.

        Yields last-byte positions and piece ids for each match length, shortest first, followed by
        byte-fallback pieces for out-of-vocabulary characters. The trie is traversed from all start
        positions at once to avoid looping over words.
        """
        transitions, piece_by_state = self._trie
        is_word_end = np.zeros(len(data), bool)
        is_word_end[offsets[1:] - 1] = True
        longest_match_ends = np.zeros(len(data), np.int64)
        positions = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        depth = 0
        while len(positions):
            states = transitions.get_indexer(states << 8 | data[positions]) + 1
            piece_ids = piece_by_state[states]
            matched = np.flatnonzero(piece_ids != NO_PIECE)
            ends = positions[matched]
            yield ends, piece_ids[matched]
            longest_match_ends[ends - depth] = ends + 1
            active = np.flatnonzero((states > 0) & ~is_word_end[positions])
            positions = positions[active] + 1
            states = states[active]
            depth = depth + 1
        unmatched = np.flatnonzero(
            np.maximum.accumulate(longest_match_ends) <= np.arange(len(data))
        )
        yield unmatched, self.byte_ids[data[unmatched]]

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """The packed (state, byte) transitions into states 1, 2, ..., and each state's piece id."""
        transitions: dict[int, int] = {}
        accepting_states = {}
        for piece, piece_id in self.ids.items():
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            accepting_states[state] = piece_id
        piece_by_state = np.full(len(transitions) + 1, NO_PIECE)
        piece_by_state[list(accepting_states)] = list(accepting_states.values())
        return pd.Index(list(transitions)), piece_by_state
