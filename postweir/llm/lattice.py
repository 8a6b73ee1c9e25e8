"""Subword segmentation lattice and the forward-backward algorithm in log space."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postweir.llm.batches import flatten_to_bytes, sizes_to_offsets
from postweir.llm.vocabulary import Vocabulary


class Lattice:
    """Segmentation lattice whose nodes are byte boundaries and whose edges are subword pieces.

    Each word is prefixed with a space. Scores are natural logarithms.
    """

    def __init__(
        self, words: pa.Array, vocabulary: Vocabulary, scores: np.ndarray
    ) -> None:
        data, offsets = flatten_to_bytes(pc.binary_replace_slice(words, 0, 0, " "))
        end_positions, self._pieces = map(
            np.concatenate, zip(*vocabulary.matches(data, offsets))
        )
        self._scores = scores
        self._words = np.repeat(np.arange(len(words)), np.diff(offsets))[end_positions]
        # A word of n bytes has n + 1 nodes, so its node ids are offset by the word index.
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = offsets[1:] + np.arange(len(words))
        self._heads = end_positions + 1 + self._words
        self._tails = self._heads - vocabulary.lengths[self._pieces]
        self._forward = self._sweep(self._firsts, self._tails, self._heads)

    def marginals(self) -> np.ndarray:
        """Return each word's log probability, marginalized over all segmentations."""
        return self._forward[self._lasts]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting words by ``word_counts``."""
        backward = self._sweep(self._lasts, self._heads, self._tails)
        log_joint = (
            self._forward[self._tails]
            + self._scores[self._pieces]
            + backward[self._heads]
        )
        posteriors = np.exp(log_joint - self.marginals()[self._words])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(self._scores)
        )

    def _sweep(
        self, origins: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return, for each node, the log-sum-exp of all path scores from its word's origin."""
        node_scores = np.full(self._lasts[-1] + 1, -np.inf)
        node_scores[origins] = 0.0
        distances = np.abs(targets - origins[self._words])
        # Downcast because NumPy sorts narrow integer types in linear time.
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max())), kind="stable"
        )
        sources, targets = sources[order], targets[order]
        weights = self._scores[self._pieces[order]]
        for start, end in pairwise(sizes_to_offsets(np.bincount(distances)).tolist()):
            path_scores = node_scores[sources[start:end]] + weights[start:end]
            np.logaddexp.at(node_scores, targets[start:end], path_scores)
        return node_scores
