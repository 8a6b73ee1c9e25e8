"""Language identification using a small byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from postweir.llm.batches import (
    map_slices,
    sizes_to_offsets,
    struct_array,
    sanitize_text,
)
from postweir.llm.frames import with_struct_fields
from postweir.llm.training import Adam, bounded_sample
from postweir.schema import unique_column_name

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
# Mini-batch size in windows, chosen so that the activations fit in the CPU cache.
_WINDOWS_PER_STEP = 96


@dataclass(frozen=True)
class NetworkSettings:
    """Network hyperparameters and training sample limits."""

    window_bytes: int = 64
    embedding_size: int = 8
    filter_widths: Sequence[int] = (2, 3, 5)
    filters_per_width: int = 16
    max_documents: int = 8000
    windows_per_document: int = 8
    steps: int = 600
    learning_rate: float = 0.02
    seed: int = 0


class ByteCNN:
    """Classifier with byte embeddings, multi-width convolutions, max pooling, ReLU and softmax."""

    def __init__(self, num_classes: int, settings: NetworkSettings) -> None:
        rng = np.random.default_rng(settings.seed)
        embed_dim = settings.embedding_size
        fan_in = embed_dim * np.repeat(
            settings.filter_widths, settings.filters_per_width
        )
        # All filters share one matrix, with the narrower ones zero-padded.
        self._mask = np.arange(fan_in.max())[:, None] < fan_in
        initial_params = (
            rng.normal(size=(256, embed_dim)),
            rng.normal(size=self._mask.shape) * self._mask / np.sqrt(fan_in),
            np.zeros(len(fan_in)),
            rng.normal(size=(len(fan_in), num_classes)) / len(fan_in),
            np.zeros(num_classes),
        )
        self.parameters = [param.astype(np.float32) for param in initial_params]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        batches = np.split(
            windows, range(_WINDOWS_PER_STEP, len(windows), _WINDOWS_PER_STEP)
        )
        pooled = np.concatenate(
            [self._convolve(batch)[-1].max(axis=0) for batch in batches]
        )
        return self._classify(pooled)[-1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each parameter array."""
        embeddings, filters, _, weights, _ = self.parameters
        padded, patches, activations = self._convolve(windows)
        hidden, logit_grad = self._classify(activations.max(axis=0))
        rows = np.arange(len(windows))
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)
        pooled_grad = (logit_grad @ weights.T) * (hidden > 0)

        # Max pooling backpropagates the gradient only to each filter's argmax position.
        max_indices = activations.argmax(axis=0)
        filter_grad = np.einsum(
            "nft,nf->tf", patches[max_indices, rows[:, None]], pooled_grad
        )
        width = len(filters) // embeddings.shape[1]
        byte_ids = padded[
            rows[:, None, None], max_indices[:, :, None] + np.arange(width)
        ].ravel()
        byte_grad = (pooled_grad[:, :, None] * filters.T).reshape(len(byte_ids), -1)
        embed_grad = np.stack(
            [np.bincount(byte_ids, grad, 256) for grad in byte_grad.T], axis=1
        )
        return [
            embed_grad,
            filter_grad * self._mask,
            pooled_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded bytes, plus patches and activations indexed by (position, window)."""
        embeddings, filters, *_ = self.parameters
        embed_dim = embeddings.shape[1]
        patch_size = len(filters)
        padded = np.pad(windows, ((0, 0), (0, patch_size // embed_dim - 1)))
        embedded = embeddings.take(padded, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, patch_size, axis=1)[
            :, ::embed_dim
        ].transpose(1, 0, 2)
        activations = patches.reshape(-1, patch_size) @ filters
        return padded, patches, activations.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        *_, filter_bias, weights, bias = self.parameters
        hidden = np.maximum(pooled + filter_bias, 0)
        logits = hidden @ weights + bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its supported languages."""

    languages: Sequence[str]
    network: ByteCNN
    window_bytes: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score``, predicted from the text only.

        The full text is split into windows, whose probabilities are averaged, weighted by letter
        byte count. Ties are broken alphabetically. Null text and text without letters get ``und``
        with score 0, as do all rows if the model has no languages. Does not shuffle.
        """
        return with_struct_fields(docs, self._verdict())

    def keep(
        self,
        docs: DataFrame,
        allowed: Sequence[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Filter to documents in an ``allowed`` language with a score of at least ``min_score``.

        Allows all supported languages by default. A model with no languages keeps every row.
        """
        if not self.languages:
            return docs
        pred_col = unique_column_name(docs, "language")
        is_allowed = col(pred_col)["lang_pred"].isin(
            *(self.languages if allowed is None else allowed)
        )
        is_confident = col(pred_col)["score"] >= min_score
        return (
            docs.withColumn(pred_col, self._verdict())
            .filter(is_allowed & is_confident)
            .drop(pred_col)
        )

    def _verdict(self) -> Column:
        return map_slices(
            sanitize_text(), self._predict, "lang_pred string, score double"
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
        if self.languages and len(valid_indices):
            windows, offsets = _byte_windows(
                texts.take(valid_indices), self.window_bytes
            )
            weights = _letter_bytes(windows)[:, None].astype(np.float64)
            votes = np.add.reduceat(
                self.network.probabilities(windows) * weights, offsets[:-1]
            )
            predictions[valid_indices] = np.array(self.languages, object)[
                votes.argmax(axis=1)
            ]
            scores[valid_indices] = votes.max(axis=1) / votes.sum(axis=1)
        return struct_array(lang_pred=pa.array(predictions, pa.string()), score=scores)


def train_language_identifier(
    labelled_df: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text``, skipping rows with no label or no letters.

    Samples at most ``max_documents`` documents, roughly balanced across languages, and takes at
    most ``windows_per_document`` evenly spaced windows from each.
    """

    def sample_windows(texts: pa.Array) -> pa.Array:
        windows, offsets = _byte_windows(texts, settings.window_bytes)
        sampled_windows = []
        for doc_windows in np.split(windows, offsets[1:-1]):
            doc_windows = doc_windows[_letter_bytes(doc_windows) > 0]
            count = min(len(doc_windows), settings.windows_per_document)
            sampled_windows.append(
                doc_windows[
                    (2 * np.arange(count) + 1) * len(doc_windows) // (2 * count or 1)
                ].tobytes()
            )
        return pa.array(sampled_windows, pa.binary())

    columns = [
        "lang",
        map_slices(sanitize_text(), sample_windows, "binary").alias("windows"),
    ]
    valid_df = labelled_df.filter(isnotnull("lang"))
    sample_df = bounded_sample(
        valid_df, settings.max_documents, ["doc_id", "text"], columns, "lang"
    )
    sample_rows = [row for row in sample_df.collect() if row.windows]
    languages = sorted({row.lang for row in sample_rows})
    network = ByteCNN(len(languages), settings)
    if len(languages) > 1:
        data = np.frombuffer(b"".join(row.windows for row in sample_rows), np.uint8)
        counts = [len(row.windows) // settings.window_bytes for row in sample_rows]
        labels = np.repeat([languages.index(row.lang) for row in sample_rows], counts)
        _fit(network, data.reshape(-1, settings.window_bytes), labels, settings)
    return LanguageIdentifier(languages, network, settings.window_bytes)


def _fit(
    network: ByteCNN, windows: np.ndarray, labels: np.ndarray, settings: NetworkSettings
) -> None:
    rng = np.random.default_rng(settings.seed)
    optimizer = Adam(network.parameters)
    for step in range(settings.steps):
        batch_indices = rng.integers(len(windows), size=_WINDOWS_PER_STEP)
        # Truncate about a quarter of the windows to mimic the partial last window of a text.
        lengths = rng.integers(
            4, 4 * settings.window_bytes, size=(len(batch_indices), 1)
        )
        truncated = windows[batch_indices] * (
            np.arange(settings.window_bytes) < lengths
        )
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        optimizer.step(
            network.gradients(truncated, labels[batch_indices]), learning_rate
        )


def _byte_windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as zero-padded byte windows, with each text's row offset."""
    encoded = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    counts = [-(-len(text) // length) for text in encoded]
    data = b"".join(
        text.ljust(count * length, b"\0") for text, count in zip(encoded, counts)
    )
    return np.frombuffer(data, np.uint8).reshape(-1, length), sizes_to_offsets(
        np.array(counts)
    )


def _letter_bytes(windows: np.ndarray) -> np.ndarray:
    """Count the bytes in each window that are lowercase ASCII letters or non-ASCII."""
    return ((windows >= 128) | ((windows >= ord("a")) & (windows <= ord("z")))).sum(
        axis=1
    )
