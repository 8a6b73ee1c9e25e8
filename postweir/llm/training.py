"""Shared classifier training utilities: bounded sampling and an optimizer."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

_SAMPLE_HASH_RANGE = 1 << 52


def bounded_sample(
    df: DataFrame,
    max_rows: int,
    key_cols: Sequence[str],
    output_cols: Sequence[Column | str],
    label_col: str | None = None,
) -> DataFrame:
    """Sample up to ``max_rows`` rows in reproducible random order, roughly balanced by label.

    Rows are sampled by a hash of ``key_cols`` during the scan, so ``output_cols`` are computed and
    shuffled only for the sampled rows. ``label_col`` must not contain nulls.
    """
    stratum = col(label_col) if label_col else lit("all")
    counts = df.groupBy(stratum.alias("label")).count().take(max_rows + 1)
    if len(counts) > max_rows:
        raise ValueError(
            f"a sample of {max_rows} rows cannot hold every value of {label_col}"
        )
    fractions = [
        lit(x)
        for label, count in counts
        for x in (label, max_rows / len(counts) / count)
    ]
    fraction = create_map(*fractions)[stratum] if fractions else lit(1.0)
    scaled_hash = (
        pmod(xxhash64(*key_cols), lit(_SAMPLE_HASH_RANGE))
        / _SAMPLE_HASH_RANGE
        / fraction
    )
    sampled_df = df.filter(scaled_hash < 1).select(
        scaled_hash.alias("draw"), *output_cols
    )
    return (
        sampled_df.orderBy("draw", *([label_col] if label_col else []))
        .limit(max_rows)
        .drop("draw")
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Take one descent step, changing each parameter by at most about ``learning_rate``."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
