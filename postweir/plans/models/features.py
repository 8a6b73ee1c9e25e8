"""Numeric features for the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, log1p, when

from postweir.sources.scratch import materialize


def safe_log1p(value: Column | str) -> Column:
    """Return ``ln(1 + value)`` for a count or duration, or null if it is null or negative."""
    value = col(value) if isinstance(value, str) else value
    return when(value >= 0, log1p(value))


def with_features(
    df: DataFrame, columns: Sequence[str], training_filter: str
) -> tuple[DataFrame, int]:
    """Add a ``features`` array column, and count the rows that match ``training_filter``.

    Nulls are imputed with the training mean, and all values are clipped to the training range
    so that the model does not extrapolate.
    """
    df = materialize(df)
    stats_exprs = (f"array(min({name}), avg({name}), max({name}))" for name in columns)
    training_count, *column_stats = (
        df.filter(training_filter).selectExpr("count(*)", *stats_exprs).first()
    )
    feature_exprs = (
        (
            lit(0.0)
            if mean is None
            else expr(f"least(greatest(coalesce({name}, {mean}D), {low}D), {high}D)")
        )
        for name, (low, mean, high) in zip(columns, column_stats)
    )
    return df.withColumn("features", array(*feature_exprs)), training_count


def to_training_examples(df: DataFrame, label_expr: str) -> DataFrame:
    """Select the ``features`` vector and ``label`` column that Spark ML estimators expect."""
    return df.select(
        array_to_vector("features").alias("features"), expr(f"{label_expr} AS label")
    )


def linear_predictor(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Convert a fitted linear model to a SQL expression over ``features`` to enable codegen."""
    terms = (
        f"{weight:.17e} * features[{n}]" for n, weight in enumerate(model.coefficients)
    )
    return expr(" + ".join([f"{model.intercept:.17e}", *terms]))
