"""Helpers for avoiding repeated evaluation of Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once when selected as its own column.

    Spark inlines a column's expression into the filters and lambdas that reference it, but never
    inlines the output of a generator.
    """
    return explode(array(expr))
