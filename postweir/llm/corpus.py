"""Corpus table reader and the holdout folds excluded from model training."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

_TABLE_SCHEMAS = {
    "documents": dict(
        doc_id="long", text="string", lang="string", source="string", n_chars="long"
    ),
    "labels": dict(doc_id="long", quality="int", toxic="int"),
    "pages": dict(page_id="long", url="string", html="string"),
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels`` or ``pages``, keeping and casting only the schema columns."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return df.select(
        *(col(name).cast(dtype) for name, dtype in _TABLE_SCHEMAS[table].items())
    )


class Fold(NamedTuple):
    """A holdout fold of the documents where ``crc32(str(doc_id)) % folds == remainder``."""

    folds: int
    remainder: int

    def held_out(self) -> Column:
        """Check whether the row is in the holdout fold; false if its ID is null."""
        return self._number().eqNullSafe(self.remainder).alias("held_out")

    def is_training(self) -> Column:
        """Check whether the row is in the training set; null if its ID is null."""
        return self._number() != self.remainder

    def _number(self) -> Column:
        return crc32(col("doc_id").cast("string").cast("binary")) % self.folds


LANGUAGE_FOLD = Fold(3, 1)
LIKELIHOOD_FOLD = Fold(10, 0)
QUALITY_FOLD = Fold(4, 2)
TOXICITY_FOLD = Fold(5, 0)
