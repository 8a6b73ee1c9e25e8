"""Backfill the user and retweet creation times that were overwritten by the ingestion timestamp."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from postweir.catalog import job
from postweir.functions.times import parse_time
from postweir.operators.skew import join_lookup
from postweir.schema import ID_COLUMNS
from postweir.session import run_concurrently
from postweir.sources.scratch import output_folder
from postweir.sources.store import store
from postweir.sources.tables import read_table, read_tables

# Prefixes of the source fields that hold the id and creation time for each dataset.
_SOURCE_PREFIXES = {
    "users": ("user.", "retweeted_status.user."),
    "retweets": ("", "retweeted_status."),
}


def extract_creation_times(dataset: str, *source_dfs: DataFrame) -> DataFrame:
    """Return the earliest parseable ``created_at`` in the sources for each id in the dataset."""
    id_column = ID_COLUMNS[dataset]
    fields = ", ".join(
        f"{prefix}id_str, {prefix}created_at" for prefix in _SOURCE_PREFIXES[dataset]
    )
    stacked_dfs = (
        df.selectExpr(f"stack(2, {fields}) AS ({id_column}, time)") for df in source_dfs
    )
    non_null_df = reduce(DataFrame.unionByName, stacked_dfs).dropna()
    return non_null_df.groupBy(id_column).agg(
        F.min(parse_time("time")).alias("created_at")
    )


def backfill_creation_times(
    lake_df: DataFrame, creation_times_df: DataFrame, dataset: str, out: str
) -> DataFrame:
    """Move the ingestion timestamp to ``ingested_at``, backfill ``created_at`` and write the table.

    Malformed rows go to ``<out>/quarantine``, and ids with no creation time to ``<out>/undated``.
    """
    id_column = ID_COLUMNS[dataset]
    is_valid = expr(
        rf"({id_column} RLIKE r'^[0-9]+\z') IS TRUE AND request_datetime IS NOT NULL"
    )
    store(lake_df.filter(~is_valid), f"{out}/quarantine/{dataset}", mode="static")
    valid_df = lake_df.filter(is_valid).withColumnRenamed("created_at", "ingested_at")
    joined_df = join_lookup(valid_df, creation_times_df, [id_column], "left")
    backfilled_df = store(joined_df, f"{out}/{dataset}", "ingested_at", mode="static")
    undated_ids_df = (
        backfilled_df.filter("created_at IS NULL").select(id_column).distinct()
    )
    store(undated_ids_df, f"{out}/undated/{dataset}", mode="static")
    # The ingestion timestamp is never null, but an empty partition value is read back as null.
    return backfilled_df.fillna("", ["ingested_at"])


@job
def restore_creation_times(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Backfill the creation times of stored users and retweets from later captures and statuses.

    Returns each row's id, request and ingestion timestamps, and creation time (null if not found).
    """
    out = f"{output_folder(spark, out)}/restored"
    source_dfs = read_tables(spark, data_dir, "captures", "statuses")

    def backfill_dataset(dataset: str) -> DataFrame:
        lake_df = read_table(spark, data_dir, f"lake_{dataset}")
        return backfill_creation_times(
            lake_df, extract_creation_times(dataset, *source_dfs), dataset, out
        ).selectExpr(
            *(f"'{dataset}' AS dataset", f"{ID_COLUMNS[dataset]} AS id"),
            *("created_at", "request_datetime", "ingested_at"),
        )

    users_df, retweets_df = run_concurrently(
        spark, *(partial(backfill_dataset, dataset) for dataset in _SOURCE_PREFIXES)
    )
    return users_df.unionByName(retweets_df)
