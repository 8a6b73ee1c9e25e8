"""Ingestion of CSV files staged by the collectors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from postweir.catalog import job
from postweir.functions.stored_text import cast_counts_and_flags
from postweir.functions.times import parse_time
from postweir.operators import staged_files
from postweir.schema import DATASETS
from postweir.session import cached, run_concurrently
from postweir.sources.scratch import output_folder
from postweir.sources.staging import read_staging_files
from postweir.sources.store import write_run_partition
from postweir.sources.tables import read_table
from postweir.stamps import DEFAULT_RUN_TIME

# Writes a run's string-typed rows, given the output directory and dataset, and reads them back.
Layout = Callable[[DataFrame, str, str, datetime], DataFrame]


class StagedIngestResult(NamedTuple):
    """Output of a store step: the run's rows for each table, and one ``report`` row per file."""

    tables: dict[str, DataFrame]
    report: DataFrame


def as_text(rows: DataFrame, out: str, name: str, run_time: datetime) -> DataFrame:
    """Write rows in the legacy string-typed layout, overwriting earlier runs.

    The write timestamp is stored in ``created_at``.
    """
    path = f"{out}/text_store/{name}"
    return write_run_partition(
        rows, path, run_time, stamp_column="created_at", mode="static"
    )


def as_typed(rows: DataFrame, out: str, name: str, run_time: datetime) -> DataFrame:
    """Cast counts, flags and timestamps and write the rows, preserving earlier runs.

    The write timestamp is stored in ``ingested_at``.
    """
    casts = cast_counts_and_flags(rows.columns)
    if "created_at" in rows.columns:
        casts["created_at"] = parse_time("created_at")
    return write_run_partition(
        rows.withColumns(casts), f"{out}/typed_store/{name}", run_time
    )


def ingest_staged_files(
    staged: DataFrame,
    out: str,
    run_time: datetime,
    layout: Layout,
    names: Sequence[str] = DATASETS,
) -> StagedIngestResult:
    """Validate staged files, passed as whole files or as lines, and store the accepted records.

    Rejected files and records, and the report, are written under ``<out>/staged_<names>``.
    """
    validation_dir = f"{out}/staged_{'_'.join(names)}"
    with cached(staged_files.validate_staged_files(staged, names)) as validated:
        accepted = {name: staged_files.accepted_rows(validated, name) for name in names}
        rejected = staged_files.rejected_records(validated)
        *tables, report, _ = run_concurrently(
            staged.sparkSession,
            *(
                partial(layout, rows, out, name, run_time)
                for name, rows in accepted.items()
            ),
            lambda: write_run_partition(
                staged_files.build_file_report(validated),
                f"{validation_dir}/report",
                run_time,
            ),
            lambda: write_run_partition(
                rejected, f"{validation_dir}/quarantine", run_time
            ),
        )
    return StagedIngestResult(dict(zip(names, tables)), report.drop("ingested_at"))


@job
def store_staged_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    staged: str | None = None,
) -> DataFrame:
    """Overwrite the three string-typed tables with the data staged by the collectors.

    Returns one row per file with its ``status`` and its stored and rejected record counts, so that
    every record is accounted for.
    """
    if staged:
        contents = read_staging_files(spark, staged)
    else:
        contents = read_table(spark, data_dir, "staging_files")
    return ingest_staged_files(
        contents, output_folder(spark, out), run_time, as_text
    ).report


@job
def store_staged_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Overwrite the string-typed posts table with the staged posts.

    Line breaks and quotes in the text are preserved. Returns the stored rows, with the write
    timestamp in ``created_at``.
    """
    staged = read_table(spark, data_dir, "staging_files")
    result = ingest_staged_files(
        staged, output_folder(spark, out), run_time, as_text, ["posts"]
    )
    return result.tables["posts"]


@job
def store_staged_users(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the staged users into the typed store.

    The write timestamp is stored in ``ingested_at``, so ``created_at`` keeps the account creation
    time. Unparseable values become null. Returns the run's stored rows.
    """
    staged = read_table(spark, data_dir, "staging_files")
    result = ingest_staged_files(
        staged, output_folder(spark, out), run_time, as_typed, ["users"]
    )
    return result.tables["users"]


@job
def store_staged_retweets(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the staged retweets into the typed store.

    The write timestamp is stored in ``ingested_at``, so ``created_at`` keeps the post creation
    time. Returns the run's stored rows.
    """
    staged = read_table(spark, data_dir, "staging_files")
    result = ingest_staged_files(
        staged, output_folder(spark, out), run_time, as_typed, ["retweets"]
    )
    return result.tables["retweets"]
