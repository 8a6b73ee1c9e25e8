"""Load jobs that validate and flatten raw capture logs, stage them as CSV and write Parquet."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from postweir.catalog import job
from postweir.functions.records import select_struct_fields
from postweir.operators import log_lines
from postweir.operators.flatten import build_flat_datasets, source_fields
from postweir.schema import DATASETS
from postweir.session import cached, run_concurrently
from postweir.sources.capture_logs import read_log_lines, unpack_logs
from postweir.sources.scratch import output_folder, scratch_path
from postweir.sources.staging import read_staged_csv, stage_csv
from postweir.sources.store import write_run_partition
from postweir.sources.tables import read_table
from postweir.stamps import DEFAULT_RUN_TIME, format_write_timestamp


def stage_and_store(
    records: DataFrame, out: str, run_time: datetime, names: Sequence[str] = DATASETS
) -> dict[str, DataFrame]:
    """Flatten records, stage each dataset partitioned by ``capture_date``, then store it.

    Earlier runs are preserved, and a retry with the same run time overwrites its own partition.
    Returns this run's rows for each dataset, read back from the store.
    """
    spark = records.sparkSession

    def stage_and_store_dataset(name: str, df: DataFrame) -> DataFrame:
        staging_path = f"{out}/staging/{format_write_timestamp(run_time)}/{name}"
        stage_csv(df, staging_path, "capture_date")
        staged = read_staged_csv(spark, staging_path, df.schema)
        return write_run_partition(staged, f"{out}/store/{name}", run_time)

    datasets = build_flat_datasets(records, run_time, ["capture_date"], names=names)
    write_tasks = (
        partial(stage_and_store_dataset, name, df) for name, df in datasets.items()
    )
    return dict(zip(datasets, run_concurrently(spark, *write_tasks)))


@contextmanager
def checked_logs(
    lines: DataFrame, out: str, run_time: datetime, names: Sequence[str] = DATASETS
) -> Iterator[DataFrame]:
    """Yield the selected logs' valid records, cached and pruned to the fields ``names`` require.

    Invalid lines are written to ``<out>/quarantine`` first, which also materializes the cache.
    """
    selected_lines = log_lines.select_lines_to_load(lines.drop("block"))
    validated = log_lines.clear_valid_raw_text(log_lines.validate_lines(selected_lines))
    pruned_record = select_struct_fields(col("record"), source_fields(names))
    with cached(
        validated.withColumn("record", pruned_record), eager=False
    ) as pruned_lines:
        write_run_partition(
            log_lines.invalid_lines(pruned_lines), f"{out}/quarantine", run_time
        )
        yield log_lines.valid_records(pruned_lines)


def load_logs(
    spark: SparkSession,
    logs: str,
    out: str,
    run_time: datetime,
    names: Sequence[str] = DATASETS,
    day: date | None = None,
) -> dict[str, DataFrame]:
    """Load the collectors' text logs under ``logs`` into the named datasets.

    Scheduled runs pass ``day`` to read only that day's logs; otherwise all logs are loaded. A day's
    error log takes precedence over its success log. Invalid lines are written to
    ``<out>/quarantine`` and never fail the load.
    """
    with checked_logs(
        read_log_lines(spark, logs, day), out, run_time, names
    ) as records:
        return stage_and_store(records, out, run_time, names)


def unpacked_logs(spark: SparkSession, data_dir: str) -> str:
    """Unpack the ``log_lines`` table as text logs into a scratch directory and return its path."""
    logs = scratch_path(spark, "logs")
    unpack_logs(read_table(spark, data_dir, "log_lines"), logs)
    return logs


@job
def load_logs_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    logs: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Load pending logs into all three tables, parsing them only once.

    Returns the number of rows that the run stored per table and log date.
    """
    logs = logs or unpacked_logs(spark, data_dir)
    tables = load_logs(spark, logs, output_folder(spark, out), run_time, day=day)
    date_dfs = (
        df.select(lit(name).alias("dataset"), "capture_date")
        for name, df in tables.items()
    )
    unioned = reduce(DataFrame.unionByName, date_dfs)
    return unioned.groupBy("dataset", "capture_date").agg(count("*").alias("row_count"))


@job
def load_logs_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    logs: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Load pending logs into the posts table only.

    Returns the run's stored rows: one per valid line, taken from the original post if the record
    is a repost.
    """
    logs = logs or unpacked_logs(spark, data_dir)
    out = output_folder(spark, out)
    return load_logs(spark, logs, out, run_time, ["posts"], day)["posts"]


@job
def load_logs_users(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    logs: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Load pending logs into the users table only.

    Returns the run's stored rows: one author row and one poster row per valid line.
    """
    logs = logs or unpacked_logs(spark, data_dir)
    out = output_folder(spark, out)
    return load_logs(spark, logs, out, run_time, ["users"], day)["users"]


@job
def load_logs_retweets(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    logs: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Load pending logs into the retweets table only.

    Returns the run's stored rows: one per valid line, built from the record's top-level fields.
    """
    logs = logs or unpacked_logs(spark, data_dir)
    out = output_folder(spark, out)
    return load_logs(spark, logs, out, run_time, ["retweets"], day)["retweets"]
