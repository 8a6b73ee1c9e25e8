"""Scheduled load that processes one date per run, with separate stage and store steps."""

from __future__ import annotations

from datetime import date, datetime, time
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from postweir.catalog import job
from postweir.operators.flatten import build_flat_datasets
from postweir.plans.ingest.load import checked_logs, unpacked_logs
from postweir.schema import RECORD, TEXT, struct_of
from postweir.session import ObjectStore, run_concurrently
from postweir.sources import files
from postweir.sources.capture_logs import (
    list_file_names,
    parse_log_date,
    read_log_lines,
)
from postweir.sources.scratch import output_folder
from postweir.sources.staging import read_staged_csv, stage_csv
from postweir.sources.store import empty_dataframe, read_stored, write_run_partition

# The id, text and count columns that the job uses to preview each stored table.
_PREVIEW_COLUMNS = {
    "posts": ("id", "text", "retweet_count"),
    "users": ("id", "description", "followers_count"),
    "retweets": ("post_id", "created_at", "fav_counts"),
}


class DailySchedule:
    """Stage and store steps of a daily run under ``root``. Each can be run or rerun independently.

    The run time is midnight on the run's date, so rerunning a step overwrites its previous output.
    """

    def __init__(
        self, spark: SparkSession, root: str, store: ObjectStore | None = None
    ) -> None:
        if store:
            store.connect(spark)
        self._spark = spark
        self._root = files.as_uri(spark, root)
        empty_datasets = build_flat_datasets(
            empty_dataframe(spark, RECORD), datetime.min
        )
        self._schemas = {name: df.schema for name, df in empty_datasets.items()}

    def stage(self, logs: str, day: date) -> None:
        """Stage the logs for ``day`` as three CSV tables and quarantine invalid lines."""
        self._stage_lines(read_log_lines(self._spark, logs, day), day)

    def _stage_lines(self, lines: DataFrame, day: date) -> None:
        run_time = datetime.combine(day, time())
        with checked_logs(lines, self._root, run_time) as records:
            datasets = build_flat_datasets(records, run_time)
            run_concurrently(
                self._spark,
                *(
                    partial(stage_csv, datasets[name], self._staged(name, day))
                    for name in datasets
                ),
            )

    def store(self, day: date) -> None:
        """Load the files staged for ``day`` into the store, converting empty strings to null."""

        def store_table(name: str) -> None:
            df = read_staged_csv(
                self._spark, self._staged(name, day), self._schemas[name]
            )
            path = f"{self._root}/store/{name}"
            write_run_partition(
                df.replace("", None), path, datetime.combine(day, time())
            )

        run_concurrently(
            self._spark, *(partial(store_table, name) for name in self._schemas)
        )

    def catch_up(self, logs: str) -> list[date]:
        """Backfill every date that has a log and return those dates in ascending order.

        Log files are listed once for all runs. Each run still reads only its own date's files.
        """
        lines = read_log_lines(self._spark, logs)
        log_dates = _collect_log_dates(lines, logs)
        for day in log_dates:
            self._stage_lines(lines.filter(parse_log_date("file_name") == day), day)
            self.store(day)
        return log_dates

    def read(self, name: str) -> DataFrame:
        """Read a stored table, including rows from all runs."""
        schema = StructType([*self._schemas[name], *struct_of(ingested_at=TEXT)])
        return read_stored(self._spark, f"{self._root}/store/{name}", schema)

    def _staged(self, name: str, day: date) -> str:
        return f"{self._root}/staging/{name}/{day}"


@job
def run_daily_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    logs: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Stage and then store the logs for one date, as a daily scheduler would.

    If ``day`` is omitted, backfills every date that has a log, then reruns the latest date in case
    its log has grown since. Returns an id, text and count column for every stored row.
    """
    schedule = DailySchedule(spark, f"{output_folder(spark, out)}/scheduled")
    logs = logs or unpacked_logs(spark, data_dir)
    run_date = day or max(schedule.catch_up(logs), default=None)
    if run_date:
        schedule.stage(logs, run_date)
        schedule.store(run_date)
    timestamp_cols = ("request_datetime", "ingested_at")
    previews = (
        schedule.read(name)
        .select(lit(name), *columns, *timestamp_cols)
        .toDF("dataset", "id", "label", "amount", *timestamp_cols)
        for name, columns in _PREVIEW_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, previews)


def _collect_log_dates(lines: DataFrame, logs: str) -> list[date]:
    listing = pa.table(
        {"file_name": pa.array(list_file_names(lines, logs), pa.string())}
    )
    file_names = lines.sparkSession.createDataFrame(listing)
    log_dates = file_names.select(parse_log_date("file_name").alias("day")).dropna()
    return sorted({row.day for row in log_dates.collect()})
