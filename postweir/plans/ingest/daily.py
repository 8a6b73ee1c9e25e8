"""Daily ingestion pipeline from search to storage, and recovery of interrupted runs."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from postweir.catalog import job
from postweir.operators.flatten import build_flat_datasets
from postweir.operators.search import (
    DEFAULT_LIMIT,
    DEFAULT_TERM,
    fetch_records,
    get_latest_hits,
)
from postweir.plans.ingest.load import stage_and_store
from postweir.schema import ID_COLUMNS, RECORD
from postweir.session import cached
from postweir.sources.capture_logs import LogPart
from postweir.sources.run_log import RunLog, RunStopped, with_retries
from postweir.sources.scratch import output_folder
from postweir.sources.store import read_stored, store, write_run_partition
from postweir.sources.tables import read_table, read_tables
from postweir.stamps import (
    DEFAULT_RUN_TIME,
    with_write_timestamp,
    format_write_timestamp,
)


def run_daily(
    search_index: DataFrame,
    statuses: DataFrame,
    out: str,
    run_time: datetime,
    term: str = DEFAULT_TERM,
    limit: int = DEFAULT_LIMIT,
) -> dict[str, DataFrame]:
    """Capture the latest posts for a term, then load them from the log into the three tables.

    Hits whose post no longer exists are written to ``<out>/missing`` and set the run's outcome to
    ``error``; the remaining hits are still loaded. Retries skip a completed capture step. Each run
    writes its own part of the daily log, so a second run that day stores only its own records.
    """
    spark = search_index.sparkSession
    run_log = RunLog(spark, out, run_time)
    log = LogPart(
        spark, f"{out}/logs", "daily", run_time.date(), format_write_timestamp(run_time)
    )
    with run_log.attempt():
        if "captured" not in run_log.events():
            hits = fetch_records(get_latest_hits(search_index, term, limit), statuses)
            run_log.record("captured", _write_hits(hits, log, out, run_time))
        stored_tables = stage_and_store(log.read(), out, run_time)
        run_log.record("completed", run_log.outcome_of("captured"))
    return stored_tables


def _write_hits(hits: DataFrame, log: LogPart, out: str, run_time: datetime) -> str:
    """Write fetched hits to the log and missing hits to ``<out>/missing``; return the outcome."""
    with cached(hits):
        missing_hits = hits.filter("outcome = 'missing'").select("id", "posted_at")
        missing_hits = write_run_partition(missing_hits, f"{out}/missing", run_time)
        log.write(hits.filter("outcome = 'fetched'").select(*RECORD.names))
    return "success" if missing_hits.isEmpty() else "error"


def store_captures(
    captures: DataFrame, out: str, run_time: datetime, stop_before: str | None = None
) -> dict[str, DataFrame]:
    """Write the three flat tables, partitioned by ``capture_date``.

    Tables already written by this run are skipped. The run is marked complete only after all three
    are written, and rerunning a completed run writes nothing. If ``stop_before`` names a table,
    ``RunStopped`` is raised before that table is written.
    """
    spark = captures.sparkSession
    run_log = RunLog(spark, out, run_time)
    datasets = {
        name: with_write_timestamp(df, run_time)
        for name, df in build_flat_datasets(
            captures, run_time, ["capture_date"]
        ).items()
    }
    logged_events = run_log.events()
    if "completed" not in logged_events:
        with run_log.attempt():
            for name, df in datasets.items():
                if name == stop_before:
                    raise RunStopped(f"stopped before {name}")
                if f"stored_{name}" not in logged_events:
                    store(df, f"{out}/store/{name}", "capture_date")
                    run_log.record(f"stored_{name}")
            run_log.record("completed", "success")
    return {
        name: read_stored(spark, f"{out}/store/{name}", df.schema)
        for name, df in datasets.items()
    }


@job
def daily_collect_and_store(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    term: str = DEFAULT_TERM,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Run the daily pipeline for a search term, from search to the three stored tables.

    This is the job to schedule. Returns the run's posts, read back from the store. See
    ``run_daily`` for the other outputs.
    """
    search_index, statuses = read_tables(spark, data_dir, "search_index", "statuses")
    tables = run_daily(
        search_index, statuses, output_folder(spark, out), run_time, term, limit
    )
    return tables["posts"].drop("capture_date")


@job
def restart_failed_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Simulate a failure before the last table is written, then retry the run.

    Returns the row count and distinct id count per stored table and day. These must match the
    counts of an uninterrupted run.
    """
    captures = read_table(spark, data_dir, "captures")
    out = f"{output_folder(spark, out)}/by_day"
    with_retries(
        lambda retry: store_captures(
            captures, out, run_time, None if retry else "retweets"
        )
    )
    # The run has already completed, so this call only reads the tables.
    id_dfs = (
        df.selectExpr(
            f"'{name}' AS dataset", "capture_date", f"{ID_COLUMNS[name]} AS id"
        )
        for name, df in store_captures(captures, out, run_time).items()
    )
    return (
        reduce(DataFrame.unionByName, id_dfs)
        .groupBy("dataset", "capture_date")
        .agg(count("*").alias("row_count"), count_distinct("id").alias("distinct_ids"))
    )
