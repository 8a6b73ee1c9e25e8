"""Timestamps that link rows to the run that produced them.

The run time is always passed in rather than read from the system clock, so all tables in a run
share the same timestamps and a retry writes to the same partitions as the previous attempt.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Formats of the request and write timestamps in stored tables.
REQUEST_TIMESTAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"
WRITE_TIMESTAMP_FORMAT = "%Y_%m_%d-%H_%M_%S"

# Named jobs default to this fixed run time so that their results are reproducible.
DEFAULT_RUN_TIME = datetime(2022, 7, 15, 3, 0, 0)


def format_request_timestamp(run_time: datetime) -> str:
    """Format the run time for the ``request_datetime`` column."""
    return run_time.strftime(REQUEST_TIMESTAMP_FORMAT)


def format_write_timestamp(run_time: datetime) -> str:
    """Format the run time for use in partition names."""
    return run_time.strftime(WRITE_TIMESTAMP_FORMAT)


def with_request_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``request_datetime``, the time at which the run requested these rows."""
    return df.withColumn("request_datetime", lit(format_request_timestamp(run_time)))


def with_write_timestamp(
    df: DataFrame, run_time: datetime, column: str = "ingested_at"
) -> DataFrame:
    """Add the write timestamp as ``column``, replacing any existing column of that name."""
    return df.withColumn(column, lit(format_write_timestamp(run_time)))
