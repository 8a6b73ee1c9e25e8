"""Partitioned Parquet tables on any path that Spark can write to, including object stores."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from postweir.sources import files
from postweir.stamps import with_write_timestamp, format_write_timestamp

WRITE_MODES = ("dynamic", "static", "append")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer can recognize as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with ``schema``, including partition columns. A missing table reads as empty."""
    if not files.exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def list_partition_dates(spark: SparkSession, path: str, column: str) -> list[date]:
    """List the dates of partition column ``column``, parsed from the table's folder names."""
    partitions = (name.partition("=") for name in files.list_folder(spark, path))
    return [
        date.fromisoformat(value) for name, _, value in partitions if name == column
    ]


def store(
    rows: DataFrame, path: str, *partition_by: str, mode: str = "dynamic"
) -> DataFrame:
    """Write rows to a table and return the full updated table.

    ``dynamic`` overwrites only the partitions present in ``rows``, ``static`` overwrites the whole
    table, and ``append`` keeps all existing data. Rows are not shuffled by partition key, so a
    skewed partition is still written by all tasks.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}")
    writer = rows.write.partitionBy(*partition_by)
    if mode == "append":
        writer.mode("append").parquet(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(path)
    return read_stored(rows.sparkSession, path, rows.schema)


def write_run_partition(
    rows: DataFrame,
    path: str,
    run_time: datetime,
    *,
    stamp_column: str = "ingested_at",
    mode: str = "dynamic",
) -> DataFrame:
    """Write a run's rows to the partition for its write timestamp and read them back.

    ``dynamic`` overwrites that partition even if ``rows`` is empty, and lists no other partitions.
    """
    if mode == "dynamic":
        partition_path = f"{path}/{stamp_column}={format_write_timestamp(run_time)}"
        partition_df = store(rows.drop(stamp_column), partition_path, mode="static")
        return with_write_timestamp(partition_df, run_time, stamp_column)
    table = store(
        with_write_timestamp(rows, run_time, stamp_column),
        path,
        stamp_column,
        mode=mode,
    )
    return table.filter(col(stamp_column) == format_write_timestamp(run_time))
