"""Read and write capture logs: daily JSON Lines files, stored in one folder per collector.

Collectors write each log as a single file, ``<root>/<folder>/<file_name>``. Spark writes it in
parallel, as part files under ``<root>/folder=<folder>/file_name=<file_name>/part=<part>``. The
readers return the same rows for both layouts and split large files across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from postweir.schema import RECORD, TEXT, struct_of
from postweir.sources import files
from postweir.sources.scratch import broadcast_if_small

# File name patterns for the daily success and error logs.
SUCCESS_LOG_NAME = "output_json_tweets_%s.txt"
ERROR_LOG_PREFIX = "output_json_error_"
_LOG_NAME_PATTERN = r"^output_json_(?:tweets|error)_(\d{4}-\d\d-\d\d)\.txt\z"
_DAILY_LOGS_GLOB = "output_json_{tweets,error}_%s.txt"

_PARTITION_COLUMNS = ("folder", "file_name", "part")
FILE_BLOCK_EXPR = "struct(_metadata.file_path, _metadata.file_block_start) AS block"


def parse_log_date(file_name: Column | str) -> Column:
    """Extract the date from a success or error log file name; return null for any other name."""
    return regexp_extract(file_name, _LOG_NAME_PATTERN, 1).try_cast("date")


def append_to_logs(
    records: DataFrame, root: str, fields: Sequence[str] = RECORD.names
) -> None:
    """Append each row's ``fields`` as a JSON line to its ``folder`` and ``capture_date`` log.

    Adds new part files without rewriting existing ones.
    """
    lines = records.select(
        "folder",
        format_string(SUCCESS_LOG_NAME, col("capture_date").cast("string")).alias(
            "file_name"
        ),
        to_json(struct(*fields)).alias("line"),
    )
    lines.withColumn("part", lit("all")).write.mode("append").partitionBy(
        *_PARTITION_COLUMNS
    ).text(root)


class LogPart:
    """A daily log partition for one run or batch. Reruns overwrite it, so writes are idempotent."""

    def __init__(
        self, spark: SparkSession, root: str, folder: str, day: date, name: str
    ) -> None:
        self._spark, self._day = spark, day
        self._path = (
            f"{root}/folder={folder}/file_name={SUCCESS_LOG_NAME % day}/part={name}"
        )

    def write(self, records: DataFrame) -> None:
        """Overwrite this partition with ``records`` as JSON lines."""
        records.select(to_json(struct("*"))).write.mode("overwrite").text(self._path)

    def read(self) -> DataFrame:
        """Read this partition's records and add ``capture_date``."""
        records = self._spark.read.schema(RECORD).json(self._path, mode="FAILFAST")
        return records.withColumn("capture_date", lit(self._day))


def read_logged_records(
    spark: SparkSession, root: str, schema: StructType = RECORD
) -> DataFrame:
    """Read records from Spark-written logs, adding ``folder`` and ``capture_date``.

    Appends are committed in full, so a malformed line is an error and fails the read.
    """
    read_schema = StructType([*schema, *struct_of(folder=TEXT, file_name=TEXT)])
    records = spark.read.schema(read_schema).json(root, mode="FAILFAST")
    return records.select(
        *schema.names, "folder", parse_log_date("file_name").alias("capture_date")
    )


def unpack_logs(lines: DataFrame, root: str) -> None:
    """Write ``lines`` as text logs under a new ``root``. Line order is not guaranteed."""
    rebalanced = lines.select("folder", "file_name", "line").hint(
        "rebalance", "folder", "file_name"
    )
    rebalanced.withColumn("part", lit("all")).write.partitionBy(
        *_PARTITION_COLUMNS
    ).text(root)


def write_ordered_logs(lines: DataFrame, root: str) -> None:
    """Overwrite the logs under ``root``. Sorted by path, a log's files follow ``line_no`` order."""
    sort_keys = ("folder", "file_name", "line_no")
    # Each task writes its own part, which prevents the optimizer from eliminating the sort.
    partitioned = lines.repartitionByRange(*sort_keys).withColumn(
        "part", format_string("%08d", spark_partition_id())
    )
    writer = (
        partitioned.sortWithinPartitions(*_PARTITION_COLUMNS, "line_no")
        .select(*_PARTITION_COLUMNS, "line")
        .write
    )
    writer = writer.partitionBy(*_PARTITION_COLUMNS).option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").text(root)


def read_log_lines(
    spark: SparkSession, root: str, day: date | None = None
) -> DataFrame:
    """Read all files under ``root`` as rows of ``folder``, ``file_name``, ``line`` and ``block``.

    ``block`` identifies the line's file split and is required by ``with_line_numbers``.
    If ``day`` is given, only that day's success and error logs are opened.
    """
    if not any(name.startswith("folder=") for name in files.list_folder(spark, root)):
        glob_pattern = _DAILY_LOGS_GLOB % day.isoformat() if day else "*"
        return _read_collector_files(
            spark.read.option("pathGlobFilter", glob_pattern), root
        )
    reader = spark.read.schema("value string, folder string, file_name string")
    lines = reader.text(root, lineSep="\n")
    if day:
        lines = lines.filter(parse_log_date("file_name") == day)
    return lines.selectExpr(
        "coalesce(folder, '') AS folder", "file_name", "value AS line", FILE_BLOCK_EXPR
    )


def list_file_names(lines: DataFrame, root: str) -> list[str]:
    """Return the distinct ``file_name`` values of an unfiltered ``read_log_lines`` on ``root``.

    Uses the file listing, so no files are opened. Empty files are skipped as they produce no rows.
    """
    spark = lines.sparkSession
    is_partitioned = any(
        name.startswith("folder=") for name in files.list_folder(spark, root)
    )
    name_prefix = "/file_name=" if is_partitioned else "/"
    names: set[str] = set()
    for path in map(unquote, lines.inputFiles()):
        name = path.rpartition(name_prefix)[2].partition("/")[0]
        if name not in names and files.total_size(spark, path):
            names.add(name)
    return sorted(names)


def stream_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream lines from collector files. Each file is read once, so it must arrive complete."""
    return _read_collector_files(spark.readStream, root)


def _read_collector_files(
    reader: DataFrameReader | DataStreamReader, root: str
) -> DataFrame:
    path_segment_expr = (
        "url_decode(replace(split_part(_metadata.file_path, '/', {}), '+', '%2B'))"
    )
    return reader.text(root, lineSep="\n", recursiveFileLookup=True).selectExpr(
        f"{path_segment_expr.format(-2)} AS folder",
        f"{path_segment_expr.format(-1)} AS file_name",
        "value AS line",
        FILE_BLOCK_EXPR,
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``block`` with a zero-based ``line_no`` within each log.

    A first pass counts the lines in each block; only those counts are sorted, not the lines.
    ``lines`` must be a ``stream_log_lines`` micro-batch or a cached ``read_log_lines`` result.
    These have fixed file splits, so row positions are stable across both passes and task retries.
    """
    indexed_lines = lines.withColumn("place", monotonically_increasing_id())
    block_stats = indexed_lines.groupBy("folder", "file_name", "block").agg(
        count("*").alias("lines"), F.min("place").alias("first_place")
    )
    log_window = Window.partitionBy("folder", "file_name").orderBy("block")
    offset = F.sum("lines").over(log_window) - col("lines") - col("first_place")
    block_offsets = broadcast_if_small(
        block_stats.select("block", offset.alias("shift"))
    )
    return indexed_lines.join(block_offsets, "block").selectExpr(
        "folder", "file_name", "place + shift AS line_no", "line"
    )
