"""Pre-load inspection of raw logs: parsing, validation, log precedence and schema drift."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    expr,
    from_json,
    lit,
    map_entries,
    struct,
    transform,
)
from pyspark.sql.types import MapType

from postweir.catalog import job
from postweir.functions import json_lines
from postweir.functions.text import has_content
from postweir.functions.times import parse_time
from postweir.operators import log_lines
from postweir.operators.skew import join_lookup, ensure_parallelism
from postweir.schema import RECORD, TEXT, USER, struct_of
from postweir.session import cached, run_concurrently
from postweir.sources.run_log import RunLog
from postweir.sources.scratch import materialize, output_folder
from postweir.sources.store import store
from postweir.sources.tables import read_table
from postweir.stamps import DEFAULT_RUN_TIME

DECLARED_PATHS = (*RECORD.names, *(f"user.{name}" for name in USER.names))


class ValidationResult(NamedTuple):
    """Log lines split by validity. ``branch`` is ``error`` if any is invalid, else ``success``."""

    valid: DataFrame
    invalid: DataFrame
    branch: str


def split_by_validity(lines: DataFrame, out: str) -> ValidationResult:
    """Write each non-blank line to ``<out>/valid``, or to ``<out>/dead_letter`` with a reason."""
    with cached(
        log_lines.validate_lines(ensure_parallelism(lines)).drop("record")
    ) as validated:
        valid, invalid = run_concurrently(
            lines.sparkSession,
            lambda: store(
                validated.filter("reason IS NULL").drop("reason"),
                f"{out}/valid",
                mode="static",
            ),
            lambda: store(
                log_lines.invalid_lines(validated), f"{out}/dead_letter", mode="static"
            ),
        )
    return ValidationResult(valid, invalid, "success" if invalid.isEmpty() else "error")


def daily_log_selection(lines: DataFrame) -> DataFrame:
    """Report the log selected per collector and day, and how many distinct lines that excludes."""
    group_cols = ["folder", "capture_date"]
    logs = log_lines.with_day_failed_flag(lines).withColumn(
        "filled", has_content("line")
    )
    # Lines are only compared on days with an error log; null out other text to avoid shuffling it.
    line_key = expr("if(day_failed AND filled, line, NULL) AS line")
    counts = logs.groupBy(*group_cols, "day_failed", line_key).agg(
        expr("count_if(filled AND NOT in_error_log) AS in_success"),
        expr("count_if(filled AND in_error_log) AS in_error"),
    )
    return counts.groupBy(
        *group_cols, expr("if(day_failed, 'error', 'success') AS chosen")
    ).agg(
        F.sum("in_success").alias("success_lines"),
        F.sum("in_error").alias("error_lines"),
        expr("count_if(line IS NOT NULL AND in_error = 0) AS hidden_lines"),
    )


def _describe_keys(fields: Column, prefix: str = "") -> Column:
    """Return a map's keys as ``(path, is_null)`` structs, or an empty array if the map is null."""
    keys = transform(
        map_entries(fields),
        lambda entry: struct(
            concat(lit(prefix), entry["key"]).alias("path"),
            entry["value"].isNull().alias("is_null"),
        ),
    )
    return coalesce(keys, array())


def count_key_presence(lines: DataFrame) -> DataFrame:
    """Count the success log lines that contain each top-level or ``user`` key, per day."""
    map_type = MapType(TEXT, TEXT)
    non_blank = ensure_parallelism(
        log_lines.filter_success_logs(lines).filter(has_content("line"))
    )
    parsed_lines = log_lines.with_parsed_json(non_blank, map_type).filter(
        json_lines.is_valid_record("line", col("parsed"))
    )
    user = from_json("line", struct_of(user=map_type))["user"]
    # There are few distinct key sets, so pre-aggregate by key set before exploding the keys.
    key_set = concat(
        _describe_keys(col("parsed.value")), _describe_keys(user, "user.")
    ).alias("shape")
    key_set_counts = parsed_lines.groupBy("capture_date", key_set).agg(
        count("*").alias("lines")
    )

    # Add a null sentinel path to every key set to get the daily total from the same aggregation.
    counts = materialize(
        key_set_counts.selectExpr(
            "capture_date",
            "lines",
            "filter(shape, key -> key.is_null).path AS null_paths",
            "explode(array_union(shape.path, array(NULL))) AS path",
        )
        .groupBy("capture_date", "path")
        .agg(
            F.sum("lines").alias("present"),
            expr("sum(if(array_contains(null_paths, path), lines, 0)) AS null_values"),
        )
    )
    totals = counts.filter("path IS NULL").selectExpr(
        "capture_date", "present AS object_lines"
    )
    return join_lookup(
        counts.filter("path IS NOT NULL"), totals, ["capture_date"]
    ).select(
        "capture_date",
        "path",
        "object_lines",
        "present",
        "null_values",
        col("path").isin(*DECLARED_PATHS).alias("declared"),
        F.min("capture_date").over(Window.partitionBy("path")).alias("first_date"),
    )


@job
def parse_logs_to_records(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Archive the logs as nested Parquet to avoid parsing them again.

    Includes both success and error logs. Stores full records and returns their main fields with
    the source file and line number.
    """
    lines = ensure_parallelism(
        log_lines.filter_recognized_logs(read_table(spark, data_dir, "log_lines"))
    )
    records = log_lines.valid_records(
        log_lines.validate_lines(lines.drop("in_error_log"))
    )
    return store(
        records, f"{output_folder(spark, out)}/records", "capture_date"
    ).select(
        "folder",
        "file_name",
        "line_no",
        "capture_date",
        "id_str",
        parse_time("created_at").alias("posted_at"),
        col("user.id_str").alias("poster_id"),
        col("retweeted_status.id_str").alias("original_id"),
        "full_text",
        "lang",
        "retweet_count",
        expr("coalesce(array_size(entities.urls), 0) AS url_count"),
    )


@job
def quarantine_bad_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Split log lines into valid and dead-letter outputs.

    Returns the dead-letter lines with their source location and ``reason``. The run log records
    the branch taken: ``error`` if any line is invalid, otherwise ``success``.
    """
    out = output_folder(spark, out)
    result = split_by_validity(read_table(spark, data_dir, "log_lines"), out)
    RunLog(spark, out, run_time).record("lines_checked", result.branch)
    return result.invalid.select("folder", "file_name", "line_no", "reason", "line")


@job
def choose_daily_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data skipped when an error log takes precedence over a success log.

    Returns, per collector and day, the ``chosen`` log, the line count of each log, and
    ``hidden_lines``: the number of distinct lines found only in the skipped success log.
    """
    return daily_log_selection(read_table(spark, data_dir, "log_lines"))


@job
def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in the JSON sent by the upstream service.

    Returns one row per day and top-level or ``user`` key, with its line count, null count,
    first-seen date and whether the schema declares it.
    """
    return count_key_presence(read_table(spark, data_dir, "log_lines"))
