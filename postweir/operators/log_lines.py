"""Select the logs to load, then parse and validate their raw lines into records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import DataType

from postweir.functions import json_lines
from postweir.functions.evaluation import evaluate_once
from postweir.functions.text import has_content
from postweir.schema import RECORD
from postweir.sources.capture_logs import ERROR_LOG_PREFIX, parse_log_date
from postweir.sources.scratch import broadcast_if_small


def filter_recognized_logs(lines: DataFrame) -> DataFrame:
    """Keep lines from success and error logs, adding ``capture_date`` and ``in_error_log``."""
    metadata_columns = {
        "capture_date": parse_log_date("file_name"),
        "in_error_log": col("file_name").startswith(ERROR_LOG_PREFIX),
    }
    return lines.withColumns(metadata_columns).filter("capture_date IS NOT NULL")


def filter_success_logs(lines: DataFrame) -> DataFrame:
    """Keep lines from success logs, adding ``capture_date``."""
    return filter_recognized_logs(lines).filter("NOT in_error_log").drop("in_error_log")


def with_day_failed_flag(lines: DataFrame) -> DataFrame:
    """Keep recognized logs and set ``day_failed`` if the collector has an error log that day."""
    logs = filter_recognized_logs(lines)
    failed_days = logs.filter("in_error_log").selectExpr(
        "folder", "capture_date", "true AS day_failed"
    )
    flagged_lines = logs.join(
        broadcast_if_small(failed_days.distinct()), ["folder", "capture_date"], "left"
    )
    return flagged_lines.fillna(False, ["day_failed"])


def select_lines_to_load(lines: DataFrame) -> DataFrame:
    """Select lines to load, preferring a collector's error log over that day's success log."""
    selected_lines = with_day_failed_flag(lines).filter("in_error_log = day_failed")
    return selected_lines.drop("in_error_log", "day_failed")


def with_parsed_json(lines: DataFrame, schema: DataType) -> DataFrame:
    """Add a ``parsed`` column with the result of ``json_lines.parse_json_line``."""
    return lines.withColumn(
        "parsed", evaluate_once(json_lines.parse_json_line("line", schema))
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line. Split the result with ``valid_records`` and ``invalid_lines``.

    Adds ``record`` and ``reason``, which is null for a valid line and otherwise the first of
    ``not_json``, ``wrong_type`` and ``missing_id`` that applies.
    """
    parsed_lines = with_parsed_json(lines.filter(has_content("line")), RECORD)
    parse_error = when(
        json_lines.is_single_json_object("line"), "wrong_type"
    ).otherwise("not_json")
    has_nested_json = json_lines.has_nested_json_in_string_field(
        "line", "parsed.value", RECORD, ["contributors"]
    )
    reason = (
        when(~json_lines.is_valid_record("line", col("parsed")), parse_error)
        .when(has_nested_json, "wrong_type")
        .when(col("parsed.value.id_str").isNull(), "missing_id")
    )
    record = col("parsed.value")
    for path in ("contributors", "retweeted_status.contributors"):
        parsed_field = col(f"parsed.value.{path}")
        record = record.withField(
            path, json_lines.extract_raw_json(parsed_field, "line", path)
        )
    return parsed_lines.select(
        *lines.columns, record.alias("record"), evaluate_once(reason).alias("reason")
    )


def clear_valid_raw_text(validated_lines: DataFrame) -> DataFrame:
    """Set the raw text of valid lines to null, which halves the cached data."""
    return validated_lines.withColumn("line", expr("if(reason IS NULL, NULL, line)"))


def valid_records(validated_lines: DataFrame) -> DataFrame:
    """Return the valid lines as records, along with their source metadata columns."""
    metadata_columns = [
        name
        for name in validated_lines.columns
        if name not in ("line", "record", "reason")
    ]
    return validated_lines.filter("reason IS NULL").select(
        *metadata_columns, "record.*"
    )


def invalid_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, with their ``reason``."""
    return validated_lines.filter("reason IS NOT NULL").drop("record")
