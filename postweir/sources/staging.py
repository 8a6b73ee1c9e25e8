"""Lossless CSV staging that preserves line breaks, quotes, whitespace and empty strings."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit, regexp_replace, to_json
from pyspark.sql.types import ArrayType, StructField, StructType

from postweir.schema import FLAG, TEXT
from postweir.session import cached
from postweir.sources.capture_logs import FILE_BLOCK_EXPR, with_line_numbers
from postweir.sources.scratch import materialize

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads even quoted empty fields as null unless nullValue is overridden. This sentinel uses
# Unicode noncharacters; unquoted empty fields are still read as null.
_NULL_SENTINEL = "\ufdd0null\ufdd0"


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (StructType, ArrayType))


def stage_csv(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write rows as CSV with a header, overwriting any data staged at ``path``.

    Nested values are serialized as JSON, and booleans as ``True`` and ``False``.
    """
    serialized_columns: dict[str, Column] = {}
    for field in rows.schema:
        if _is_nested(field):
            serialized_columns[field.name] = to_json(field.name)
        elif field.dataType == FLAG:
            serialized_columns[field.name] = expr(
                f"CASE {field.name} WHEN true THEN 'True' WHEN false THEN 'False' END"
            )
    writer = (
        rows.withColumns(serialized_columns)
        .write.partitionBy(*partition_by)
        .mode("overwrite")
    )
    writer.options(partitionOverwriteMode="static", **_CSV_OPTIONS).csv(path)


def read_staged_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``stage_csv``, restoring the original ``schema``."""
    nested_types = {field.name: field.dataType for field in schema if _is_nested(field)}
    flat_schema = StructType(
        [StructField(f.name, TEXT) if f.name in nested_types else f for f in schema]
    )
    reader = spark.read.schema(flat_schema).options(**_CSV_OPTIONS)
    df = reader.csv(path, multiLine=True, mode="FAILFAST", nullValue=_NULL_SENTINEL)
    parsed_columns = {
        name: from_json(name, dtype) for name, dtype in nested_types.items()
    }
    return df.withColumns(parsed_columns).selectExpr(*schema.names)


def read_staging_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the collectors' CSV files under ``root`` as ``path``, ``line_no`` and ``line`` columns.

    Large files are split across tasks. A zero-byte file yields one row with a null ``line``.
    """
    raw_df = spark.read.text(
        root, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    lines = raw_df.selectExpr(
        "'' AS folder",
        "_metadata.file_path AS file_name",
        "value AS line",
        FILE_BLOCK_EXPR,
    )
    # Empty files appear in the listing but not the scan. The two format local paths differently.
    path = regexp_replace("file_name", ":///", ":/").alias("path")
    with cached(lines):
        numbered_lines = materialize(
            with_line_numbers(lines).select(path, "line_no", "line")
        )
    listing = pa.table({"file_name": pa.array(raw_df.inputFiles(), pa.string())})
    all_files = spark.createDataFrame(listing).select(path, lit(0).alias("line_no"))
    empty_files = all_files.join(
        numbered_lines.filter("line_no = 0"), "path", "left_anti"
    )
    return numbered_lines.unionByName(empty_files, allowMissingColumns=True)
