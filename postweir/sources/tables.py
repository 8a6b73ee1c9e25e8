"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or folder in data_dir."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StructType, TimestampNTZType

from postweir.schema import FLAG, RECORD, STAGED_COLUMNS, TEXT, struct_of

_ID, _TIME = LongType(), TimestampNTZType()


def _lake_table_schema(dataset: str) -> StructType:
    """Build an all-string schema whose last column, ``created_at``, is the write timestamp."""
    staged_columns = [name for name in STAGED_COLUMNS[dataset] if name != "created_at"]
    return struct_of(**dict.fromkeys([*staged_columns, "created_at"], TEXT))


TABLE_SCHEMAS = {
    "captures": StructType(
        [
            *struct_of(capture_id=_ID, capture_date=DateType(), captured_at=_TIME),
            *RECORD,
        ]
    ),
    "log_lines": struct_of(folder=TEXT, file_name=TEXT, line_no=_ID, line=TEXT),
    "staging_files": struct_of(path=TEXT, modified_at=_TIME, content=TEXT),
    "lake_posts": _lake_table_schema("posts"),
    "lake_users": _lake_table_schema("users"),
    "lake_retweets": _lake_table_schema("retweets"),
    "search_index": struct_of(id=_ID, created_at=_TIME, text=TEXT),
    "statuses": StructType([*struct_of(id=_ID), *RECORD]),
    "account_labels": struct_of(user_id=TEXT, is_automated=FLAG),
    "erasure_requests": struct_of(request_id=_ID, user_id=TEXT, requested_at=_TIME),
    "search_terms": struct_of(term_id=_ID, term=TEXT),
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job.

    ``fields`` prunes the schema to the given paths, such as ``user.id_str``, preserving nesting.
    """
    schema = (
        _prune_schema(TABLE_SCHEMAS[name], fields) if fields else TABLE_SCHEMAS[name]
    )
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, data_dir, name) for name in names]


def _prune_schema(schema: StructType, paths: Sequence[str]) -> StructType:
    selected_fields = {}
    for field in schema:
        subpaths = [
            path.partition(".")[2]
            for path in paths
            if path.startswith(f"{field.name}.")
        ]
        if field.name in paths:
            selected_fields[field.name] = field.dataType
        elif subpaths:
            selected_fields[field.name] = _prune_schema(field.dataType, subpaths)
    return struct_of(**selected_fields)
