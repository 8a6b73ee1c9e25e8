"""Builders for small test inputs. All accounts and posts in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postweir.sources.tables import TABLE_SCHEMAS

Record = dict[str, Any]
START = datetime(2022, 6, 27, 9, 30)
RUN_TIME = datetime(2022, 7, 15, 3)


def time_text(utc_time: datetime, offset_hours: int = 0) -> str:
    """Format a UTC time in the source API's timestamp format, at the given UTC offset."""
    local_time = utc_time + timedelta(hours=offset_hours)
    return local_time.strftime(f"%a %b %d %H:%M:%S {offset_hours:+03d}00 %Y")


def post(post_id: str | None, author: str | None = None, **fields: Any) -> Record:
    """Build a post record with only the given fields."""
    return {"id_str": post_id, "user": author and {"id_str": author}, **fields}


def captured(records: Iterable[Record]) -> list[Record]:
    """Add capture metadata with sequential IDs; ``captured_at`` defaults to ``START``."""
    timestamped = ({"captured_at": START, **record} for record in records)
    return [
        {
            "capture_id": capture_id,
            "capture_date": record["captured_at"].date(),
            **record,
        }
        for capture_id, record in enumerate(timestamped, start=1)
    ]


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    fields = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(fields, (dict(zip(fields.names, r)) for r in rows)), fields
    )


def table(spark: SparkSession, name: str, rows: Iterable[Record]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; missing fields are null."""
    return spark.createDataFrame(
        _to_arrow_table(TABLE_SCHEMAS[name], rows), TABLE_SCHEMAS[name]
    )


def write_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_arrow_table(schema: StructType, rows: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
