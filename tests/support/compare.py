"""Helpers for order-independent row comparison and DuckDB reference queries."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table | Iterable[dict[str, Any]]


def run_duckdb_query(sql: str, data_dir: str) -> list[dict[str, Any]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def as_dicts(rows: Rows) -> list[dict[str, Any]]:
    """Convert rows to a list of plain Python dicts."""
    if isinstance(rows, DataFrame):
        return [row.asDict(recursive=True) for row in rows.collect()]
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def as_tuples(df: DataFrame, *columns: str) -> list[tuple[Any, ...]]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan; after a collect, this is the final executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple((name, _normalize_value(field)) for name, field in value.items())
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return f"{value + 0.0:.11g}"
    return value


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert equal columns and rows in any row order, comparing floats to 11 significant digits."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, as_dicts(rows))) for rows in (actual, expected)
    )
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {sorted(extra, key=repr)[:2]};"
        f" {missing.total()} missing rows, such as {sorted(missing, key=repr)[:2]}"
    )
