"""Job registry and the reference SQL that defines each job's expected output."""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
J = TypeVar("J", bound=Job)

_JOB_PACKAGES = ("postweir.plans", "postweir.streaming")
_job_registry: dict[str, Job] = {}


def job(function: J) -> J:
    """Register a function taking ``(spark, data_dir)`` as a job under its own name."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import the job modules and return all registered jobs, sorted by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        ):
            import_module(module.name)
    return dict(sorted(_job_registry.items()))


def get_reference_sql(function: Job) -> str | None:
    """Return a job's reference DuckDB query, or ``None`` if it has no SQL equivalent.

    The query runs on the input tables and is loaded from ``sql/<job>.sql`` in the job's package.
    Each ``${name}`` placeholder expands to the shared subquery in ``plans/sql/<name>.sql``.
    """
    package = inspect.getmodule(function).__package__
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{function.__name__}.sql"
    return (
        _expand_subqueries(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def _expand_subqueries(sql: str) -> str:
    def load_subquery(placeholder: re.Match[str]) -> str:
        sql_file = resources.files("postweir.plans") / "sql" / f"{placeholder[1]}.sql"
        return f"(\n{_expand_subqueries(sql_file.read_text('utf-8'))})"

    return re.sub(r"\$\{(\w+)\}", load_subquery, sql)
