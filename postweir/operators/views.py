"""Record, post and account views over the captures.

The same post is captured repeatedly, both directly and embedded in reposts. Each view takes its
output columns as ``name=expression`` and prunes all other columns before shuffling.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postweir.functions.evaluation import evaluate_once
from postweir.functions.records import effective
from postweir.functions.times import parse_epoch_seconds
from postweir.operators.skew import last_per_key

# Observations sort in log order; within a capture, the poster sorts after the original author.
OBSERVATION_ORDER = ("capture_id", "is_poster")


def _alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    return [
        F.expr(f"{expr} AS {name}") if isinstance(expr, str) else expr.alias(name)
        for name, expr in columns.items()
    ]


def captures_with_valid_time(captures: DataFrame, **columns: Column | str) -> DataFrame:
    """Return the captures with a valid ``created_at``, parsed to epoch seconds as ``posted``."""
    projected = captures.select("created_at", *_alias_columns(columns))
    parsed = projected.select(
        *columns, evaluate_once(parse_epoch_seconds("created_at")).alias("posted")
    )
    return parsed.filter("posted IS NOT NULL")


def latest_records(captures: DataFrame, **columns: Column | str) -> DataFrame:
    """Deduplicate records by ``record_id``, keeping the values from the latest capture."""
    projected = captures.select(
        "capture_id", *_alias_columns({"record_id": "id_str", **columns})
    )
    return last_per_key(projected, ["record_id"], "capture_id").drop("capture_id")


def post_observations(captures: DataFrame, **columns: Column | str) -> DataFrame:
    """Return one row per capture whose effective post has a non-null id (``post_id``)."""
    projected = captures.select(
        "capture_id", *_alias_columns({"post_id": effective("id_str"), **columns})
    )
    return projected.filter("post_id IS NOT NULL")


def latest_posts(captures: DataFrame, **columns: Column | str) -> DataFrame:
    """Deduplicate effective posts by ``post_id``, keeping the values from the latest capture."""
    observations = post_observations(captures, **columns)
    return last_per_key(observations, ["post_id"], "capture_id").drop("capture_id")


def account_observations(
    captures: DataFrame, *fields: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row per occurrence of an account (``user_id``) as a capture's author or poster.

    Each row has the profile ``fields``, the capture columns in ``keep``, and ``OBSERVATION_ORDER``.
    """
    author_fields, poster_fields = (
        ", ".join(f"{account}.{field}" for field in ("id_str", *fields))
        for account in ("retweeted_status.user", "user")
    )
    stack_expr = f"stack(2, false, {author_fields}, true, {poster_fields}) AS (is_poster, user_id, {', '.join(fields)})"
    return captures.selectExpr("capture_id", *keep, stack_expr).filter(
        "user_id IS NOT NULL"
    )


def reposts_between_accounts(captures: DataFrame) -> DataFrame:
    """Return the repost captures where both account ids are known, excluding self-reposts."""
    return captures.selectExpr(
        "user.id_str AS reposter_id",
        "retweeted_status.user.id_str AS author_id",
        "id_str AS repost_id",
        "retweeted_status.id_str AS original_id",
        "captured_at",
    ).filter("reposter_id != author_id")


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates, sorted. The result grows with days, not row count."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )
