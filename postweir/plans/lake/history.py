"""Union the posts from every pipeline stage into one table, and repair truncated posts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, isnull, lit

from postweir.catalog import job
from postweir.functions.stored_text import (
    is_digits,
    is_complete_row,
    cast_counts_and_flags,
)
from postweir.functions.times import parse_request_stamp
from postweir.operators import log_lines, staged_files
from postweir.operators.flatten import flat_posts
from postweir.operators.skew import join_lookup, last_per_key, ensure_parallelism
from postweir.schema import POINT, POST_COLUMNS
from postweir.sources.scratch import broadcast_if_small, output_folder
from postweir.sources.store import store
from postweir.sources.tables import read_tables


def _cast_raw_posts(posts_df: DataFrame) -> DataFrame:
    """Cast string-typed posts to the flattened schema, dropping incomplete or undated rows."""
    column_exprs = cast_counts_and_flags(posts_df.columns)
    column_exprs |= {name: from_json(name, POINT) for name in ("geo", "coordinates")}
    column_exprs["capture_date"] = parse_request_stamp("request_datetime").cast("date")
    return (
        posts_df.filter(is_complete_row("id"))
        .withColumns(column_exprs)
        .filter("capture_date IS NOT NULL")
    )


def union_post_stages(
    lake_posts_df: DataFrame,
    staged_df: DataFrame,
    captures_df: DataFrame,
    lines_df: DataFrame,
) -> DataFrame:
    """Union the valid posts from each ``stage`` under one typed schema, keeping duplicates."""
    validated_files_df = staged_files.validate_staged_files(staged_df, ["posts"])
    validated_lines_df = log_lines.validate_lines(
        log_lines.select_lines_to_load(ensure_parallelism(lines_df))
    )
    posts_by_stage = {
        "stored": _cast_raw_posts(lake_posts_df),
        "staged": _cast_raw_posts(
            staged_files.accepted_rows(validated_files_df, "posts")
        ),
        "loaded": flat_posts(captures_df, ["capture_date"]),
        "logged": flat_posts(
            log_lines.valid_records(validated_lines_df), ["capture_date"]
        ),
    }
    stage_dfs = (
        posts_df.select(*POST_COLUMNS, "capture_date", lit(stage).alias("stage"))
        for stage, posts_df in posts_by_stage.items()
    )
    return reduce(DataFrame.unionByName, stage_dfs)


def repaired_posts(lake_posts_df: DataFrame, statuses_df: DataFrame) -> DataFrame:
    """Look up the full text of truncated rows, which have an id but lack their trailing columns.

    ``outcome`` is ``repaired`` if the full text starts with the truncated text, ``changed`` if it
    does not, and ``gone`` if the post no longer exists.
    """
    truncated_df = lake_posts_df.filter(
        is_digits("id") & isnull("request_datetime")
    ).selectExpr("id", "user_id", "created_at", "text AS torn_text")
    lookup_df = statuses_df.selectExpr(
        "id_str AS id", "id AS status_id", "full_text"
    ).join(broadcast_if_small(truncated_df.select("id").distinct()), "id", "left_semi")
    prefix_matches = "startswith(full_text, coalesce(torn_text, ''))"
    joined_df = join_lookup(
        truncated_df, last_per_key(lookup_df, ["id"], "status_id"), ["id"], "left"
    )
    return joined_df.selectExpr(
        *truncated_df.columns,
        f"CASE WHEN status_id IS NULL THEN 'gone' WHEN {prefix_matches} THEN 'repaired' ELSE 'changed' END"
        " AS outcome",
        f"if({prefix_matches}, full_text, NULL) AS text",
    )


@job
def all_posts_history(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Combine the posts from every pipeline stage into one typed table.

    The lake, staged files, captures and pending logs each cover different dates. Returns all
    their valid rows with ``capture_date`` and ``stage``.
    """
    stage_dfs = read_tables(
        spark, data_dir, "lake_posts", "staging_files", "captures", "log_lines"
    )
    posts_df = union_post_stages(*stage_dfs)
    return store(
        posts_df,
        f"{output_folder(spark, out)}/posts_history",
        "capture_date",
        mode="static",
    )


@job
def repair_torn_posts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Recover post text that earlier runs truncated at a line break.

    Each truncated post is looked up by id. Returns each truncated row with its ``outcome`` and,
    if repaired, the full ``text``.
    """
    posts_df, statuses_df = read_tables(spark, data_dir, "lake_posts", "statuses")
    path = f"{output_folder(spark, out)}/repaired_posts"
    return store(repaired_posts(posts_df, statuses_df), path, mode="static")
