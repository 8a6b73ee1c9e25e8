"""Reproduction of the legacy loader's flat datasets, for reconciling historical exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from postweir.catalog import job
from postweir.functions.records import (
    format_url_list,
    select_struct_fields,
    place_or_placeholder,
)
from postweir.operators.ordered import RangePartitioner, forward_fill
from postweir.schema import POST_COLUMNS, USER_COLUMNS
from postweir.session import run_concurrently
from postweir.sources.scratch import materialize, output_folder
from postweir.sources.staging import stage_csv
from postweir.sources.tables import read_table

_COLOUR_COLUMNS = ("profile_color", "background_color")


def build_legacy_rows(captures: DataFrame) -> DataFrame:
    """Rebuild the legacy loader's ``post``, ``author`` and ``poster`` rows for each capture.

    That loader forward-filled the original post and the URL list independently within each day.
    It also overwrote the author's profile colours with the poster's.
    """
    post_fields = [field for name, field in POST_COLUMNS.items() if name != "urls"]
    urls = col("retweeted_status.entities.urls")
    originals = captures.select(
        *("capture_id", "capture_date", "user"),
        select_struct_fields(col("retweeted_status"), [*post_fields, "user"]).alias(
            "own_original"
        ),
        when(urls.isNotNull(), format_url_list(urls["url"])).alias("own_urls"),
    )
    forward_filled = RangePartitioner.measure(
        originals, "capture_date", "capture_id"
    ).window(
        originals,
        ["capture_id"],
        original=forward_fill("own_original"),
        urls=forward_fill("own_urls"),
    )
    post = {name: col(f"original.{field}") for name, field in POST_COLUMNS.items()}
    post |= {"place": place_or_placeholder(post["place"]), "urls": col("urls")}
    author, poster = (
        {name: col(f"{user_path}.{field}") for name, field in USER_COLUMNS.items()}
        for user_path in ("original.user", "user")
    )
    author |= {name: poster[name] for name in _COLOUR_COLUMNS}
    post, author, poster = (
        struct(*(column.alias(name) for name, column in columns.items()))
        for columns in (post, author, poster)
    )
    return forward_filled.select(
        *("capture_id", "capture_date"),
        when(isnotnull("original"), post).alias("post"),
        when(isnotnull("original"), author).alias("author"),
        poster.alias("poster"),
    )


@job
def replay_legacy_datasets(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write posts and users as CSV, reproducing the legacy loader's bugs to explain old exports.

    Returns each capture's posts row with its author's profile. Both are null until the first
    repost of the day.
    """
    out = f"{output_folder(spark, out)}/legacy"
    legacy_rows = materialize(
        build_legacy_rows(read_table(spark, data_dir, "captures"))
    )
    posts = legacy_rows.select("post.*", "capture_date")
    users = legacy_rows.selectExpr("inline(array(author, poster))", "capture_date")
    run_concurrently(
        spark,
        lambda: stage_csv(posts, f"{out}/posts", "capture_date"),
        lambda: stage_csv(users, f"{out}/users", "capture_date"),
    )
    profile_cols = (f"author.{name}" for name in USER_COLUMNS if name != "id")
    return legacy_rows.select("capture_id", "post.*", *profile_cols)
