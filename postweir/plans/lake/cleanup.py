"""Schema migration and deduplication of the string-typed lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from postweir.catalog import job
from postweir.functions import stored_text
from postweir.functions.times import parse_request_stamp
from postweir.schema import NONE_MARKER
from postweir.session import run_concurrently
from postweir.sources.scratch import output_folder
from postweir.sources.store import store
from postweir.sources.tables import read_table
from postweir.sources.versioned import VersionedTable


def migrate_posts(lake_posts: DataFrame, out: str) -> DataFrame:
    """Cast and write valid posts to ``<out>/typed_posts``; malformed rows go to ``torn_posts``."""
    requested_at = parse_request_stamp("request_datetime")
    is_valid = stored_text.is_complete_row("id") & requested_at.isNotNull()
    longitude, latitude = stored_text.parse_coordinates("coordinates")
    typed_posts = lake_posts.filter(is_valid).select(
        "id",
        "user_id",
        "text",
        nullif("place", lit(NONE_MARKER)).alias("place"),
        "source",
        longitude.alias("longitude"),
        latitude.alias("latitude"),
        stored_text.to_count("retweet_count").alias("retweet_count"),
        stored_text.to_count("fav_count").alias("fav_count"),
        stored_text.to_flag("is_quote").alias("is_quote"),
        stored_text.parse_url_list(col("urls")).alias("urls"),
        requested_at.alias("requested_at"),
        requested_at.cast("date").alias("request_day"),
    )
    migrated, _ = run_concurrently(
        lake_posts.sparkSession,
        lambda: store(typed_posts, f"{out}/typed_posts", "request_day", mode="static"),
        lambda: store(lake_posts.filter(~is_valid), f"{out}/torn_posts", mode="static"),
    )
    return migrated.drop("request_day")


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count occurrences in ``copies``, summing any existing counts."""
    group_cols = [name for name in df.columns if name != "copies"]
    copy_count = F.sum("copies") if "copies" in df.columns else count("*")
    return df.groupBy(*group_cols).agg(copy_count.alias("copies"))


def compact_table(df: DataFrame, path: str) -> DataFrame:
    """Deduplicate a lake table's rows and write them as the next version of the table at ``path``.

    ``df`` may be read from that same table, which stays readable until the new version is complete.
    """
    table = VersionedTable(df.sparkSession, path, partition_by=["created_at"])
    table.replace(deduplicate_with_counts(df).hint("rebalance", "created_at"))
    # The write timestamp is never null, but an empty partition value is read back as null.
    return table.read().fillna("", ["created_at"])


@job
def migrate_lake_posts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Migrate the string-typed posts to a typed table.

    Placeholders become nulls or empty arrays, coordinates are split into longitude and latitude,
    and malformed rows are quarantined unchanged. Returns the typed rows.
    """
    return migrate_posts(
        read_table(spark, data_dir, "lake_posts"), output_folder(spark, out)
    )


@job
def compact_lake_retweets(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Compact the stored retweets by removing exact duplicates.

    Retried runs produce these duplicates. Returns the new table, where ``copies`` is the number of
    source rows that each row represents.
    """
    retweets = read_table(spark, data_dir, "lake_retweets")
    return compact_table(retweets, f"{output_folder(spark, out)}/compact_retweets")
