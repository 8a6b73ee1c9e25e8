"""Location reports for original posts. Each post is counted once, regardless of reposts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    count,
    count_distinct,
    expr,
    get,
    grouping_id,
    lit,
    lower,
    struct,
    trim,
    when,
)

from postweir.catalog import job
from postweir.functions.records import (
    effective,
    language_or_unknown,
    place_or_placeholder,
)
from postweir.operators.skew import join_lookup, last_per_key
from postweir.operators.views import (
    OBSERVATION_ORDER,
    account_observations,
    latest_posts,
)
from postweir.sources.scratch import materialize
from postweir.sources.tables import read_table

# Cube aggregation levels, indexed by grouping ID.
_GROUPING_LEVELS = ("lang_place", "lang", "place", "total")


def compute_language_place_totals(captures: DataFrame) -> DataFrame:
    """Aggregate post, author and engagement counts by language and place, with all subtotals."""
    posts = latest_posts(
        captures,
        lang=language_or_unknown(effective("lang")),
        place=place_or_placeholder(effective("place.full_name")),
        author_id=effective("user.id_str"),
        retweets=effective("retweet_count"),
        favorites=effective("favorite_count"),
    )
    # Add a zero-count placeholder row so the cube emits a grand total even for empty input.
    placeholder_row = captures.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS posts"
    )
    cube = (
        posts.withColumn("posts", lit(1))
        .unionByName(placeholder_row, allowMissingColumns=True)
        .cube("lang", "place")
        .agg(
            get(lit(list(_GROUPING_LEVELS)), grouping_id().cast("int")).alias("level"),
            F.sum("posts").alias("posts"),
            count_distinct("author_id").alias("authors"),
            F.sum("retweets").alias("retweets"),
            F.sum("favorites").alias("favorites"),
        )
    )
    return (
        cube.filter("posts > 0 OR level = 'total'")
        .fillna({"lang": "ALL", "place": "ALL", "retweets": 0, "favorites": 0})
        .select("level", "lang", "place", "posts", "authors", "retweets", "favorites")
    )


def _parse_coordinates(coordinates: Column, lat_index: int) -> Column:
    """Parse an array into a lat/lon struct; null unless it is an in-range pair other than [0, 0]."""
    lat = get(coordinates, lat_index)
    lon = get(coordinates, 1 - lat_index)
    in_range = (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    is_valid = (array_size(coordinates) == 2) & in_range & ((lat != 0) | (lon != 0))
    return when(is_valid, struct(lat.alias("lat"), lon.alias("lon")))


def aggregate_by_grid_cell(captures: DataFrame) -> DataFrame:
    """Aggregate geotagged posts by one-degree grid cell, with centroid and most frequent place."""
    posts = latest_posts(
        captures,
        point=coalesce(
            _parse_coordinates(effective("coordinates.coordinates"), lat_index=1),
            _parse_coordinates(effective("geo.coordinates"), lat_index=0),
        ),
        author_id=effective("user.id_str"),
        place=effective("place.full_name"),
    )
    geotagged_posts = materialize(
        posts.filter("point IS NOT NULL").selectExpr(
            "int(floor(point.lat)) AS lat_cell",
            "int(floor(point.lon)) AS lon_cell",
            "point.*",
            "author_id",
            "place",
        )
    )
    cell_keys = ["lat_cell", "lon_cell"]
    top_places = (
        geotagged_posts.filter("place IS NOT NULL")
        .groupBy(*cell_keys, "place")
        .count()
        .groupBy(*cell_keys)
        .agg(expr("min_by(place, struct(-count, place)) AS top_place"))
    )
    cell_stats = geotagged_posts.groupBy(*cell_keys).agg(
        count("*").alias("posts"),
        count_distinct("author_id").alias("authors"),
        avg("lat").alias("mean_lat"),
        avg("lon").alias("mean_lon"),
    )
    return cell_stats.join(top_places, cell_keys, "left")


def infer_home_locations(captures: DataFrame) -> DataFrame:
    """Return each account's most tagged place, or else its profile location if any post tags it."""
    place_name = trim(lower(effective("place.full_name")))
    posts = latest_posts(captures, user_id=effective("user.id_str"), name=place_name)
    place_counts = materialize(
        posts.filter("name != ''").groupBy("user_id", "name").count()
    )
    top_places = place_counts.groupBy("user_id").agg(
        expr("min(struct(-count, name)).name AS favourite"),
        F.sum("count").alias("placed_posts"),
    )
    profiles = last_per_key(
        account_observations(captures, "location"), ["user_id"], *OBSERVATION_ORDER
    )
    profile_locations = profiles.selectExpr("user_id", "trim(lower(location)) AS name")
    known_places = place_counts.selectExpr("name", "name AS known").distinct()
    return (
        join_lookup(profile_locations, known_places, ["name"], "left")
        .join(top_places, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(favourite, known) AS place",
            "nvl2(favourite, 'posts', nvl2(known, 'profile', 'unknown')) AS basis",
            "coalesce(placed_posts, 0) AS placed_posts",
        )
    )


@job
def language_place_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate original posts by language and place, with subtotals and a grand total.

    Returns post, author, repost and like counts for each ``level``. Rolled-up dimensions are set to
    ``ALL``.
    """
    return compute_language_place_totals(read_table(spark, data_dir, "captures"))


@job
def geo_grid_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize geotagged posts on a one-degree grid.

    Returns each cell's post and author counts, mean coordinates and most frequent place. Points at
    [0, 0] or out of range are excluded.
    """
    return aggregate_by_grid_cell(read_table(spark, data_dir, "captures"))


@job
def account_home_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each account's home location from its posts, falling back to its profile.

    Returns every account with its lowercase ``place`` and the source of that value in ``basis``.
    """
    return infer_home_locations(read_table(spark, data_dir, "captures"))
