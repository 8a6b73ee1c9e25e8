"""Schemas for the nested records captured by collectors and the flat datasets derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
COUNT = LongType()
FLAG = BooleanType()


def struct_of(**fields: DataType) -> StructType:
    """Build a StructType with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


POINT = struct_of(type=TEXT, coordinates=ArrayType(DoubleType()))

USER = struct_of(
    id_str=TEXT,
    name=TEXT,
    lang=TEXT,
    verified=FLAG,
    location=TEXT,
    time_zone=TEXT,
    created_at=TEXT,
    description=TEXT,
    screen_name=TEXT,
    geo_enabled=FLAG,
    friends_count=COUNT,
    profile_link_color=TEXT,
    followers_count=COUNT,
    favourites_count=COUNT,
    profile_background_color=TEXT,
)

POST = struct_of(
    id_str=TEXT,
    full_text=TEXT,
    lang=TEXT,
    source=TEXT,
    created_at=TEXT,
    geo=POINT,
    coordinates=POINT,
    contributors=TEXT,
    place=struct_of(full_name=TEXT),
    retweet_count=COUNT,
    favorite_count=COUNT,
    is_quote_status=FLAG,
    favorited=FLAG,
    retweeted=FLAG,
    entities=struct_of(
        urls=ArrayType(struct_of(url=TEXT)), hashtags=ArrayType(struct_of(text=TEXT))
    ),
    user=USER,
)

# A record is a post; for reposts, the original is nested in ``retweeted_status``.
RECORD = StructType([*POST, StructField("retweeted_status", POST)])

# Placeholder for a missing place or an empty URL list in the flat posts dataset.
NONE_MARKER = "None"
URL_SEPARATOR = ", "

# Mapping of output column to source field for each flat dataset, in file column order.
POST_COLUMNS = {
    "id": "id_str",
    "user_id": "user.id_str",
    "geo": "geo",
    "text": "full_text",
    "place": "place.full_name",
    "source": "source",
    "coordinates": "coordinates",
    "contributors": "contributors",
    "retweet_count": "retweet_count",
    "fav_count": "favorite_count",
    "is_quote": "is_quote_status",
    "urls": "entities.urls.url",
}
USER_COLUMNS = {
    "id": "id_str",
    "name": "name",
    "lang": "lang",
    "is_verified": "verified",
    "location": "location",
    "time_zone": "time_zone",
    "created_at": "created_at",
    "description": "description",
    "screen_name": "screen_name",
    "geo_enabled": "geo_enabled",
    "friends_count": "friends_count",
    "profile_color": "profile_link_color",
    "followers_count": "followers_count",
    "favourites_count": "favourites_count",
    "background_color": "profile_background_color",
}
RETWEET_COLUMNS = {
    "post_id": "id_str",
    "retweet_user_id": "user.id_str",
    "lang": "lang",
    "is_fav": "favorited",
    "source": "source",
    "fav_counts": "favorite_count",
    "is_retweet": "retweeted",
    "created_at": "created_at",
    "retweet_count": "retweet_count",
}

DATASETS = ("posts", "users", "retweets")
ID_COLUMNS = {"posts": "id", "users": "id", "retweets": "post_id"}

# The header of each dataset's staged CSV files.
STAGED_COLUMNS = {
    "posts": (*POST_COLUMNS, "request_datetime"),
    "users": (*USER_COLUMNS, "request_datetime"),
    "retweets": (*RETWEET_COLUMNS, "request_datetime"),
}

# Count and boolean columns across all flat datasets.
COUNT_COLUMNS = (
    "retweet_count",
    "fav_count",
    "fav_counts",
    "friends_count",
    "followers_count",
    "favourites_count",
)
FLAG_COLUMNS = ("is_quote", "is_verified", "geo_enabled", "is_fav", "is_retweet")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
