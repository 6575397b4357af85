"""The three cleaners: raw posts, locations and users to their clean form.

Each cleaner is one projection of built-in expressions, keeps the row count
and works unchanged on batch and streaming DataFrames, so stream ingestion and
the batch job clean identically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postpulse.functions.rules import (
    POST_SENTINELS,
    SAVE_LOCATION_PREFIX,
    join_names,
    null_if_like,
    pair_coordinates,
    parse_follower_count,
    parse_timestamp,
    parse_whole_number,
    remove_text,
)


def _as_timestamp(df: DataFrame, name: str):
    """Parse a text timestamp column; an already typed column is kept as it is."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_timestamp(F.col(name))
    return F.col(name).cast("timestamp")


def clean_posts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw posts to clean posts.

    Nulls the sentinel values of :data:`POST_SENTINELS`, parses follower counts
    (``25k`` -> 25000), removes ``Local save in `` from save_location, renames
    ``index`` to ``ind`` and drops ``downloaded``. ``keep`` columns (stream
    metadata, for example) are passed through in front.
    """
    def rule(name):
        return null_if_like(F.col(name), POST_SENTINELS[name]) if name in POST_SENTINELS \
            else F.col(name)

    return raw.select(
        *keep,
        F.col("index").cast("bigint").alias("ind"),
        F.col("unique_id"),
        rule("title").alias("title"),
        rule("description").alias("description"),
        parse_follower_count(rule("follower_count")).alias("follower_count"),
        rule("poster_name").alias("poster_name"),
        rule("tag_list").alias("tag_list"),
        F.col("is_image_or_video"),
        rule("image_src").alias("image_src"),
        remove_text(F.col("save_location"), SAVE_LOCATION_PREFIX).alias("save_location"),
        F.col("category"),
    )


def clean_geo(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw locations to clean locations: ``[latitude, longitude]`` coordinates
    and a parsed UTC timestamp; country is kept exactly as sent."""
    return raw.select(
        *keep,
        F.col("ind").cast("bigint").alias("ind"),
        F.col("country"),
        pair_coordinates("latitude", "longitude").alias("coordinates"),
        _as_timestamp(raw, "timestamp").alias("timestamp"),
    )


def clean_users(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw users to clean users: full name, integer age, parsed sign-up time."""
    return raw.select(
        *keep,
        F.col("ind").cast("bigint").alias("ind"),
        join_names("first_name", "last_name").alias("user_name"),
        parse_whole_number(F.col("age").cast("string")).alias("age"),
        _as_timestamp(raw, "date_joined").alias("date_joined"),
    )


CLEANERS = {"pin": clean_posts, "geo": clean_geo, "user": clean_users}
