"""Declared schemas of the raw and clean records.

Raw schemas are used for every read of landed data (JSON topics, stream
payloads) so that no job depends on schema inference, and so that batch and
stream see the same types: double coordinates and text timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_POSTS = StructType([
    StructField("index", LongType()),
    StructField("unique_id", StringType()),
    StructField("title", StringType()),
    StructField("description", StringType()),
    StructField("poster_name", StringType()),
    StructField("follower_count", StringType()),
    StructField("tag_list", StringType()),
    StructField("is_image_or_video", StringType()),
    StructField("image_src", StringType()),
    StructField("downloaded", IntegerType()),
    StructField("save_location", StringType()),
    StructField("category", StringType()),
])

RAW_GEO = StructType([
    StructField("ind", LongType()),
    StructField("timestamp", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("country", StringType()),
])

RAW_USERS = StructType([
    StructField("ind", LongType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("age", StringType()),
    StructField("date_joined", StringType()),
])

STREAM_MESSAGES = StructType([
    StructField("sequence_number", LongType()),
    StructField("stream_name", StringType()),
    StructField("partition_key", StringType()),
    StructField("shard_id", StringType()),
    StructField("approximate_arrival_timestamp", TimestampType()),
    StructField("data", BinaryType()),
])

CLEAN_POSTS = StructType([
    StructField("ind", LongType()),
    StructField("unique_id", StringType()),
    StructField("title", StringType()),
    StructField("description", StringType()),
    StructField("follower_count", IntegerType()),
    StructField("poster_name", StringType()),
    StructField("tag_list", StringType()),
    StructField("is_image_or_video", StringType()),
    StructField("image_src", StringType()),
    StructField("save_location", StringType()),
    StructField("category", StringType()),
])

CLEAN_GEO = StructType([
    StructField("ind", LongType()),
    StructField("country", StringType()),
    StructField("coordinates", ArrayType(DoubleType())),
    StructField("timestamp", TimestampType()),
])

CLEAN_USERS = StructType([
    StructField("ind", LongType()),
    StructField("user_name", StringType()),
    StructField("age", IntegerType()),
    StructField("date_joined", TimestampType()),
])

#: The three entities: short name used in topic and stream names, the table
#: holding its landed records, the raw schema and the name of its id column.
ENTITIES = {
    "pin": ("pin_posts", RAW_POSTS, "index"),
    "geo": ("geo_points", RAW_GEO, "ind"),
    "user": ("user_records", RAW_USERS, "ind"),
}

RAW_SCHEMAS = {entity: spec[1] for entity, spec in ENTITIES.items()}
ID_COLUMNS = {entity: spec[2] for entity, spec in ENTITIES.items()}
